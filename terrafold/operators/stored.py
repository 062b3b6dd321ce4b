"""Keyed tables in Spark's catalog that later runs read and update.

A table is a view on one folder of Parquet files. A load writes its result to a
new folder and then points the view there, so readers see either the old rows or
the new ones, and a load that stops anywhere changes nothing. Older folders stay
for readers that still use them. Outboxes only grow; they are plain tables.

For tables to outlive an application, the session needs a persistent catalog
and a shared warehouse folder.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from terrafold.session import shared_dir


log = logging.getLogger(__name__)


class Effect(NamedTuple):
    """What a load did to a table's rows."""

    inserted: int
    updated: int
    unchanged: int


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, so that further uses don't compute it again."""
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_of(spark: SparkSession, base_dir: str) -> str:
    """The database that holds what was loaded from one folder of landed tables."""
    name = f"landed_{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def stored(spark: SparkSession, name: str) -> DataFrame | None:
    """The table's current rows, or None before its first load."""
    return spark.table(name) if spark.catalog.tableExists(name) else None


def _new_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "versions", name, uuid.uuid4().hex[:12])


def replace_table(rows: DataFrame, name: str) -> DataFrame:
    """Make ``rows`` the table's whole content."""
    spark = rows.sparkSession
    path = _new_folder(spark, name)
    rows.write.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)


def _overlaid(old: Column, new: Column) -> Column:
    """Keys of ``new`` win, others keep their value."""
    kept = F.transform_values(old, lambda k, v: F.when(F.map_contains_key(new, k), F.element_at(new, k)).otherwise(v))
    return F.map_concat(kept, F.map_filter(new, lambda k, v: ~F.map_contains_key(old, k)))


def merge_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target and batch rows as one table, with ``effect``: inserted, updated, unchanged or kept.

    Known rows take over only the columns (and, in maps, the keys) that the
    batch has. New columns read null in older rows.
    """
    values = lambda df: [c for c in df.columns if c not in keys]
    old = target.select(*keys, F.struct(F.lit(True).alias("is_row"), *values(target)).alias("old"))
    new = batch.select(*keys, F.struct(F.lit(True).alias("is_row"), *values(batch)).alias("new"))
    known, fresh = F.col("old").isNotNull(), F.col("new").isNotNull()
    columns, changes = [], F.lit(False)
    for name in dict.fromkeys(values(target) + values(batch)):
        if name not in batch.columns:
            columns.append(F.col("old")[name].alias(name))
            continue
        theirs = F.col("new")[name]
        if name not in target.columns:
            columns.append(theirs.alias(name))
            changes = changes | theirs.isNotNull()
            continue
        own, kind = F.col("old")[name], target.schema[name].dataType
        if isinstance(kind, MapType):
            value = F.when(own.isNull(), theirs).when(theirs.isNull(), own).otherwise(_overlaid(own, theirs))
            entries = lambda m: F.array_sort(F.map_entries(m))
            changes = changes | ~entries(value).eqNullSafe(entries(own))
        else:
            value = F.when(fresh, theirs.cast(kind)).otherwise(own)
            changes = changes | ~value.eqNullSafe(own)
        columns.append(value.alias(name))
    effect = F.when(~known, "inserted").when(~fresh, "kept").when(changes, "updated").otherwise("unchanged")
    return old.join(new, list(keys), "full").select(*keys, *columns, effect.alias("effect"))


def upsert_table(batch: DataFrame, name: str, keys: Sequence[str] = ("_id",), order: Sequence[str] = ()) -> Effect:
    """Insert new rows, update known ones and delete none.

    Of batch rows with equal keys the greatest by ``order`` wins, ties by all
    values. Rows whose key is null can't be found again and are refused.
    """
    spark = batch.sparkSession
    others = F.to_json(F.struct(*batch.columns))
    latest = batch.groupBy(*keys).agg(F.max_by(F.struct(*batch.columns), F.struct(*order, others)).alias("row")).select("row.*")
    for key in keys:
        latest = latest.withColumn(key, F.when(F.col(key).isNull(), F.raise_error(F.lit(f"a row for {name} has no {key}"))).otherwise(F.col(key)))
    target = stored(spark, name)
    merged = merge_rows(latest.where("false") if target is None else target, latest, keys)
    counts = Observation()
    path = _new_folder(spark, name)
    observed = merged.observe(counts, *(F.count_if(F.col("effect") == kind).alias(kind) for kind in Effect._fields))
    observed.drop("effect").write.parquet(path)
    effect = Effect(**counts.get)
    if target is None or effect.inserted or effect.updated:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return effect


def load_table(rows: DataFrame, base_dir: str, name: str, keys: Sequence[str] = ("_id",), order: Sequence[str] = ()) -> DataFrame:
    """Upsert rows made from landed tables into their warehouse; return the rows, which are computed once."""
    rows = written(rows, name)
    effect = upsert_table(rows, f"{warehouse_of(rows.sparkSession, base_dir)}.{name}", keys, order)
    log.info("%s: %d rows inserted, %d updated, %d unchanged", name, *effect)
    return rows


def queue_new(rows: DataFrame, base_dir: str, name: str, keys: Sequence[str]) -> DataFrame:
    """Append rows to an outbox of the landing folder's warehouse, each key once; return the new ones."""
    return append_new(rows, f"{warehouse_of(rows.sparkSession, base_dir)}.{name}", keys)


def append_new(rows: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows whose keys the table doesn't have yet, and return them. Null keys are equal."""
    spark = rows.sparkSession
    fresh, known = rows.dropDuplicates(list(keys)), stored(spark, name)
    if known is not None:
        known = known.select(*(F.col(key).alias(f"_known_{key}") for key in keys))
        same = [F.col(key).eqNullSafe(F.col(f"_known_{key}")) for key in keys]
        fresh = fresh.join(known, same, "left_anti")
    fresh = written(fresh, "new-rows")
    if known is None:
        fresh.write.option("path", _new_folder(spark, name)).saveAsTable(name)
    elif fresh.take(1):
        fresh.write.mode("append").saveAsTable(name)
    return fresh
