"""Ragged JSON records: parsing, key-wise last-write-wins merging and repeat-group flattening.

A record is a ``map<string,string>`` from top-level key to the compact JSON
text of its value (strings keep their quotes). That keeps NULL (``"null"``)
apart from an absent key and ``11`` apart from ``"11"``, and it can be shuffled
and compared like any map. Object keys keep payload order.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrafold.functions.jsontext import json_to_text, with_json_text_map

EMPTY_DOC = "map<string,string>"
ENTRY_TYPE = "array<struct<k:string,v:string,depth:int>>"
# A JSON list or object with some key containing "/" (a quoted string with "/" followed by ":").
GROUP_HINT = r'^\s*[\[{][\s\S]*"[^"]*/[^"]*"\s*:'


def with_documents(rows: DataFrame, payload: str = "payload", out: str = "doc") -> DataFrame:
    """Add ``out``: the payload as a record map, NULL when the payload is not a JSON object."""
    return with_json_text_map(rows, payload, out)


def quarantined(rows: DataFrame, doc: str = "doc") -> DataFrame:
    """Rows whose payload is not a JSON object (truncated or not an object), with a reason."""
    return rows.where(F.col(doc).isNull()).drop(doc).withColumn("reason", F.lit("payload is not a JSON object"))


def dict_update(acc: Column, new: Column) -> Column:
    """Python ``dict.update`` on maps: existing keys keep their place, new keys are appended."""
    kept = F.transform_values(acc, lambda k, v: F.when(F.map_contains_key(new, k), F.element_at(new, k)).otherwise(v))
    added = F.map_filter(new, lambda k, v: ~F.map_contains_key(acc, k))
    return F.map_concat(kept, added)


def fold_in_order(items: Column, doc_field: str = "doc") -> Column:
    """Fold an array of ``struct(o, doc)`` sorted by ``o`` into one record, last write wins per key."""
    ordered = F.array_sort(
        items,
        lambda a, b: F.when(a["o"] < b["o"], -1).when(a["o"] > b["o"], 1).otherwise(0),
    )
    return F.aggregate(
        ordered,
        F.create_map().cast(EMPTY_DOC),
        lambda acc, x: dict_update(acc, x[doc_field]),
    )


def merge_latest(rows: DataFrame, keys: list[str], order: list[str], doc: str = "doc",
                 extra_aggs: list[Column] | None = None) -> DataFrame:
    """One record per key: rows applied in ``order``, each key taking its last supplied value.

    A single shuffle on ``keys``; each group holds only the versions of one
    record (re-sends), never a whole form.
    """
    # unparsable rows are left out of the list (collect_list skips NULL) instead of filtered
    # beforehand, so the parse is not repeated in a pushed-down filter
    item = F.when(F.col(doc).isNotNull(), F.struct(F.struct(*order).alias("o"), F.col(doc).alias("doc")))
    aggs = [F.collect_list(item).alias("_items")] + list(extra_aggs or [])
    grouped = rows.groupBy(*keys).agg(*aggs).where(F.size("_items") > 0)
    return grouped.withColumn(doc, fold_in_order(F.col("_items"))).drop("_items")


def latest_row(rows: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """The last row per key by ``order`` (whole row, no merging)."""
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return picked.select(*keys, "_r.*")


# ---------------------------------------------------------------- repeat groups

def _may_be_group(v: Column) -> Column:
    """Cheap test that a JSON value text could be a repeat group (list or object with a '/' key)."""
    return (v.startswith("[") | v.startswith("{")) & v.rlike(GROUP_HINT)


def to_entries(doc: Column) -> Column:
    return F.transform(F.map_entries(doc), lambda e: F.struct(e["key"].alias("k"), e["value"].alias("v"), F.lit(0).alias("depth")))


def _group_fields(value: object, path: str = "", depth: int = 0) -> Iterator[dict]:
    """Fields of a repeat group at every depth, with their path below it; a value that is no group gives itself.

    A group is a list of objects that each have some key with ``/``, or an
    object that has only such keys (one item).
    """
    items = [value] if isinstance(value, dict) and all("/" in key for key in value) else value
    if items and isinstance(items, list) and all(isinstance(item, dict) and any("/" in key for key in item) for item in items):
        for i, item in enumerate(items, start=1):
            for key, inner in item.items():
                yield from _group_fields(inner, f"{path}/{i}/{key.rsplit('/', 1)[-1]}", depth + 1)
    else:
        yield {"path": path, "v": json.dumps(value, ensure_ascii=False, separators=(",", ":")), "depth": depth}


def flatten_repeats(df: DataFrame, entries: str) -> DataFrame:
    """Expand repeat groups in an entries column into ``<key>/<i>/<last segment>`` entries, however deep they lie.

    Only values that may be groups are handed to Python; all others stay as they are.
    """

    @F.pandas_udf("array<array<struct<path:string,v:string,depth:int>>>")
    def expanded(rows: pd.Series) -> pd.Series:
        return pd.Series([None if row is None else [None if v is None else list(_group_fields(json.loads(v))) for v in row] for row in rows], dtype=object)

    # declared nondeterministic, so that filters inferred from later explodes don't repeat it
    expanded = expanded.asNondeterministic()
    held = F.when(F.exists(entries, lambda e: _may_be_group(e["v"])), F.transform(entries, lambda e: F.when(_may_be_group(e["v"]), e["v"])))
    below = lambda e: lambda g: F.struct(
        F.concat(e["k"], g["path"]).alias("k"), F.when(g["depth"] == 0, e["v"]).otherwise(g["v"]).alias("v"), g["depth"].alias("depth")
    )
    fields = F.transform(entries, lambda e, i: F.coalesce(F.transform(F.get("_groups", i), below(e)), F.array(e)))
    return df.withColumn("_groups", expanded(held)).withColumn(entries, F.flatten(fields)).drop("_groups")


def entries_to_doc(entries: Column) -> Column:
    """Entries back to a record map; a repeated key keeps its last value."""
    unique = F.filter(
        entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["k"] == e["k"])
    )
    return F.map_from_entries(F.transform(unique, lambda e: F.struct(e["k"], e["v"])))


def flattened_documents(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Replace ``doc`` by its repeat-flattened record."""
    staged = df.withColumn("_entries", to_entries(F.col(doc)))
    staged = flatten_repeats(staged, "_entries")
    return staged.withColumn(doc, entries_to_doc(F.col("_entries"))).drop("_entries")


def text_fields(doc: Column) -> Column:
    """Record map of JSON texts to property text: strings unquoted, JSON null as NULL."""
    return F.transform_values(doc, lambda k, v: json_to_text(v))


# ---------------------------------------------------------------- CSV cells

def csv_cell(text: Column) -> Column:
    """One CSV field: NULL as empty; quoted with doubled quotes when it holds , " CR or LF."""
    t = F.coalesce(text, F.lit(""))
    needs = t.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(t)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
