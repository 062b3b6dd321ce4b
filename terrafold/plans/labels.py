"""Cultural labels of datasets: which are available, and which a community has applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafold.operators.stored import replace_table, stored, warehouse_of


def apply_dataset_labels(spark: SparkSession, base_dir: str, chosen: DataFrame) -> DataFrame:
    """Make ``chosen`` (``dataset, name, label_type, category``) all labels of the datasets it names.

    Other datasets keep theirs. The table changes in one step, so readers see
    either the old choice or the new one. Labels are numbered from 0 within a
    dataset, by category and name; a label chosen twice counts once. A row
    without a name clears its dataset's labels.
    """
    name = f"{warehouse_of(spark, base_dir)}.applied_labels"
    wanted = chosen.where("name is not null").select("dataset", "name", "label_type", "category").distinct()
    listed = wanted.groupBy("dataset").agg(F.array_sort(F.collect_list(F.struct("category", "name", "label_type"))).alias("labels"))
    numbered = listed.select("dataset", F.posexplode("labels").alias("_id", "label")).select(F.col("_id").cast("string").alias("_id"), "dataset", "label.*")
    before = stored(spark, name)
    if before is not None:
        numbered = before.join(chosen.select("dataset").distinct(), "dataset", "left_anti").select(*numbered.columns).unionByName(numbered)
    return replace_table(numbered, name)


def label_overview(available: DataFrame, applied: DataFrame) -> DataFrame:
    """Per dataset and category, the labels to choose from and those applied, each in order of name.

    ``available`` has ``dataset, name, label_type, category``. Applied labels that
    are no longer offered are still listed.
    """
    names = lambda flag: F.array_sort(F.collect_set(F.when(F.col(flag), F.col("name"))))
    both = available.select("dataset", "category", "name", F.lit(True).alias("offered"), F.lit(False).alias("chosen")).unionByName(
        applied.select("dataset", "category", "name", F.lit(False).alias("offered"), F.lit(True).alias("chosen"))
    )
    return both.groupBy("dataset", "category").agg(names("offered").alias("available"), names("chosen").alias("applied"))
