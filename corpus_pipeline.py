"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept: poor documents go, one of each group
of similar documents stays, personal data is masked, sources are mixed to their
weights, and the mix is packed into sequences of equal length.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from terrafold.llm.jaccard_join import distinct_documents
from terrafold.llm.packing import pack_documents
from terrafold.llm.personal_data import mask_personal_data
from terrafold.llm.quality import good_documents
from terrafold.llm.source_mix import mixed_documents
from terrafold.llm.tables import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return good_documents(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return distinct_documents(docs)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("PII", mask_private),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
