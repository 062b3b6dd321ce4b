"""Shared helpers of the corpus operators: reading tables and writing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from terrafold.session import shared_dir

#: What the columns of the documents table hold; stages of a corpus pipeline pass exactly these on.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the cluster's shared folder and read it back.

    This cuts the lineage at files that outlive any executor, and gives the
    planner the true size of the result. The files stay until the shared folder
    is emptied, because later plans read them lazily.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
