"""Mix sources to target weights by Pareto order sampling.

A source whose target exceeds its size gives certain whole copies of every
document; the rest of the target is a sample. Each document draws random odds,
divided by its inclusion odds, and the lowest ranks are taken until the words
of the source's target are reached.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrafold.llm.tables import DOCUMENT_COLUMNS, saved

WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words.
VOLUME = 1.5
#: How often a source may be repeated at most.
MOST_COPIES = 2
#: Rank intervals per source in which words are summed before exact ranks are looked at.
BINS = 65_536
#: Documents of a source that are tried one by one in a pass, at least, to fill what is left of its target.
EDGE_ROWS = 256
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = VOLUME, most: float = MOST_COPIES) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    Sources in code point order, null last, take the weights in turn. Targets
    are ``min(most * size, level * weight)`` at the one level where they add up
    to ``volume`` times all words, which is where sharing the excess of capped
    sources by weight, again and again, ends.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("cap", F.col("source_size") * float(most))
    order = [F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * volume - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levels = ranked.withColumn("level", level)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.least("cap", F.coalesce(reached * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def _draws(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each document's certain copies and its rank in (0, 1); ranks of repeated ids are equal."""
    joined = docs.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    odds = lambda p: p / (1 - p)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = ratio - F.floor(ratio)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(11)), 12) + 0.5) / float(1 << 52)
    pareto = F.when(chance > 0, odds(uniform) / odds(chance))
    return joined.withColumns({"certain": F.floor(ratio).cast("long"), "rank": pareto / (1 + pareto)})


def _fitting(frames: Iterator[pd.DataFrame] | pd.DataFrame) -> pd.DataFrame:
    """Go through documents of one source by rank, and take each that still fits."""
    rows = frames.sort_values(["rank", "doc_id", "size"], na_position="last", kind="stable")
    left, taken = rows["gap"].iloc[0], []
    for words in rows["words"]:
        taken.append(words <= left)
        left -= words if taken[-1] else 0
    return rows.loc[taken, ["source", "doc_id", "size", "words"]]


def _filled(rest: DataFrame, cuts: DataFrame) -> DataFrame:
    """``source, doc_id, size, words`` of the documents beyond the cuts that fill what is left of the targets.

    ``rest`` has ``source, doc_id, size, rank, bin, words``, ``cuts`` has
    ``source, first_bin, gap``. Each pass sets aside what is larger than the gap,
    and tries as many of the next documents as would fill it. Passes end when no
    document of any source fits.
    """
    by_rank = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(by_rank), F.lit(0))
    beside = lambda left, right: left.join(right.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    taken = []
    while True:
        fitting = beside(rest, cuts).where("bin >= first_bin and words <= gap")
        bins = fitting.groupBy("source", "bin", "gap").agg(F.sum("words").alias("words"), F.count("*").alias("rows"))
        bins = bins.select("source", "bin", "gap", before("words").alias("words_before"), before("rows").alias("rows_before"))
        tried = bins.where(f"words_before < gap or rows_before < {EDGE_ROWS}").groupBy("source", "gap").agg((F.max("bin") + 1).alias("end_bin"))
        tried = saved(tried, "mix-tried")
        if taken and not tried.take(1):
            return functools.reduce(DataFrame.unionByName, taken)
        edge = beside(fitting, tried.select("source", "end_bin")).where("bin < end_bin").select("source", "doc_id", "size", "rank", "words", "gap")
        taken.append(saved(edge.groupBy("source").applyInPandas(_fitting, "source string, doc_id long, size long, words long"), "mix-edge"))
        filled = taken[-1].groupBy(F.col("source").alias("_source")).agg(F.sum("words").alias("filled"))
        cuts = tried.join(filled, F.col("source").eqNullSafe(F.col("_source")))
        cuts = saved(cuts.select("source", F.col("end_bin").alias("first_bin"), (F.col("gap") - F.col("filled")).alias("gap")), "mix-cuts")


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = VOLUME, most: float = MOST_COPIES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide the mix: targets per source, the rank up to which documents are taken, and those taken beyond it.

    ``docs`` needs ``doc_id, source, size``. The first two results have a row
    per source, the last one per document that fills what the cut leaves.
    """
    targets = saved(source_targets(docs, weights, volume, most), "mix-targets")
    ranked = _draws(docs, targets).where("rank is not null").withColumn("bin", F.floor(F.col("rank") * BINS))
    by_rank = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.first("certain").alias("certain"))
    bins = bins.withColumns({"words_to": F.sum("words").over(by_rank), "wanted": F.col("target") - F.col("certain") * F.col("source_size")})
    full = F.col("words_to") <= F.col("wanted")
    cuts = bins.groupBy("source").agg(
        (F.coalesce(F.max(F.when(full, F.col("bin"))), F.lit(-1)) + 1).alias("first_bin"),
        (F.first("wanted") - F.coalesce(F.max(F.when(full, F.col("words_to"))), F.lit(0))).alias("gap"),
    )
    cuts = saved(cuts, "mix-cuts")
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    rest = ranked.join(cuts.withColumnRenamed("source", "_source"), same("source", "_source")).where("bin >= first_bin and size between 1 and gap")
    rest = saved(rest.groupBy("source", "doc_id", "size", "rank", "bin").agg(F.sum("size").alias("words")), "mix-rest")
    return targets, cuts.select("source", "first_bin"), _filled(rest, cuts)


def with_copies(docs: DataFrame, plan: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Add ``source_size, target, copies`` to documents with ``doc_id, source, size``."""
    targets, cuts, fitting = plan
    drawn = _draws(docs, targets)
    cuts = cuts.select(F.col("source").alias("_source"), "first_bin")
    fitting = fitting.select(F.col("source").alias("_s"), F.col("doc_id").alias("_d"), F.col("size").alias("_n"), F.lit(True).alias("fits"))
    out = drawn.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
    out = out.join(fitting, F.col("source").eqNullSafe(F.col("_s")) & F.col("doc_id").eqNullSafe(F.col("_d")) & (F.col("size") == F.col("_n")), "left")
    extra = F.coalesce(F.floor(F.col("rank") * BINS) < F.col("first_bin"), F.lit(False)) | F.coalesce("fits", F.lit(False))
    out = out.withColumn("copies", F.coalesce("certain", F.lit(0)) + extra.cast("long"))
    return out.drop("certain", "rank", "_source", "first_bin", "_s", "_d", "_n", "fits")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = VOLUME, most: float = MOST_COPIES) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``.

    ``size`` counts words (0 for a null text), ``taken`` the words that the mix
    takes from the document, copies counted. Documents are taken whole. One that
    no longer fits its source's target is passed over, and those of later ranks
    are tried, until none fits.
    Draws come from ids, so reruns agree; rows that repeat an id are taken or
    left together. Only ``doc_id``, ``text`` and ``source`` are read.
    """
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    out = with_copies(sizes, plan_mix(sizes, weights, volume, most))
    return out.select("doc_id", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = VOLUME, most: float = MOST_COPIES) -> DataFrame:
    """The mix itself: documents with their own columns, as many rows of each as the mix takes copies."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    sized = docs.withColumn("size", word_count(F.col("text")))
    plan = plan_mix(saved(sized.select("doc_id", "source", "size"), "mix-sizes"), weights, volume, most)
    copies = with_copies(sized, plan).where("copies > 0")
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*DOCUMENT_COLUMNS)


def corpus_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents at the standard weights."""
    return mix_sources(spark.read.parquet(os.path.join(base_dir, "documents.parquet")))
