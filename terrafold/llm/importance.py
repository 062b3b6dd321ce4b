"""Draw the documents that look most like a target text collection, by importance resampling.

Word features fall into hashed buckets. A bucket gains where the target uses it
more than the corpus does; a document weighs as much as its features gain on
average. Random Gumbel noise on the weights makes the highest scores a sample
without replacement in proportion to them.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrafold.llm.tables import saved

#: Consecutive words of the longest feature.
LONGEST = 1
BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: What becomes of each byte of UTF-8 text: A-Z become a-z; digits, letters and all non-ASCII characters stay; the rest is blank.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def features(words: list[bytes], longest: int = LONGEST) -> Iterator[int]:
    """The CRC-32 of every run of up to ``longest`` words, joined by blanks; each length goes on from the sums of the one before."""
    sums = list(map(crc32, words))
    yield from sums
    for n in range(1, longest):
        sums = [crc32(b" " + word, before) for word, before in zip(words[n:], sums)]
        yield from sums


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for i in range(0, len(batch), 1024):
                sums = Counter(chain.from_iterable(features(words_of(text), longest) for text in batch["text"].iloc[i : i + 1024]))
                for crc, n in sums.items():
                    total[crc % buckets] += n
        yield pd.DataFrame({"bucket": list(total), "n": list(total.values())}, dtype="int64")

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInPandas(counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio between the target's and the corpus's share of each bucket, rounded down."""
    b, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return [math.floor(1000 * math.log((t + 1.0) * (s_all + b) / ((s + 1.0) * (t_all + b)))) for s, t in zip(corpus.tolist(), target.tolist())]


def _noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that the id determines, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def weigh_documents(docs: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document; a text without words weighs 0."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gain = np.array(gains)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text)
                sums = np.fromiter(features(words, longest), np.int64)
                rows.append((len(words), len(sums), int(gain[sums % buckets].sum()) // max(len(sums), 1)))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64").assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())

    weighed = docs.select("doc_id", "text").mapInPandas(weights, "n_words long, n_features long, weight long, doc_id long")
    return weighed.select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + _noise(F.col("doc_id"), seed)).alias("score"))


def draw_highest(weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank`` to the given percentage of documents with enough words, those with the highest scores.

    Scores are whole numbers within a narrow range. How many documents have each
    score tells where its ranks begin, so documents are numbered score by score
    and never sorted as a whole.
    """
    able = F.col("n_words") >= least_words
    scores = weighed.where(able).groupBy("score").agg(F.count("*").alias("documents"))
    down = Window.orderBy(F.desc("score"))
    before = F.sum("documents").over(down) - F.col("documents")
    wanted = F.floor(F.sum("documents").over(Window.partitionBy()) * percent / 100)
    begins = saved(scores.select("score", before.alias("before"), wanted.alias("wanted")).where("before < wanted"), "importance-scores")
    drawn = weighed.where(able).join(begins, "score")
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "weight", "n_features", "n_words"))
    drawn = drawn.withColumn("rank", F.col("before") + place)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank"))).select(*weighed.columns, "rank")
    others = weighed.join(begins.select("score", F.lit(True).alias("high")), "score", "left").where(F.col("high").isNull() | ~able)
    return drawn.unionByName(others.select(*weighed.columns, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id, n_features, weight, score, rank``, the rank null for documents that are not drawn.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z counting
    as a-z. Null texts have none. Noise comes from ids, so reruns agree; rows that
    repeat an id share it and each take a rank, ties go to the smaller id, null
    being the largest. An empty target leaves only the corpus's own frequencies to
    tell documents apart. Only ``doc_id`` and ``text`` are read.
    """
    weighed = saved(weigh_documents(docs, target, longest, buckets, seed), "importance-weights")
    return draw_highest(weighed, percent, least_words).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a tenth of the documents table that resembles the benchmark texts."""
    docs, target = (spark.read.parquet(os.path.join(base_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return resample(docs, target)
