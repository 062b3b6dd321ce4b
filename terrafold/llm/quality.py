"""Judge document quality from the text and from where it was published.

A classifier reads each text; its evidence is then combined with what the same
site, and the same part of the site, usually publish. Sites with few documents
are shrunk towards the average of all (hierarchical empirical Bayes).
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafold.llm.tables import DOCUMENT_COLUMNS, saved

SYMBOLS = list(b"#$%&*+/<=>@[\\]^_`{|}~")
#: Labelled documents the classifier is fitted on at most; those with the lowest hash are taken.
TRAINING_ROWS = 20_000
#: Standard errors by which a word's share of poor documents must exceed that of all documents for the word to tell.
TELLING = 6.0
#: A document is rejected where the chance that it is good lies below this.
LEAST_QUALITY = 0.5


def distinct_words(text: str | None) -> set[str]:
    return set(re.findall(r"\w+", (text or "").lower()))


def text_features(text: str | None, telling: Collection[str] = frozenset()) -> list[float]:
    """Shares of distinct, repeated and one-character words; of symbols, digits and capitals; word length and count; telling words."""
    text = text or ""
    words = text.lower().split()
    n, counts = max(len(words), 1), np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size = max(int(counts.sum()), 1)
    return [
        len(set(words)) / n,
        float(counts[SYMBOLS].sum()) / size,
        sum(len(word) == 1 for word in words) / n,
        float(counts[0x30:0x3A].sum()) / size,
        float(counts[0x41:0x5B].sum() + counts[0x21]) / size,
        math.log1p(size / n),
        sum(map(str.__eq__, words, words[1:])) / n,
        math.log1p(n),
        math.log1p(len(distinct_words(text) & telling)) if telling else 0.0,
    ]


def telling_words(examples: DataFrame) -> list[frozenset[str]]:
    """Words that stand in poor documents far more often than chance allows, by ``label``, ``half`` and ``text``.

    The first two sets are for the documents of half 0 and half 1, each learnt
    from the other half, so that no document is judged by words it gave itself;
    the third is learnt from all and is for other documents.
    """
    split = F.pandas_udf(lambda texts: texts.map(lambda text: list(distinct_words(text))), "array<string>")
    poor, late = 1 - F.col("label"), F.col("half")
    sums = lambda n: [F.sum(n * (1 - late)).alias("n0"), F.sum(n * late).alias("n1"), F.sum(n * poor * (1 - late)).alias("p0"), F.sum(n * poor * late).alias("p1")]
    total = examples.agg(*sums(F.lit(1.0))).first()
    if not total["n0"] or not total["n1"]:
        return [frozenset()] * 3
    words = examples.select("label", "half", F.explode(split("text")).alias("word")).groupBy("word").agg(*sums(F.lit(1.0)))

    def tells(halves: str) -> Column:
        n, poor = (sum((F.col(kind + half) for half in halves), F.lit(0.0)) for kind in "np")
        usual = sum(total["p" + half] for half in halves) / sum(total["n" + half] for half in halves)
        return poor - n * usual > TELLING * F.sqrt(n * usual * (1 - usual))

    found = words.select("word", tells("1").alias("early"), tells("0").alias("late"), tells("01").alias("all")).where("early or late or all").collect()
    return [frozenset(row["word"] for row in found if row[kind]) for kind in ("early", "late", "all")]


def site_rates(evidence: DataFrame) -> DataFrame:
    """Posterior share of good documents by site and section: ``source, lang, section_rate, overall_rate``.

    ``evidence`` has ``source, lang, text_quality``. The pseudo-count of each level
    follows from how much groups differ: where they differ little, all are drawn
    close to the level above.
    """
    sections = saved(evidence.groupBy("source", "lang").agg(F.count("*").alias("documents"), F.avg("text_quality").alias("mean")), "quality-sections")
    sites = sections.groupBy("source").agg((F.sum(F.col("mean") * F.col("documents")) / F.sum("documents")).alias("mean"), F.sum("documents").alias("documents"))

    def strength(groups: DataFrame) -> tuple[float, float]:
        row = groups.agg(F.sum("documents").alias("n"), (F.sum(F.col("documents") * F.col("mean")) / F.sum("documents")).alias("m"), F.var_samp("mean").alias("v")).first()
        if not row["n"]:
            return 0.5, 1.0
        within = row["m"] * (1 - row["m"])
        return row["m"], min(1e6, max(1.0, within / row["v"] - 1)) if row["v"] else 1e6

    overall, between_sites = strength(sites)
    _, between_sections = strength(sections)
    shrunk = lambda above, weight: (F.col("documents") * F.col("mean") + weight * above) / (F.col("documents") + weight)
    sites = sites.select(F.col("source").alias("site"), shrunk(F.lit(overall), between_sites).alias("site_rate"))
    joined = sections.join(sites, F.col("source").eqNullSafe(F.col("site")))
    return joined.select("source", "lang", shrunk(F.col("site_rate"), between_sections).alias("section_rate"), F.lit(overall).alias("overall_rate"))


def read_texts(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``text_quality``, the chance that a document is good by its text alone; 0 for a null or empty text.

    A logistic model learns from at most ``training_rows`` labelled documents.
    ``labels`` has ``doc_id``, ``quality`` (1 or 0) and, if known, ``toxic`` (1 or
    0); a toxic document isn't good. Without labels of both kinds nothing can be
    learnt, and every text counts as good.
    """
    toxic = F.max(F.coalesce("toxic", F.lit(0))) if "toxic" in labels.columns else F.lit(0)
    labels = labels.where("quality is not null or toxic = 1" if "toxic" in labels.columns else "quality is not null")
    labels = labels.groupBy("doc_id").agg((F.coalesce(F.max("quality"), F.lit(0)) * (1 - toxic)).cast("double").alias("label"))
    labels = saved(labels.orderBy(F.xxhash64("doc_id")).limit(training_rows), "quality-labels")
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half")
    examples = saved(docs.select("doc_id", "text").join(labels, "doc_id").select("label", half, "text"), "quality-examples")
    *others, telling = telling_words(examples)
    features = F.pandas_udf(lambda texts, halves: pd.Series([text_features(text, others[half]) for text, half in zip(texts, halves)]), "array<double>")
    training = saved(examples.select("label", features("text", "half").alias("features")), "quality-training")
    weights, bias = None, 0.0
    if training.select("label").distinct().count() == 2:
        squared = F.concat("features", F.transform("features", lambda x: x * x))
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(training.select("label", array_to_vector(squared).alias("features")))
        weights, bias = model.coefficients.toArray(), float(model.intercept)

    @F.pandas_udf("double")
    def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if weights is None or not len(texts):
                yield texts.map(lambda text: float(bool(text)))
                continue
            x = np.array([text_features(text, telling) for text in texts])
            p = 1 / (1 + np.exp(-np.clip(np.hstack([x, x * x]) @ weights + bias, -30, 30)))
            yield pd.Series(np.where([bool(text) for text in texts], p, 0.0))

    return docs.withColumn("text_quality", chance("text"))


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def weigh_sites(judged: DataFrame, least: float = LEAST_QUALITY) -> DataFrame:
    """Add ``quality``, the text's chance given what its section publishes, and ``good``, whether that reaches ``least``.

    A site is a ``source``, its sections are its languages; null ones form groups of their own.
    """
    rates = saved(site_rates(judged), "quality-rates").withColumnsRenamed({"source": "_source", "lang": "_lang"})
    judged = judged.join(rates, F.col("source").eqNullSafe(F.col("_source")) & F.col("lang").eqNullSafe(F.col("_lang")), "left")
    odds = _log_odds(F.col("text_quality")) + _log_odds(F.col("section_rate")) - _log_odds(F.col("overall_rate"))
    quality = F.when(F.col("text_quality") > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0)
    judged = judged.withColumn("quality", quality).withColumn("good", F.col("quality") >= least)
    return judged.drop("_source", "_lang", "section_rate", "overall_rate")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are good enough, with their own columns. Null and empty texts are not."""
    return weigh_sites(read_texts(docs.select(*DOCUMENT_COLUMNS), labels)).where("good").select(*DOCUMENT_COLUMNS)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, text_quality, quality, good``."""
    docs = spark.read.parquet(os.path.join(base_dir, "documents.parquet")).select("doc_id", "text", "source", "lang")
    labels = spark.read.parquet(os.path.join(base_dir, "labels.parquet"))
    judged = saved(read_texts(docs, labels).drop("text"), "quality-texts")
    return weigh_sites(judged).select("doc_id", "text_quality", "quality", "good")
