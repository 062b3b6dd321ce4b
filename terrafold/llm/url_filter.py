"""Judge page addresses by host and path rules, and the rest by boosted trees on lexical features."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafold.llm.tables import saved

#: (verdict, host and path prefix)
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
LEXICAL = ("length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "fragment")
#: Features that are also compared with their mean over all addresses of the same suffix.
COMPARED = ("length", "digit_ratio")
FEATURES = (*LEXICAL, "suffix_rarity", *(f"suffix_{name}" for name in COMPARED))
#: Addresses the trees are fitted on at most; those with the lowest hash are taken.
TRAINING_ROWS = 20_000


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null when none does."""
    rule = verdict = F.lit(None).cast("string")
    for action, pattern in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = pattern.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(pattern)).otherwise(rule)
        verdict = F.when(fits, F.lit(action)).otherwise(verdict)
    return rule, verdict


def _lexical(urls: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    named = F.concat(F.regexp_replace("host", r"\.[^.]*$", ""), "path")  # letters of the last label would give it away
    share = lambda c: (F.length(named) - F.length(F.replace(named, c, F.lit("")))) / F.greatest(F.length(named), F.lit(1))
    return urls.select(
        "*",
        F.length(url).cast("double").alias("length"),
        F.length("host").cast("double").alias("host_length"),
        F.size(F.split("path", "/")).cast("double").alias("depth"),
        F.size(F.split("host", r"\.")).cast("double").alias("labels"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / n).alias("digit_ratio"),
        F.aggregate(F.array_distinct(F.split(named, "")), F.lit(0.0), lambda s, c: s - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c)))).alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double").alias("parameters"),
        F.contains(url, F.lit("#")).cast("double").alias("fragment"),
    )


def with_suffix_statistics(urls: DataFrame) -> DataFrame:
    """Add how rare the host's last label is among all addresses, and how far an address is from the usual under it.

    Rarity counts in powers of ten, distance in whole standard deviations. With
    exact figures the trees would know each suffix, and a rule for one part of
    one site would decide about all that share its suffix.
    """
    urls = urls.withColumn("suffix", F.regexp_extract("host", r"([^.:]*)\.?(?::[0-9]*)?$", 1))
    # rounded, as sums of fractions depend on the order of the rows
    figures = [F.round(f(name), 6).alias(f"{kind}_{name}") for name in COMPARED for kind, f in (("usual", F.avg), ("spread", F.stddev_pop))]
    usual = saved(urls.groupBy("suffix").agg(F.count("*").alias("n"), *figures), "url-suffixes")
    total = usual.agg(F.sum("n")).first()[0] or 1
    rarity = F.floor(F.log10(F.lit(float(total)) / F.col("n"))).cast("double")
    apart = lambda name: F.when(F.col(f"spread_{name}") > 0, (F.col(name) - F.col(f"usual_{name}")) / F.col(f"spread_{name}")).otherwise(0.0)
    added = {"suffix_rarity": rarity} | {f"suffix_{name}": apart(name).cast("int").cast("double") for name in COMPARED}
    return urls.join(usual, "suffix").withColumns(added).drop(*usual.columns)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    trees: int = 10,
    depth: int = 4,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, block_score``.

    Pages that a rule decides are the labelled examples. Gradient-boosted trees
    learn from the lexical features of at most ``training_rows`` of them
    (lengths, depth, digit ratio, entropy and parameter count) and from
    statistics of the host's suffix, and judge the pages no rule fits.

    A null address, or one without ``://``, has an empty host and path and is
    judged by the trees. Where the labelled examples don't hold both verdicts
    there is nothing to learn, and pages without a rule are allowed. Repeated
    rows give repeated results. Columns other than ``page_id`` and ``url`` are
    ignored.
    """
    urls = pages.select("page_id", "url")
    urls = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = saved(_lexical(urls.withColumns({"rule": rule, "decided": verdict})), "url-features")
    urls = with_suffix_statistics(urls)

    blocked = (F.col("decided") == "block").cast("double")
    described = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(urls)

    training = described.where("decided is not null").select("features", blocked.alias("label"), F.xxhash64("url").alias("draw"))
    training = saved(training.orderBy("draw").limit(training_rows).select("features", "label"), "url-training")
    if training.select("label").distinct().count() == 2:
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, cacheNodeIds=False).fit(training)
        from pyspark.ml.functions import vector_to_array

        described = model.transform(described).withColumn("block_score", vector_to_array("probability")[1])
    else:
        described = described.withColumn("block_score", F.lit(0.0))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return described.select("page_id", "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every address of the pages table."""
    return judge_urls(spark.read.parquet(os.path.join(base_dir, "pages.parquet")))
