"""Find personal data with labelers that vote, weighed by how reliable they turn out to be.

Fixed patterns give the certain spans. Looser candidates are judged by
labelers for form, known words and context. Expectation-maximisation over the
counts of their votes estimates each labeler's reliability, and the resulting
chances train a classifier on the candidates' features. All work on texts uses
column functions; only counts of vote and feature combinations, whose number is
fixed, come to the driver.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafold.llm.tables import DOCUMENT_COLUMNS

#: Kinds in the order in which their spans are listed.
KINDS = ("email", "ip", "card", "phone")
#: Possessive forms find the same as greedy ones here, without going back; look-behinds skip starts inside a run that has already failed.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Must occur in a text for the kind to occur; looked for before the costly pattern.
HINTS = {"email": "@", "phone": "+"}
#: Candidates the fixed patterns miss: written-out addresses, and digit groups without a leading plus.
LOOSE = r"(?<![\p{L}\p{N}])(?:[A-Za-z0-9._-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}+(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]{2,63}+){1,4}+|\(?[0-9]{2,4}+\)?[ -][0-9]{2,4}+[ -][0-9]{2,6}+(?:[ -][0-9]{2,6}+){0,2}+)(?![\p{L}\p{N}])"
#: Characters before a candidate that are its context.
CONTEXT = 24
SPEAKS_FOR = r"(?i)\b(?:call|phone|tel|telephone|mobile|cell|fax|contact|mail|email|reach|ssn|passport|whatsapp)\b"
SPEAKS_AGAINST = r"(?i)\b(?:order|invoice|isbn|issn|version|page|pages|id|no|nr|number|total|year|years|date|from|part)\b"
#: First numbers of everyday triples, such as years and round figures, and last parts of real addresses.
KNOWN_FOR = r"(?i)(?:com|org|net|edu|gov|de|fr|es|uk)$|^\(?0"
KNOWN_AGAINST = r"^(?:19|20)[0-9]{2}[ -]|000"
ROUNDS = 25
#: Chance from which a candidate counts as personal data.
THRESHOLD = 0.9


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as ``(start, end, value)``; positions count code points.

    The pieces between matches tell where each match begins.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    sizes = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int, value: string>>").alias("spans"))

    def place(done: Column, item: Column) -> Column:
        begin = done["at"] + item["gap"]
        end = begin + F.length(item["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), item["value"].alias("value")))).alias("spans"))

    return F.aggregate(sizes, start, place, lambda done: done["spans"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def fixed_spans(text: Column) -> Column:
    """Spans of the fixed patterns as an array of ``(kind, start, end)``, by kind as listed, then start."""

    def spans(kind: str) -> Column:
        valid = F.filter(_matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
        return F.transform(valid, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    present = {kind: text.contains(HINTS[kind]) if kind in HINTS else text.rlike(PATTERNS[kind]) for kind in KINDS}
    return F.concat(*[F.when(present[kind], spans(kind)).otherwise(none) for kind in KINDS])


def _candidates(text: Column) -> Column:
    """Loose candidates with the votes of three labelers (1, 0 or null) and the features of the classifier."""
    none = F.array().cast("array<struct<start: int, end: int, form: int, known: int, context: int, digits: int, groups: int, written: boolean>>")

    def described(s: Column) -> Column:
        value, before = s["value"], F.substring(text, F.greatest(s["start"] - CONTEXT + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT)))
        digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
        written = value.rlike("[A-Za-z]")
        vote = lambda yes, no: F.when(yes, 1).when(no, 0)
        return F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            vote(written | digits.between(9, 12), digits < 8).alias("form"),
            vote(value.rlike(KNOWN_FOR), value.rlike(KNOWN_AGAINST)).alias("known"),
            vote(before.rlike(SPEAKS_FOR), before.rlike(SPEAKS_AGAINST)).alias("context"),
            F.least(digits, F.lit(16)).alias("digits"),
            F.least(F.size(F.split(value, "[ -]")), F.lit(6)).alias("groups"),
            written.alias("written"),
        )

    return F.when(text.rlike(LOOSE), F.transform(_matches(text, LOOSE), described)).otherwise(none)


LABELERS = ("form", "known", "context")
FEATURES = ("digits", "groups", "written", "context")


def estimate_reliability(votes: dict[tuple, float]) -> dict[tuple, float]:
    """Chance that a candidate is personal data, by the labelers' votes, from how often each combination occurs.

    Expectation-maximisation of a model in which labelers err independently.
    It starts from the share of votes in favour; pseudo-counts keep rates off 0 and 1.
    """
    share = lambda v: [x for x in v if x is not None]
    chance = {v: 0.05 + 0.9 * sum(share(v)) / len(share(v)) if share(v) else 0.2 for v in votes}
    for _ in range(ROUNDS if votes else 0):
        prior = (1 + sum(n * chance[v] for v, n in votes.items())) / (5 + sum(votes.values()))
        rates = []
        for i in range(len(LABELERS)):
            voted = [(v[i], n, chance[v]) for v, n in votes.items() if v[i] is not None]
            hit = (4 + sum(n * p for x, n, p in voted if x)) / (5 + sum(n * p for _, n, p in voted))
            slip = (1 + sum(n * (1 - p) for x, n, p in voted if x)) / (5 + sum(n * (1 - p) for _, n, p in voted))
            rates.append((hit, slip))
        for v in votes:
            odds = prior / (1 - prior)
            for x, (hit, slip) in zip(v, rates):
                odds *= 1 if x is None else hit / slip if x else (1 - hit) / (1 - slip)
            chance[v] = odds / (1 + odds)
    return chance


def train_classifier(counts: list[tuple[tuple, tuple, float]]) -> dict[str, float]:
    """Log-odds by ``feature=value`` (and of the ``prior``) of a naive Bayes classifier, from votes, features and their counts."""
    votes: dict[tuple, float] = defaultdict(float)
    for vote, _, n in counts:
        votes[vote] += n
    chance = estimate_reliability(dict(votes))
    yes, no = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for vote, features, n in counts:
        for key in ("prior", *(f"{name}={value}" for name, value in zip(FEATURES, features))):
            yes[key] += n * chance[vote]
            no[key] += n * (1 - chance[vote])
    base = math.log(yes["prior"] / no["prior"])
    return {"prior": base} | {key: math.log(yes[key] / no[key]) - base for key in yes if key != "prior"}


def learn_spans(docs: DataFrame) -> dict[str, float]:
    """Train the span classifier on the candidates of all documents."""
    found = docs.select(F.explode(_candidates(F.coalesce("text", F.lit("")))).alias("c")).select("c.*")
    names = [F.coalesce(F.col(name).cast("string"), F.lit("none")).alias(f"_{name}") for name in FEATURES]
    rows = found.select(*LABELERS, *names).groupBy(*LABELERS, *[f"_{name}" for name in FEATURES]).count().collect()
    return train_classifier([(tuple(r[name] for name in LABELERS), tuple(r[f"_{name}"] for name in FEATURES), r["count"]) for r in rows])


def with_personal_spans(docs: DataFrame) -> DataFrame:
    """Add ``found``, all spans ``(kind, start, end)`` of ``text``: the fixed ones, then accepted candidates that touch none of them, as kind ``other``."""
    model = learn_spans(docs)
    weights = F.create_map(*[F.lit(x) for item in model.items() for x in item])

    def accepted(c: Column) -> Column:
        score = F.lit(model["prior"])
        for name in FEATURES:
            score = score + F.coalesce(F.element_at(weights, F.concat(F.lit(f"{name}="), F.coalesce(c[name].cast("string"), F.lit("none")))), F.lit(0.0))
        return score >= math.log(THRESHOLD / (1 - THRESHOLD))

    text = F.coalesce("text", F.lit(""))
    apart = lambda c: F.forall("_fixed", lambda s: (s["end"] <= c["start"]) | (c["end"] <= s["start"]))
    more = F.filter(_candidates(text), lambda c: accepted(c) & apart(c))
    more = F.transform(more, lambda c: F.struct(F.lit("other").alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return docs.withColumn("_fixed", fixed_spans(text)).withColumn("found", F.concat("_fixed", more)).drop("_fixed")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, an array of ``(kind, start, end)``.

    Positions count code points, the end is exclusive. A null or empty text has
    no spans; repeated rows give repeated results. Other columns are ignored.
    """
    return with_personal_spans(docs.select("doc_id", "text")).select("doc_id", "found")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with each span of personal data replaced by its kind, as in ``<EMAIL>``; ``n_chars`` follows the new text.

    Spans that overlap become one, named for the first. Null texts stay null.
    """
    found = with_personal_spans(docs.select(*DOCUMENT_COLUMNS))
    ordered = F.array_sort(F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, s: Column) -> Column:
        parts = F.array(F.substring("text", done["at"] + 1, s["start"] - done["at"]), F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], F.concat(done["parts"], parts)).otherwise(done["parts"]).alias("parts"))

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring("text", done["at"] + 1, F.length("text")))
    masked = F.when(F.size("found") > 0, F.aggregate(ordered, begin, cut, rest)).otherwise(F.col("text"))
    masked = found.withColumn("text", masked)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed spans, and the list of all spans."""
    found = find_personal_data(spark.read.parquet(os.path.join(base_dir, "documents.parquet")))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("found", lambda s: s["kind"] != "other")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(text(fixed), 256).alias("base_sha256"), text(F.col("found")).alias("spans"))
