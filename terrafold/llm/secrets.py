"""Find secrets in texts by reading assignments: which name receives which literal."""

from __future__ import annotations

import math
import os
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A run shorter than 32 would be dropped, so only longer ones are looked for.
HEX = re.compile(r"[0-9a-f]{32,}")

#: A name, quoted or not, with what assigns to it or is compared with it; a type may stand between, as in ``name: str = ...``.
#: A name starts only where a run of its characters starts, which keeps long runs linear.
TARGET = r"""(?<![\w.-])([\w.-]++)["']?[ \t]*+(?::[ \t]*+[A-Za-z_][\w.]*+[ \t]*+(?==))?+(?::=|=>|={1,3}|:)[ \t]*+"""
#: Inside of a string in three, double or single quotes, where a backslash keeps the next character.
STRINGS = (
    r'"""([^"\\]*+(?:(?:\\[\s\S]|"(?!""))[^"\\]*+)*+)"""',
    r"'''([^'\\]*+(?:(?:\\[\s\S]|'(?!''))[^'\\]*+)*+)'''",
    r'"([^"\\\n]*+(?:\\.[^"\\\n]*+)*+)"',
    r"'([^'\\\n]*+(?:\\.[^'\\\n]*+)*+)'",
)
#: A value without quotes ends at a blank or separator; a call, a lookup or an opening bracket is no literal.
BARE = r"""(?![{(\[]|[A-Za-z_][\w.]*+[(\[])([^\s"',;]++)"""
ASSIGNMENT = re.compile(TARGET + "(?:" + "|".join((*STRINGS, BARE)) + ")", re.ASCII)
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
#: How strongly a part of a name says that the value is secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 1.0, "credentials": 1.0,
    "token": 0.8, "apikey": 1.0, "auth": 0.5, "bearer": 0.8, "private": 0.5, "access": 0.4, "api": 0.4, "signing": 0.5,
    "encryption": 0.5, "key": 0.5, "client": 0.1,
}
PLACEHOLDER = re.compile(r"^[<$%{*]|^(?:true|false|null|none|changeme|example|your|xxx|todo)|^(.)\1*$", re.IGNORECASE)
THRESHOLD = 1.2


def name_score(name: str) -> float:
    """Sum of what the parts of a name say: ``clientSecret``, ``API_KEY`` and ``auth-token`` all count."""
    return min(1.0, sum(NAME_WEIGHTS.get(part.lower(), 0.0) for part in NAME_PARTS.findall(name)))


def literal_score(value: str) -> float:
    """How random a literal looks, 0 to 1, by length and entropy; 0 for placeholders and short or spaced text."""
    if len(value) < 8 or " " in value or PLACEHOLDER.search(value):
        return 0.0
    n = len(value)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return min(1.0, bits / 3.5) if any(map(str.isdigit, value)) else min(0.6, bits / 6)


def assigned_secrets(text: str, threshold: float = THRESHOLD) -> list[tuple[str, int, int]]:
    """Spans of literals that a sensitive name receives, directly or through other names.

    ``a = "k3y..."; password = a`` marks the literal given to ``a``: the score of
    a target name passes on to whatever its value was last assigned from.
    """
    literals: dict[str, tuple[int, int]] = {}
    best: dict[tuple[int, int], float] = {}
    for match in ASSIGNMENT.finditer(text):
        start, end = match.span(match.lastindex)
        if match.lastindex == ASSIGNMENT.groups:
            value = match[match.lastindex].rstrip(")]}")
            start, end = literals.get(value, (start, start + len(value)))
        span = (start, end)
        literals[match.group(1)] = span
        best[span] = max(best.get(span, 0.0), name_score(match.group(1)))
    found = [(span, score) for span, score in best.items() if score > 0]
    return [("literal", *span) for span, score in found if score + literal_score(text[span[0] : span[1]]) >= threshold]


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` by start, then kind.

    The three fixed patterns come first; a literal found through its name is
    added where none of their spans touches it.
    """
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        starts = sorted(start for _, start, _ in spans)
        reach = list(accumulate((end for _, _, end in sorted(spans, key=lambda s: s[1])), max))
        before = lambda end: bisect_left(starts, end)
        spans += [s for s in assigned_secrets(text) if not before(s[2]) or reach[before(s[2]) - 1] <= s[1]]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, an array of ``(kind, start, end)``.

    Positions count code points, the end is exclusive. A null or empty text has
    no spans. Repeated rows give repeated results; other columns are ignored.
    """

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text or "")] for text in batch], dtype=object)

    return docs.select("doc_id", spans("text").alias("found"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by fixed pattern, a digest of those spans, and the list of all spans."""
    found = find_secrets(spark.read.parquet(os.path.join(base_dir, "documents.parquet")))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] != "literal")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(text(base), 256).alias("base_sha256"), text(F.col("found")).alias("spans"))
