"""Mine phrases whose words stand together more often than chance, per language.

Counting every run of words would shuffle several times the corpus. Runs are
therefore dealt by hash to partitions, and each partition keeps a Misra-Gries
summary: a table of counters that, when full, lowers all of them alike. With more
counters than the partition's mass divided by the threshold, no run that reaches
the threshold can vanish. Runs of one and two words go first; longer ones are
looked at only where all their pairs survived. A last pass over the texts counts
what is left exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrafold.llm.hash_filter import PACKED, HashFilter, hash_filter, packed, partitions_for, places
from terrafold.llm.tables import saved
from terrafold.llm.words import mixed, run_hashes

LONGEST = 5
#: Occurrences from which a phrase counts as frequent.
THRESHOLD = 100
#: Phrases kept per language.
KEPT = 2_000
#: A phrase goes if a longer one that holds it has at least this percentage of its occurrences.
ABSORBED = 100
#: Text bytes whose runs share a hash partition.
PARTITION_BYTES = 1 << 30
#: Runs that a task gathers before it adds up equal ones and passes them on.
GATHERED = 1 << 23

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09]] = True
#: Phrases never reach across these.
_END = np.zeros(256, bool)
_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_END_PATTERN = re.compile(rb"[.,;:!?\n-\r]")
_SEGMENT = 1 << 22


class Summary:
    """A Misra-Gries summary of counted keys with room for ``capacity`` of them.

    Of keys with a true count above ``mass / (capacity + 1)`` none is lost.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lowered = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._rows = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append((keys, counts))
        self._rows += len(keys)
        if self._rows > max(4 * self.capacity, 1 << 20):
            self.merge()

    def merge(self) -> None:
        """Add up what waits; if too many keys are left, lower all by the largest count that has no room."""
        keys = np.concatenate([self.keys, *(keys for keys, _ in self._waiting)])
        counts = np.concatenate([self.counts, *(counts for _, counts in self._waiting)])
        self._waiting, self._rows = [], 0
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        firsts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint32(1)))
        if len(firsts):
            self.keys, self.counts = keys[firsts], np.add.reduceat(counts[order], firsts)
        if len(self.keys) > self.capacity:
            lower = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            self.lowered += lower
            self.counts -= lower
            self.keys, self.counts = self.keys[self.counts > 0], self.counts[self.counts > 0]

    def reaching(self, threshold: int) -> np.ndarray:
        """Keys whose true count may reach the threshold."""
        self.merge()
        return self.keys[self.counts + self.lowered >= threshold]


def _by_language(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[tuple[str, bytes]]:
    """Lower-cased texts of one language at a time, in segments that end where a phrase must."""
    for batch in (part.slice(i, rows) for part in batches for i in range(0, part.num_rows, rows)):
        texts = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts[lang].append(text)
        for lang, own in texts.items():
            joined, at = "\n".join(own).encode().lower(), 0
            while at < len(joined):
                end = _END_PATTERN.search(joined, at + _SEGMENT)
                yield lang, joined[at : end.end() if end else len(joined)]
                at = end.end() if end else len(joined)


def _runs(lang: str, text: bytes, longest: int, known: HashFilter | None, known_to: int = 0) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Bounds of the words, and for each length which runs of words may be frequent: first words and hashes."""
    data = np.frombuffer(text, np.uint8)
    ends = _END[data]
    inside = ~(ends | _BLANK[data])
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    bounds = edges.reshape(-1, 2)
    if not len(bounds):
        return bounds, []
    words = run_hashes(data, inside, bounds[:, 0])
    piece = np.cumsum(ends, dtype=np.int32)[bounds[:, 0]]
    hashes = mixed(words ^ np.uint64(int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8], "little")))
    open_ = np.ones(len(words), bool)
    found = []
    for n in range(1, longest + 1):
        if n > 1:
            hashes = mixed(hashes[:-1] + words[n - 1 :])
            open_ = open_[:-1] & open_[1:] & (piece[n - 1 :] == piece[: len(piece) - n + 1])
        at = np.flatnonzero(open_)
        if n <= known_to:
            at = at[known(hashes[at])]
            open_ = np.zeros(len(hashes), bool)
            open_[at] = True
        found.append((at, hashes[at]))
        if len(hashes) < 2:
            break
    return bounds, found


def _survivors(texts: DataFrame, partitions: int, shortest: int, longest: int, threshold: int, known: HashFilter | None) -> DataFrame:
    """``place`` in a filter for every run of the given lengths that may reach the threshold."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for lang, text in _by_language(batches):
            for _, runs in _runs(lang, text, longest, known, shortest - 1 if known else 0)[1][shortest - 1 :]:
                held.append(runs)
                size += len(runs)
            if size > GATHERED:
                yield packed(np.concatenate(held), partitions)
                held, size = [], 0
        if size:
            yield packed(np.concatenate(held), partitions)

    def summarised(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            summary = summary or Summary(batch["total"][0].as_py() // threshold + 1)
            for keys, counts in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist()):
                summary.add(np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.uint32).astype(np.int64))
        found = places(key[0].as_py(), summary.reaching(threshold))
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["place"])

    parts = saved(texts.mapInArrow(gathered, PACKED), "collocation-runs")
    totals = parts.groupBy("part").agg(F.sum("mass").alias("total"))
    return saved(parts.join(totals, "part").groupBy("part").applyInArrow(summarised, "place long"), "collocation-survivors")


def phrase_counts(docs: DataFrame, longest: int = LONGEST, threshold: int = THRESHOLD) -> DataFrame:
    """``lang, phrase, count`` of all runs of up to ``longest`` words that occur ``threshold`` times in a language.

    The row of a language with an empty phrase counts all its words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = partitions_for(size, PARTITION_BYTES)
    survivors = _survivors(texts, partitions, 1, min(longest, 2), threshold, None)
    if longest > 2:
        pairs = hash_filter(survivors, partitions)
        survivors = survivors.unionByName(_survivors(texts, partitions, 3, longest, threshold, pairs))
    known = hash_filter(survivors, partitions)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, counts = {}, Counter()

        def rows() -> pa.RecordBatch:
            columns = [[lang for lang, _ in counts], [phrases.get(run, "") for _, run in counts], list(counts.values())]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["lang", "phrase", "count"])

        for lang, text in _by_language(batches):
            bounds, found = _runs(lang, text, longest, known, longest)
            counts[lang, None] += len(bounds)
            for n, (at, runs) in enumerate(found, start=1):
                runs, first, often = np.unique(runs, return_index=True, return_counts=True)
                for run, i, k in zip(runs.tolist(), at[first].tolist(), often.tolist()):
                    if run not in phrases:
                        phrases[run] = b" ".join(text[bounds[i, 0] : bounds[i + n - 1, 1]].split()).decode()
                    counts[lang, run] += k
            if len(counts) > 500_000:
                yield rows()
                phrases, counts = {}, Counter()
        yield rows()

    counts = texts.mapInArrow(counted, "lang string, phrase string, count long")
    counts = counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return counts.where((F.col("count") >= threshold) | (F.col("phrase") == ""))


def _whole(number: Column | str, digits: int) -> Column:
    return (F.col(number) if isinstance(number, str) else number).cast(f"decimal({digits},0)")


def collocations(docs: DataFrame, longest: int = LONGEST, threshold: int = THRESHOLD, kept: int = KEPT, absorbed: int = ABSORBED) -> DataFrame:
    """The phrases of each language that hold together best: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words, A-Z lower-cased, with no punctuation or
    line end between them, and occurs ``a >= threshold`` times. Cut in two parts
    that occur ``l`` and ``r`` times, it scores ``1000 * a * n / (l * r)`` rounded
    down, ``n`` being all words of the language; its weakest cut counts, the first
    one among equals. Phrases that nearly always are part of a longer one go. Ties
    go to the more frequent phrase, then by code point. A null language is
    ``und``, null and empty texts hold no words, repeated rows count as often
    as they occur. Columns other than ``lang`` and ``text`` are ignored.
    """
    counts = saved(phrase_counts(docs, longest, threshold), "collocation-counts")
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    counts = counts.where("phrase <> ''")
    phrases = counts.withColumn("words", F.size(F.split("phrase", " "))).where("words > 1").withColumnRenamed("count", "a")

    # every phrase within a longer one, with the highest count of such longer ones
    start, length = F.explode(F.sequence(F.lit(1), "words")).alias("start"), F.explode(F.expr("sequence(2, least(words - 1, words - start + 1))")).alias("length")
    inner = phrases.where("words > 2").select("lang", "phrase", "words", "a", start).where("start < words").select("lang", "phrase", "a", "start", length)
    inner = inner.select("lang", F.array_join(F.slice(F.split("phrase", " "), F.col("start"), F.col("length")), " ").alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    phrases = phrases.join(inner, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {absorbed} * a")

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    # whole numbers of up to 38 digits
    cuts = cuts.withColumns({"above": _whole(_whole("a", 15) * _whole("n", 18) * 1000, 38), "below": _whole(_whole("l", 18) * _whole("r", 18), 38)})
    cuts = cuts.withColumn("score", F.expr("above div below"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= kept)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents table."""
    return collocations(spark.read.parquet(os.path.join(base_dir, "documents.parquet")))
