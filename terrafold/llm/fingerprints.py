"""Document fingerprints by consistent weighted sampling.

Each sample picks one word of a text, and a level of its weight, such that two
texts pick the same with the probability of their generalised Jaccard
similarity: the sum of the smaller over the sum of the larger word counts.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafold.llm.words import mixed, word_hashes

SAMPLES = 64
#: Words of texts, each counted once a text, whose comparisons are held in memory together.
PART_WORDS = 1 << 18
#: Documents per range of ids on average, and how many ranges there are at most.
RANGE_ROWS = 512
MOST_RANGES = 8192


def _comparisons(words: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """For each word and weight k numbers; the smallest of a text is its sample.

    For a weight S, with r and c from Gamma(2, 1) and b from (0, 1) by the word's
    hash, a word's level is t = floor(ln S / r + b), and ln c - r (t - b + 1) is
    compared. That number depends on the word and level alone, so it also tells
    which word and level were picked.
    """
    uniform = []
    for seed in mixed(np.arange(1, 3 * k + 1, dtype=np.uint64)).reshape(3, k):
        bits = mixed(words[:, None] + seed)
        for half in (bits >> np.uint64(41), (bits >> np.uint64(9)) & np.uint64((1 << 23) - 1)):
            uniform.append((half.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-23))
    r, c, b = -np.log(uniform[0] * uniform[1]), -np.log(uniform[2] * uniform[3]), uniform[4]
    t = np.floor(np.log(weights.astype(np.float32))[:, None] / r + b)
    return np.log(c) - r * (t - b + 1)


def signatures(texts: pa.Array, k: int = SAMPLES) -> np.ndarray:
    """A row of k 16-bit samples for each text; all 0 for a text without words."""
    out = np.zeros((len(texts), k), np.uint16)
    words, bounds = word_hashes(texts)
    if not len(words):
        return out
    found = [np.unique(words[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
    words, counts = (np.concatenate(x) for x in zip(*found))
    ends = np.cumsum([0] + [len(x) for x, _ in found])
    least = np.full((len(texts), k), np.inf, np.float32)
    for start in range(0, len(words), PART_WORDS):
        part, often = words[start : start + PART_WORDS], counts[start : start + PART_WORDS]
        _, first, at = np.unique(part + mixed(often.astype(np.uint64)), return_index=True, return_inverse=True)  # texts share words
        table = np.concatenate([_comparisons(part[x], often[x], k) for x in np.split(first, range(1024, len(first), 1024))])
        cuts = np.clip(ends - start, 0, len(part))
        for i in np.flatnonzero(np.diff(cuts)):
            for x in range(cuts[i], cuts[i + 1], 4096):
                np.minimum(least[i], table[at[x : min(cuts[i + 1], x + 4096)]].min(axis=0), out=least[i])
    full = ends[1:] > ends[:-1]
    out[full] = np.maximum(mixed(least[full].view(np.uint32).astype(np.uint64)) >> np.uint64(48), np.uint64(1))
    return out


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row: the estimated generalised Jaccard similarity."""
    return (a == b).mean(axis=1)


def _in_order(docs: DataFrame) -> DataFrame:
    """Lay documents out by ranges of ascending id, each followed by the first document of the next range.

    Ids picked by hash begin the ranges; the last range is followed by the first document of all.
    """
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    rows, least = docs.agg(F.count("*"), F.min(place)).first()
    width = max(RANGE_ROWS, rows // MOST_RANGES)
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(width)) == 0).select(place.alias("place")).distinct().collect()
    heads = sorted({row["place"] for row in picked} | ({least} if rows else {0.0}))
    docs = docs.withColumn("place", place)
    if len(heads) > 2:
        docs = Bucketizer(splits=[float("-inf"), *heads[1:], float("inf")], inputCol="place", outputCol="range").transform(docs)
    else:
        docs = docs.withColumn("range", (F.col("place") >= heads[-1]).cast("double") * (len(heads) - 1))
    begins = F.col("place") == F.element_at(F.lit(heads), F.col("range").cast("int") + 1)
    before = F.pmod(F.col("range") - 1, F.lit(float(len(heads))))
    own, copy = F.struct("range", F.lit(False).alias("copy")), F.struct(before.alias("range"), F.lit(True).alias("copy"))
    laid = docs.withColumn("at", F.explode(F.when(begins, F.array(own, copy)).otherwise(F.array(own))))
    laid = laid.select("at.range", "at.copy", "doc_id", "text")
    return laid.repartition("range").sortWithinPartitions("range", "copy", "doc_id", "text")


def _edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the beginning of the one that follows."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def fingerprint_documents(docs: DataFrame, k: int = SAMPLES) -> DataFrame:
    """Fingerprint each document and an edited version of it.

    Columns: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. The edit puts the beginning of the next document
    by id in place of the last quarter; the last document is followed by the
    first. Similarities are shares of equal samples. A null text is empty;
    texts without words are like each other and unlike all others. Rows that
    share an id follow each other by text, a null id comes first. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    code = lambda rows: [base64.b64encode(row.astype("<u2").tobytes()).decode() for row in rows]

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in (part.slice(i, 1024) for part in batches for i in range(0, part.num_rows, 1024)):
            rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
            held = rows.slice(rows.num_rows - 1).to_batches()[0]
            copies = np.array(rows["copy"].to_pylist())
            own = np.flatnonzero(~copies[:-1])  # the row after one of these is its successor
            if not len(own):
                continue
            texts = [text or "" for text in rows["text"].to_pylist()]
            edited = [_edited(texts[i], texts[i + 1]) for i in own]
            plain, changed = np.split(signatures(pa.array(texts + edited), k), [len(texts)])
            columns = [
                rows["doc_id"].take(pa.array(own)).combine_chunks(),
                pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
                pa.array(code(plain[own])),
                pa.array(code(changed)),
                pa.array(similarity(plain[own], changed)),
                pa.array(similarity(plain[own], plain[own + 1])),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in schema.split(", ")])

    laid = _in_order(docs.select("doc_id", "text").withColumn("text", F.coalesce("text", F.lit(""))))
    return laid.mapInArrow(fingerprints, schema)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint all documents."""
    return fingerprint_documents(spark.read.parquet(os.path.join(base_dir, "documents.parquet")))
