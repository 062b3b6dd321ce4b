"""Tell a text's language by how well it compresses against samples of each language."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: Bytes of sample text that a language's dictionary holds at most, and documents they are cut from.
DICTIONARY_BYTES = 8_192
DICTIONARY_DOCUMENTS = 64
#: Words are compressed in pieces of so many bytes, each against the fresh dictionary.
PIECE_BYTES = 4_096
#: The lowest compression level that matches runs as short as a syllable.
LEVEL = 5
#: Relative lead over the runner-up below which a prediction counts as uncertain.
MARGIN = 0.01
UNDETERMINED = "und"


def distinct_words(text: str) -> bytes:
    """Each word once, in lower case and in order: repeats would compress alike under every dictionary."""
    return " ".join(dict.fromkeys(text.lower().split())).encode()


def spread_words(text: str, size: int) -> bytes:
    """Different words from places all over a text, drawn by its hash, up to ``size`` bytes.

    What many texts open with, such as a menu, gets no more than its share. Runs
    of 16 characters count as words where a script has no spaces.
    """
    words = re.findall(r"\S{1,16}", text)
    drawn = random.Random(zlib.crc32(text.encode())).sample(range(len(words)), min(len(words), size))
    return distinct_words(" ".join(words[i] for i in drawn))[:size]


def language_samples(labelled: DataFrame, documents: int = DICTIONARY_DOCUMENTS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Dictionary text by language, from at most ``documents`` texts each, those with the lowest hash.

    A first pass counts the different texts of each language, so that only about
    four times the texts needed are ranked; copies count once. Each text gives
    an equal share of the dictionary, in words from all its parts.
    """
    usable = labelled.where("lang is not null and text is not null")
    counts = usable.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()
    if not counts:
        return {}
    reach = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], 4.0 * documents / row["texts"])])
    share = size // documents
    draw = F.shiftrightunsigned(F.xxhash64("text"), 12) / float(1 << 52)
    spread = F.pandas_udf(lambda texts: texts.map(lambda text: spread_words(text, share)), "binary")
    near = usable.where(draw <= F.element_at(reach, F.col("lang"))).select("lang", draw.alias("draw"), spread("text").alias("piece"))
    near = near.groupBy("lang", "draw").agg(F.min("piece").alias("piece"))
    ranked = near.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "piece"))).where(F.col("place") <= documents)
    samples: dict[str, list[bytes]] = {}
    for row in ranked.orderBy("lang", "place").collect():
        samples.setdefault(row["lang"], []).append(bytes(row["piece"]))
    return {lang: b"\n".join(pieces)[:size] for lang, pieces in samples.items()}


def _compressed_sizes(text: bytes, coders: list[zstandard.ZstdCompressor], piece: int) -> list[int]:
    pieces = [text[i : i + piece] for i in range(0, len(text), piece)]
    return [sum(len(coder.compress(p)) for p in pieces) for coder in coders]


def predict_language(docs: DataFrame, samples: dict[str, bytes], text: str = "text", margin: float = MARGIN, piece: int = PIECE_BYTES) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``certain`` to documents.

    The language whose dictionary gives the smallest output wins; ``score`` is
    1 minus its size over the runner-up's, stretched so that a tenth counts as
    1, and ``certain`` is false where the lead is below ``margin``. A null text,
    one without any letter, or an empty set of samples gives ``und`` with score
    0. Ties go to the language first in code point order.
    """
    names = sorted(samples)

    @F.pandas_udf("lang_pred string, score double, certain boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = []
        for name in names:
            sample = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            sample.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(dict_data=sample, write_content_size=False))
        for batch in batches:
            rows = []
            for value in batch:
                if value is None or not coders or not any(map(str.isalpha, value)):
                    rows.append((UNDETERMINED, 0.0, False))
                    continue
                sizes = sorted(zip(_compressed_sizes(distinct_words(value), coders, piece), names))
                lead = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                rows.append((sizes[0][1], min(1.0, 10 * lead), lead >= margin))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "certain"])

    return docs.withColumn("_language", predict(F.col(text))).select("*", "_language.*").drop("_language")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids whose documents are kept from learning."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language; learn from the labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(os.path.join(base_dir, "documents.parquet"))
    samples = language_samples(docs.where(~held_out(F.col("doc_id"))).select("lang", "text"))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict_language(rows, samples).drop("text")
