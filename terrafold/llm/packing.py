"""Pack tokenised documents into fixed-length sequences with a grouping genetic algorithm.

Genes are whole sequences, written as the lengths they hold. Islands of a few
thousand pieces evolve side by side: a child takes over well-filled sequences of
one parent, keeps those of the other whose pieces are still there, and best-fits
the rest. Between epochs an island's fullest sequences migrate to its neighbour,
which uses them wherever it has pieces of the same lengths.
"""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrafold.llm.tables import saved

LENGTH = 2048
#: Id put after each document.
END = 0
ISLAND_PIECES = 4_000
EPOCHS, GENERATIONS, POPULATION = 2, 6, 5
#: Fullest sequences that leave an island between epochs.
MIGRANTS = 128
#: Texts that a task tokenises at a time.
TEXTS = 1024
#: Words whose ids a task keeps at hand.
KNOWN_WORDS = 600_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, draw long"


class _Places(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class WordIds:
    """Token ids of texts, word by word; the vocabulary never joins characters across white space."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        letters = [chr(c) for c in range(0x80, 0x100) if chr(c).isalpha()]

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._as_bytes = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in letters}
        self._marks = {mark: self._ids_of(self._tokenizer, [mark])[0] for mark in ",."}
        self._places = _Places({"": 0})
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    @staticmethod
    def _ids_of(tokenizer, words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Words of ASCII, German, French or Spanish letters, with one comma or full stop at most, skip the costly steps."""
        stems = [word[:-1] if word[-1] in ",." else word for word in words]
        plain = [stem.isalpha() and max(stem) <= "\u00ff" for stem in stems]
        known = {stem.lower() for stem, simple in zip(stems, plain) if simple}
        known = {stem: [t.id for t in self._model.tokenize(stem if stem.isascii() else stem.translate(self._as_bytes))] for stem in known}
        others = iter(self._ids_of(self._tokenizer, [word for word, simple in zip(words, plain) if not simple]))
        ids = [known[stem.lower()] + (self._marks[word[-1]] if len(word) > len(stem) else []) if simple else next(others) for word, stem, simple in zip(words, stems, plain)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self._ids = np.concatenate([self._ids, np.fromiter(itertools.chain.from_iterable(ids), np.uint32, sizes.sum())])
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])

    def encode(self, texts: pa.Array | Sequence[str]) -> Iterator[np.ndarray]:
        """Ids of each text. Words are told apart by Arrow, so that only different ones are looked up."""
        known = len(self._places)
        texts = texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        places = np.fromiter(map(self._places.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), np.int64, len(words.dictionary))
        fresh = list(itertools.islice(reversed(self._places), len(self._places) - known))[::-1]
        if fresh:
            self._learn(fresh)
        words, bounds = words.indices.to_numpy(), split.offsets.to_numpy()
        for first, end in zip(bounds[:-1], bounds[1:]):
            at = places[words[first:end]]
            starts = self._starts[at]
            sizes = self._starts[at + 1] - starts
            before = np.cumsum(sizes) - sizes
            yield self._ids[np.arange(sizes.sum()) + np.repeat(starts - before, sizes)]
        if len(self._places) > KNOWN_WORDS:  # frequent words came early and stay
            for word in fresh:
                del self._places[word]
            self._starts = self._starts[: known + 1]
            self._ids = self._ids[: self._starts[-1]]


def batch_pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, length: int) -> Iterator[pa.RecordBatch]:
    """The pieces of ``doc_id, text`` batches. Texts stay in Arrow's memory; none becomes a Python string."""
    coder, dealt = WordIds(tokenizer_file), 0
    for part in (batch.slice(i, TEXTS) for batch in batches for i in range(0, batch.num_rows, TEXTS)):
        rows = []
        for doc_id, ids in zip(part["doc_id"].to_pylist(), coder.encode(part["text"])):
            ids = np.append(ids, np.uint32(END)).astype("<u4")
            for piece, start in enumerate(range(0, len(ids), length)):
                own = ids[start : start + length]
                rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), zlib.crc32(own[:8].tobytes()) + dealt))
                dealt += 1
        types = (pa.int64(), pa.int32(), *[pa.int64()] * 4)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "piece", "start", "length", "ids_crc32", "draw"])


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """Tokenise documents, end each with id 0 and cut those longer than ``length``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32`` and a number
    ``draw`` that deals pieces out evenly, also where rows repeat.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(lambda batches: batch_pieces(batches, tokenizer_file, length), PIECES)


def best_fit(bins: list[tuple[int, ...]], loose: Counter, length: int) -> list[tuple[int, ...]]:
    """Put loose lengths, longest first, each where the least room is left over."""
    by_room: dict[int, list[list[int]]] = {}
    rooms = 0  # bit r is set if a sequence has room r
    for b in bins:
        room = length - sum(b)
        by_room.setdefault(room, []).append(list(b))
        rooms |= 1 << room
    for size in sorted(loose, reverse=True):
        for _ in range(loose[size]):
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                own = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, own = length, []
            own.append(size)
            by_room.setdefault(room - size, []).append(own)
            rooms |= 1 << (room - size)
    return [tuple(sorted(b)) for same in by_room.values() for b in same]


def crossover(given: list[tuple[int, ...]], kept: list[tuple[int, ...]], pieces: Counter, length: int) -> list[tuple[int, ...]]:
    """A packing of ``pieces`` that has the given sequences, then the kept ones, as far as pieces for them are left."""
    left, child = Counter(pieces), []
    for b in (*given, *kept):
        if all(left[size] >= b.count(size) for size in b):
            left.subtract(b)
            child.append(b)
    return best_fit(child, +left, length)


def _merit(bins: list[tuple[int, ...]]) -> tuple[int, int]:
    """Fewer sequences are better, then more unequally filled ones."""
    return len(bins), -sum(sum(b) ** 2 for b in bins)


def evolve(pieces: Counter, population: list[list[tuple[int, ...]]], migrants: list[tuple[int, ...]], length: int, seed: int) -> list[tuple[int, ...]]:
    """The best packing after some generations; stops early once no packing can be shorter."""
    chance = random.Random(seed)
    least = -(-sum(size * n for size, n in pieces.items()) // length)
    if not population:
        population = [best_fit([], pieces, length)]
    if migrants:
        population.append(crossover(migrants, max(population, key=_merit), pieces, length))
    while len(population) < POPULATION:  # break up a part of the best packing
        base = min(population, key=_merit)
        population.append(crossover([], [b for b in base if chance.random() < 0.7], pieces, length))
    for _ in range(GENERATIONS):
        population.sort(key=_merit)
        if len(population[0]) <= least:
            break
        one, other = chance.sample(population[: POPULATION - 1], 2)
        full = sorted(one, key=sum, reverse=True)[: max(1, len(one) // 2)]
        others = [b for b in other if sum(b) >= length - chance.randrange(1, 64)]
        chance.shuffle(others)
        population[-1] = crossover([b for b in full if chance.random() < 0.8], others, pieces, length)
    return min(population, key=_merit)


def pack_pieces(pieces: DataFrame, length: int = LENGTH, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """Give each row a ``sequence_id`` and its ``offset`` there. Needs columns ``length`` and ``draw``.

    Pieces that fill a sequence stand alone. Only counts of lengths go into the
    search, one row per island; rows take their places by length afterwards.
    """
    islands = max(1, -(-pieces.where(F.col("length") < length).count() // island_pieces))
    pieces = pieces.withColumn("island", F.pmod(F.xxhash64("draw"), F.lit(islands)))
    counts = pieces.where(F.col("length") < length).groupBy("island", "length").count()
    state = counts.groupBy("island").agg(F.collect_list(F.struct("length", "count")).alias("counts"))
    state = state.withColumns({"bins": F.lit(None).cast("array<array<int>>"), "migrants": F.lit(None).cast("array<array<int>>")})
    schema = "island long, counts array<struct<length: long, count: long>>, bins array<array<int>>, fullest array<array<int>>"

    def epoch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tuples = lambda bins: [] if bins is None else [tuple(map(int, b)) for b in bins]
        for batch in batches:
            for row in batch.itertuples():
                own = Counter({int(c["length"]): int(c["count"]) for c in row.counts})
                bins = tuples(row.bins)
                bins = evolve(own, [bins] if bins else [], tuples(row.migrants), length, int(row.island))
                fullest = sorted(bins, key=lambda b: (-sum(b), b))[:MIGRANTS]
                yield pd.DataFrame({"island": [row.island], "counts": [row.counts], "bins": [bins], "fullest": [fullest]})

    for i in range(EPOCHS):
        if i:
            neighbours = state.select(F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("fullest").alias("migrants"))
            state = state.drop("fullest").join(neighbours, "island", "left")
        spread = state.select("island", "counts", "bins", "migrants").repartition(min(islands, 10_000), "island")
        state = saved(spread.mapInPandas(epoch, schema), "packing-islands")

    slots = state.select("island", F.posexplode("bins").alias("sequence", "sizes"))
    before = lambda sizes, i: F.aggregate(F.slice(sizes, 1, i), F.lit(0), lambda total, size: total + size)
    slots = slots.select("island", "sequence", F.explode(F.transform("sizes", lambda size, i: F.struct(size.cast("long").alias("length"), before(F.col("sizes"), i).cast("long").alias("offset")))).alias("slot"))
    slots = slots.select("island", "sequence", "slot.*")
    slots = slots.withColumn("place", F.row_number().over(Window.partitionBy("island", "length").orderBy("sequence", "offset")))
    placed = pieces.withColumn("place", F.row_number().over(Window.partitionBy("island", "length").orderBy("draw", "doc_id", "piece")))
    placed = placed.join(slots, ["island", "length", "place"], "left")
    number = F.col("island") * (1 << 32)
    alone = -(number + F.col("place"))
    placed = placed.withColumn("sequence_id", F.coalesce(number + F.col("sequence"), alone)).withColumn("offset", F.coalesce("offset", F.lit(0)))
    return placed.drop("island", "place", "sequence", "draw")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A null or empty text is one piece that holds only the end id. Repeated rows
    are packed as often as they occur. No documents give no rows. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    pieces = saved(token_pieces(docs, tokenizer_file, length), "packing-pieces")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return pack_pieces(pieces, length).select(*columns)


def packed_corpus(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents by the lower-case word vocabulary."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(os.path.join(base_dir, "documents.parquet")), tokenizer)
