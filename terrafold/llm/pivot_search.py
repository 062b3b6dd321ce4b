"""Exact search for the vectors with the largest inner products, over an index of pivots and distances.

Vectors are keyed by their nearest pivot and the distance from it, and stored in
that order, so that blocks of them are rings around pivots. One more coordinate
gives all vectors the same length; the nearest ones are then those with the
largest inner products, and the triangle inequality holds. A query first reads
the ring closest to it, and then only rings that may hold something better than
its k-th result so far.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrafold.llm.tables import saved

PIVOTS = 64
#: Vectors in a ring at least; more where there would be more rings than about MOST_RINGS, since a query may go to each.
RING_ROWS = 2_048
MOST_RINGS = 256
#: Queries that are looked up together.
QUERY_ROWS = 512
#: Vectors that a group of queries is compared with at a time.
BLOCK_ROWS = 8_192
RING = "ring long, pivot int, low double, high double, ids binary, vectors binary"


def scaled(embedding: Column, scale: int) -> Column:
    """Whole numbers floor(scale * x); null where the vector or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products, as floating point where that holds every sum exactly."""
    most = np.prod([np.abs(m.astype(float)).max(initial=0) for m in (a, b)]) * a.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return a.astype(kind) @ b.T.astype(kind)


class _Space:
    """Distances between pivots, stored vectors and queries after lifting all to one length."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.pivots, self.longest = pivots, longest
        self.lifts = self._lift(pivots)

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (vectors.astype(float) ** 2).sum(axis=1), 0))

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        squares = 2 * self.longest - 2 * (_products(vectors, self.pivots) + np.outer(self._lift(vectors), self.lifts))
        return np.sqrt(np.maximum(squares, 0))

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return self.reach(vectors, _products(vectors, self.pivots))

    def reach(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distance from a query at which a stored vector has the given score."""
        return np.sqrt(np.maximum((queries.astype(float) ** 2).sum(axis=1)[:, None] + self.longest - 2 * scores.astype(float), 0))


def _rings(vectors: DataFrame, space: _Space, width: int, kind: np.dtype, rows: int, name: str) -> DataFrame:
    """Pack vectors into rows of ``RING``, each a stretch of vectors of one pivot, sorted by distance.

    ``kind`` is the narrowest type that holds all components.
    """

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distances = space.stored(_matrix(batch["vector"], width))
            nearest = distances.argmin(axis=1)
            yield batch.assign(pivot=nearest, distance=distances[np.arange(len(batch)), nearest])

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in (*batches, None):
            held = pd.concat([held, batch]) if held is not None and batch is not None else held if batch is None else batch
            while held is not None and len(held) and (len(held) > rows or batch is None):
                same = int(np.argmax(np.r_[held["pivot"].to_numpy()[1:] != held["pivot"].to_numpy()[:-1], True])) + 1
                part, held = held.iloc[: min(rows, same)], held.iloc[min(rows, same) :]
                ids, own = part["vec_id"].to_numpy(np.int64), _matrix(part["vector"], width)
                yield pd.DataFrame({"ring": [0], "pivot": [part["pivot"].iloc[0]], "low": [part["distance"].iloc[0]], "high": [part["distance"].iloc[-1]], "ids": [ids.tobytes()], "vectors": [own.astype(kind).tobytes()]})

    keys = vectors.mapInPandas(keyed, "vec_id long, vector array<long>, pivot int, distance double")
    ordered = saved(keys, f"{name}-keys").repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    return saved(ordered.mapInPandas(packed, RING).withColumn("ring", F.monotonically_increasing_id()), name)


def _best(queries: np.ndarray, ids: np.ndarray, stored: np.ndarray, vec_ids: np.ndarray, k: int, least: np.ndarray) -> pd.DataFrame:
    """The k largest inner products of each query from ``least`` on, ties to the smaller id, its own row left out."""
    found = []
    for start in range(0, len(vec_ids), BLOCK_ROWS):
        names = vec_ids[start : start + BLOCK_ROWS]
        scores = _products(queries, stored[start : start + BLOCK_ROWS])
        good = scores >= least.astype(np.result_type(scores, np.float32))[:, None]
        crowded = np.flatnonzero(good.sum(axis=1) > 8 * k)
        if len(crowded):
            # one more than k, as the query's own row may be among them
            floors = np.partition(scores[crowded], -k - 1, axis=1)[:, -k - 1]
            good[crowded] &= scores[crowded] >= floors[:, None]
        query, place = np.nonzero(good)
        other = names[place] != ids[query]
        query, place = query[other], place[other]
        found.append(pd.DataFrame({"query": query, "query_id": ids[query], "vec_id": names[place], "score": scores[query, place].astype(np.int64)}))
    return pd.concat(found).sort_values(["query", "score", "vec_id"], ascending=[True, False, True]).groupby("query").head(k)


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, width: int | None = None) -> DataFrame:
    """The ``k`` stored vectors with the largest inner products for each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers;
    shorter ones count as filled up with zeros. Ties go to the smaller
    ``vec_id``. A vector with the query's own id is no result. Repeated rows
    count once. Fewer than ``k`` stored vectors give fewer results.
    """
    stored = vectors.where("vec_id is not null and vector is not null").distinct()
    queries = saved(queries.where("vec_id is not null and vector is not null").distinct(), "search-queries")
    # of equal vectors only the first k + 1 can be among the results
    stored = stored.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("copy") <= k + 1).drop("copy")
    stored = saved(stored, "search-vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    extent = [F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))]
    total, longest, *own = stored.agg(F.count("*"), F.max(norm), *extent).first()
    sizes, lows, highs = ([x or 0 for x in pair] for pair in zip(own, queries.agg(*extent).first()))
    width, kind = max(width or 0, *sizes, 1), np.min_scalar_type(-max(-min(lows), max(highs) + 1))
    chosen = stored.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).select("vector").toPandas()["vector"]
    space = _Space(_matrix(chosen, width) if len(chosen) else np.zeros((1, width), np.int64), longest or 0.0)
    rings = _rings(stored, space, width, kind, max(RING_ROWS, (total or 0) // MOST_RINGS), "rings")
    groups = _rings(queries, space, width, kind, QUERY_ROWS, "query-groups").select(F.col("ring").alias("group"), "ids", "vectors")
    bounds = rings.select("ring", "pivot", "low", "high", (F.length("ids") / 8).cast("long").alias("rows")).toPandas()

    def unpacked(ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(ids, np.int64), np.frombuffer(values, kind).reshape(-1, width)

    def gaps(values: np.ndarray) -> np.ndarray:
        """How near each ring may come to each query at best."""
        away = space.queries(values)[:, bounds["pivot"]]
        return np.maximum(0, np.maximum(away - bounds["high"].to_numpy(), bounds["low"].to_numpy() - away))

    def least_scores(n: int, known: np.ndarray | None, scores: np.ndarray | None) -> np.ndarray:
        """The k-th best score so far of each of n queries, where there is one, and no more than it after rounding."""
        least = np.full(n, -np.inf)
        if known is not None:
            least[known] = np.where(np.abs(scores) < 2**53, scores, np.nextafter(scores.astype(float), -np.inf))
        return least

    def first(ids: pd.Series, values: pd.Series) -> pd.Series:
        """The rings closest to a group of queries: enough to hold k + 1 vectors, and to leave few better ones in the others."""
        out = []
        for own in map(unpacked, ids, values):
            order = np.argsort(gaps(own[1]).min(axis=0), kind="stable")
            enough = int(np.searchsorted(np.cumsum(bounds["rows"].to_numpy()[order]), k + 1)) + 1
            out.append(bounds["ring"].to_numpy()[order[: max(enough, int(len(order) ** 0.5))]].tolist())
        return pd.Series(out)

    def further(ids: pd.Series, values: pd.Series, done: pd.Series, known: pd.Series, scores: pd.Series) -> pd.Series:
        """All other rings that may hold a vector at least as good as the k-th found so far."""
        out = []
        for own, read, *floor in zip(map(unpacked, ids, values), done, known, scores):
            least = least_scores(len(own[0]), *floor)
            reach = np.where(np.isfinite(least), space.reach(own[1], np.where(np.isfinite(least), least, 0)[:, None])[:, 0], np.inf)
            open_ = (gaps(own[1]) <= reach[:, None] * (1 + 1e-9) + 1e-6).any(axis=0)
            out.append(np.setdiff1d(bounds["ring"].to_numpy()[open_], np.asarray(read, np.int64)).tolist())
        return pd.Series(out)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each ring comes before the groups of queries that visit it."""
        for batch in batches:
            for row in batch.itertuples():
                ids, values = unpacked(row.ids, row.vectors)
                if row.group < 0:
                    vec_ids, own = ids, values
                else:
                    yield _best(values, ids, own, vec_ids, k, least_scores(len(ids), row.known, row.scores)).assign(group=row.group)

    def visit(groups: DataFrame) -> DataFrame:
        """Send groups of queries to their rings; a ring is sent once, however many visit it."""
        sent = groups.select(F.explode("visit").alias("ring"), "group", "ids", "vectors", "known", "scores")
        own = rings.select("ring", F.lit(-1).cast("long").alias("group"), "ids", "vectors")
        met = sent.unionByName(own, allowMissingColumns=True).repartition(max(len(bounds), 1), "ring").sortWithinPartitions("ring", "group")
        return met.mapInPandas(compare, "query long, query_id long, vec_id long, score long, group long")

    own = Window.partitionBy("group", "query").orderBy(F.desc("score"), "vec_id")
    best = lambda found: found.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)

    nothing = F.lit(None).cast("array<long>")
    groups = saved(groups.withColumns({"visit": F.pandas_udf(first, "array<long>")("ids", "vectors"), "known": nothing, "scores": nothing}), "search-first")
    near = saved(best(visit(groups)), "search-near")
    floors = near.where(F.col("rank") == k).groupBy("group").agg(F.collect_list(F.struct("query", "score")).alias("floors"))
    floors = floors.select("group", F.col("floors.query").alias("known"), F.col("floors.score").alias("scores"))
    groups = groups.drop("known", "scores").join(floors, "group", "left")
    groups = groups.withColumn("visit", F.pandas_udf(further, "array<long>")("ids", "vectors", "visit", "known", "scores"))
    found = near.drop("rank").unionByName(visit(groups))
    return best(found).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    table = spark.read.parquet(os.path.join(base_dir, "embeddings.parquet"))
    vectors = table.select("vec_id", scaled(F.col("embedding"), 256).alias("vector"))
    return search(vectors, vectors.where("vec_id % 50 = 0"), k=5)
