"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are grouped into lists around centres, and a query looks into the lists nearest to it. All
vectors are rotated at random, so the first dimensions say something about the whole distance. Within
a list, distances grow by one block of columns at a time; after each block, a hypothesis test drops
candidates whose distance so far makes it very unlikely that they are near enough. What remains is
measured exactly on the original vectors.

Equal vectors are searched once, however many rows hold them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.work_tables import stored

SAMPLE = 20_000  # vectors that centres and probes are fitted to, at least
SAMPLE_A_LIST = 40
MOST_LISTS = 4096
TILE = 4_000_000  # pairs compared at a time
FARTHEST = 1e12  # how far from the middle a component may lie, in typical distances
BOUND_SAMPLE = 2_000  # vectors that give a first bound on a query's distances
TEST_QUERIES = 200
ROUNDS = 8  # of k-means
RECALL = 0.96
COLUMNS = 16
CONFIDENCE = 2.1


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows of ``left`` to all rows of ``right``."""
    found = (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T
    return np.maximum(found, 0)


@dataclass(frozen=True)
class ListIndex:
    """Centres of lists of rotated vectors; how many lists to probe; and a sample of vectors with their lists.

    Before they are rotated, vectors are moved to the ``middle`` of the sample and divided by their typical distance from
    it, so that distances in single precision are right wherever the vectors lie.
    """

    middle: np.ndarray
    distance: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    sample: np.ndarray
    sample_lists: np.ndarray

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.middle, self.distance) @ self.rotation

    def own_list(self, rotated: np.ndarray) -> np.ndarray:
        return distances(rotated, self.centres).argmin(axis=1)

    def probed(self, rotated: np.ndarray, k: int) -> np.ndarray:
        """For each query and list, whether to look there: in the nearest lists, and on until enough vectors are near."""
        order = np.argsort(distances(rotated, self.centres), axis=1, kind="stable")
        sizes = np.bincount(self.sample_lists, minlength=len(self.centres))[order]
        wanted = (np.arange(len(self.centres)) < self.probes) | (np.cumsum(sizes, axis=1) - sizes < 4 * k)
        out = np.zeros_like(wanted)
        np.put_along_axis(out, order, wanted, axis=1)
        return out

    def bounds(self, rotated: np.ndarray, k: int) -> np.ndarray:
        """Squared distances within which each query has over ``k`` vectors in the lists it probes."""
        if len(self.sample) < 2 * k:
            return np.full(len(rotated), np.inf)
        near = np.where(self.probed(rotated, k)[:, self.sample_lists], distances(rotated, self.sample), np.inf)
        return np.partition(near, 2 * k - 1, axis=1)[:, 2 * k - 1]


def _centred(vectors: np.ndarray, middle: np.ndarray, distance: float) -> np.ndarray:
    return np.clip((vectors / distance) - middle / distance, -FARTHEST, FARTHEST).astype(np.float32)


def fit_index(sample: np.ndarray, k: int, lists: int, recall: float = RECALL, seed: int = 0) -> ListIndex:
    """Centres by k-means, and as many probes as find ``recall`` of the ``k`` nearest within the sample."""
    random = np.random.default_rng(seed)
    width = sample.shape[1]
    rotation = np.linalg.qr(random.standard_normal((width, width)))[0].astype(np.float32)
    sample = sample.astype(np.float64)
    middle = np.median(sample, axis=0) if len(sample) else np.zeros(width)
    distance = float(np.median(np.abs(sample - middle).max(axis=1))) if len(sample) else 1.0
    distance = distance if distance > 0 else 1.0
    rotated = _centred(sample, middle, distance) @ rotation
    centres = rotated[random.permutation(len(rotated))[:lists]].copy()
    for _ in range(ROUNDS if len(rotated) else 0):
        nearest = distances(rotated, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rotated)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    own_list = distances(rotated, centres).argmin(axis=1) if len(rotated) else np.empty(0, np.int64)
    probes = len(centres)
    if len(rotated) > k:
        tested = rotated[:TEST_QUERIES]
        near = np.argpartition(distances(tested, rotated), k, axis=1)[:, :k]
        rank = np.argsort(np.argsort(distances(tested, centres), axis=1), axis=1)  # of each list for each query
        needed = np.sort(np.take_along_axis(rank, own_list[near], axis=1).ravel())
        probes = int(needed[int(recall * (len(needed) - 1))]) + 1
    return ListIndex(middle, distance, rotation, centres, probes, rotated[:BOUND_SAMPLE], own_list[:BOUND_SAMPLE])


def scan(queries: np.ndarray, vectors: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rotated queries and vectors that no test drops, as two arrays of row numbers."""
    width = vectors.shape[1]
    query, vector = np.divmod(np.arange(len(queries) * len(vectors)), len(vectors))
    partial = distances(queries[:, :COLUMNS], vectors[:, :COLUMNS]).ravel()
    for seen in range(COLUMNS, width + COLUMNS, COLUMNS):
        seen = min(seen, width)
        slack = 1 + CONFIDENCE / seen**0.5 if seen < width else 1 + 1e-4
        kept = partial * (width / seen) <= bounds[query] * slack**2 + 1e-6
        query, vector, partial = query[kept], vector[kept], partial[kept]
        if seen == width:
            break
        block = slice(seen, seen + COLUMNS)
        partial = partial + ((queries[query, block] - vectors[vector, block]) ** 2).sum(axis=1)
    return query, vector


def _matrix(column: pa.Array, width: int, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a list column and their rows: of full width, finite and not zero."""
    rows = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == width)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)
    usable = np.isfinite(values).all(axis=1) & values.any(axis=1)
    return rows[usable], values[usable] + kind.type(0)  # adding 0 turns -0 into 0


def _unpacked(column: pa.Array, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


BLOCKS = "list int, ids binary, vectors binary, bounds binary"
PAIRS = "query long, found long, score double"


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other vectors of each query row, as (query_id, rank, vec_id, score).

    ``is_query`` picks the queries by ``vec_id``. ``score`` is the Euclidean distance in double precision; ties
    go to the smaller id. Queries with fewer candidates get all of them. Rows take no part if their id or
    vector is null, if a component is null or not finite, if all are zero, or if the vector is not as long as
    most are. A repeated row counts as one. Other columns are ignored.
    """
    given = embeddings.select("vec_id", "embedding").where("vec_id is not null and embedding is not null")
    widths = given.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths.width if widths else 1
    kind = np.dtype(np.float64 if "double" in dict(embeddings.dtypes)["embedding"] else np.float32)

    def usable(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = _matrix(batch.column("embedding"), width, kind)
            vectors = pa.array([v.tobytes() for v in values], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), vectors], ["vec_id", "vector"])

    rows = given.mapInArrow(usable, "vec_id long, vector binary").distinct()
    # One row for equal vectors, under their least id. No query needs more than their k + 1 least ids.
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    least = rows.withColumn("order", order).where(F.col("order") <= k + 1)
    vectors = stored(least.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    vectors = vectors.select(F.col("ids")[0].alias("id"), "ids", "vector")
    queries = stored(rows.where(is_query).join(vectors, "vector").select(F.col("vec_id").alias("query_id"), "id"), "queries")

    n_vectors = vectors.count()
    lists = int(np.clip(n_vectors**0.5 / 2, 1, MOST_LISTS))
    sample = vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(max(SAMPLE, SAMPLE_A_LIST * lists)).collect()
    index = fit_index(np.frombuffer(b"".join(r.vector for r in sample), kind).reshape(-1, width), k + 1, lists, recall)

    def blocks(probed: bool, everywhere: bool = False):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("id").to_numpy()
                values = _unpacked(batch.column("vector"), kind).reshape(-1, width)
                rotated = index.rotated(values)
                near = index.bounds(rotated, k + 1) if probed and not everywhere else np.full(len(ids), np.inf)
                if everywhere:
                    wanted = np.ones((len(ids), len(index.centres)), bool)
                elif probed:
                    wanted = index.probed(rotated, k + 1)
                else:
                    wanted = index.own_list(rotated)[:, None] == np.arange(len(index.centres))
                members = [(number, np.flatnonzero(wanted[:, number])) for number in np.flatnonzero(wanted.any(axis=0))]
                columns = [
                    pa.array([number for number, _ in members], pa.int32()),
                    pa.array([ids[m].tobytes() for _, m in members], pa.binary()),
                    pa.array([values[m].tobytes() for _, m in members], pa.binary()),
                    pa.array([near[m].astype(np.float64).tobytes() if probed else b"" for _, m in members], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["list", "ids", "vectors", "bounds"])

        return run

    def nearest(query_ids: np.ndarray, wanted: np.ndarray, bounds: np.ndarray, ids: np.ndarray, exact: np.ndarray, turned: np.ndarray) -> pa.RecordBatch:
        """The nearest of the vectors ``exact``, which are also given ``turned``, for each of some queries."""
        query, vector = scan(index.rotated(wanted), turned, bounds)
        score = np.sqrt(((wanted[query].astype(np.float64) - exact[vector]) ** 2).sum(axis=1))
        order = np.lexsort((ids[vector], score, query))
        query, vector, score = query[order], vector[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) <= k
        columns = [pa.array(query_ids[query[best]]), pa.array(ids[vector[best]]), pa.array(score[best])]
        return pa.RecordBatch.from_arrays(columns, ["query", "found", "score"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                exact, wanted = (np.frombuffer(row[c], kind).reshape(-1, width) for c in ("vectors", "query_vectors"))
                bounds, turned = np.frombuffer(row["bounds"], np.float64), index.rotated(exact)
                step = max(1, TILE // len(ids))
                for i in range(0, len(query_ids), step):
                    some = slice(i, i + step)
                    yield nearest(query_ids[some], wanted[some], bounds[some], ids, exact, turned)

    in_lists = vectors.select("id", "vector").mapInArrow(blocks(probed=False), BLOCKS).drop("bounds")

    def compared(asked: DataFrame, everything: bool) -> DataFrame:
        wanted = vectors.select("id", "vector").join(asked, "id", "left_semi").mapInArrow(blocks(True, everything), BLOCKS)
        wanted = wanted.select("list", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), "bounds")
        return in_lists.join(wanted, "list").drop("list").mapInArrow(search, PAIRS)

    asked = queries.select("id").distinct()
    pairs = stored(compared(asked, everything=False), "near_pairs")
    # Tests can drop too many candidates of a vector far from all others. Such queries are compared with everything.
    answered = pairs.groupBy(F.col("query").alias("id")).agg(F.count("*").alias("n")).where(F.col("n") >= min(k + 1, n_vectors))
    short = stored(asked.join(answered, "id", "left_anti"), "short_queries")
    if not short.isEmpty():
        pairs = pairs.join(short, F.col("query") == F.col("id"), "left_anti").union(compared(short, everything=True))

    def first(frame: DataFrame, group: str, found: str, n: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(group).orderBy("score", found))
        return frame.withColumn("rank", rank).where(F.col("rank") <= n)

    near = first(pairs, "query", "found", k + 1).join(vectors.select(F.col("id").alias("found"), "ids"), "found")
    near = first(near.select("query", "score", F.explode("ids").alias("vec_id")), "query", "vec_id", k + 1)
    each = queries.join(near.drop("rank"), F.col("id") == F.col("query")).where("vec_id != query_id")
    return first(each, "query_id", "vec_id", k).select("query_id", "rank", "vec_id", "score")
