"""Nearest neighbours of a query set among all vectors, by blocks of 8-bit products.

Vectors are packed into blocks; every block of queries meets every block of
candidates once. Both are dealt into groups, and each pair of groups is a task,
so that the copies of a vector grow with the square root of the tasks. Rounded to 8 bits, a tile of inner products is one matrix
product, and the lengths of what rounding cut off bound its error. Only pairs
whose upper bound reaches the k-th best lower bound are computed again from the
original vectors, in double precision. Each task merges its tiles' best lists by
heap; a last merge over the tasks gives the k nearest. The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberstar.sources.tables import table_path

NEIGHBOURS = 20
BLOCK = 2048  # vectors a block
HELD_BLOCKS = 32  # candidate blocks that a task holds while query blocks pass by
QUERIES_AT_ONCE = 256
PAIRS_AT_ONCE = 50_000
# Sums of 8-bit products stay below 2**24, so single precision adds so many of them exactly.
EXACT_COLUMNS = 1024

BLOCK_SCHEMA = "part int, dim int, ids binary, vectors binary"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not null, empty or zero and has only finite components."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is larger than infinity in Spark
    return vectors.select(F.col("vec_id").cast("bigint"), v).filter(
        "vec_id IS NOT NULL AND embedding IS NOT NULL").filter(finite & F.exists(v, lambda x: x != 0))


def pack_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of up to ``BLOCK`` vectors of one length, as raw single-precision numbers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()  # blocks are numbered on from here, which deals them out evenly
        waiting: dict[int, list] = {}

        def block(dim: int) -> pa.RecordBatch:
            nonlocal part
            part += 1
            ids, rows = (np.concatenate(x) for x in zip(*waiting.pop(dim)))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([dim], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                 pa.array([rows.astype("<f4").tobytes()], pa.binary())],
                names=["part", "dim", "ids", "vectors"],
            )

        for batch in batches:
            ids, column = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            dims = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
            for dim in map(int, np.unique(dims)):
                rows = np.asarray(column.filter(pa.array(dims == dim)).flatten()).reshape(-1, dim)
                own = ids[dims == dim]
                for at in range(0, len(rows), BLOCK):
                    waiting.setdefault(dim, []).append((own[at : at + BLOCK], rows[at : at + BLOCK]))
                    if sum(len(x) for x, _ in waiting[dim]) >= BLOCK:
                        yield block(dim)
        for dim in list(waiting):
            yield block(dim)

    return vectors.mapInArrow(pack, BLOCK_SCHEMA)


class Rounded:
    """Vectors as 8-bit numbers times a scale each, with the lengths that bound the error of their products."""

    def __init__(self, vectors: np.ndarray) -> None:
        exact = vectors.astype(np.float64)
        self.scale = np.abs(exact).max(1, keepdims=True) / 127
        self.codes = np.rint(exact / self.scale).astype(np.int8)
        rounded = self.codes * self.scale
        self.length = np.linalg.norm(exact, axis=1)
        self.rounded_length = np.linalg.norm(rounded, axis=1)
        self.cut = np.linalg.norm(exact - rounded, axis=1)

    def products(self, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of all rounded pairs, and how far they can be from the true ones."""
        total = np.zeros((len(self.codes), len(other.codes)))
        for at in range(0, self.codes.shape[1], EXACT_COLUMNS):
            columns = slice(at, at + EXACT_COLUMNS)
            total += self.codes[:, columns].astype(np.float32) @ other.codes[:, columns].astype(np.float32).T
        total *= self.scale
        total *= other.scale.T
        error = np.outer(self.rounded_length, other.cut) + np.outer(self.cut, other.length)
        return total, error + 1e-9 * np.outer(self.length, other.length)


def best_of_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, reached: np.ndarray
) -> list[list[tuple[float, int]]]:
    """Per query its k nearest of the tile as (-score, id) in order, leaving out those below ``reached``."""
    best: list[list[tuple[float, int]]] = []
    rounded, wide = Rounded(vectors), vectors.astype(np.float64)
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(at, at + QUERIES_AT_ONCE)
        product, error = Rounded(queries[part]).products(rounded)
        own = query_ids[part, None] == ids[None]
        low, high = np.where(own, -np.inf, product - error), np.where(own, -np.inf, product + error)
        floor = reached[part]
        if len(ids) > k:
            floor = np.maximum(floor, np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k])
        q, c = np.nonzero((high >= floor[:, None]) & ~own)
        exact = queries[part].astype(np.float64)
        scores = [np.einsum("ij,ij->i", exact[q[i : i + PAIRS_AT_ONCE]], wide[c[i : i + PAIRS_AT_ONCE]]) for i in range(0, len(q), PAIRS_AT_ONCE)]
        score = np.concatenate([np.zeros(0), *scores])
        order = np.lexsort((ids[c], -score, q))
        q, found, score = q[order], ids[c][order], score[order]
        edges = np.searchsorted(q, np.arange(len(exact) + 1))
        best += [list(zip((-score[a : min(a + k, b)]).tolist(), found[a : min(a + k, b)].tolist())) for a, b in zip(edges, edges[1:])]
    return best


def tile_groups(tasks: int, n_queries: int, n_vectors: int) -> tuple[int, int]:
    """Into how many groups queries and candidates are dealt, for about so many tasks.

    A query is copied once for each candidate group, a candidate once for each
    query group. The fewest vectors are copied when the groups of both are about
    equally large. There are more tasks when candidates would not fit otherwise.
    """
    query_groups = round((tasks * n_queries / max(1, n_vectors)) ** 0.5)
    query_groups = max(1, min(query_groups, -(-n_queries // BLOCK)))
    return query_groups, max(1, -(-tasks // query_groups), -(-n_vectors // (HELD_BLOCKS * BLOCK)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. Every vector is a candidate but those
    with the query's own id. Ties go to the smaller vec_id. Vectors that are
    null, empty or zero or have null or non-finite components take no part, nor
    do pairs of different length. With fewer than ``k`` candidates all are given;
    without queries there are no rows. A query that repeats counts once; a
    candidate that repeats is listed as often.
    """
    queries, vectors = usable_vectors(queries).dropDuplicates(["vec_id"]), usable_vectors(vectors)
    tasks = queries.sparkSession.sparkContext.defaultParallelism * 2
    n_queries = queries.count()
    query_groups, groups = tile_groups(tasks, n_queries, vectors.count())
    query_group, group = F.pmod("part", F.lit(query_groups)), F.pmod("part", F.lit(groups))
    asked = pack_blocks(queries.repartition(max(1, -(-n_queries // BLOCK)))).select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: query_group * groups + g)).alias("task"),
        F.lit(True).alias("asks"), "dim", "ids", "vectors",
    )
    offered = pack_blocks(vectors).select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(query_groups - 1)), lambda q: q * groups + group)).alias("task"),
        F.lit(False).alias("asks"), "dim", "ids", "vectors",
    )
    # in each task, the candidates of one length come before the queries that ask for them
    tiles = offered.union(asked).repartitionById(query_groups * groups, F.col("task")).sortWithinPartitions("task", "dim", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        of = None
        for batch in batches:
            for i in range(batch.num_rows):
                task, asks, dim, ids, found = (batch.column(c)[i].as_py() for c in range(5))
                ids, found = np.frombuffer(ids, np.int64), np.frombuffer(found, "<f4").reshape(-1, dim)
                if (task, dim) != of:
                    held, of = [], (task, dim)
                if not asks:
                    held.append((ids, found))
                    continue
                best: list[list[tuple[float, int]]] = [[] for _ in ids]
                for other_ids, others in held:
                    reached = np.array([-b[-1][0] if len(b) == k else -np.inf for b in best])
                    tile = best_of_tile(ids, found, other_ids, others, k, reached)
                    best = [list(islice(heapq.merge(a, b), k)) for a, b in zip(best, tile)]
                rows = [(int(q), i, -s) for q, nearest in zip(ids, best) for s, i in nearest]
                columns = list(zip(*rows)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                    names=["query_id", "vec_id", "score"],
                )

    found = tiles.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
