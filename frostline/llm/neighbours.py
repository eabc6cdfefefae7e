"""Nearest neighbours by inner product with vantage-point trees, one per shard.

Inner products become distances: a vector is extended by one coordinate so
that all vectors of a shard have the length of its longest, and the query by a
zero.  The closest extended vectors are then those with the largest inner
product, and the triangle inequality holds for the tree.

Queries are packed in blocks that visit every shard; a block walks a tree
together, so distances are matrix products.  A subtree is skipped if its lower
distance bound, times ``pruning``, is beyond the query's k-th best.  With
``pruning=1`` the search is exact; larger values skip more and may miss some.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.session import work_dir
from frostline.sources.tables import read_table

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 1_024
LEAF = 512
NEAREST = 20
PRUNING = 1.1


@dataclass
class Node:
    """A vantage point with its inner and outer part, or a leaf's members."""

    members: np.ndarray | None
    point: np.ndarray | None = None
    near: Node | None = None
    far: Node | None = None
    near_range: tuple[float, float] = (0.0, 0.0)
    far_range: tuple[float, float] = (0.0, 0.0)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(squared, 0))


def build_tree(points: np.ndarray, members: np.ndarray, seed: int = 0) -> Node:
    if len(members) <= LEAF:
        return Node(members)
    vantage = points[members[np.random.default_rng(seed).integers(len(members))]]
    away = distances(vantage[None], points[members])[0]
    middle = np.median(away)
    inner = away <= middle
    if inner.all():
        inner = away < middle
    if not inner.any():
        return Node(members)
    return Node(
        None,
        vantage,
        build_tree(points, members[inner], seed * 2 + 1),
        build_tree(points, members[~inner], seed * 2 + 2),
        (away[inner].min(), away[inner].max()),
        (away[~inner].min(), away[~inner].max()),
    )


class Search:
    """The k best members found so far for each query of a block."""

    def __init__(self, points: np.ndarray, queries: np.ndarray, k: int, pruning: float):
        self.points, self.queries, self.pruning = points, queries, pruning
        self.best = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), -1)
        # Distances carry a rounding error in proportion to the vectors' length.
        self.slack = 1e-6 * float(np.sqrt((points * points).sum(1).max(initial=0)))

    def visit(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if node.members is not None:
            away = np.hstack([self.best[active], distances(self.queries[active], self.points[node.members])])
            who = np.hstack([self.found[active], np.broadcast_to(node.members, (len(active), len(node.members)))])
            k = self.best.shape[1]
            take = np.argpartition(away, k - 1, axis=1)[:, :k] if away.shape[1] > k else np.arange(k)[None].repeat(len(active), 0)
            self.best[active] = np.take_along_axis(away, take, 1)
            self.found[active] = np.take_along_axis(who, take, 1)
            return
        to_point = distances(self.queries[active], node.point[None])[:, 0]
        closer = to_point <= node.near_range[1]
        near, far = (node.near, node.near_range), (node.far, node.far_range)
        for side, order in ((closer, (near, far)), (~closer, (far, near))):
            for child, span in order:
                self.visit(child, self.reachable(active[side], to_point[side], span))

    def reachable(self, active: np.ndarray, to_point: np.ndarray, span: tuple[float, float]) -> np.ndarray:
        bound = np.maximum(np.maximum(span[0] - to_point, to_point - span[1]), 0)
        return active[bound * self.pruning <= self.best[active].max(1, initial=0) + self.slack]


def search_shard(vectors: np.ndarray, queries: np.ndarray, k: int, pruning: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, member) index pairs of each query's k nearest in one shard."""
    # One common scale keeps squares of very large or small numbers finite.
    scale = np.abs(vectors).max(initial=0) or 1.0
    points = vectors / scale
    squared = (points * points).sum(1)
    points = np.hstack([points, np.sqrt(np.maximum(squared.max() - squared, 0))[:, None]])
    # A query's length does not change its ranking, so all get that of the points.
    unit = queries / np.abs(queries).max(1, keepdims=True)
    unit *= np.sqrt(squared.max()) / np.sqrt((unit * unit).sum(1, keepdims=True))
    search = Search(points, np.hstack([unit, np.zeros((len(unit), 1))]), k, pruning)
    search.visit(build_tree(points, np.arange(len(points))), np.arange(len(unit)))
    rows, columns = np.nonzero(search.found >= 0)
    return rows, search.found[rows, columns]


def usable(embedding: Column) -> Column:
    """Neither null, empty or zero, nor with null or non-finite components."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite, F.lit(False)) & F.exists(embedding, lambda x: x != 0)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = NEAREST, pruning: float = PRUNING, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """Each query's ``k`` nearest vectors: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``.  Unusable vectors and rows
    without an id take no part, a query does not find its own id, and vectors
    meet only those of their own length.  Ties go to the smaller id.  Rows that
    repeat an id with the same vector count once.

    Copies of one vector are indexed as one point with their ``k + 1`` smallest
    ids, all that a result can hold, so a vector repeated in a third of the rows
    costs no more than another.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "neighbours")
    ids = Window.partitionBy("embedding").orderBy("vec_id")
    points = (
        vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .withColumn("_place", F.dense_rank().over(ids))
        .filter(F.col("_place") <= k + 1)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
        .withColumn("size", F.size("embedding"))
    )
    points.write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    shards = points.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / shard_vectors).alias("shards"))
    indexed = points.join(shards, "size").withColumn("shard", F.pmod(F.xxhash64("embedding"), F.col("shards")))
    packed = indexed.groupBy("size", "shard").agg(F.collect_list(F.struct("ids", "embedding")).alias("points"))
    asked = (
        queries.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .distinct()
        .withColumn("size", F.size("embedding"))
    )
    counts = asked.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("blocks"))
    blocks = (
        asked.join(counts, "size")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .groupBy("size", "block")
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
        .join(shards, "size")
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                members, asked = batch["points"][i].values, batch["queries"][i].values
                size = batch["size"][i].as_py()
                matrix = members.field("embedding").flatten().to_numpy().reshape(-1, size)
                wanted = asked.field("embedding").flatten().to_numpy().reshape(-1, size)
                query, member = search_shard(matrix, wanted, k + 1, pruning)
                score = np.einsum("ij,ij->i", wanted[query], matrix[member])
                yield pa.RecordBatch.from_arrays(
                    [asked.field("vec_id").take(pa.array(query)), members.field("ids").take(pa.array(member)), pa.array(score)],
                    names=["query_id", "ids", "score"],
                )

    found = blocks.join(packed, ["size", "shard"]).select("size", "queries", "points")
    found = found.mapInArrow(search, "query_id long, ids array<long>, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.select("query_id", F.explode("ids").alias("vec_id"), "score")
        .filter(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
