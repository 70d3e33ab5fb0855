"""Nearest vectors by inner product, with vantage-point trees over shards.

An added component gives all vectors the same length. The largest inner product
is then the least distance, so the triangle inequality holds and can rule out
parts of a tree. A coarse tree, fitted on a bounded sample, cuts the vectors
into shards; every shard gets a tree of its own. A query goes only to the
shards, and in them to the leaves, that may hold one of its neighbours.

``relax`` scales the least possible distance to a part before it is compared
with the distance of the neighbours found so far. With 1 only parts without any
neighbour are passed over, so the search is exact; more saves work and loses
some neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playlens.sources.workspace import shared_dir

# Distinct vectors that the coarse tree is fitted on, at most.
SAMPLE_ROWS = 1 << 14
# Distinct vectors in a shard, and in a leaf of its tree, on average.
SHARD_ROWS, LEAF_ROWS = 1 << 13, 1 << 8
# Distances are taken as this much (relatively) shorter, against rounding.
ROUNDING = 1e-6
# Parts that the ids of a repeated query vector are spread over.
SALTS = 16


class VantageTree:
    """A complete binary tree of vantage points: vectors within a node's radius go left, the others right."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.centres = np.zeros((2 ** depth - 1, points.shape[1]))
        self.radii = np.zeros(2 ** depth - 1)
        pick = np.random.default_rng(0)
        members = [np.arange(len(points))]
        for node in range(2 ** depth - 1):
            inside = members[node]
            if len(inside):
                self.centres[node] = points[pick.choice(inside)]
                distance = np.linalg.norm(points[inside] - self.centres[node], axis=1)
                self.radii[node] = np.median(distance)
                near = distance <= self.radii[node]
                members += [inside[near], inside[~near]]
            else:
                members += [inside, inside]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            far = np.linalg.norm(points - self.centres[node], axis=1) > self.radii[node]
            node = 2 * node + 1 + far
        return node - (2 ** self.depth - 1)

    def gaps(self, queries: np.ndarray) -> np.ndarray:
        """The least distance that a vector in each leaf can have, by query and leaf."""
        squares = (queries ** 2).sum(1)[:, None] + (self.centres ** 2).sum(1) - 2 * queries @ self.centres.T
        beyond = np.sqrt(np.maximum(squares, 0)) - self.radii
        least = np.zeros((len(queries), 1))
        for level in range(self.depth):
            here = beyond[:, 2 ** level - 1:2 ** (level + 1) - 1]
            least = np.maximum(least[:, :, None], np.stack([here, -here], 2)).reshape(len(queries), -1)
        return least


def matrix(vectors: pa.Array, width: int, length: float | None = None) -> np.ndarray:
    """Vectors as rows of ``width``, padded with zeros; with ``length``, a further component makes them that long."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width + 1))
    places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows[np.repeat(np.arange(len(sizes)), sizes), places] = vectors.flatten().to_numpy()
    if length is not None:
        rows[:, width] = np.sqrt(np.maximum(length ** 2 - (rows ** 2).sum(1), 0))
    return rows


class Shard:
    """The vectors of one shard under their tree."""

    def __init__(self, points: np.ndarray, length: float) -> None:
        self.length = length
        self.tree = VantageTree(points, max(0, (len(points) // LEAF_ROWS).bit_length() - 1))
        leaf = self.tree.leaves(points)
        self.order = np.argsort(leaf, kind="stable")
        self.points = points[self.order]
        self.edges = np.searchsorted(leaf[self.order], np.arange(2 ** self.tree.depth + 1))

    def nearest(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and inner products of up to ``k`` vectors for each query; missing ones score minus infinity."""
        scores = np.full((len(queries), k), -np.inf)
        found = np.zeros((len(queries), k), np.int64)
        gaps = self.tree.gaps(queries) * (1 - ROUNDING)
        home = gaps.argmin(1)
        squares = (queries ** 2).sum(1) + self.length ** 2

        def scan(leaf: int, who: np.ndarray) -> None:
            low, high = self.edges[leaf:leaf + 2]
            if len(who) and high > low:
                every = np.concatenate((scores[who], queries[who] @ self.points[low:high].T), 1)
                rows = np.concatenate((found[who], np.broadcast_to(np.arange(low, high), (len(who), high - low))), 1)
                best = np.argpartition(-every, k - 1, axis=1)[:, :k]
                scores[who], found[who] = np.take_along_axis(every, best, 1), np.take_along_axis(rows, best, 1)

        for leaf in range(gaps.shape[1]):
            scan(leaf, np.flatnonzero(home == leaf))
        for leaf in range(gaps.shape[1]):
            reach = np.sqrt(np.maximum(squares - 2 * scores.min(1), 0))
            scan(leaf, np.flatnonzero((home != leaf) & (gaps[:, leaf] * relax <= reach)))
        exact = np.stack([(queries * self.points[found[:, i]]).sum(1) for i in range(k)], 1)
        return self.order[found], np.where(np.isinf(scores), scores, exact)


def _search(width: int, length: float, k: int, relax: float):
    """For rows sorted by shard, vectors before queries: each query's nearest vectors in the shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, shard = None, [], None
        for batch in batches:
            part = batch.column("shard").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (asks[1:] != asks[:-1]), [True])))
            for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
                rows = batch.slice(low, high - low)
                if part[low] != here:
                    here, held, shard = part[low], [], None
                if not asks[low]:
                    held.append(rows)
                    continue
                if not held:
                    continue
                if shard is None:
                    stored = pa.Table.from_batches(held).combine_chunks()
                    ids = stored.column("ids").combine_chunks()
                    shard = Shard(matrix(stored.column("vector").combine_chunks(), width, length), length)
                found, scores = shard.nearest(matrix(rows.column("vector"), width), k, relax)
                some = ~np.isinf(scores)
                query = pa.array(np.repeat(np.arange(len(rows)), some.sum(1)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(query), pa.array(scores[some]), ids.take(pa.array(found[some]))],
                    ["key", "score", "ids"])

    return search


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Each vector once, with its ``k`` smallest ids and whether a query has it."""
    ids = rows.select("key", "id").distinct().withColumn(
        "at", F.row_number().over(Window.partitionBy("key").orderBy("id"))).where(F.col("at") <= k)
    ids = ids.groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return rows.groupBy("key").agg(F.first("vector").alias("vector"), F.max("asks").alias("asks")).join(ids, "key")


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, relax: float = 1.0, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``queries`` holds.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. A row isn't its own
    neighbour. Rows without an id, and vectors that are null, empty or zero or
    hold null or non-finite components take no part. Shorter vectors count as
    padded with zeros. Repeated rows count once. Equal vectors are searched once
    and keep only the ids that can be among the nearest.
    """
    shared_dir(vectors.sparkSession)
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    # 128 bits of hash stand for a vector where only its identity counts
    key = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.reverse("vector"), F.lit(1)).alias("b"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))).withColumn("key", key)
    points = _distinct_vectors(rows, k + 1).checkpoint()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, width, longest = points.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    width, length = width or 1, float(np.sqrt(longest or 0.0))
    sample = points.select("vector").orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).toArrow().column("vector").combine_chunks()
    known = matrix(sample, width, length)
    tree = VantageTree(known, min((count // SHARD_ROWS).bit_length(), max(0, (len(known) // 16).bit_length() - 1)))

    @arrow_udf("int")
    def leaf(column: pa.Array) -> pa.Array:
        return pa.array(tree.leaves(matrix(column, width, length)), pa.int32())

    @arrow_udf("array<int>")
    def leaves_in_reach(column: pa.Array) -> pa.Array:
        wanted = matrix(column, width)
        # the sample holds real neighbours, so no query has to look further than its nearest ones there
        scores = wanted @ known.T
        worst = np.partition(scores, -k - 1, axis=1)[:, -k - 1] if len(known) > k else np.full(len(wanted), -np.inf)
        reach = np.sqrt(np.maximum((wanted ** 2).sum(1) + length ** 2 - 2 * worst, 0))
        near = tree.gaps(wanted) * (1 - ROUNDING) * relax <= reach[:, None]
        return pa.array([np.flatnonzero(n) for n in near], pa.list_(pa.int32()))

    placed = points.withColumn("leaf", leaf("vector")).checkpoint()
    # one number for each of the few leaves of the coarse tree: how many shards an overfull leaf is dealt over
    sizes = dict(placed.groupBy("leaf").count().collect())
    parts = F.array(*[F.lit(-(-sizes.get(i, 0) // (2 * SHARD_ROWS))) for i in range(2 ** tree.depth)])
    number = F.col("leaf").cast("long") * (1 << 32)
    stored = placed.select((number + F.pmod(F.xxhash64("key"), F.get(parts, F.col("leaf")))).alias("shard"),
                           F.lit(False).alias("asks"), "key", "vector", "ids")
    asked = placed.where("asks").select("key", "vector", F.explode(leaves_in_reach("vector")).alias("leaf"))
    asked = asked.where(F.get(parts, F.col("leaf")) > 0).select(
        F.explode(F.sequence(number, number + F.get(parts, F.col("leaf")) - 1)).alias("shard"), F.lit(True).alias("asks"),
        "key", "vector", F.lit(None).cast(points.schema["ids"].dataType).alias("ids"))
    id_type = points.schema["ids"].dataType.simpleString()
    found = stored.union(asked).repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(
        _search(width, length, k + 1, relax), f"key struct<a:bigint,b:bigint>, score double, ids {id_type}")
    best = Window.partitionBy("key").orderBy(F.desc("score"), F.col("ids")[0])
    nearest = found.withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1)
    lists = nearest.groupBy("key").agg(F.sort_array(F.flatten(F.collect_list(F.transform(
        "ids", lambda i: F.struct((-F.col("score")).alias("below"), i.alias("id")))))).alias("near"))
    salted = lists.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    asking = rows.where("asks").select("key", "id").distinct().withColumn(
        "salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    return asking.join(salted, ["key", "salt"]).select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "n")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias("vec_id"), (-F.col("n.below")).alias("score"))
