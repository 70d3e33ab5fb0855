"""A prefix trie over conversations, many of which branch off others.

A branch takes its first turns from another conversation and goes on with its
own. Its texts are never put together: every turn is an affine map over a large
prime field, derived from a digest of its role and text, and maps compose. The
product of the other's head and of the own turns after it is the fingerprint of
a prefix, in whatever conversation its turns are stored.

Prefixes with one fingerprint form a node. As each of them carries the digest
its last turn is stored under and the fingerprint of the prefix before it, a
look at the least and greatest of both proves that all its prefixes are equal;
otherwise other maps are drawn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.sources.workspace import shared_dir

PRIME = 2 ** 127 - 1
# Characters of ids packed into one row before they are hashed in order.
PACK_CHARS = 1 << 20
# Parts that the branches of one conversation or node are spread over.
SALTS = 16
BATCH_ROWS = 10_000
ROOT = (1, 0)
_PREFIXES = "conv bigint, depth bigint, node binary, parent binary, turn_ref binary, bytes bigint, ends boolean"


def turn_map(turn_ref: bytes, seed: int) -> tuple[int, int]:
    """The affine map ``x -> m * x + a`` that stands for a turn."""
    digest = hashlib.blake2b(turn_ref, digest_size=32, salt=seed.to_bytes(8)).digest()
    return int.from_bytes(digest[:16]) % (PRIME - 1) + 1, int.from_bytes(digest[16:]) % PRIME


def compose(first: tuple[int, int], then: tuple[int, int]) -> tuple[int, int]:
    """The product of two maps: apply ``first``, then ``then``."""
    return first[0] * then[0] % PRIME, (first[1] * then[0] + then[1]) % PRIME


def _packed(product: tuple[int, int]) -> bytes:
    return product[0].to_bytes(16) + product[1].to_bytes(16)


def _prefix_rows(rows: Iterator[tuple], seed: int) -> Iterator[tuple]:
    """All prefixes of the conversations in ``rows``, which come sorted as ``prefixes`` leaves them."""
    family, head, last, product = None, [], None, ROOT
    for base, salt, conv, place, turn_ref, size, taken in rows:
        if (base, salt) != family:
            family, head = (base, salt), []
        if conv is None:
            before = head[-1][0] if head else ROOT
            head.append((compose(before, turn_map(turn_ref, seed)), turn_ref, size))
            continue
        if place == 0:
            if last:
                yield *last, True
            last, product = (conv, 0, _packed(ROOT), None, None, 0), ROOT
            for product, ref, length in head[:taken]:
                yield *last, False
                last = (conv, last[1] + 1, _packed(product), last[2], ref, length)
            continue
        yield *last, False
        product = compose(product, turn_map(turn_ref, seed))
        last = (conv, last[1] + 1, _packed(product), last[2], turn_ref, size)
    if last:
        yield *last, True


def _build(seed: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        names = ["conv", "depth", "node", "parent", "turn_ref", "bytes", "ends"]
        stored = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for block in batched(_prefix_rows(stored, seed), BATCH_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*block), kinds)], names)

    return build


def prefixes(turns: DataFrame, branches: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """One row per prefix of every conversation: ``conv``, ``depth``, fingerprints and the stored last turn.

    Only digests of the texts are moved. A task holds the head of one
    conversation at a time, as far as branches use it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ref = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    order = Window.partitionBy("conv").orderBy("turn", "role", "turn_ref")
    stored = turns.select(F.col("conv_id").cast("bigint").alias("conv"), "turn", role.alias("role"), ref.alias("turn_ref"),
                          F.octet_length(text).cast("bigint").alias("bytes")).where("conv is not null")
    placed = stored.withColumn("place", F.row_number().over(order)).select("conv", "place", "turn_ref", "bytes")
    starts = stored.select("conv").distinct()
    if branches is None:
        starts = starts.select("conv", F.col("conv").alias("base"), F.lit(0).alias("taken"))
    else:
        taken = branches.select(F.col("conv_id").cast("bigint").alias("conv"), F.col("base_id").cast("bigint").alias("base"),
                                F.col("head_turns").cast("int").alias("taken"))
        starts = starts.join(taken, "conv", "left").select(
            "conv", F.coalesce("base", "conv").alias("base"), F.coalesce("taken", F.lit(0)).alias("taken"))
    starts = starts.withColumn("salt", F.pmod(F.xxhash64("conv"), F.lit(SALTS)).cast("int"))
    used = starts.groupBy(F.col("base").alias("conv"), "salt").agg(F.max("taken").alias("used")).where("used > 0")
    heads = placed.join(used, "conv").where("place <= used").select(
        F.col("conv").alias("base"), "salt", F.lit(None).cast("bigint").alias("conv"), "place", "turn_ref", "bytes",
        F.lit(None).cast("int").alias("taken"))
    first = starts.select("base", "salt", "conv", F.lit(0).alias("place"), F.lit(None).cast("binary").alias("turn_ref"),
                          F.lit(None).cast("bigint").alias("bytes"), "taken")
    own = placed.join(starts, "conv").where("place > taken").select(
        "base", "salt", "conv", "place", "turn_ref", "bytes", F.lit(None).cast("int").alias("taken"))
    # a head comes first, as its rows have no conversation of their own
    return heads.union(first).union(own).repartition("base", "salt").sortWithinPartitions(
        "base", "salt", "conv", "place").mapInArrow(_build(seed), _PREFIXES)


def _pack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (node, conv) in order: long strings of comma-joined ids."""
    node, ids, size = None, [], 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([ids[0]], pa.int64()),
                                           pa.array([",".join(map(str, ids))])], ["node", "first", "ids"])

    for batch in batches:
        for this, conv in zip(*[c.to_pylist() for c in batch.columns]):
            if ids and (this != node or size > PACK_CHARS):
                yield row()
                ids, size = [], 0
            node = this
            ids.append(conv)
            size += len(str(conv)) + 1
    if ids:
        yield row()


def _digest_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (node, first, ids) in order: one digest for each node."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    for batch in batches:
        for this, _, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if this != node:
                if digest:
                    yield row()
                node, digest = this, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
    if digest:
        yield row()


def member_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each node's comma-joined ids in ascending order.

    The ids are sorted and joined in many tasks, however many a node has; the
    one task that must hash them in order reads only the long strings.
    """
    packs = members.repartitionByRange("node", "conv").sortWithinPartitions("node", "conv").mapInArrow(
        _pack_ids, "node binary, first bigint, ids string")
    return packs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(
        _digest_packs, "node binary, ends_sha256 string")


def _nodes(members: DataFrame) -> DataFrame:
    return members.groupBy("node").agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"),
        F.min("ends").alias("childless"), F.min("parent").alias("parent"),
        ((F.min("parent") != F.max("parent")) | (F.min("turn_ref") != F.max("turn_ref")) | (F.min("depth") != F.max("depth")))
        .alias("mixed"))


def prefix_trie(turns: DataFrame, branches: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of all conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``branches``, if
    given, has one row ``conv_id``, ``base_id``, ``head_turns`` for each
    conversation that takes its first turns from another one (all, if that has
    fewer; none, if it is unknown) and goes on with its own after as many.

    ``conv_id`` is the smallest member and with ``depth`` names the node;
    ``parent_conv_id`` names its parent, one turn shorter (null for the root).
    ``n_convs`` counts members, ``n_children`` the nodes one turn longer,
    ``n_leaves`` the childless nodes below or at the node. ``saved_tokens`` is
    what storing each turn once saves there: UTF-8 bytes of a node's last text
    times its members but one, summed over the subtree. ``ends_sha256`` is the
    digest of the ids of members that end at the node.

    Null roles and texts are empty. Turns with equal numbers are ordered by
    role, then by digest; null numbers come first. Rows without conversation id
    are ignored, and without any conversation there is no node. Each node is
    owned by its smallest member, which then owns all longer prefixes of its
    own, so sums over subtrees need no step per level.
    """
    shared_dir(turns.sparkSession)
    for seed in count():
        members = prefixes(turns, branches, seed).checkpoint()
        nodes = _nodes(members).checkpoint()
        if nodes.where("mixed").isEmpty():
            break
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    longer = Window.partitionBy("conv").orderBy(F.desc("depth"))
    owned = nodes.select(
        "node", "parent", "conv", "depth", "n_convs", F.sum(saved).over(longer).alias("saved"),
        F.sum(F.col("childless").cast("long")).over(longer).alias("leaves"), F.lag("node").over(longer).isNotNull().alias("goes_on"),
        (F.lead("node").over(longer).isNull()).alias("top")).checkpoint()
    # a member that doesn't own a node hangs all that it owns below it
    tops = owned.where("top")
    hung = tops.where("depth > 0").select("conv", F.col("depth").alias("from"), "saved", "leaves")
    below = members.join(hung, "conv").where(F.col("depth") < F.col("from")).groupBy("node").agg(
        F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"),
        F.count_if(F.col("depth") == F.col("from") - 1).alias("branches"))
    # a node's parent has the same owner, except at the top of what a conversation owns
    branching = below.where("branches > 0").join(nodes, "node").select(
        F.col("node").alias("parent"), F.col("conv").alias("parent_conv"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    parents = tops.where("depth > 0").withColumn("salt", F.pmod(F.xxhash64("conv"), F.lit(SALTS)).cast("int")).join(
        branching, ["parent", "salt"]).select("node", "parent_conv")
    ends = member_digests(members.where("ends").select("node", "conv"))
    whole = owned.join(below, "node", "left").join(parents, "node", "left").join(ends, "node", "left")

    none = F.lit(0)
    return whole.select(
        F.col("conv").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv", "conv")).alias("parent_conv_id"),
        "n_convs", (F.col("goes_on").cast("long") + F.coalesce("branches", none)).alias("n_children"),
        (F.col("leaves") + F.coalesce("more_leaves", none)).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", none)).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
