"""Near-duplicate detection: SimHash fingerprints linked by a binary trie self-join.

Pairs of trie nodes are traversed together. Going down one bit, the two nodes
either agree or use up one bit of the error budget, and a pair is dropped as
soon as the budget is exceeded. The first levels are laid out over the cluster:
of two fingerprints that differ in at most d bits, one of d + 1 blocks of bits
is equal, so the traversal starts, once per block, from the nodes that agree in
that block. A node with too many fingerprints is taken down further levels
before it is handed to a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playlens.llm.components import connected_components
from playlens.llm.frames import byte_slices, rows_with_keys
from playlens.sources.workspace import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Fingerprints below one pair of nodes in a task; larger ones are split by their next bits.
NODE_LIMIT = 100_000
SPLIT_BITS = 6
# Node pairs looked at together.
FRONTIER = 1 << 20

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles: a bit is set if over half of the hashes have it.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words than a shingle counts as one shingle; without words the
    fingerprint is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    join, digest = b" ".join, xxhash.xxh64_digest
    shingles = zip(*[words[i:] for i in range(shingle_words)]) if len(words) > shingle_words else [words]
    hashes = np.frombuffer(b"".join([digest(join(s), SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    seen = np.bincount((hashes + np.arange(0, 2048, 256)).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits(seen @ _BYTE_BITS * 2 > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @arrow_udf("bigint")
    def fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [fingerprint(text, shingle_words) for some in byte_slices(column) for text in some]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def _below(values: np.ndarray, pairs: np.ndarray, depth: int, budget: int) -> Iterator[np.ndarray]:
    """Indices of the values linked below pairs of trie nodes.

    ``values`` are distinct and sorted inside each node. A row of ``pairs`` has
    the start and end of both nodes and the bits that differ so far; equal
    nodes stand for the pairs within one node.
    """
    waiting = [(depth, pairs)]
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs) > FRONTIER:
            waiting += [(depth, part) for part in np.array_split(pairs, len(pairs) // FRONTIER + 1)]
            continue
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        ends = pairs[single & (pairs[:, 0] != pairs[:, 2])]
        near = np.bitwise_count(values[ends[:, 0]] ^ values[ends[:, 2]]) <= budget
        yield ends[near][:, [0, 2]]
        pairs = pairs[~single]
        if not len(pairs):
            continue
        low, high = pairs[:, 0].min(), pairs[:, [1, 3]].max()
        ones = np.concatenate(([0], np.cumsum(values[low:high] >> np.uint64(63 - depth) & np.uint64(1)).astype(np.int64)))
        a, b, c, d, used = pairs.T
        ab, cd = b - ones[b - low] + ones[a - low], d - ones[d - low] + ones[c - low]
        equal = a == c
        children = [np.stack((a, ab, c, cd, used), 1), np.stack((ab, b, cd, d, used), 1),
                    np.stack((a, ab, cd, d, used + 1), 1), np.stack((ab, b, c, cd, used + 1), 1)[~equal]]
        grown = np.concatenate(children)
        grown = grown[(grown[:, 0] < grown[:, 1]) & (grown[:, 2] < grown[:, 3]) & (grown[:, 4] <= budget)]
        waiting.append((depth + 1, grown))


def _roots(parent: np.ndarray, of: np.ndarray) -> np.ndarray:
    found = parent[of]
    while not np.array_equal(found, up := parent[found]):
        found = up
    return found


def _unite(parent: np.ndarray, links: np.ndarray) -> None:
    """Join the sets of linked indices; a set is named by its least index."""
    while len(links):
        roots = np.stack((_roots(parent, links[:, 0]), _roots(parent, links[:, 1])), 1)
        links = np.unique(np.sort(roots[roots[:, 0] != roots[:, 1]], axis=1), axis=0)
        np.minimum.at(parent, links[:, 1], links[:, 0])


def _join_nodes(budget: int):
    """For Arrow batches of (bits, a, b, value): link each value to another of its set."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if not tables:
            return
        bits, a, b, block, values = (np.concatenate(c) for c in zip(*tables))
        values = values.view(np.uint64)
        order = np.lexsort((values, block, b, a, bits))
        bits, a, b, block, values = bits[order], a[order], b[order], block[order], values[order]
        new = np.flatnonzero((np.diff(bits) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0) | (np.diff(block) != 0)) + 1
        start, end = np.append(0, new), np.append(new, len(values))
        parent = np.arange(len(values))
        for depth in np.unique(bits):
            some = (bits[start] == depth) & (end - start > 1)
            low, high = start[some], end[some]
            left, right = a[low], b[low]
            # below two different nodes, the values of the first stand before those of the second
            own = (values >> np.uint64(64 - int(depth))).view(np.int64) == a
            middle = low + np.append(0, np.cumsum(own))[high] - np.append(0, np.cumsum(own))[low]
            same = left == right
            pairs = np.stack((low, np.where(same, high, middle), np.where(same, low, middle), high,
                              np.bitwise_count(left ^ right)), 1)
            pairs = pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3])]
            for links in _below(values, pairs, int(depth), budget):
                _unite(parent, links)
        root = _roots(parent, np.arange(len(values)))
        linked = root != np.arange(len(values))
        yield pa.RecordBatch.from_arrays(
            [pa.array(block[linked]), pa.array(values[linked].view(np.int64)), pa.array(values[root[linked]].view(np.int64))],
            ["block", "u", "v"])

    return join


def _turned(value: Column, by: Column | int) -> Column:
    """Rotate 64 bits to the left."""
    by = F.lit(by) if isinstance(by, int) else by
    return F.when(by == 0, value).otherwise(
        F.call_function("shiftleft", value, by).bitwiseOR(F.call_function("shiftrightunsigned", value, 64 - by)))


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links ``u``, ``v`` that connect all fingerprints differing in at most ``max_bits`` bits.

    ``fingerprints`` has one bigint column; repeats and nulls are ignored. The
    links span the same components as all close pairs do, without listing every pair.
    """
    shared_dir(fingerprints.sparkSession)
    value = F.col(f"`{fingerprints.columns[0]}`")
    distinct = fingerprints.select(value.alias("f")).where("f is not null").distinct()
    blocks = max_bits + 1
    width = 64 // blocks
    prefix = F.call_function("shiftrightunsigned", F.col("value"), F.lit(64) - F.col("bits"))
    nodes = distinct.select("f", F.explode(F.array(*[F.lit(i * width) for i in range(blocks)])).alias("block")).select(
        F.lit(width).alias("bits"), "block", _turned(F.col("f"), F.col("block")).alias("value"))
    nodes = nodes.select("bits", prefix.alias("a"), prefix.alias("b"), "block", "value")
    ready, key = None, ["bits", "a", "b", "block"]
    nodes = nodes.checkpoint()
    while True:
        heavy = nodes.groupBy(key).agg(F.count("*").alias("n")).where(
            (F.col("n") > node_limit) & (F.col("bits") + SPLIT_BITS <= 64)).drop("n").checkpoint()
        if heavy.isEmpty():
            break
        light = nodes.join(heavy, key, "left_anti").select(nodes.columns)
        ready = light if ready is None else ready.union(light)
        nodes = _split_nodes(nodes.join(heavy, key, "left_semi").select(nodes.columns), max_bits).checkpoint()
    ready = nodes if ready is None else ready.union(nodes)
    linked = ready.repartition(*key).mapInArrow(_join_nodes(max_bits), "block int, u long, v long")
    back = (64 - F.col("block")) % 64
    return linked.select(_turned(F.col("u"), back).alias("u"), _turned(F.col("v"), back).alias("v"))


def _split_nodes(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Take pairs of nodes down a few levels: pair each value's next bits with all within the budget."""
    size = 1 << SPLIT_BITS
    used = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    masks = F.array(*[F.lit(m).cast("long") for m in range(size) if m.bit_count() <= max_bits])
    own = F.call_function("shiftrightunsigned", F.col("value"), F.lit(64) - F.col("bits"))
    further = F.call_function("shiftrightunsigned", F.col("value"), F.lit(64 - SPLIT_BITS) - F.col("bits"))
    other = (F.when(own == F.col("a"), F.col("b")).otherwise(F.col("a")) * size).bitwiseOR(
        further.bitwiseAND(F.lit(size - 1)).bitwiseXOR(F.col("mask")))
    paired = nodes.withColumn("mask", F.explode(masks)).where(used + F.bit_count("mask") <= max_bits)
    return paired.select((F.col("bits") + SPLIT_BITS).alias("bits"), F.least(further, other).alias("a"),
                         F.greatest(further, other).alias("b"), "block", "value")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: id, ``fingerprint``, ``component_id``, ``component`` and ``text_key``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest id reachable over links. Texts that are
    null or have no words share fingerprint 0 and link like any other. Repeated
    rows come back repeated; null ids are ignored for the smallest id.
    ``component`` is one fingerprint of the component, ``text_key`` is a hash that tells texts under one id apart.
    """
    shared_dir(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    marked = docs.select(F.col(f"`{id_col}`").alias("id"), fingerprint_column(text, shingle_words).alias("fingerprint"),
                         F.xxhash64(text).alias("text_key")).checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    nodes = connected_components(link_fingerprints(groups.select("fingerprint"), max_bits))
    grouped = groups.join(nodes, groups["fingerprint"] == nodes["node"], "left")
    component = F.coalesce("component", "fingerprint")
    least = grouped.groupBy(component.alias("component")).agg(F.min("least").alias("component_id"))
    named = grouped.select("fingerprint", component.alias("component")).join(least, "component")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id", "component", "text_key")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, that with the smallest id.

    A document without an id stays only if its whole component has none.
    """
    def key(row_id: Column, text_key: Column) -> Column:
        return F.concat_ws(":", text_key, row_id.cast("string"))

    row_id = F.col(f"`{id_col}`")
    first = F.min(F.struct(row_id.isNull().alias("unnamed"), row_id.alias("id"), "text_key")).alias("first")
    kept = near_duplicates(docs, id_col, text_col, **options).groupBy("component").agg(first)
    return rows_with_keys(docs, key(row_id, F.xxhash64(F.col(f"`{text_col}`"))),
                          kept.select(key(F.col("first.id"), F.col("first.text_key")).alias("key")))
