"""Removal of long repeated byte strings, by bounded interval expansion on a Burrows-Wheeler transform.

A repeated string can stand anywhere in the corpus, so texts are first cut into
pieces that bring equal strings together: all strings of the given length that
share the smallest hash of their short substrings. Every string lies in exactly
one piece, and its copies lie in pieces with the same key.

Pieces with one key are joined and suffix-sorted. Starting from the whole
range, intervals of suffixes are extended backwards one character at a time,
breadth first; this finds the common prefixes of neighbouring suffixes in
ascending order of length and stops at the minimum length. Neighbours that are
still open then share a string of that length.

The texts stay where they are. A first scan counts the pieces under each key,
and a second one hands on only pieces that repeat a key, with their bytes only
where pieces with that key differ. Identical pieces are joined before they are
sorted, so many copies of a passage cost no more than two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playlens.llm.frames import byte_slices, free_name, with_fields
from playlens.sources.workspace import materialize, run_dir, shared_dir

LENGTH = 200
GRAM = 32
# Symbols that are suffix-sorted together (about 80 bytes of memory each).
BLOCK_SYMBOLS = 1 << 21
# Strings of a text that are cut into pieces at a time.
WINDOW = 1 << 20
# Size of the filters for keys, and how many contents a task remembers having sent.
FILTER_BITS, REMEMBERED = 1 << 27, 1 << 18
BATCH_ROWS = 4096
_PIECES = "key bigint, digest bigint, id bigint, text_key bigint, start int, strings int, piece binary"
_RANGES = "array<struct<first:int,last:int>>"


def _gram_hashes(text: np.ndarray, seed: int) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position, by doubling."""
    value = (text.astype(np.uint64) + np.uint64(2 * seed + 1)) * np.uint64(0x9E3779B97F4A7C15)
    size = 1
    while size < GRAM:
        value = (value[:-size] ^ (value[:-size] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + value[size:]
        size *= 2
    return value ^ value >> np.uint64(32)


def cut_pieces(text: bytes, length: int = LENGTH, seed: int = 0) -> tuple[np.ndarray, ...]:
    """Keys, first starts and numbers of the consecutive strings that share a key.

    The last result tells whether a piece may repeat one of its own strings, as
    the short substring behind its key occurs in it again.
    """
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    least = grams = _gram_hashes(np.frombuffer(text, np.uint8), seed)
    width, size = length - GRAM + 1, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    same = least[1:] == least[:-1]
    starts = np.concatenate(([0], np.flatnonzero(~same) + 1))
    again = np.append(same & (grams[:len(same)] == least[:-1]), False)
    return (least[starts].view(np.int64), starts, np.diff(np.append(starts, len(least))),
            np.logical_or.reduceat(again, starts))


def pieces_of(text: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int, bool]]:
    """Key, first start, number of strings and loop mark of all pieces, from one window of a long text at a time."""
    for offset in range(0, len(text) - length + 1, WINDOW):
        key, start, strings, looped = cut_pieces(text[offset:offset + WINDOW + length - 1], length)
        yield from zip(key.tolist(), (start + offset).tolist(), strings.tolist(), looped.tolist())


def _piece_keys(length: int):
    """For batches of texts: key, digest and loop mark of every piece."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for some in byte_slices(batch.column(0)):
                found = ((key, digest(text[start:start + strings + length - 1]) - 2 ** 63, looped)
                         for text in some if text for key, start, strings, looped in pieces_of(text, length))
                for block in batched(found, BATCH_ROWS):
                    key, digests, looped = zip(*block)
                    yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(digests, pa.int64()), pa.array(looped)],
                                                     ["key", "digest", "looped"])

    return keys


def key_bits(keys: DataFrame) -> np.ndarray:
    """A bit for the remainder of every key in the one column of ``keys``: 16 MB, however many there are."""
    bit = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS)) + 1
    blocks = keys.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for block, found in blocks.collect():
        bits[(block - 1) * len(found):block * len(found)] = np.frombuffer(found, np.uint8)
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not among those that ``bits`` was made of."""
    at = np.mod(keys, FILTER_BITS)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _wanted_pieces(length: int, wanted: Broadcast, varied: Broadcast):
    """For batches of (id, text_key, text): the pieces that may have a wanted key.

    Of those that may have variants a task also hands on the bytes, once for each
    content that it remembers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, sent = xxhash.xxh3_64_intdigest, set()
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]

        def found(batch: pa.RecordBatch) -> Iterator[tuple]:
            ids, keys = iter(batch.column(0).to_pylist()), iter(batch.column(1).to_pylist())
            for some in byte_slices(batch.column(2)):
                for text, row_id, text_key in zip(some, ids, keys):
                    pieces = list(pieces_of(text or b"", length))
                    key = np.array([p[0] for p in pieces], np.int64)
                    vary = may_hold(varied.value, key)
                    for i in np.flatnonzero(may_hold(wanted.value, key)).tolist():
                        _, start, strings, _ = pieces[i]
                        piece = text[start:start + strings + length - 1]
                        name = digest(piece) - 2 ** 63
                        new = vary[i] and name not in sent
                        if new:
                            sent.add(name)
                        yield pieces[i][0], name, row_id, text_key, start, strings, piece if new else None

        for batch in batches:
            for block in batched(found(batch), BATCH_ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*block), kinds)],
                                                 ["key", "digest", "id", "text_key", "start", "strings", "piece"])
            if len(sent) > REMEMBERED:
                sent.clear()

    return cut


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffix positions sorted by their first ``depth`` symbols at least, by prefix doubling."""
    size, packed = 7, np.zeros(len(symbols), np.int64)
    padded = np.concatenate((symbols.astype(np.int64), np.zeros(size, np.int64)))
    for i in range(size):
        packed = packed << 9 | padded[i:i + len(symbols)]
    while True:
        order = np.argsort(packed)
        ranked = packed[order]
        rank = np.empty(len(symbols), np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], ranked[1:] != ranked[:-1])))
        if size >= depth or rank[order[-1]] == len(symbols):
            return order
        packed = rank * (len(symbols) + 1)
        packed[:-size] += rank[size:]
        size *= 2


def shared_prefixes(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and whether each suffix shares ``length`` symbols with the one before it.

    ``symbols`` must end in a symbol that occurs nowhere else and is the least.
    """
    n = len(symbols)
    order = suffix_order(symbols, length)
    transform = symbols[order - 1]
    previous = np.empty(n, np.int64)  # row of the suffix that starts one symbol earlier
    previous[np.argsort(transform, kind="stable")] = np.arange(n)
    heads = np.concatenate(([0], np.flatnonzero(transform[1:] != transform[:-1]) + 1))
    tails = np.append(heads[1:], n) - 1
    run = np.repeat(np.arange(len(heads)), tails - heads + 1)
    is_open = np.ones(n + 1, bool)
    is_open[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        # equal symbols of the transform lie in few runs; look at each run within each interval
        first, last = run[low], run[high - 1]
        count = last - first + 1
        interval = np.repeat(np.arange(len(low)), count)
        runs = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        start, end = np.maximum(heads[runs], low[interval]), np.minimum(tails[runs], high[interval] - 1)
        group = interval * 512 + transform[start]
        by_group = np.argsort(group, kind="stable")
        group = group[by_group]
        edge = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        low = previous[start[by_group[edge]]]
        high = previous[end[by_group[np.append(edge[1:], len(group)) - 1]]] + 1
        new = is_open[high]
        low, high = low[new], high[new]
        is_open[high] = False
        if not len(low):
            break
    return order, is_open[:n]


def repeated_starts(pieces: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """Per piece, which of its strings of ``length`` bytes also start elsewhere in the pieces."""
    sizes = np.array([len(p) + 1 for p in pieces])
    symbols = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 2
    ends = np.cumsum(sizes)
    symbols[ends - 1] = 1  # between pieces; no string of a piece holds it
    order, shared = shared_prefixes(np.append(symbols, 0), length)
    repeated = np.zeros(len(order), bool)
    repeated[order] = shared | np.append(shared[1:], False)
    return [repeated[end - size:end - length] for end, size in zip(ends.tolist(), sizes.tolist())]


def _ranges(marked: np.ndarray, offset: int = 0) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marked, [False])))).reshape(-1, 2) + offset
    return [{"first": a, "last": b - 1} for a, b in edges.tolist()]


def _expand(length: int):
    """For (key, origin, digest, offset, piece) in order of keys: the ranges of repeated strings of each piece."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges(block: list[tuple]) -> pa.RecordBatch:
            marked = repeated_starts([r[4] for r in block], length)
            return pa.RecordBatch.from_arrays(
                [pa.array([r[1] for r in block], pa.int64()), pa.array([r[2] for r in block], pa.int64()),
                 pa.array([_ranges(m, r[3]) for m, r in zip(marked, block)],
                          pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
                ["key", "digest", "ranges"])

        block, size = [], 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if size > BLOCK_SYMBOLS and row[0] != block[-1][0]:
                    yield ranges(block)
                    block, size = [], 0
                block.append(row)
                size += len(row[4])
        if block:
            yield ranges(block)

    return expand


def _cut_again(length: int, seed: int):
    """Cut pieces of an overfull key once more, by another hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, origin, digest, offset, piece in zip(*[c.to_pylist() for c in batch.columns]):
                rows += [(xxhash.xxh3_64_intdigest(f"{key} {k}") >> 1, origin, digest, offset + s, piece[s:s + n + length - 1])
                         for k, s, n in zip(*[x.tolist() for x in cut_pieces(piece, length, seed)[:3]])]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["key", "origin", "digest", "offset", "piece"])

    return cut


def _spread(pieces: DataFrame, length: int, limit: int, rounds: int = 4) -> DataFrame:
    """Give the pieces of keys with more than ``limit`` bytes finer keys, so that no task gets them all."""
    ready = None
    for seed in range(1, rounds + 1):
        heavy = pieces.groupBy("key").agg(F.sum(F.length("piece")).alias("n")).where(F.col("n") > limit).select(
            "key").checkpoint()
        if heavy.isEmpty():
            break
        light = pieces.join(heavy, "key", "left_anti").select(pieces.columns)
        ready = light if ready is None else ready.union(light)
        again = pieces.join(heavy, "key", "left_semi").select(pieces.columns)
        pieces = again.mapInArrow(_cut_again(length, seed), 
            "key bigint, origin bigint, digest bigint, offset int, piece binary").checkpoint()
    return pieces if ready is None else ready.union(pieces)


def repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``id``, ``text_key`` and ``ranges`` (first and last byte) covered by repeated strings.

    A string of ``length`` bytes is repeated if it also starts anywhere else in
    the UTF-8 texts, the same one included. Null texts are empty; rows that
    repeat id and text count as copies, so both are covered. Ranges of one
    document may touch or overlap; documents without any don't appear.
    """
    spark, text = docs.sparkSession, F.col(f"`{text_col}`")
    shared_dir(spark)
    keys = docs.select(text).mapInArrow(_piece_keys(length), "key bigint, digest bigint, looped boolean").groupBy("key").agg(
        F.count("*").alias("n"), ((F.min("digest") != F.max("digest")) | F.max("looped")).alias("varied")).where(
        "n > 1 or varied").drop("n").checkpoint()
    wanted = spark.sparkContext.broadcast(key_bits(keys.select("key")))
    varied = spark.sparkContext.broadcast(key_bits(keys.where("varied").select("key")))
    keyed = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    out = run_dir(spark, "repeated_strings")
    found = materialize(keyed.mapInArrow(_wanted_pieces(length, wanted, varied), _PIECES).join(keys, "key"), f"{out}/found")
    # all strings of a piece with a copy are repeated; the others are looked for among their key's pieces
    copied = found.groupBy("key", "digest").agg(F.count("*").alias("n"), F.first("strings").alias("strings")).where("n > 1").select(
        "key", "digest", F.array(F.struct(F.lit(0).alias("first"), (F.col("strings") - 1).alias("last"))).alias("ranges"))
    parts = found.where("varied and piece is not null").groupBy("key", "digest").agg(F.first("piece").alias("piece")).select(
        "key", F.col("key").alias("origin"), "digest", F.lit(0).alias("offset"), "piece")
    expanded = _spread(materialize(parts, f"{out}/parts"), length, 4 * BLOCK_SYMBOLS).repartition("key").sortWithinPartitions("key").mapInArrow(
        _expand(length), f"key bigint, digest bigint, ranges {_RANGES}")
    ranges = copied.union(expanded.where(F.size("ranges") > 0)).groupBy("key", "digest").agg(
        F.flatten(F.collect_list("ranges")).alias("ranges"))
    covered = F.transform("ranges", lambda r: F.struct(
        (r["first"] + F.col("start")).alias("first"), (r["last"] + F.col("start") + length - 1).alias("last")))
    return found.drop("piece").join(ranges, ["key", "digest"]).select("id", "text_key", covered.alias("ranges")).groupBy(
        "id", "text_key").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def remove_ranges(text: bytes | None, ranges: list[dict[str, int]] | None) -> tuple[int, int, int, bytes]:
    """Bytes before, bytes removed, maximal runs removed, and the bytes that stay."""
    text = text or b""
    if not ranges:
        return len(text), 0, 0, text
    steps = np.zeros(len(text) + 1, np.int32)
    np.add.at(steps, [r["first"] for r in ranges], 1)
    np.add.at(steps, [r["last"] + 1 for r in ranges], -1)
    gone = np.cumsum(steps[:-1]) > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left.

    Every byte covered by a repeated string of ``length`` bytes is removed, its
    first copy included; strings are judged on the input. What stays is binary,
    as a cut can fall inside a character. Every row of ``docs`` is kept.
    """

    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = [remove_ranges(t, r) for t, r in zip((t for some in byte_slices(texts) for t in some), ranges.to_pylist())]
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], fields)

    fields = ["n_bytes", "n_removed", "n_spans", "kept"]
    spark, name, touched = docs.sparkSession, free_name(docs, "_ranges"), free_name(docs, "_touched")
    row_id, key = F.col(f"`{id_col}`").cast("bigint"), F.xxhash64(F.col(f"`{text_col}`"))
    ranges = repeated_strings(docs, id_col, text_col, length).withColumnsRenamed(
        {"id": "_repeat_id", "text_key": "_repeat_key", "ranges": name}).checkpoint()
    bits = spark.sparkContext.broadcast(key_bits(ranges.select("_repeat_key")))

    @arrow_udf("boolean")
    def may_repeat(keys: pa.Array) -> pa.Array:
        return pa.array(may_hold(bits.value, keys.to_numpy()))

    # only texts that may have ranges are moved to meet them
    judged = docs.withColumn(touched, may_repeat(key))
    same = row_id.eqNullSafe(F.col("_repeat_id")) & (key == F.col("_repeat_key"))
    marked = judged.where(F.col(touched)).join(ranges, same, "left").drop("_repeat_id", "_repeat_key").union(
        judged.where(~F.col(touched)).withColumn(name, F.lit(None).cast(_RANGES)))
    result = arrow_udf(cut, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")(
        F.col(f"`{text_col}`"), F.col(name))
    return with_fields(marked.drop(touched), result, fields).drop(name)
