"""Line deduplication by range-partitioned hashes and keep bitmaps.

Lines are reduced to hashes. The hashes are range-partitioned and sorted by
hash, document (largest id first) and position, so each partition can be
streamed: the first document of a run of equal hashes keeps its lines, the
others lose them once enough documents are seen. What comes back is no text but
a compressed bitmap of dropped lines per document.

The range includes the document, so the rows of a very common line spread over
many partitions. A partition can't know how many documents its first and last
run have elsewhere; it reports at most a few open documents for them, and those
are settled in a second, small step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playlens.llm.frames import byte_slices, free_name
from playlens.sources.workspace import shared_dir

MIN_CHARS = 40
MIN_DOCS = 5
_DROPS = "hash binary, id bigint, text_key bigint, lines array<int>, docs int, open boolean"


def line_key(line: bytes) -> bytes:
    """What makes lines equal: ASCII white space at both ends and the case of A-Z don't count."""
    return line.strip().lower()


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)


def _hash_lines(min_chars: int):
    """For batches of (id, text_key, text): one row per document and distinct long line."""

    def hash_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = iter(batch.column(0).to_pylist()), iter(batch.column(1).to_pylist())
            for some in byte_slices(batch.column(2)):
                rows = []
                for text, row_id, text_key in zip(some, ids, keys):
                    lines: dict[bytes, list[int]] = {}
                    for at, line in enumerate((text or b"").split(b"\n")):
                        if len(line) >= min_chars and _long_enough(key := line_key(line), min_chars):
                            lines.setdefault(xxhash.xxh3_128_digest(key), []).append(at)
                    rows += [(h, row_id, text_key, at) for h, at in lines.items()]
                columns = list(zip(*rows)) or [[], [], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.list_(pa.int32()))],
                    ["hash", "id", "text_key", "lines"])

    return hash_batch


class _Run:
    """The documents of one hash, in order; only the first few are held until the run is decided."""

    def __init__(self, line_hash: bytes | None, min_docs: int, first: bool):
        self.hash, self.min_docs, self.first = line_hash, min_docs, first
        self.docs, self.last, self.held = 0, object(), []

    def add(self, row_id: int | None, text_key: int, lines: list[int]) -> Iterator[tuple]:
        """Take the next row; give back the rows that certainly lose their lines."""
        if row_id != self.last:
            self.docs, self.last = self.docs + 1, row_id
        row = (self.hash, row_id, text_key, lines)
        if self.docs < self.min_docs:
            self.held.append((self.docs, row))
            return
        yield (*row, 0, False)
        if not self.first:
            yield from ((*held, 0, False) for turn, held in self.held if turn > 1)
            self.held = [(turn, held) for turn, held in self.held if turn == 1]

    def end(self, last: bool) -> Iterator[tuple]:
        """Rows that other partitions have a say in, each with the number of documents seen here."""
        if self.first or last:
            yield from ((*row, self.docs, True) for _, row in self.held)


def _stream_runs(min_docs: int):
    """Stream sorted (hash, id, text_key, lines) rows and report dropped lines."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = _Run(None, min_docs, True)
        for batch in batches:
            found = []
            for line_hash, row_id, text_key, lines in zip(*[c.to_pylist() for c in batch.columns]):
                if line_hash != run.hash:
                    found += run.end(False)
                    run = _Run(line_hash, min_docs, run.hash is None)
                found += run.add(row_id, text_key, lines)
            yield _drop_batch(found)
        yield _drop_batch(list(run.end(True)))

    return decide


def _drop_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 6
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["hash", "id", "text_key", "lines", "docs", "open"])


def _bitmap(lines: pa.Array) -> pa.Array:
    """Compressed bitmap of line numbers: bit i, from the low end of each byte, is line i."""
    maps = []
    for numbers in lines.to_pylist():
        bits = np.zeros(max(numbers) + 1, np.uint8)
        bits[numbers] = 1
        maps.append(zlib.compress(np.packbits(bits, bitorder="little").tobytes()))
    return pa.array(maps, pa.binary())


def dropped_lines(bitmap: bytes | None) -> set[int]:
    """The line numbers in a compressed bitmap; none for null."""
    if bitmap is None:
        return set()
    return set(np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little")).tolist())


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                   min_docs: int = MIN_DOCS) -> DataFrame:
    """``id``, ``text_key`` and the compressed ``dropped`` bitmap of each document that loses lines.

    A line (text between line feeds) of at least ``min_chars`` characters that
    stands in at least ``min_docs`` documents is dropped everywhere but in the
    document with the largest id, where all its occurrences stay. Null texts
    are one empty line. Rows with one id count as one document; null ids count
    as one document below all others. ``text_key`` tells texts under one id apart.
    """
    text = F.col(f"`{text_col}`")
    shared_dir(docs.sparkSession)
    hashed = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), text_key(text).alias("text_key"), text.alias("text"))
    hashed = hashed.mapInArrow(_hash_lines(min_chars), "hash binary, id bigint, text_key bigint, lines array<int>")
    order = [F.col("hash"), F.col("id").desc_nulls_last(), F.col("text_key")]
    ranged = hashed.repartitionByRange(*order).sortWithinPartitions(*order)
    drops = ranged.mapInArrow(_stream_runs(min_docs), _DROPS).checkpoint()
    return _settle(drops, min_docs).groupBy("id", "text_key").agg(F.flatten(F.collect_set("lines")).alias("lines")).select(
        "id", "text_key", arrow_udf(_bitmap, "binary")("lines").alias("dropped"))


def _settle(drops: DataFrame, min_docs: int) -> DataFrame:
    """Decide the open rows: at most a few per partition, whatever the size of the input.

    Every partition that shares a run reports the first document it has of it,
    so the largest document of the whole run is among the open rows. If no
    partition has ``min_docs`` documents of the run, all its documents are.
    """
    run = Window.partitionBy("hash")
    certain = drops.where("not open").select("id", "text_key", "lines")
    counted = drops.where("open").withColumn("seen", F.size(F.collect_set(F.struct("id")).over(run)))
    total = F.greatest("seen", F.max("docs").over(run))
    first = F.max(F.struct("id")).over(run)["id"]
    settled = counted.select("id", "text_key", "lines", total.alias("total"), first.alias("first"))
    return certain.union(settled.where((F.col("total") >= min_docs) & ~F.col("id").eqNullSafe(F.col("first"))).select(
        "id", "text_key", "lines"))


def text_key(text: Column) -> Column:
    """Hash that tells texts under one document id apart."""
    return F.xxhash64(text)


def with_dropped(docs: DataFrame, drops: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 name: str = "dropped") -> DataFrame:
    """``docs`` with the bitmap of ``repeated_lines`` as column ``name``, null where nothing is dropped."""
    key = free_name(docs, "_text_key")
    right = drops.select(F.col("id").alias("_drop_id"), F.col("text_key").alias("_drop_key"), F.col("dropped").alias(name))
    left = docs.drop(name).withColumn(key, text_key(F.col(f"`{text_col}`")))
    same = (left[key] == right["_drop_key"]) & left[f"`{id_col}`"].eqNullSafe(right["_drop_id"])
    return left.join(right, same, "left").drop("_drop_id", "_drop_key", key)


def keep_lines(text: bytes | None, bitmap: bytes | None) -> tuple[int, int, bytes]:
    """Number of lines, number dropped, and the text of the other lines."""
    lines, gone = (text or b"").split(b"\n"), dropped_lines(bitmap)
    return len(lines), len(gone), b"\n".join([x for i, x in enumerate(lines) if i not in gone]) if gone else text or b""


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with repeated lines cut out of the text; all rows and columns stay."""

    def cut(texts: pa.Array, maps: pa.Array) -> pa.Array:
        rows = zip((t for some in byte_slices(texts) for t in some), maps.to_pylist())
        return pa.array([t if m is None else keep_lines(t, m)[2] for t, m in rows], pa.binary()).cast(pa.string())

    name = free_name(docs, "_dropped")
    marked = with_dropped(docs, repeated_lines(docs, id_col, text_col, **options), id_col, text_col, name)
    return marked.withColumn(text_col, arrow_udf(cut, "string")(F.col(f"`{text_col}`"), F.col(name))).drop(name)
