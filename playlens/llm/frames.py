"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows turned into Python objects at a time, so that a batch of long texts is not held twice.
SLICE_ROWS = 256


def byte_slices(column: pa.Array) -> Iterator[list[bytes | None]]:
    """The UTF-8 bytes of a string column, a few hundred rows at a time."""
    raw = column.cast(pa.large_binary())
    for start in range(0, len(raw), SLICE_ROWS):
        yield raw.slice(start, SLICE_ROWS).to_pylist()


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def with_fields(df: DataFrame, struct: Column, fields: list[str]) -> DataFrame:
    """``df`` with the named fields of ``struct`` as columns.

    A column of ``df`` that has the name of a new one gives way to it.
    """
    name = free_name(df, "_result")
    new = {f.lower() for f in fields}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new]
    return df.withColumn(name, struct).select(*kept, *[F.col(name)[f].alias(f) for f in fields])


def rows_with_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """One row of ``df`` for each key in the one column of ``keys``.

    Where rows of ``df`` repeat a key, one of them stays. They lie together
    after the join, whose partitions and order serve the choice as well.
    """
    name, turn = free_name(df, "_key"), free_name(df, "_turn")
    found = df.withColumn(name, key).join(keys.select(F.col(keys.columns[0]).alias(name)), name, "left_semi")
    first = found.withColumn(turn, F.row_number().over(Window.partitionBy(name).orderBy(name))).where(F.col(turn) == 1)
    return first.select(*[F.col(f"`{c}`") for c in df.columns])
