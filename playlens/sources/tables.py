"""Readers for the input tables, with schema checks.

``read_table`` reads ``<tables_dir>/<name>.parquet`` with its declared schema
after checking that the stored schema carries every declared column with the
declared type. Extra stored columns are allowed and left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def task_shares(spark: SparkSession, path: str, share: int) -> int:
    """Into how many partitions to deal the files at ``path`` so that none gets much more than ``share`` bytes of them.

    No file is opened. There is at least one partition per core.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    size = files.agg(F.sum("length")).first()[0] or 0
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / share))


@contextmanager
def file_splits(spark: SparkSession, size: int) -> Iterator[None]:
    """Files are read in splits of ``size`` bytes (a Parquet row group is never cut) by what runs inside the block.

    Dealing rows into more than 200 partitions holds all rows of a split in memory, or spills them.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def check_schema(stored: T.StructType, declared: T.StructType, source: str = "") -> None:
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source or 'input'}: " + "; ".join(problems))


def read_parquet_checked(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; fail on missing or mistyped columns.

    The files are listed once: the stored schema is checked against the
    declared one and the declared columns are selected, in declared order.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, path)
    return df.select(*[f.name for f in declared.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the known input tables, read with its declared schema."""
    return read_parquet_checked(spark, table_path(tables_dir, name), TABLES[name])


def read_stored_schema(spark: SparkSession, tables_dir: str, name: str) -> T.StructType:
    """The schema as stored in the files, in file order."""
    return spark.read.parquet(table_path(tables_dir, name)).schema
