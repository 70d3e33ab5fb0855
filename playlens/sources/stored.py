"""Tables derived from an export once and read by every later report.

Typing and de-duplicating an export shuffles all of it, so reports should not
each do it again. ``stored_table`` keeps the derived table under a version
name taken from the export's files; when files are added or replaced, the name
changes and the table is derived anew.

Tables live as long as the application, under its checkpoint folder. Set
``spark.playlens.tables`` to a shared folder to keep them for later
applications; use a new folder after an upgrade of the library.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.sources.workspace import shared_dir
from playlens.streaming.sinks import read_if_exists


def export_version(spark: SparkSession, path: str) -> str:
    """A name for the present state of an export: its files' paths, sizes and times, none of them opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    state = files.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
                      F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).alias("digest")).first()
    return f"{state['n']}-{state['bytes']}-{state['digest']}"


def stored_table(spark: SparkSession, export: str, name: str, write: Callable[[str], None]) -> str:
    """Folder of the table ``name`` derived from ``export``; ``write(folder)`` makes it where it is missing.

    A folder counts only once it is listed as complete, so a run that stops
    midway leaves nothing that others read. Of runs that write at the same
    time, all readers take the same one.
    """
    root = (spark.conf.get("spark.playlens.tables", None) or f"{shared_dir(spark)}/playlens/tables").rstrip("/")
    table = f"{root}/{name}/{export_version(spark, export)}"
    complete = read_if_exists(spark, f"{table}/complete")
    if complete is None:
        folder = f"{table}/{uuid.uuid4().hex}"
        write(folder)
        spark.range(1).select(F.lit(folder).alias("folder")).coalesce(1).write.mode("append").parquet(f"{table}/complete")
        complete = spark.read.parquet(f"{table}/complete")
    return complete.agg(F.min("folder")).first()[0]
