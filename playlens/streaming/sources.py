"""Streaming reads of the input tables.

A table is either a folder of Parquet files (new files are new data) or a
single Parquet file; a single file is read through its parent folder with a
file-name filter. Event-time watermarks need zone-aware timestamps, so the
stream gets ``*_ts`` copies of its wall-clock (UTC) columns, converted by
arithmetic so the session time zone does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions.columns import as_instant


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                ) -> DataFrame:
    """Stream the Parquet files of ``path`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def with_event_time(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``<col>_ts`` (timestamp) for each wall-clock column, for watermarks and windows."""
    for c in columns:
        df = df.withColumn(f"{c}_ts", as_instant(c))
    return df
