"""Ingest of the raw play export into the typed play table.

The raw export has one row per delivered play: text dates in a few shapes,
missing markers such as 'NA' in text columns, NaN in numbers and repeated
deliveries of the same play. Ingest

1. turns missing markers and NaN into null,
2. parses ``event_date`` ('YYYY-MM-DD', optionally with ' HH:MM:SS'),
3. sets aside rows whose date text is present but malformed (quarantine),
4. keeps one row per ``event_id``: the first delivery (least ``received_at``).

Step 4 needs the rows hash-partitioned by ``event_id``; that is the only
shuffle. It is placed before steps 1-3 so that the per-row parsing runs in
the many post-shuffle tasks, and the first-delivery window then reuses the
partitioning (sort within partitions, no second exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions import columns as C
from playlens.sources.schemas import VIDEO_WATCHED
from playlens.sources.tables import file_splits, read_parquet_checked, task_shares

PLAY_COLUMNS = [f.name for f in VIDEO_WATCHED.fields]
# The typed play table: the export's columns, with the date as a date.
PLAY_TABLE = T.StructType([T.StructField(f.name, T.DateType() if f.name == "event_date" else f.dataType)
                           for f in VIDEO_WATCHED.fields])
TEXT_COLUMNS = [f.name for f in VIDEO_WATCHED.fields if f.dataType.simpleString() == "string"]
DOUBLE_COLUMNS = [f.name for f in VIDEO_WATCHED.fields if f.dataType.simpleString() == "double"]

MALFORMED_DATE = "malformed_date"

# Bytes of a Parquet export whose rows one task sorts in memory. It holds them twice, by play and by date,
# which takes about thirty times as much.
SORTED_SHARE = 4 << 20
# Bytes of a Parquet export whose rows one task deals out; it holds them once.
DEALT_SHARE = 16 << 20


def normalize_plays(raw: DataFrame) -> DataFrame:
    """Per-row normalisation of the raw export; adds a boolean ``_malformed``.

    Text equal to a missing marker and NaN numbers become null; ``event_date``
    becomes a date. The row count is unchanged.
    """
    out = []
    for name in PLAY_COLUMNS:
        if name == "event_date":
            out.append(C.parse_play_date(name).alias(name))
        elif name in TEXT_COLUMNS:
            out.append(C.null_if_marker(name).alias(name))
        elif name in DOUBLE_COLUMNS:
            out.append(C.null_if_nan(name).alias(name))
        else:
            out.append(F.col(name))
    out.append(C.is_malformed_date("event_date").alias("_malformed"))
    return raw.select(*out)


def first_delivery(df: DataFrame, key: str = "event_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the one with the least ``order`` value."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def quarantined_plays(raw: DataFrame) -> DataFrame:
    """Raw rows whose date text is malformed, unchanged, with a reason."""
    return raw.where(C.is_malformed_date("event_date")).withColumn("reason", F.lit(MALFORMED_DATE))


def ingest_play_export(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """Typed play table: one row per event_id among rows with a usable date.

    The rows are hash-partitioned by event_id first: the de-duplication needs
    that shuffle anyway, and doing it before the per-row parsing spreads the
    parsing over every core even when the export arrives as a few large
    files; the later window reuses the partitioning without a second shuffle.
    ``partitions`` should grow with the export, so that every task can sort its
    rows in memory; without it the session's number of shuffle partitions counts.
    """
    dealt = raw.repartition("event_id") if partitions is None else raw.repartition(partitions, "event_id")
    typed = normalize_plays(dealt).where(~F.col("_malformed")).drop("_malformed")
    return first_delivery(typed)


def read_play_export(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_checked(spark, path, VIDEO_WATCHED)


def write_play_table(plays: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the typed play table partitioned by event_date.

    A rebalance by event_date lets adaptive execution size the writer tasks
    from the data: small days share a task and a file, a very large or
    skewed day is split over several tasks (advisory partition size), so the
    table never gets one file per upstream task per day nor one task per day.
    """
    plays.hint("rebalance", "event_date").write.mode(mode).partitionBy("event_date").parquet(path)


def write_report_table(plays: DataFrame, path: str) -> None:
    """Write a play table for reports: each file is in order of dates, so that page statistics prune by date.

    The rows stay in the partitions they are in. Unlike a table with a folder
    per date, it takes few files when it is small and no listing of folders
    before each report.
    """
    plays.sortWithinPartitions("event_date").write.parquet(path)


def read_play_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed play table back with the columns in their usual order; it may be empty."""
    return spark.read.schema(PLAY_TABLE).parquet(path).select(*PLAY_COLUMNS)


def store_report_plays(spark: SparkSession, source: str, table: str) -> None:
    """Raw export at ``source`` -> typed play table for reports."""
    raw = read_play_export(spark, source)
    with file_splits(spark, DEALT_SHARE):
        write_report_table(ingest_play_export(raw, task_shares(spark, source, SORTED_SHARE)), table)


def run_play_ingest(spark: SparkSession, source: str, table: str, quarantine: str) -> DataFrame:
    """Batch job: raw export at ``source`` -> typed table and quarantine table."""
    raw = read_play_export(spark, source)
    quarantined_plays(raw).write.mode("errorifexists").parquet(quarantine)
    with file_splits(spark, DEALT_SHARE):
        write_play_table(ingest_play_export(raw, task_shares(spark, source, SORTED_SHARE)), table)
    return read_play_table(spark, table)
