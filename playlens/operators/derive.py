"""Column-adding operators for ``DataFrame.transform`` chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import columns as C


def parse_date(df: DataFrame, column: str, fmt: str | None = None) -> DataFrame:
    """Replace date text with a date, truncating any time of day.

    Missing text and missing markers stay missing; any other text that is
    not a date makes the job fail (ANSI parsing), so bad input is never
    silently dropped. Use the play-export ingest to quarantine such rows.
    """
    t = C.null_if_marker(column)
    parsed = F.to_date(t, fmt) if fmt else F.to_date(F.to_timestamp(t))
    return df.withColumn(column, parsed)


def with_day_of_week(df: DataFrame, date: str = "event_date", name: str = "day_of_week") -> DataFrame:
    """Add the full English weekday name of ``date``."""
    return df.withColumn(name, C.day_of_week(date))


def with_completion_bucket(df: DataFrame, pct: str = "video_watched_percentage", close_last: bool = False,
                           name: str = "completion_bucket") -> DataFrame:
    """Add the completion-bucket label ('0 - 25%' ... '75 - 100%'), null outside the buckets."""
    labels = [b[0] for b in C.COMPLETION_BUCKETS]
    return df.withColumn(name, C.label_of(C.completion_bucket_order(pct, close_last), labels))


def with_watched_minutes(df: DataFrame, name: str = "actual_watched_video_min") -> DataFrame:
    """Add video length times watched fraction (null if either is null)."""
    return df.withColumn(name, C.watched_minutes())
