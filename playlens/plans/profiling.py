"""Profiling reports over the raw play export and the typed play table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import profiling
from playlens.operators.cleaning import clean_plays
from playlens.plans.plays import PLAYS_CTE, plays
from playlens.sources.tables import read_stored_schema, read_table


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the raw play export with their stored types, in file order."""
    return profiling.schema_report(spark, read_stored_schema(spark, tables_dir, "video_watched"))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the numeric play columns."""
    return profiling.describe_numeric(plays(spark, tables_dir))


DESCRIBE_NUMERIC_SQL = PLAYS_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS x FROM ingested)"""
    for c in profiling.NUMERIC_PLAY_COLUMNS)


def describe_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, min, quartiles and max of the play date, as instants."""
    return profiling.describe_date(plays(spark, tables_dir))


DESCRIBE_DATE_SQL = PLAYS_CTE + """
, d AS (SELECT CAST(datediff('day', DATE '1970-01-01', event_date) AS DOUBLE) AS x FROM ingested
        WHERE event_date IS NOT NULL)
SELECT count(x) AS count,
       TIMESTAMP '1970-01-01' + to_microseconds(CAST(floor(sum(x) * 86400000000 / count(x)) AS BIGINT)) AS mean,
       TIMESTAMP '1970-01-01' + to_microseconds(CAST(min(x) * 86400000000 AS BIGINT)) AS min,
       TIMESTAMP '1970-01-01' + to_microseconds(CAST(floor(quantile_cont(x, 0.25) * 86400000000) AS BIGINT)) AS p25,
       TIMESTAMP '1970-01-01' + to_microseconds(CAST(floor(quantile_cont(x, 0.5) * 86400000000) AS BIGINT)) AS p50,
       TIMESTAMP '1970-01-01' + to_microseconds(CAST(floor(quantile_cont(x, 0.75) * 86400000000) AS BIGINT)) AS p75,
       TIMESTAMP '1970-01-01' + to_microseconds(CAST(max(x) * 86400000000 AS BIGINT)) AS max
FROM d
"""


def null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw export, as counts and percentages."""
    return profiling.null_report(read_table(spark, tables_dir, "video_watched"), 29)


_MARK = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')"
_RAW_COLUMNS = [("event_id", "n"), ("event_date", "s"), ("event_hour", "n"), ("user_id", "n"),
                ("user_country", "s"), ("user_age", "n"), ("user_gender_identity", "s"),
                ("user_class_per_week_goal", "d"), ("video_name", "s"), ("video_length_min", "d"),
                ("video_watched_percentage", "d"), ("video_rating", "d"), ("class_rhythms", "s"),
                ("class_intensity", "s"), ("received_at", "n")]


def _missing_sql(c: str, kind: str) -> str:
    if kind == "s":
        return f"{c} IS NULL OR {c} IN {_MARK}"
    if kind == "d":
        return f"{c} IS NULL OR isnan({c})"
    return f"{c} IS NULL"


NULL_REPORT_SQL = "WITH m AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS position, count(*) FILTER (WHERE {_missing_sql(c, k)}) AS missing, "
    f"count(*) AS n FROM video_watched"
    for i, (c, k) in enumerate(_RAW_COLUMNS)) + """
)
SELECT CAST(row_number() OVER (ORDER BY missing DESC, position) AS INTEGER) AS rank, column_name, missing,
       CAST(missing AS DOUBLE) / nullif(n, 0) * 100 AS missing_pct
FROM m QUALIFY rank <= 29
"""

PREVIEW_COLUMNS = ["event_id", "event_date", "event_hour", "user_id", "user_country", "video_name",
                   "video_length_min", "video_watched_percentage", "video_rating", "class_rhythms",
                   "class_intensity"]


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ten plays by event_id, as typed ('raw') and after cleaning ('clean')."""
    first = profiling.preview(plays(spark, tables_dir), "event_id", n)
    raw = first.select(F.lit("raw").alias("stage"), *[
        F.col(c).cast("string").alias(c) if c == "user_id" else F.col(c) for c in PREVIEW_COLUMNS])
    clean = clean_plays(first).select(F.lit("clean").alias("stage"), *PREVIEW_COLUMNS)
    return raw.unionByName(clean)


PREVIEW_ROWS_SQL = PLAYS_CTE + """
, first AS (SELECT event_id FROM ingested ORDER BY event_id LIMIT 10)
SELECT 'raw' AS stage, event_id, event_date, event_hour, CAST(user_id AS VARCHAR) AS user_id, user_country,
       video_name, video_length_min, video_watched_percentage, video_rating, class_rhythms, class_intensity
FROM ingested WHERE event_id IN (SELECT event_id FROM first)
UNION ALL
SELECT 'clean', event_id, event_date, event_hour, user_id, user_country, video_name, video_length_min,
       video_watched_percentage, video_rating, class_rhythms, class_intensity
FROM cleaned WHERE event_id IN (SELECT event_id FROM first)
"""

SCHEMA_REPORT_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name, data_type FROM (VALUES
  ('event_id', 'bigint'), ('event_date', 'string'), ('event_hour', 'int'), ('user_id', 'bigint'),
  ('user_country', 'string'), ('user_age', 'int'), ('user_gender_identity', 'string'),
  ('user_class_per_week_goal', 'double'), ('video_name', 'string'), ('video_length_min', 'double'),
  ('video_watched_percentage', 'double'), ('video_rating', 'double'), ('class_rhythms', 'string'),
  ('class_intensity', 'string'), ('received_at', 'timestamp_ntz')) t(column_name, data_type)
"""
