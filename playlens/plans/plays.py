"""Play-table plans: the typed play table and the standard cleaning.

Every plan here and in the sibling modules takes ``(spark, tables_dir)``,
reads the input tables from ``tables_dir`` and returns a lazy DataFrame.
Reports on plays read the stored play tables (``sources.stored``), not the export.
The SQL constants state the same results in plain SQL over the raw tables
(registered as views under their table names); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playlens.operators.cleaning import clean_plays
from playlens.sources import play_export
from playlens.sources.stored import stored_table
from playlens.sources.tables import table_path
from playlens.sources.workspace import run_dir

# The cleaned play table: the typed one, with user ids as text.
CLEANED_PLAYS = T.StructType([T.StructField(f.name, T.StringType() if f.name == "user_id" else f.dataType)
                              for f in play_export.PLAY_TABLE.fields])

_MARKERS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')"


def _text(c: str) -> str:
    return f"CASE WHEN {c} IN {_MARKERS} THEN NULL ELSE {c} END AS {c}"


def _num(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# The typed play table (ingested) and the cleaned play table (cleaned), as SQL CTEs.
PLAYS_CTE = f"""
WITH normalized AS (
  SELECT event_id,
         CASE WHEN event_date IN {_MARKERS} THEN NULL ELSE event_date END AS date_text,
         event_hour, user_id, {_text('user_country')}, user_age, {_text('user_gender_identity')},
         {_num('user_class_per_week_goal')}, {_text('video_name')}, {_num('video_length_min')},
         {_num('video_watched_percentage')}, {_num('video_rating')}, {_text('class_rhythms')},
         {_text('class_intensity')}, received_at
  FROM video_watched
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_text, '\\d{{4}}-\\d{{2}}-\\d{{2}}( ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d)?')
              THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y-%m-%d') AS DATE) END AS event_date
  FROM normalized
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
  FROM parsed
  WHERE date_text IS NULL OR event_date IS NOT NULL
), ingested AS (
  SELECT event_id, event_date, event_hour, user_id, user_country, user_age, user_gender_identity,
         user_class_per_week_goal, video_name, video_length_min, video_watched_percentage,
         video_rating, class_rhythms, class_intensity, received_at
  FROM ranked WHERE rn = 1
), cleaned AS (
  SELECT event_id, event_date, event_hour,
         coalesce(CAST(user_id AS VARCHAR), 'Desconocido') AS user_id,
         coalesce(user_country, 'Desconocido') AS user_country, user_age,
         coalesce(user_gender_identity, 'Desconocido') AS user_gender_identity,
         user_class_per_week_goal, coalesce(video_name, 'Desconocido') AS video_name,
         video_length_min, video_watched_percentage, video_rating,
         coalesce(class_rhythms, 'Desconocido') AS class_rhythms,
         coalesce(class_intensity, 'Desconocido') AS class_intensity, received_at
  FROM ingested
)"""

INGESTED_PLAYS_SQL = PLAYS_CTE + "\nSELECT * FROM ingested"

CLEANED_PLAYS_SQL = PLAYS_CTE + "\nSELECT * FROM cleaned"


def plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed play table; the first report on an export writes it, later ones read it."""
    export = table_path(tables_dir, "video_watched")
    folder = stored_table(spark, export, "plays", lambda out: play_export.store_report_plays(spark, export, out))
    return play_export.read_play_table(spark, folder)


def cleaned_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned play table; the first report that needs it writes it, later ones read it.

    Cleaning leaves the rows of a date together as the typed table has them, so nothing is dealt or sorted again.
    """
    folder = stored_table(spark, table_path(tables_dir, "video_watched"), "cleaned_plays",
                          lambda out: clean_plays(plays(spark, tables_dir)).write.parquet(out))
    return spark.read.schema(CLEANED_PLAYS).parquet(folder).select(*play_export.PLAY_COLUMNS)


def ingest_play_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job into a fresh folder and return the written play table.

    The typed table is written partitioned by event_date and malformed rows
    go to a quarantine table beside it, with the raw row and a reason.
    """
    out = run_dir(spark, "ingest_play_export")
    return play_export.run_play_ingest(
        spark, table_path(tables_dir, "video_watched"), f"{out}/plays", f"{out}/quarantine")


def clean_play_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned play table (partitioned by event_date) and return it."""
    out = run_dir(spark, "clean_play_table")
    cleaned = clean_plays(plays(spark, tables_dir))
    play_export.write_play_table(cleaned, f"{out}/cleaned")
    return spark.read.schema(CLEANED_PLAYS).parquet(f"{out}/cleaned").select(*cleaned.columns)
