"""Content reports: per-video totals, rankings, scatter grid, rhythm mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import content
from playlens.plans.plays import PLAYS_CTE, cleaned_plays, plays


def video_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, watched minutes and users of every video of the cleaned plays."""
    return content.video_totals(cleaned_plays(spark, tables_dir))


VIDEO_TOTALS_SQL = PLAYS_CTE + """
SELECT video_name, count(*) AS plays,
       coalesce(sum(video_length_min * video_watched_percentage), 0.0) AS minutes,
       count(DISTINCT user_id) AS users
FROM cleaned GROUP BY video_name
"""


def top_videos_by_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most played videos."""
    return content.top_videos_by_plays(cleaned_plays(spark, tables_dir), 10)


TOP_VIDEOS_BY_PLAYS_SQL = PLAYS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, video_name) AS INTEGER) AS rank, video_name, plays
FROM (SELECT video_name, count(*) AS plays FROM cleaned GROUP BY video_name)
QUALIFY rank <= 10
"""


def top_videos_by_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten videos with the most watched minutes."""
    return content.top_videos_by_minutes(cleaned_plays(spark, tables_dir), 10)


TOP_VIDEOS_BY_MINUTES_SQL = PLAYS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY minutes DESC, video_name) AS INTEGER) AS rank, video_name, minutes
FROM (SELECT video_name, round(coalesce(sum(video_length_min * video_watched_percentage), 0.0), 6) AS minutes
      FROM cleaned GROUP BY video_name)
QUALIFY rank <= 10
"""


def duration_vs_completion_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per (video length, 0.05-wide watched-fraction bin)."""
    return content.duration_vs_completion(plays(spark, tables_dir))


DURATION_VS_COMPLETION_GRID_SQL = PLAYS_CTE + """
, k AS (
  SELECT video_length_min AS length_min, video_watched_percentage AS p,
         floor(video_watched_percentage * 20) AS k0
  FROM ingested WHERE video_length_min IS NOT NULL AND video_watched_percentage IS NOT NULL
)
SELECT length_min,
       CASE WHEN k0 / 20 > p THEN k0 - 1 WHEN (k0 + 1) / 20 <= p THEN k0 + 1 ELSE k0 END / 20 AS fraction_bin,
       count(*) AS plays
FROM k GROUP BY 1, 2
"""


def video_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video: plays, users, mean watched, completion rate, rating and minutes."""
    return content.video_performance(plays(spark, tables_dir))


VIDEO_PERFORMANCE_SQL = PLAYS_CTE + """
SELECT video_name, count(*) AS plays, count(DISTINCT user_id) AS users,
       avg(video_watched_percentage) AS mean_watched,
       CAST(count(*) FILTER (WHERE video_watched_percentage >= 1) AS DOUBLE)
         / nullif(count(video_watched_percentage), 0) AS completion_rate,
       count(video_rating) AS rated_plays, avg(video_rating) AS mean_rating,
       coalesce(sum(video_length_min * video_watched_percentage), 0.0) AS minutes
FROM ingested WHERE video_name IS NOT NULL GROUP BY video_name
"""


def rhythm_intensity_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and watched minutes per music style and intensity."""
    return content.rhythm_intensity_minutes(plays(spark, tables_dir))


_INTENSITY_SQL = ("CASE lower(trim(class_intensity)) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' "
                  "WHEN 'high' THEN 'High' END")

RHYTHM_INTENSITY_MINUTES_SQL = PLAYS_CTE + f"""
SELECT class_rhythms AS rhythm, {_INTENSITY_SQL} AS intensity, count(*) AS plays,
       coalesce(sum(video_length_min * video_watched_percentage), 0.0) AS minutes
FROM ingested GROUP BY 1, 2
"""


def top_rhythms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most played music styles with share of plays and dominant intensity."""
    return content.top_rhythms(plays(spark, tables_dir), 5)


TOP_RHYTHMS_SQL = PLAYS_CTE + f"""
, r AS (
  SELECT class_rhythms AS rhythm, count(*) AS plays,
         count(*) FILTER (WHERE {_INTENSITY_SQL} = 'Low') AS lo,
         count(*) FILTER (WHERE {_INTENSITY_SQL} = 'Medium') AS me,
         count(*) FILTER (WHERE {_INTENSITY_SQL} = 'High') AS hi
  FROM ingested WHERE class_rhythms IS NOT NULL GROUP BY 1
), t AS (SELECT count(*) AS n FROM ingested)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, rhythm) AS INTEGER) AS rank, rhythm, plays,
       CAST(plays AS DOUBLE) / t.n * 100 AS share_pct,
       CASE WHEN greatest(lo, me, hi) > 0 THEN concat_ws('/',
         CASE WHEN lo = greatest(lo, me, hi) THEN 'Low' END,
         CASE WHEN me = greatest(lo, me, hi) THEN 'Medium' END,
         CASE WHEN hi = greatest(lo, me, hi) THEN 'High' END) END AS dominant_intensity
FROM r, t
QUALIFY rank <= 5
"""


def trending_videos_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most played videos of every hour."""
    return content.trending_videos_hourly(plays(spark, tables_dir), 3)


TRENDING_VIDEOS_HOURLY_SQL = PLAYS_CTE + """
SELECT event_date, event_hour,
       CAST(row_number() OVER (PARTITION BY event_date, event_hour ORDER BY plays DESC, video_name) AS INTEGER)
         AS rank, video_name, plays
FROM (SELECT event_date, event_hour, video_name, count(*) AS plays FROM ingested
      WHERE event_date IS NOT NULL AND event_hour IS NOT NULL AND video_name IS NOT NULL GROUP BY 1, 2, 3)
QUALIFY rank <= 3
"""


def video_completion_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, mean watched fraction and completion rate per video length."""
    return content.completion_by_length(plays(spark, tables_dir))


VIDEO_COMPLETION_BY_LENGTH_SQL = PLAYS_CTE + """
SELECT video_length_min AS length_min, count(*) AS plays, avg(video_watched_percentage) AS mean_watched,
       CAST(count(*) FILTER (WHERE video_watched_percentage >= 1) AS DOUBLE)
         / nullif(count(video_watched_percentage), 0) AS completion_rate
FROM ingested WHERE video_length_min IS NOT NULL GROUP BY 1
"""
