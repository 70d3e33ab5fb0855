"""Data-quality reports on the raw play export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import quality
from playlens.plans.plays import PLAYS_CTE, plays
from playlens.sources.tables import read_table


def play_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of raw play rows failing each of eight data-quality checks."""
    return quality.play_validation_report(read_table(spark, tables_dir, "video_watched"),
                                          read_table(spark, tables_dir, "class_catalog"))


PLAY_VALIDATION_REPORT_SQL = PLAYS_CTE + """
, flags AS (
  SELECT
    count(*) AS n,
    count(*) FILTER (WHERE NOT (event_date IS NULL OR event_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN',
        'nan', 'None', '<NA>'))
      AND NOT coalesce(regexp_full_match(event_date, '\\d{4}-\\d{2}-\\d{2}( ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d)?')
                       AND try_strptime(substr(event_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false)) AS malformed_date,
    count(*) FILTER (WHERE event_date IS NULL OR event_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan',
        'None', '<NA>')) AS missing_date,
    count(*) FILTER (WHERE event_hour IS NULL) AS missing_hour,
    count(*) FILTER (WHERE event_hour < 0 OR event_hour > 23) AS hour_out_of_range,
    count(*) FILTER (WHERE user_id IS NULL) AS missing_user,
    count(*) - count(DISTINCT event_id) AS repeated_event,
    count(*) FILTER (WHERE isnan(video_watched_percentage) OR video_watched_percentage < 0
                     OR video_watched_percentage > 1) AS fraction_out_of_range,
    count(*) FILTER (WHERE video_name IS NOT NULL
                     AND video_name NOT IN (SELECT video_name FROM class_catalog)) AS unknown_video
  FROM video_watched
)
SELECT c AS "check", CAST(r AS BIGINT) AS rows, CAST(r AS DOUBLE) / nullif(n, 0) AS share
FROM flags, LATERAL (VALUES ('malformed_date', malformed_date), ('missing_date', missing_date),
                            ('missing_hour', missing_hour), ('hour_out_of_range', hour_out_of_range),
                            ('missing_user', missing_user), ('repeated_event', repeated_event),
                            ('fraction_out_of_range', fraction_out_of_range), ('unknown_video', unknown_video)) t(c, r)
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late plays reach the export, per play date."""
    return quality.late_arrival_report(plays(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = PLAYS_CTE + """
, d AS (SELECT event_date, epoch_us(received_at)
                 - epoch_us(CAST(event_date AS TIMESTAMP) + to_hours(coalesce(event_hour, 0))) AS us
        FROM ingested WHERE event_date IS NOT NULL)
SELECT event_date, count(*) AS plays, count(*) FILTER (WHERE us < 3600000000) AS within_1h,
       count(*) FILTER (WHERE us < 86400000000) AS within_24h, count(*) FILTER (WHERE us >= 86400000000) AS later,
       max(us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY event_date
"""


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, rows that repeat an earlier delivery, as exact copies or re-sends."""
    return quality.duplicate_delivery_report(read_table(spark, tables_dir, "video_watched"))


def catalog_orphan_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play video names with no exact catalogue title, with a near match where one exists."""
    return quality.catalog_orphan_videos(plays(spark, tables_dir), read_table(spark, tables_dir, "class_catalog"))


CATALOG_ORPHAN_VIDEOS_SQL = PLAYS_CTE + """
, names AS (SELECT video_name, count(*) AS plays, count(DISTINCT user_id) AS users FROM ingested
            WHERE video_name IS NOT NULL GROUP BY 1),
near AS (SELECT lower(trim(video_name)) AS k, min(class_id) AS near_match_class_id FROM class_catalog GROUP BY 1)
SELECT video_name, plays, users, near.near_match_class_id
FROM names LEFT JOIN near ON near.k = lower(trim(names.video_name))
WHERE video_name NOT IN (SELECT video_name FROM class_catalog)
"""


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH r AS (
  SELECT received_at, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn,
         min(received_at) OVER (PARTITION BY event_id) AS first_at
  FROM video_watched
)
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS rows,
       count(*) FILTER (WHERE rn > 1 AND received_at = first_at) AS repeats_exact,
       count(*) FILTER (WHERE received_at > first_at) AS repeats_resent
FROM r GROUP BY 1
"""


def country_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical country for every free-text country of plays, members and member changes."""
    return quality.country_normalization(read_table(spark, tables_dir, "video_watched"),
                                         read_table(spark, tables_dir, "members"),
                                         read_table(spark, tables_dir, "member_updates"))


def plays_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, users and mean watched fraction per canonical member country."""
    return quality.plays_by_country(plays(spark, tables_dir))


# The same for exports from the ten countries named here.
PLAYS_BY_COUNTRY_SQL = PLAYS_CTE + """
, k AS (
  SELECT *, lower(translate(trim(regexp_replace(split_part(regexp_replace(user_country, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g'),
          ',', -1), '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g')),
          'áàâäãéèêëíìîïóòôöõúùûüñçÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ', 'aaaaaeeeeiiiiooooouuuuncAAAAAEEEEIIIIOOOOOUUUUNC')) AS key
  FROM ingested
)
SELECT CASE WHEN key IN ('us', 'usa', 'united states') THEN 'United States'
            WHEN key IN ('espana', 'spain') THEN 'Spain'
            WHEN key IN ('brasil', 'brazil') THEN 'Brazil'
            WHEN key IN ('argentina', 'canada', 'chile', 'colombia', 'ecuador', 'mexico', 'peru')
            THEN upper(substr(key, 1, 1)) || substr(key, 2) END AS country,
       count(*) AS plays, count(DISTINCT user_id) AS users, avg(video_watched_percentage) AS mean_watched
FROM k GROUP BY 1
"""
