"""Approximate profiling, co-watching and baseline recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import approximate, kpis, similarity
from playlens.plans.plays import PLAYS_CTE, cleaned_plays, plays
from playlens.sources.tables import read_table
from playlens.sources.workspace import materialize, run_dir


def approx_unique_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per play date (HyperLogLog), exact plays."""
    return approximate.approx_unique_users_daily(plays(spark, tables_dir))


def approx_plays_per_user_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of plays per user."""
    return approximate.approx_plays_per_user_quantiles(kpis.plays_per_user(cleaned_plays(spark, tables_dir)))


def approx_quartiles_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and exact counts of the numeric play columns."""
    return approximate.approx_quartiles_numeric(plays(spark, tables_dir))


def approx_heavy_hitter_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos with at least 1% of all named plays."""
    return approximate.heavy_hitter_videos(plays(spark, tables_dir), 0.01)


APPROX_HEAVY_HITTER_VIDEOS_SQL = PLAYS_CTE + """
, v AS (SELECT video_name, count(*) AS approx_plays FROM ingested WHERE video_name IS NOT NULL GROUP BY 1)
SELECT video_name, approx_plays FROM v WHERE approx_plays >= 0.01 * (SELECT sum(approx_plays) FROM v)
"""


def co_watched_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each video, the ten other videos most often watched by the same members."""
    return similarity.co_watched_videos(plays(spark, tables_dir), 10)


CO_WATCHED_VIDEOS_SQL = PLAYS_CTE + """
, p AS (SELECT DISTINCT user_id, video_name FROM ingested WHERE user_id IS NOT NULL AND video_name IS NOT NULL),
n AS (SELECT video_name, count(*) AS users FROM p GROUP BY 1),
co AS (SELECT a.video_name AS video_a, b.video_name AS video_b, count(*) AS co_users
       FROM p a JOIN p b ON a.user_id = b.user_id AND a.video_name <> b.video_name GROUP BY 1, 2),
s AS (SELECT video_a, video_b, co_users,
             CAST(co_users AS DOUBLE) / (na.users + nb.users - co_users) AS jaccard
      FROM co JOIN n na ON na.video_name = video_a JOIN n nb ON nb.video_name = video_b)
SELECT video_a, CAST(row_number() OVER (PARTITION BY video_a ORDER BY co_users DESC, jaccard DESC, video_b)
       AS INTEGER) AS rank, video_b, co_users, jaccard
FROM s QUALIFY rank <= 10
"""


def popular_unwatched_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, the five most played active classes of their favourite rhythm not yet played."""
    return similarity.popular_unwatched(plays(spark, tables_dir), read_table(spark, tables_dir, "class_catalog"), 5)


POPULAR_UNWATCHED_RECOMMENDATIONS_SQL = PLAYS_CTE + """
, known AS (SELECT * FROM ingested WHERE user_id IS NOT NULL),
fav AS (SELECT user_id, class_rhythms AS rhythm FROM (
          SELECT user_id, class_rhythms, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC,
                 class_rhythms) AS r
          FROM known WHERE class_rhythms IS NOT NULL GROUP BY 1, 2) WHERE r = 1),
tp AS (SELECT video_name, count(*) AS n FROM known WHERE video_name IS NOT NULL GROUP BY 1),
cls AS (SELECT c.class_id, c.video_name, c.class_rhythms AS rhythm, coalesce(tp.n, 0) AS class_plays
        FROM class_catalog c LEFT JOIN tp USING (video_name) WHERE c.active),
seen AS (SELECT DISTINCT user_id, video_name FROM known WHERE video_name IS NOT NULL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY class_plays DESC, class_id) AS INTEGER)
         AS rank, class_id, class_plays
FROM fav JOIN cls USING (rhythm)
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = fav.user_id AND s.video_name = cls.video_name)
QUALIFY rank <= 5
"""


BEFORE_RECOMMENDER = dt.date(2024, 3, 4), dt.date(2024, 4, 17)
SINCE_RECOMMENDER = dt.date(2024, 4, 18), dt.date(2024, 6, 1)


def returning_members_by_country(spark: SparkSession, tables_dir: str, first: tuple = BEFORE_RECOMMENDER,
                                 second: tuple = SINCE_RECOMMENDER) -> DataFrame:
    """Members per country active before the recommender, since then, in both periods and in either.

    Writes a small user sketch for every date, hour and country, and answers from those alone.
    """
    stored = materialize(approximate.user_sketches(plays(spark, tables_dir)), f"{run_dir(spark, 'user_sketches')}/sketches")
    return approximate.returning_users(stored, first, second)


# The exact numbers of users, which the sketches estimate.
RETURNING_MEMBERS_BY_COUNTRY_SQL = PLAYS_CTE + r"""
, active AS (SELECT DISTINCT lower(regexp_replace(user_country, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS country, user_id,
                    event_date <= DATE '2024-04-17' AS early
             FROM ingested WHERE user_id IS NOT NULL AND event_date BETWEEN DATE '2024-03-04' AND DATE '2024-06-01'),
member AS (SELECT country, user_id, bool_or(early) AS early, bool_or(NOT early) AS late FROM active GROUP BY ALL)
SELECT country, count(*) FILTER (WHERE early) AS first_users, count(*) FILTER (WHERE late) AS second_users,
       count(*) FILTER (WHERE early AND late) AS both_users, count(*) AS either_users
FROM member GROUP BY country
"""
