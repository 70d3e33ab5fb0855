"""Reports that join plays with the class catalogue, and members' taste in music styles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import catalog, forecast, preferences, recommendations, uplift
from playlens.plans.plays import PLAYS_CTE, plays
from playlens.sources.tables import read_table


def plays_with_catalog_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play with its catalogue class and instructor, despite padded or re-cased titles."""
    return catalog.match_catalog(plays(spark, tables_dir), read_table(spark, tables_dir, "class_catalog"))


_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _title(c: str) -> str:
    return f"lower(regexp_replace({c}, '^{_SPACE}|{_SPACE}$', '', 'g'))"


_MATCHED_CTE = PLAYS_CTE + f"""
, classes AS (
  SELECT DISTINCT {_title('video_name')} AS title, video_length_min AS length, class_id, instructor_code FROM class_catalog
), ordered AS (
  SELECT i.event_id, c.class_id, c.instructor_code,
         row_number() OVER (PARTITION BY i.event_id ORDER BY coalesce(c.length = i.video_length_min, false) DESC,
                            c.class_id, c.instructor_code NULLS FIRST) AS choice,
         count(DISTINCT c.class_id) OVER (PARTITION BY i.event_id) AS matching_classes
  FROM ingested i JOIN classes c ON c.title = {_title('i.video_name')} AND c.class_id IS NOT NULL
), matched AS (
  SELECT i.event_id, i.event_date, i.user_id, i.video_name, i.video_watched_percentage, i.video_rating,
         o.class_id, o.instructor_code, coalesce(o.matching_classes, 0) AS matching_classes
  FROM ingested i LEFT JOIN (SELECT * FROM ordered WHERE choice = 1) o USING (event_id)
)"""

PLAYS_WITH_CATALOG_CLASS_SQL = _MATCHED_CTE + "\nSELECT * FROM matched"


def instructor_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, distinct members, completion rate and mean rating of every instructor."""
    return catalog.instructor_performance(plays_with_catalog_class(spark, tables_dir),
                                          read_table(spark, tables_dir, "class_catalog"))


INSTRUCTOR_PERFORMANCE_SQL = _MATCHED_CTE + """
SELECT n.instructor_code, count(m.event_id) AS plays, count(DISTINCT m.user_id) AS users,
       count(*) FILTER (WHERE m.video_watched_percentage >= 1) / nullif(count(m.video_watched_percentage), 0)
         AS completion_rate,
       avg(m.video_rating) AS mean_rating
FROM (SELECT DISTINCT instructor_code FROM class_catalog WHERE instructor_code IS NOT NULL) n
LEFT JOIN matched m USING (instructor_code) GROUP BY n.instructor_code
"""


def rhythm_preference_shift(spark: SparkSession, tables_dir: str, split_date: dt.date = dt.date(2024, 4, 18)) -> DataFrame:
    """Each member's share of plays per music style before and after the recommender went live."""
    return preferences.rhythm_shift(plays(spark, tables_dir), split_date)


RHYTHM_PREFERENCE_SHIFT_SQL = PLAYS_CTE + """
, pairs AS (
  SELECT user_id, class_rhythms AS rhythm, count(*) FILTER (WHERE event_date < DATE '2024-04-18') AS b,
         count(*) FILTER (WHERE event_date >= DATE '2024-04-18') AS c
  FROM ingested WHERE user_id IS NOT NULL AND event_date IS NOT NULL AND class_rhythms IS NOT NULL
  GROUP BY user_id, class_rhythms
), members AS (
  SELECT user_id, nullif(sum(b), 0) AS tb, nullif(sum(c), 0) AS tc, sum(b * b) AS sb, sum(c * c) AS sc
  FROM pairs GROUP BY user_id
)
SELECT user_id, rhythm, b AS baseline_plays, c AS current_plays, b / tb AS baseline_share, c / tc AS current_share,
       sb / (tb * tb) AS baseline_concentration, sc / (tc * tc) AS current_concentration
FROM pairs JOIN members USING (user_id)
"""


def recommendation_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of the classes members watched that had been recommended to them in the week before."""
    return recommendations.recommendation_recall(plays_with_catalog_class(spark, tables_dir),
                                                 read_table(spark, tables_dir, "rec_impressions"))


RECOMMENDATION_RECALL_SQL = _MATCHED_CTE + """
, watched AS (
  SELECT DISTINCT event_date, user_id, class_id FROM matched
  WHERE event_date IS NOT NULL AND user_id IS NOT NULL AND class_id IS NOT NULL
), judged AS (
  SELECT event_date, EXISTS (SELECT 1 FROM rec_impressions r WHERE r.user_id = w.user_id AND r.class_id = w.class_id
                             AND CAST(r.served_at AS DATE) BETWEEN w.event_date - 7 AND w.event_date - 1) AS hit
  FROM watched w
)
SELECT event_date, count(*) AS watched, count(*) FILTER (WHERE hit) AS recommended,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS recall
FROM judged GROUP BY event_date
"""


def recommendation_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays of recommended classes after against before, relative to classes not recommended, per model version."""
    return uplift.recommendation_uplift(plays_with_catalog_class(spark, tables_dir),
                                        read_table(spark, tables_dir, "rec_impressions"))


RECOMMENDATION_UPLIFT_SQL = _MATCHED_CTE + """
, known AS (
  SELECT * FROM matched WHERE event_date IS NOT NULL AND user_id IS NOT NULL AND class_id IS NOT NULL
), played AS (
  SELECT DISTINCT user_id, class_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM known
), served AS (
  SELECT DISTINCT model_version, user_id, class_id, CAST(date_trunc('week', served_at) AS DATE) AS week FROM rec_impressions
), weeks AS (
  SELECT DISTINCT model_version, week FROM served, (SELECT min(event_date) AS a, max(event_date) AS z FROM known)
  WHERE week - 7 >= a AND week + 13 <= z
), shown AS (
  SELECT model_version, count(*) AS shown, count(b.week) AS shown_before, count(a.week) AS shown_after
  FROM weeks JOIN served s USING (model_version, week)
  LEFT JOIN played b ON b.user_id = s.user_id AND b.class_id = s.class_id AND b.week = week - 7
  LEFT JOIN played a ON a.user_id = s.user_id AND a.class_id = s.class_id AND a.week = week + 7
  GROUP BY model_version
), sides AS (
  SELECT user_id, class_id, week + 7 AS week, 1 AS before FROM played
  UNION ALL SELECT user_id, class_id, week - 7, 0 FROM played
), other AS (
  SELECT model_version, count(*) FILTER (WHERE before = 1) AS other_before, count(*) FILTER (WHERE before = 0) AS other_after
  FROM weeks JOIN (SELECT * FROM sides ANTI JOIN served USING (user_id, class_id, week)) USING (week) GROUP BY model_version
)
SELECT model_version, shown, shown_before, shown_after, coalesce(other_before, 0) AS other_before,
       coalesce(other_after, 0) AS other_after,
       (shown_after / nullif(shown_before, 0)) / nullif(other_after / nullif(other_before, 0), 0) AS lift
FROM shown LEFT JOIN other USING (model_version)
"""


def play_demand_forecast(spark: SparkSession, tables_dir: str, split_date: dt.date = dt.date(2024, 5, 15)) -> DataFrame:
    """Expected plays of every catalogue class on each of the 14 days from the split date, beside the actual ones."""
    return forecast.play_demand_forecast(plays_with_catalog_class(spark, tables_dir), split_date)


PLAY_DEMAND_FORECAST_SQL = _MATCHED_CTE + """
, daily AS (
  SELECT class_id, event_date, DATE '2024-05-15' - event_date AS days_ago, count(*) AS plays
  FROM matched WHERE event_date IS NOT NULL AND class_id IS NOT NULL GROUP BY class_id, event_date
), levels AS (
  SELECT class_id, sum(plays * 0.5 ** ((days_ago - 1) / 14.0)) / list_sum([0.5 ** (d / 14.0) FOR d IN range(max(days_ago))]) AS level
  FROM daily WHERE days_ago > 0 GROUP BY class_id
), totals AS (
  SELECT event_date, sum(plays) AS plays FROM daily WHERE days_ago BETWEEN 1 AND 56 GROUP BY event_date
), factors AS (
  SELECT isodow(event_date) AS weekday, avg(plays) / avg(avg(plays)) OVER () AS factor FROM totals GROUP BY 1
), asked AS (
  SELECT class_id, level, DATE '2024-05-15' + CAST(d AS INTEGER) AS forecast_date FROM levels, range(14) t(d)
)
SELECT class_id, forecast_date, level * coalesce(factor, 1) AS forecast_plays, coalesce(plays, 0) AS actual_plays
FROM asked LEFT JOIN factors ON weekday = isodow(forecast_date)
LEFT JOIN (SELECT class_id, event_date AS forecast_date, plays FROM daily) USING (class_id, forecast_date)
"""
