"""Member-profile plans: merged table, as-of snapshot, plays with profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import erasure, segments
from playlens.operators import members as M
from playlens.plans.plays import PLAYS_CTE, plays
from playlens.sources.tables import read_table, table_path
from playlens.sources.workspace import run_dir

# Default instant of the member snapshot.
SNAPSHOT_AS_OF = dt.datetime(2024, 4, 15, 0, 0, 0)


def member_profile_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole change feed into a member table kept in a fresh folder, and return it."""
    table = M.MemberTable(spark, run_dir(spark, "member_profile_upsert"), read_table(spark, tables_dir, "members"))
    table.apply(read_table(spark, tables_dir, "member_updates"))
    return table.members()


def member_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """Member profiles as they stood at ``as_of``."""
    return M.merge_changes(read_table(spark, tables_dir, "members"),
                           read_table(spark, tables_dir, "member_updates"), as_of).select(*M.MEMBER_COLUMNS)


def plays_enriched_with_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play with the member's plan, age and weekly goal at the time of the play."""
    return M.enrich_as_of(plays(spark, tables_dir), read_table(spark, tables_dir, "members"),
                          read_table(spark, tables_dir, "member_updates"))


def _merge_sql(as_of: str | None) -> str:
    cut = f"AND changed_at <= TIMESTAMP '{as_of}'" if as_of else ""
    return f"""
WITH ch AS (
  SELECT DISTINCT change_id, user_id, op, changed_at, country, age, gender_identity,
         CASE WHEN isnan(class_per_week_goal) THEN NULL ELSE class_per_week_goal END AS class_per_week_goal, plan
  FROM member_updates WHERE true {cut}
), app AS (
  SELECT c.* FROM ch c LEFT JOIN members m USING (user_id)
  WHERE m.updated_at IS NULL OR c.changed_at > m.updated_at
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) AS r
  FROM app
), last_del AS (
  SELECT user_id, changed_at AS d_at, change_id AS d_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) AS k
    FROM app WHERE op = 'delete') WHERE k = 1
), recreated AS (
  SELECT a.user_id, min(a.changed_at) AS first_up
  FROM app a LEFT JOIN last_del d USING (user_id)
  WHERE a.op = 'upsert' AND (d.d_at IS NULL OR (a.changed_at, a.change_id) > (d.d_at, d.d_id))
  GROUP BY a.user_id
), final AS (
  SELECT r.*, d.d_at IS NOT NULL AS had_delete, rc.first_up
  FROM ranked r LEFT JOIN last_del d USING (user_id) LEFT JOIN recreated rc USING (user_id) WHERE r.r = 1
)
SELECT coalesce(m.user_id, f.user_id) AS user_id,
       CASE WHEN f.user_id IS NULL THEN m.signup_date
            WHEN f.had_delete OR m.user_id IS NULL THEN CAST(f.first_up AS DATE)
            ELSE m.signup_date END AS signup_date,
       CASE WHEN f.user_id IS NULL THEN m.country ELSE f.country END AS country,
       CASE WHEN f.user_id IS NULL THEN m.age ELSE f.age END AS age,
       CASE WHEN f.user_id IS NULL THEN m.gender_identity ELSE f.gender_identity END AS gender_identity,
       CASE WHEN f.user_id IS NULL THEN m.class_per_week_goal ELSE f.class_per_week_goal END AS class_per_week_goal,
       CASE WHEN f.user_id IS NULL THEN m.plan ELSE f.plan END AS plan,
       CASE WHEN f.user_id IS NULL THEN m.updated_at ELSE f.changed_at END AS updated_at
FROM members m FULL JOIN final f USING (user_id)
WHERE f.user_id IS NULL OR f.op = 'upsert'
"""


MEMBER_PROFILE_UPSERT_SQL = _merge_sql(None)
MEMBER_SNAPSHOT_AS_OF_SQL = _merge_sql("2024-04-15 00:00:00")


PLAYS_ENRICHED_WITH_MEMBERS_SQL = PLAYS_CTE + """
, ch AS (
  SELECT DISTINCT change_id, user_id, op, changed_at, age, plan,
         CASE WHEN isnan(class_per_week_goal) THEN NULL ELSE class_per_week_goal END AS goal
  FROM member_updates
), app AS (
  SELECT c.* FROM ch c LEFT JOIN members m USING (user_id)
  WHERE m.updated_at IS NULL OR c.changed_at > m.updated_at
), per_second AS (
  SELECT user_id, changed_at AS valid_from, op, plan, age, goal FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) AS r FROM app)
  WHERE r = 1
), timeline AS (
  SELECT user_id, TIMESTAMP '1900-01-01' AS valid_from, 'upsert' AS op, plan, age,
         CASE WHEN isnan(class_per_week_goal) THEN NULL ELSE class_per_week_goal END AS goal
  FROM members
  UNION ALL SELECT * FROM per_second
), p AS (
  SELECT *, CASE WHEN event_date IS NOT NULL
                 THEN CAST(event_date AS TIMESTAMP) + to_hours(coalesce(event_hour, 0)) END AS at
  FROM ingested
)
SELECT p.event_id, p.event_date, p.event_hour, p.user_id, p.video_name, p.video_watched_percentage,
       CASE WHEN t.op = 'upsert' THEN t.plan END AS plan,
       CASE WHEN t.op = 'upsert' THEN t.age END AS member_age,
       CASE WHEN t.op = 'upsert' THEN t.goal END AS member_goal
FROM p ASOF LEFT JOIN timeline t ON p.user_id = t.user_id AND p.at >= t.valid_from
"""


def member_preference_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity level, favourite style and intensity, completion and segment of every member with plays."""
    return segments.preference_profiles(plays(spark, tables_dir))


MEMBER_PREFERENCE_PROFILE_SQL = PLAYS_CTE + """
, known AS (SELECT *, CASE lower(trim(class_intensity)) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High' END AS level
            FROM ingested WHERE user_id IS NOT NULL),
style AS (SELECT user_id, class_rhythms AS favourite_rhythm FROM known WHERE class_rhythms IS NOT NULL GROUP BY 1, 2
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, class_rhythms) = 1),
intense AS (SELECT user_id, string_agg(level, '/' ORDER BY CASE level WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END) AS favourite_intensity
            FROM (SELECT user_id, level FROM known WHERE level IS NOT NULL GROUP BY 1, 2
                  QUALIFY rank() OVER (PARTITION BY user_id ORDER BY count(*) DESC) = 1) GROUP BY 1),
one AS (SELECT user_id, count(*) AS plays, max(event_date) AS last_date,
               CAST(count(event_date) AS DOUBLE) / nullif(count(DISTINCT date_trunc('week', event_date)), 0) AS plays_per_week,
               avg(video_watched_percentage) AS mean_watched, max(user_age) AS age,
               CASE WHEN count(DISTINCT user_gender_identity) = 1 THEN min(user_gender_identity) END AS gender
        FROM known GROUP BY 1)
SELECT user_id, plays, last_date, plays_per_week,
       CASE WHEN floor(plays_per_week) >= 6 THEN 'High' WHEN floor(plays_per_week) >= 3 THEN 'Medium' WHEN plays_per_week >= 1 THEN 'Low' END
         AS activity_level,
       mean_watched, favourite_rhythm, favourite_intensity,
       CASE WHEN age >= 50 THEN '50+' WHEN age >= 35 THEN '35-49' WHEN age >= 25 THEN '25-34' WHEN age >= 18 THEN '18-24' END AS age_band, gender
FROM one LEFT JOIN style USING (user_id) LEFT JOIN intense USING (user_id)
"""


# Every stored table with rows of members.
MEMBER_DATA = ["video_watched", "app_events", "rec_impressions", "rec_clicks", "members", "member_updates"]


def member_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all tables without the members who deleted their account, and return the counts per table."""
    tables = {name: spark.read.parquet(table_path(tables_dir, name)) for name in MEMBER_DATA}
    return erasure.erase_members(tables, run_dir(spark, "member_erasure"))



def _erased_rows_sql(name: str) -> str:
    of_hidden_impression = " OR impression_id IN (FROM hidden)" if name == "rec_clicks" else ""
    return f"SELECT '{name}' AS table_name, coalesce(user_id IN (FROM erased), false){of_hidden_impression} AS gone FROM {name}"


MEMBER_ERASURE_SQL = f"""
WITH erased AS (
  SELECT DISTINCT user_id FROM member_updates WHERE op = 'delete' AND user_id NOT IN (SELECT user_id FROM ({_merge_sql(None)}))
), hidden AS (
  SELECT impression_id FROM rec_impressions WHERE user_id IN (FROM erased)
), flags AS (
  {" UNION ALL ".join(_erased_rows_sql(name) for name in MEMBER_DATA)}
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE gone) AS rows_erased,
       count(*) FILTER (WHERE NOT gone) AS rows_left
FROM flags GROUP BY table_name
"""
