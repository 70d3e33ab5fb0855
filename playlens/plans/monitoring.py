"""Recommender monitoring dashboard: business, model and feed-health metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import click_model, content, monitoring, recommendations, segments, uncertainty
from playlens.plans.plays import PLAYS_CTE, plays
from playlens.sources.tables import read_table
from playlens.sources.workspace import materialize, run_dir

# Date the recommender went live: the default split between baseline and current periods.
SPLIT_DATE = dt.date(2024, 4, 18)

# Play columns compared between periods by the all-columns drift check.
DRIFT_COLUMNS = ["video_watched_percentage", "video_length_min", "event_hour", "class_rhythms", "user_country"]


def engagement_vs_baseline(spark: SparkSession, tables_dir: str, split_date=SPLIT_DATE) -> DataFrame:
    """Mean watched fraction before and from the split date, and the change in points."""
    return monitoring.engagement_vs_baseline(plays(spark, tables_dir), split_date)


ENGAGEMENT_VS_BASELINE_SQL = PLAYS_CTE + """
SELECT DATE '2024-04-18' AS split_date,
       avg(video_watched_percentage) FILTER (WHERE event_date < DATE '2024-04-18') AS baseline_mean_watched,
       avg(video_watched_percentage) FILTER (WHERE event_date >= DATE '2024-04-18') AS current_mean_watched,
       (avg(video_watched_percentage) FILTER (WHERE event_date >= DATE '2024-04-18')
        - avg(video_watched_percentage) FILTER (WHERE event_date < DATE '2024-04-18')) * 100 AS diff_points
FROM ingested
"""


def churn_rate(spark: SparkSession, tables_dir: str, period_days: int = 7) -> DataFrame:
    """Share of users active in a complete period who do not play in the next one."""
    return monitoring.churn_rate(plays(spark, tables_dir), period_days)


_CHURN_CTE = PLAYS_CTE + """
, known AS (SELECT user_id, event_date FROM ingested WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
b AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM known),
up AS (SELECT DISTINCT user_id, CAST(floor(datediff('day', b.lo, event_date) / 7) AS INTEGER) AS p FROM known, b),
flags AS (
  SELECT u.user_id, u.p, b.lo + CAST(7 * u.p AS INTEGER) AS period_start,
         NOT EXISTS (SELECT 1 FROM up n WHERE n.user_id = u.user_id AND n.p = u.p + 1) AS churned
  FROM up u, b
  WHERE b.lo + CAST(7 * (u.p + 2) - 1 AS INTEGER) <= b.hi
)"""

_CHURN_RATES_CTE = _CHURN_CTE + """
, periods AS (
  SELECT b.lo + CAST(7 * i AS INTEGER) AS period_start
  FROM b, range(CAST(floor((datediff('day', b.lo, b.hi) + 1) / 7) - 1 AS BIGINT)) t(i)
), rates AS (
  SELECT period_start, count(f.user_id) AS active_users, count(*) FILTER (WHERE f.churned) AS churned_users
  FROM periods LEFT JOIN flags f USING (period_start) GROUP BY period_start
)"""

CHURN_RATE_SQL = _CHURN_RATES_CTE + """
SELECT *, CAST(churned_users AS DOUBLE) / nullif(active_users, 0) AS churn_rate FROM rates
"""


def churn_vs_baseline(spark: SparkSession, tables_dir: str, split_date=SPLIT_DATE, period_days: int = 7) -> DataFrame:
    """Churn since the recommender went live against the baseline before it, in points."""
    return monitoring.churn_vs_baseline(plays(spark, tables_dir), split_date, period_days)


CHURN_VS_BASELINE_SQL = _CHURN_RATES_CTE + """
, sides AS (
  SELECT CAST(sum(churned_users) FILTER (WHERE period_start + 14 <= DATE '2024-04-18') AS DOUBLE)
         / nullif(sum(active_users) FILTER (WHERE period_start + 14 <= DATE '2024-04-18'), 0) AS baseline_churn,
         CAST(sum(churned_users) FILTER (WHERE period_start >= DATE '2024-04-18') AS DOUBLE)
         / nullif(sum(active_users) FILTER (WHERE period_start >= DATE '2024-04-18'), 0) AS current_churn
  FROM rates
)
SELECT DATE '2024-04-18' AS split_date, *, (current_churn - baseline_churn) * 100 AS diff_points FROM sides
"""


def churn_by_plan(spark: SparkSession, tables_dir: str, period_days: int = 7) -> DataFrame:
    """Churn per complete period and subscription plan (null plan for unknown members)."""
    members = read_table(spark, tables_dir, "members")
    df = monitoring.churn_by_attribute(plays(spark, tables_dir), members, "plan", period_days)
    return df.select("period_start", "plan", "active_users", "churned_users", "churn_rate")


CHURN_BY_PLAN_SQL = _CHURN_CTE + """
SELECT period_start, m.plan, count(*) AS active_users, count(*) FILTER (WHERE churned) AS churned_users,
       CAST(count(*) FILTER (WHERE churned) AS DOUBLE) / count(*) AS churn_rate
FROM flags f LEFT JOIN members m USING (user_id) GROUP BY period_start, m.plan
"""


def event_volume_vs_baseline(spark: SparkSession, tables_dir: str, split_date=SPLIT_DATE,
                             days: int = 45) -> DataFrame:
    """App events in the 45 days from the split date against the 45 days before it."""
    return monitoring.event_volume_vs_baseline(read_table(spark, tables_dir, "app_events"), split_date, days)


EVENT_VOLUME_VS_BASELINE_SQL = """
WITH e AS (SELECT DISTINCT event_id, CAST(event_time AS DATE) AS d FROM app_events),
c AS (SELECT count(*) FILTER (WHERE d >= DATE '2024-04-18' - 45 AND d < DATE '2024-04-18') AS b,
             count(*) FILTER (WHERE d >= DATE '2024-04-18' AND d < DATE '2024-04-18' + 45) AS c FROM e)
SELECT DATE '2024-04-18' AS split_date, b AS baseline_events, c AS current_events,
       CAST(c - b AS DOUBLE) / nullif(b, 0) AS relative_change
FROM c
"""


def recommendation_ctr(spark: SparkSession, tables_dir: str, target: float = 0.15) -> DataFrame:
    """Click-through rate of recommendation impressions against a 15% target."""
    return recommendations.recommendation_ctr(read_table(spark, tables_dir, "rec_impressions"),
                                              read_table(spark, tables_dir, "rec_clicks"), target)


RECOMMENDATION_CTR_SQL = """
WITH i AS (SELECT DISTINCT impression_id FROM rec_impressions),
k AS (SELECT DISTINCT impression_id FROM rec_clicks),
c AS (SELECT count(*) AS impressions, count(k.impression_id) AS clicked_impressions
      FROM i LEFT JOIN k USING (impression_id))
SELECT impressions, clicked_impressions, CAST(clicked_impressions AS DOUBLE) / nullif(impressions, 0) AS ctr,
       0.15 AS target, CAST(clicked_impressions AS DOUBLE) / nullif(impressions, 0) >= 0.15 AS meets_target
FROM c
"""


def ctr_by_position_and_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate per model version and slate position."""
    return recommendations.ctr_by_position_and_model(read_table(spark, tables_dir, "rec_impressions"),
                                                     read_table(spark, tables_dir, "rec_clicks"))


CTR_BY_POSITION_AND_MODEL_SQL = """
WITH i AS (SELECT impression_id, any_value(model_version) AS model_version,
                  any_value(slate_position) AS slate_position FROM rec_impressions GROUP BY impression_id),
k AS (SELECT DISTINCT impression_id FROM rec_clicks)
SELECT model_version, slate_position, count(*) AS impressions, count(k.impression_id) AS clicked,
       CAST(count(k.impression_id) AS DOUBLE) / count(*) AS ctr
FROM i LEFT JOIN k USING (impression_id) GROUP BY 1, 2
"""


def rec_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks matched to their impressions; unmatched clicks go to a side table."""
    attributed, unmatched = recommendations.attribute_clicks(read_table(spark, tables_dir, "rec_impressions"),
                                                             read_table(spark, tables_dir, "rec_clicks"))
    unmatched.write.mode("errorifexists").parquet(f"{run_dir(spark, 'rec_click_attribution')}/unmatched_clicks")
    return attributed


REC_CLICK_ATTRIBUTION_SQL = """
WITH i AS (SELECT DISTINCT impression_id, user_id, class_id, slate_position, model_version, served_at
           FROM rec_impressions),
k AS (SELECT impression_id, min(clicked_at) AS first_click_at, count(*) AS clicks FROM rec_clicks GROUP BY 1)
SELECT i.impression_id, user_id, class_id, slate_position, model_version, served_at, first_click_at, clicks,
       CAST(epoch_us(first_click_at) - epoch_us(served_at) AS DOUBLE) / 1e6 AS seconds_to_click
FROM i JOIN k USING (impression_id)
"""


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per serving day, the share of active catalogue classes recommended at least once."""
    return recommendations.catalog_coverage(read_table(spark, tables_dir, "rec_impressions"),
                                            read_table(spark, tables_dir, "class_catalog"))


CATALOG_COVERAGE_SQL = """
WITH cat AS (SELECT DISTINCT class_id FROM class_catalog WHERE active),
n AS (SELECT count(*) AS size FROM cat),
shown AS (SELECT DISTINCT CAST(served_at AS DATE) AS served_date, class_id FROM rec_impressions)
SELECT served_date, count(cat.class_id) AS recommended_classes, max(n.size) AS catalog_size,
       CAST(count(cat.class_id) AS DOUBLE) / nullif(max(n.size), 0) AS coverage
FROM shown LEFT JOIN cat USING (class_id), n GROUP BY served_date
"""


def data_drift_psi(spark: SparkSession, tables_dir: str, split_date=SPLIT_DATE, alert: float = 0.2) -> DataFrame:
    """Population stability index of the watched fraction between the periods."""
    return monitoring.data_drift_psi(plays(spark, tables_dir), split_date, alert)


_PSI_TAIL = """
, tot AS (SELECT column_name, sum(b) AS bt, sum(c) AS ct FROM counts GROUP BY column_name),
terms AS (
  SELECT column_name, bt, ct,
         (greatest(CAST(c AS DOUBLE) / nullif(ct, 0), 0.000001) - greatest(CAST(b AS DOUBLE) / nullif(bt, 0), 0.000001))
         * ln(greatest(CAST(c AS DOUBLE) / nullif(ct, 0), 0.000001)
              / greatest(CAST(b AS DOUBLE) / nullif(bt, 0), 0.000001)) AS t
  FROM counts JOIN tot USING (column_name)
), psi AS (
  SELECT column_name, max(bt) AS baseline_rows, max(ct) AS current_rows,
         CASE WHEN max(bt) > 0 AND max(ct) > 0 THEN sum(t) END AS psi
  FROM terms GROUP BY column_name
)"""

DATA_DRIFT_PSI_SQL = PLAYS_CTE + """
, counts AS (
  SELECT 'x' AS column_name, CASE WHEN video_watched_percentage IS NOT NULL
                                     THEN least(greatest(floor(video_watched_percentage * 10), 0), 9) END AS bin,
         count(*) FILTER (WHERE event_date < DATE '2024-04-18') AS b,
         count(*) FILTER (WHERE event_date >= DATE '2024-04-18') AS c
  FROM ingested WHERE event_date IS NOT NULL GROUP BY 2
)""" + _PSI_TAIL + """
SELECT CAST(coalesce(max(baseline_rows), 0) AS BIGINT) AS baseline_rows,
       CAST(coalesce(max(current_rows), 0) AS BIGINT) AS current_rows,
       max(psi) AS psi, max(psi) > 0.2 AS drift_alert
FROM (SELECT * FROM psi UNION ALL SELECT 'x', 0, 0, NULL)
"""


def drift_all_columns(spark: SparkSession, tables_dir: str, split_date=SPLIT_DATE, alert: float = 0.2) -> DataFrame:
    """Population stability index of several play columns between the periods."""
    return monitoring.drift_all_columns(plays(spark, tables_dir), split_date, DRIFT_COLUMNS, alert)


DRIFT_ALL_COLUMNS_SQL = PLAYS_CTE + """
, long AS (
  SELECT event_date, 'video_watched_percentage' AS column_name,
         CASE WHEN video_watched_percentage IS NOT NULL
              THEN CAST(least(greatest(floor(video_watched_percentage * 10), 0), 9) AS VARCHAR) END AS bin FROM ingested
  UNION ALL SELECT event_date, 'video_length_min', CAST(video_length_min AS VARCHAR) FROM ingested
  UNION ALL SELECT event_date, 'event_hour', CAST(event_hour AS VARCHAR) FROM ingested
  UNION ALL SELECT event_date, 'class_rhythms', class_rhythms FROM ingested
  UNION ALL SELECT event_date, 'user_country', user_country FROM ingested
), counts AS (
  SELECT column_name, bin, count(*) FILTER (WHERE event_date < DATE '2024-04-18') AS b,
         count(*) FILTER (WHERE event_date >= DATE '2024-04-18') AS c
  FROM long WHERE event_date IS NOT NULL GROUP BY 1, 2
)""" + _PSI_TAIL + """
SELECT column_name, psi, psi > 0.2 AS drift_alert FROM psi
"""


def daily_event_consistency(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Events per day and event name over the last seven days of the analytics feed."""
    return monitoring.daily_event_consistency(read_table(spark, tables_dir, "app_events"), days)


DAILY_EVENT_CONSISTENCY_SQL = """
WITH e AS (SELECT DISTINCT event_id, upper(trim(event_name)) AS event_name, CAST(event_time AS DATE) AS d
           FROM app_events),
last AS (SELECT max(d) AS hi FROM e),
w AS (SELECT e.* FROM e, last WHERE d > last.hi - 7),
names AS (SELECT DISTINCT event_name FROM w),
days AS (SELECT CAST(last.hi - CAST(k AS INTEGER) AS DATE) AS event_date FROM last, range(0, 7) t(k))
SELECT days.event_date, names.event_name, count(w.event_id) AS events
FROM days CROSS JOIN names LEFT JOIN w ON w.d = days.event_date AND w.event_name = names.event_name
GROUP BY 1, 2
"""


def engagement_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and users in the abandoned, low, medium and complete consumption bands."""
    return content.engagement_distribution(plays(spark, tables_dir))


_BANDS_SQL = """
bands AS (SELECT * FROM (VALUES ('Abandoned (0%)', 1), ('Low (1-50%)', 2), ('Medium (51-99%)', 3),
                                ('Complete (100%)', 4)) t(band, band_order)),
tagged AS (
  SELECT *, CASE WHEN video_watched_percentage = 0 THEN 1
                 WHEN video_watched_percentage > 0 AND video_watched_percentage <= 0.5 THEN 2
                 WHEN video_watched_percentage > 0.5 AND video_watched_percentage < 1 THEN 3
                 WHEN video_watched_percentage = 1 THEN 4 END AS bo
  FROM ingested
)"""

ENGAGEMENT_DISTRIBUTION_SQL = PLAYS_CTE + ", " + _BANDS_SQL + """
SELECT band, CAST(band_order AS INTEGER) AS band_order, count(t.bo) AS plays, count(DISTINCT t.user_id) AS users
FROM bands LEFT JOIN tagged t ON t.bo = bands.band_order GROUP BY 1, 2
"""


def engagement_distribution_shift(spark: SparkSession, tables_dir: str, split_date=SPLIT_DATE) -> DataFrame:
    """Plays and shares per consumption band before and after the split date."""
    return monitoring.engagement_distribution_shift(plays(spark, tables_dir), split_date)


ENGAGEMENT_DISTRIBUTION_SHIFT_SQL = PLAYS_CTE + ", " + _BANDS_SQL + """
, c AS (
  SELECT band, band_order,
         count(t.bo) FILTER (WHERE t.event_date < DATE '2024-04-18') AS baseline_plays,
         count(t.bo) FILTER (WHERE t.event_date >= DATE '2024-04-18') AS current_plays
  FROM bands LEFT JOIN tagged t ON t.bo = bands.band_order AND t.event_date IS NOT NULL GROUP BY 1, 2
)
SELECT band, CAST(band_order AS INTEGER) AS band_order, baseline_plays, current_plays,
       CAST(baseline_plays AS DOUBLE) / nullif(sum(baseline_plays) OVER (), 0) AS baseline_share,
       CAST(current_plays AS DOUBLE) / nullif(sum(current_plays) OVER (), 0) AS current_share,
       CAST(current_plays AS DOUBLE) / nullif(sum(current_plays) OVER (), 0)
         - CAST(baseline_plays AS DOUBLE) / nullif(sum(baseline_plays) OVER (), 0) AS share_change
FROM c
"""


def age_segment_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant weekly activity level of the users in each age band."""
    return segments.age_segment_activity(plays(spark, tables_dir))


_SEGMENT_CTE = PLAYS_CTE + """
, pu AS (
  SELECT user_id, count(*) AS plays, count(DISTINCT CAST(date_trunc('week', event_date) AS DATE)) AS weeks,
         max(user_age) AS age, min(user_gender_identity) AS g_lo, max(user_gender_identity) AS g_hi
  FROM ingested WHERE user_id IS NOT NULL AND event_date IS NOT NULL GROUP BY user_id
), lv AS (
  SELECT *, CASE WHEN floor(plays / weeks) >= 6 THEN 'High' WHEN floor(plays / weeks) >= 3 THEN 'Medium'
                 ELSE 'Low' END AS level,
         CASE WHEN g_lo = g_hi THEN g_lo END AS gender,
         CASE WHEN age BETWEEN 18 AND 24 THEN 1 WHEN age BETWEEN 25 AND 34 THEN 2
              WHEN age BETWEEN 35 AND 49 THEN 3 WHEN age >= 50 THEN 4 END AS band_order
  FROM pu
), bands AS (SELECT * FROM (VALUES ('18-24', 1), ('25-34', 2), ('35-49', 3), ('50+', 4)) t(age_band, band_order))
"""

_DOMINANT_SQL = """CASE WHEN count(lv.user_id) > 0 THEN concat_ws('/',
         CASE WHEN count(*) FILTER (WHERE level = 'High') = greatest(count(*) FILTER (WHERE level = 'High'),
              count(*) FILTER (WHERE level = 'Medium'), count(*) FILTER (WHERE level = 'Low')) THEN 'High' END,
         CASE WHEN count(*) FILTER (WHERE level = 'Medium') = greatest(count(*) FILTER (WHERE level = 'High'),
              count(*) FILTER (WHERE level = 'Medium'), count(*) FILTER (WHERE level = 'Low')) THEN 'Medium' END,
         CASE WHEN count(*) FILTER (WHERE level = 'Low') = greatest(count(*) FILTER (WHERE level = 'High'),
              count(*) FILTER (WHERE level = 'Medium'), count(*) FILTER (WHERE level = 'Low')) THEN 'Low' END)
       END AS dominant_level"""

AGE_SEGMENT_ACTIVITY_SQL = _SEGMENT_CTE + f"""
SELECT age_band, CAST(bands.band_order AS INTEGER) AS band_order, count(lv.user_id) AS users,
       {_DOMINANT_SQL}
FROM bands LEFT JOIN lv USING (band_order) GROUP BY 1, 2
"""


def gender_age_segment_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant weekly activity level per gender identity and age band."""
    return segments.gender_age_segment_activity(plays(spark, tables_dir))


GENDER_AGE_SEGMENT_ACTIVITY_SQL = _SEGMENT_CTE + f"""
SELECT gender, age_band, CAST(bands.band_order AS INTEGER) AS band_order, count(lv.user_id) AS users,
       {_DOMINANT_SQL}
FROM lv JOIN bands USING (band_order) GROUP BY 1, 2, 3
"""


def funnel_open_to_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily users who opened the app, then started a video, then watched one."""
    return monitoring.funnel_open_to_watch(read_table(spark, tables_dir, "app_events"))


FUNNEL_OPEN_TO_WATCH_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, upper(trim(event_name)) AS n, event_time,
                  CAST(event_time AS DATE) AS d FROM app_events WHERE user_id IS NOT NULL),
o AS (SELECT user_id, d, min(event_time) AS t0 FROM e WHERE n = 'APP_OPEN' GROUP BY 1, 2),
s AS (SELECT o.user_id, o.d, min(e.event_time) AS t1 FROM o JOIN e ON e.user_id = o.user_id AND e.d = o.d
      AND e.n = 'VIDEO_STARTED' AND e.event_time >= o.t0 GROUP BY 1, 2),
w AS (SELECT DISTINCT s.user_id, s.d FROM s JOIN e ON e.user_id = s.user_id AND e.d = s.d
      AND e.n = 'VIDEO_WATCHED' AND e.event_time >= s.t1)
SELECT o.d AS event_date, count(*) AS opened, count(s.t1) AS started, count(w.user_id) AS watched
FROM o LEFT JOIN s USING (user_id, d) LEFT JOIN w USING (user_id, d) GROUP BY 1
"""


def click_to_play_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model version, clicked recommendations the member watched within 24 hours."""
    return recommendations.click_to_play_conversion(
        read_table(spark, tables_dir, "rec_impressions"), read_table(spark, tables_dir, "rec_clicks"),
        read_table(spark, tables_dir, "class_catalog"), read_table(spark, tables_dir, "app_events"))


CLICK_TO_PLAY_CONVERSION_SQL = """
WITH i AS (SELECT DISTINCT impression_id, user_id, class_id, model_version FROM rec_impressions),
k AS (SELECT impression_id, min(clicked_at) AS t FROM rec_clicks GROUP BY 1),
c AS (SELECT i.*, k.t, cat.video_name AS title FROM i JOIN k USING (impression_id)
      LEFT JOIN class_catalog cat USING (class_id)),
w AS (SELECT DISTINCT user_id, video_name, event_time FROM app_events
      WHERE upper(trim(event_name)) = 'VIDEO_WATCHED')
SELECT model_version, count(*) AS clicked,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM w WHERE w.user_id = c.user_id AND w.video_name = c.title
                                      AND w.event_time >= c.t AND w.event_time <= c.t + INTERVAL 24 HOUR))
         AS converted,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM w WHERE w.user_id = c.user_id AND w.video_name = c.title
                                      AND w.event_time >= c.t AND w.event_time <= c.t + INTERVAL 24 HOUR))
            AS DOUBLE) / count(*) AS conversion_rate
FROM c GROUP BY model_version
"""


# Numeric inputs of the recommender that are watched for drift.
DRIFT_INPUTS = ["event_hour", "user_age", "user_class_per_week_goal", "video_length_min", "video_watched_percentage", "video_rating"]


def weekly_input_drift(spark: SparkSession, tables_dir: str, split_date=SPLIT_DATE) -> DataFrame:
    """Drift of the recommender's numeric inputs, week by week since it went live.

    The baseline profile (bins that fit each column, and their shares) is learned once and written.
    """
    dated = plays(spark, tables_dir).where(F.col("event_date").isNotNull())
    baseline = dated.where(F.col("event_date") < F.lit(split_date))
    profile = materialize(monitoring.drift_profile(baseline, DRIFT_INPUTS), f"{run_dir(spark, 'weekly_input_drift')}/profile")
    return monitoring.weekly_drift(dated, profile, split_date)


WEEKLY_INPUT_DRIFT_SQL = PLAYS_CTE + """
, v AS (""" + " UNION ALL ".join(
    f"SELECT event_date, '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM ingested WHERE event_date IS NOT NULL" for c in DRIFT_INPUTS) + f"""),
base AS (SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) AS r, count(*) OVER (PARTITION BY column_name) AS n
         FROM v WHERE event_date < DATE '{SPLIT_DATE}' AND x IS NOT NULL),
edge AS (SELECT DISTINCT column_name, min(x) AS e FROM base, range(1, 10) t(i) WHERE r * 10 >= i * n GROUP BY column_name, i),
binned AS (SELECT v.*, CASE WHEN x IS NULL THEN -1 ELSE (SELECT count(*) FROM edge WHERE edge.column_name = v.column_name AND e < x) END AS bin
           FROM v),
b AS (SELECT column_name, bin, count(*) AS b FROM binned WHERE event_date < DATE '{SPLIT_DATE}' GROUP BY 1, 2),
c AS (SELECT column_name, bin, CAST(DATE '{SPLIT_DATE}' + CAST(datediff('day', DATE '{SPLIT_DATE}', event_date) // 7 * 7 AS INTEGER) AS DATE) AS week_start,
             count(*) AS c
      FROM binned WHERE event_date >= DATE '{SPLIT_DATE}' GROUP BY ALL),
week AS (SELECT column_name, week_start, sum(c) AS rows FROM c GROUP BY ALL),
bins AS (SELECT DISTINCT column_name, bin FROM binned),
share AS (SELECT week.*, greatest(coalesce(b, 0) / (SELECT sum(b) FROM b t WHERE t.column_name = week.column_name), 0.000001) AS p,
                 greatest(coalesce(c, 0) / rows, 0.000001) AS q
          FROM week JOIN bins USING (column_name) LEFT JOIN b USING (column_name, bin) LEFT JOIN c USING (column_name, bin, week_start))
SELECT week_start, column_name, CAST(any_value(rows) AS BIGINT) AS rows, sum((q - p) * ln(q / p)) AS psi, sum((q - p) * ln(q / p)) > 0.2 AS drift_alert
FROM share GROUP BY week_start, column_name
"""


def event_feed_anomalies(spark: SparkSession, tables_dir: str, first_date: str = "2024-03-04", last_date: str = "2024-06-01") -> DataFrame:
    """Gaps and spikes in the analytics feed: days whose count is far from what is normal for the weekday."""
    return monitoring.event_feed_anomalies(read_table(spark, tables_dir, "app_events"), first_date, last_date)


EVENT_FEED_ANOMALIES_SQL = """
WITH once AS (SELECT event_id, min(upper(trim(event_name))) AS event_name, min(CAST(event_time AS DATE)) AS event_date
              FROM app_events GROUP BY event_id),
inside AS (SELECT * FROM once WHERE event_date BETWEEN DATE '2024-03-04' AND DATE '2024-06-01'),
cell AS (SELECT CAST(d AS DATE) AS event_date, event_name
         FROM range(DATE '2024-03-04', DATE '2024-06-02', INTERVAL 1 DAY) t(d), (SELECT DISTINCT event_name FROM inside)),
daily AS (SELECT event_date, event_name, count(event_id) AS events FROM cell LEFT JOIN inside USING (event_date, event_name) GROUP BY ALL),
middle AS (SELECT event_name, dayofweek(event_date) AS w, median(events) AS expected FROM daily GROUP BY ALL),
far AS (SELECT event_name, w, greatest(median(abs(events - expected)), 1.0) AS deviation
        FROM daily JOIN middle USING (event_name) WHERE w = dayofweek(event_date) GROUP BY ALL)
SELECT event_date, event_name, events, expected, deviation,
       CASE WHEN events < expected - 5 * deviation THEN 'gap' WHEN events > expected + 5 * deviation THEN 'spike' ELSE 'normal' END AS status
FROM daily JOIN middle USING (event_name) JOIN far USING (event_name, w) WHERE w = dayofweek(event_date)
"""


def time_to_churn_curve(spark: SparkSession, tables_dir: str, idle_days: int = 7) -> DataFrame:
    """Share of members still active by days since their first play."""
    return monitoring.time_to_churn(plays(spark, tables_dir), idle_days)


TIME_TO_CHURN_CURVE_SQL = PLAYS_CTE + """
, day AS (SELECT DISTINCT user_id, event_date FROM ingested WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
pause AS (SELECT *, coalesce(lead(event_date) OVER (PARTITION BY user_id ORDER BY event_date), (SELECT max(event_date) FROM day) + 1)
                    - event_date > 7 AS idle FROM day),
life AS (SELECT min(event_date) FILTER (WHERE idle) AS gone, min(event_date) AS start, max(event_date) AS last FROM pause GROUP BY user_id),
ends AS (SELECT CAST(coalesce(gone, last) - start AS INTEGER) AS duration_days, count(gone) AS churned, count(*) - count(gone) AS censored
         FROM life GROUP BY 1),
risk AS (SELECT *, CAST(sum(churned + censored) OVER (ORDER BY duration_days DESC) AS BIGINT) AS at_risk FROM ends)
SELECT duration_days, at_risk, churned, censored, product(1 - churned / at_risk) OVER (ORDER BY duration_days) AS survival FROM risk
"""


def recommender_impact_intervals(spark: SparkSession, tables_dir: str, split_date=SPLIT_DATE, seed: int = 0) -> DataFrame:
    """Change of watching, churn and event volume since the recommender went live, each with a 95% interval."""
    return uncertainty.impact_intervals(plays(spark, tables_dir), read_table(spark, tables_dir, "app_events"), split_date, seed)


def click_position_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How visible each slate position is and how appealing each recommended class, told apart from the clicks."""
    return click_model.click_factors(recommendations.clicked_flags(
        read_table(spark, tables_dir, "rec_impressions"), read_table(spark, tables_dir, "rec_clicks")))
