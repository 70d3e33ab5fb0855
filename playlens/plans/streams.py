"""Streaming plans: each runs its job over the table as a stream until caught up.

The plan starts the job with an available-now trigger in a fresh folder
under the shared checkpoint folder, waits for it to catch up and returns
the job's result table. The same jobs run continuously with
``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import sessions
from playlens.plans.plays import PLAYS_CTE
from playlens.sources.schemas import APP_EVENTS, REC_CLICKS, REC_IMPRESSIONS, VIDEO_WATCHED
from playlens.sources.tables import read_table, table_path
from playlens.sources.workspace import run_dir
from playlens.streaming import jobs
from playlens.streaming.sources import read_stream


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def incremental_play_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw play export as a stream into the typed play table."""
    out = run_dir(spark, "incremental_play_load")
    stream = read_stream(spark, table_path(tables_dir, "video_watched"), VIDEO_WATCHED)
    _wait(jobs.incremental_play_load(stream, f"{out}/plays", f"{out}/quarantine", f"{out}/checkpoint"))
    return jobs.read_play_table(spark, f"{out}/plays")


def stream_play_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily plays, users and mean watched fraction kept current from the play stream."""
    out = run_dir(spark, "stream_play_daily_stats")
    stream = read_stream(spark, table_path(tables_dir, "video_watched"), VIDEO_WATCHED)
    _wait(jobs.play_daily_stats(stream, f"{out}/plays", f"{out}/quarantine", f"{out}/stats", f"{out}/checkpoint"))
    return jobs.read_play_daily_stats(spark, f"{out}/stats")


STREAM_PLAY_DAILY_STATS_SQL = PLAYS_CTE + """
SELECT event_date, count(*) AS plays, count(DISTINCT user_id) AS users, avg(video_watched_percentage) AS avg_watched
FROM ingested WHERE event_date IS NOT NULL GROUP BY event_date
"""


def app_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the analytics feed as a stream into the clean event table."""
    out = run_dir(spark, "app_event_ingest")
    stream = read_stream(spark, table_path(tables_dir, "app_events"), APP_EVENTS)
    _wait(jobs.app_event_ingest(stream, f"{out}/events", f"{out}/checkpoint"))
    return jobs.read_app_events(spark, f"{out}/events")


APP_EVENT_INGEST_SQL = """
SELECT DISTINCT event_id, upper(trim(event_name)) AS event_name, CAST(event_time AS DATE) AS event_date, user_id,
       event_time, received_at, platform, video_name, properties
FROM app_events
"""


def stream_daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per day and name from the analytics stream; very late events set aside."""
    out = run_dir(spark, "stream_daily_event_counts")
    stream = read_stream(spark, table_path(tables_dir, "app_events"), APP_EVENTS)
    _wait(jobs.daily_event_counts(stream, f"{out}/counts", f"{out}/too_late", f"{out}/checkpoint"))
    return jobs.read_daily_event_counts(spark, f"{out}/counts")


STREAM_DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, upper(trim(event_name)) AS event_name, count(DISTINCT event_id) AS events
FROM app_events WHERE received_at <= event_time + INTERVAL 48 HOUR GROUP BY 1, 2
"""


def stream_hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active users and events per device-time hour from the analytics stream."""
    out = run_dir(spark, "stream_hourly_active_users")
    stream = read_stream(spark, table_path(tables_dir, "app_events"), APP_EVENTS)
    _wait(jobs.hourly_active_users(stream, f"{out}/hours", f"{out}/checkpoint"))
    return jobs.read_hourly_active_users(spark, f"{out}/hours")


STREAM_HOURLY_ACTIVE_USERS_SQL = """
SELECT date_trunc('hour', event_time) AS hour_start, count(DISTINCT user_id) AS active_users,
       count(DISTINCT event_id) AS events
FROM app_events WHERE user_id IS NOT NULL GROUP BY 1
"""


def stream_error_rate_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly share of error events per platform from the analytics stream."""
    out = run_dir(spark, "stream_error_rate_by_platform")
    stream = read_stream(spark, table_path(tables_dir, "app_events"), APP_EVENTS)
    _wait(jobs.error_rate_by_platform(stream, f"{out}/rates", f"{out}/checkpoint"))
    return jobs.read_error_rate_by_platform(spark, f"{out}/rates")


STREAM_ERROR_RATE_BY_PLATFORM_SQL = """
WITH e AS (SELECT DISTINCT event_id, date_trunc('hour', event_time) AS h, platform, upper(trim(event_name)) AS n
           FROM app_events)
SELECT h AS hour_start, platform, count(*) AS events, count(*) FILTER (WHERE n = 'ERROR') AS errors,
       CAST(count(*) FILTER (WHERE n = 'ERROR') AS DOUBLE) / count(*) AS error_rate
FROM e GROUP BY 1, 2
"""


def stream_ctr_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly click-through rate from the impression and click streams (30-minute window)."""
    out = run_dir(spark, "stream_ctr_by_hour")
    imps = read_stream(spark, table_path(tables_dir, "rec_impressions"), REC_IMPRESSIONS)
    clicks = read_stream(spark, table_path(tables_dir, "rec_clicks"), REC_CLICKS)
    _wait(jobs.ctr_by_hour(imps, clicks, f"{out}/ctr", f"{out}/checkpoint"))
    return jobs.read_ctr_by_hour(spark, f"{out}/ctr")


STREAM_CTR_BY_HOUR_SQL = """
WITH i AS (SELECT DISTINCT impression_id, served_at FROM rec_impressions),
k AS (SELECT DISTINCT i.impression_id FROM i JOIN rec_clicks c ON c.impression_id = i.impression_id
      AND c.clicked_at >= i.served_at AND c.clicked_at <= i.served_at + INTERVAL 30 MINUTE)
SELECT date_trunc('hour', served_at) AS hour_start, count(*) AS impressions, count(k.impression_id) AS clicked,
       CAST(count(k.impression_id) AS DOUBLE) / count(*) AS ctr
FROM i LEFT JOIN k USING (impression_id) GROUP BY 1
"""


def stream_sessionize_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of app activity separated by more than 30 idle minutes, kept by a stream."""
    out = run_dir(spark, "stream_sessionize_app_events")
    stream = read_stream(spark, table_path(tables_dir, "app_events"), APP_EVENTS)
    _wait(jobs.sessionize_stream(stream, f"{out}/events", f"{out}/sessions", f"{out}/checkpoint"))
    return jobs.read_sessions(spark, f"{out}/sessions")


_SESSIONS_CTE = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_time, platform FROM app_events WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) IS NULL
                       OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id)
                          > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk FROM e),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS sid FROM g),
sessions AS (
  SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
         CAST(epoch_us(max(event_time)) - epoch_us(min(event_time)) AS DOUBLE) / 1e6 AS duration_seconds,
         count(DISTINCT platform) AS platforms
  FROM s GROUP BY user_id, sid
)"""

STREAM_SESSIONIZE_APP_EVENTS_SQL = _SESSIONS_CTE + "\nSELECT * FROM sessions"


def session_stats_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily session volume, mean events and mean length of sessions (sessions computed in batch)."""
    return sessions.session_stats_daily(sessions.sessionize(read_table(spark, tables_dir, "app_events")))


SESSION_STATS_DAILY_SQL = _SESSIONS_CTE + """
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
       avg(events) AS mean_events, avg(duration_seconds) AS mean_duration_seconds,
       count(*) FILTER (WHERE events = 1) AS single_event_sessions
FROM sessions GROUP BY 1
"""

INCREMENTAL_PLAY_LOAD_SQL = PLAYS_CTE + "\nSELECT * FROM ingested"
