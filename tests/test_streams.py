"""Streaming jobs equal their batch definitions, with small batches, stops and restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from playlens.plans import streams
from playlens.sources.schemas import APP_EVENTS, VIDEO_WATCHED
from playlens.sources.tables import read_table
from playlens.streaming import jobs
from playlens.streaming.sources import read_stream
from tests.oracle import assert_same

CASES = {
    "incremental_play_load": (streams.incremental_play_load, streams.INCREMENTAL_PLAY_LOAD_SQL),
    "stream_play_daily_stats": (streams.stream_play_daily_stats, streams.STREAM_PLAY_DAILY_STATS_SQL),
    "app_event_ingest": (streams.app_event_ingest, streams.APP_EVENT_INGEST_SQL),
    "stream_daily_event_counts": (streams.stream_daily_event_counts, streams.STREAM_DAILY_EVENT_COUNTS_SQL),
    "stream_hourly_active_users": (streams.stream_hourly_active_users, streams.STREAM_HOURLY_ACTIVE_USERS_SQL),
    "stream_error_rate_by_platform": (streams.stream_error_rate_by_platform,
                                      streams.STREAM_ERROR_RATE_BY_PLATFORM_SQL),
    "stream_ctr_by_hour": (streams.stream_ctr_by_hour, streams.STREAM_CTR_BY_HOUR_SQL),
    "stream_sessionize_app_events": (streams.stream_sessionize_app_events,
                                     streams.STREAM_SESSIONIZE_APP_EVENTS_SQL),
    "session_stats_daily": (streams.session_stats_daily, streams.SESSION_STATS_DAILY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same(query(spark, sf001), sql, sf001)


def _arrival_files(spark, tables_dir: str, name: str, parts: int) -> str:
    """Copy a table into ``parts`` files by arrival order, as a feed would deliver it."""
    folder = tempfile.mkdtemp(prefix=f"{name}-feed-")
    df = read_table(spark, tables_dir, name)
    lo, hi = df.agg(F.min("received_at"), F.max("received_at")).first()
    step = (hi - lo) / parts
    for i in range(parts):
        a, b = lo + step * i, lo + step * (i + 1)
        cond = (F.col("received_at") >= F.lit(a)) & ((F.col("received_at") < F.lit(b)) if i < parts - 1
                                                     else F.lit(True))
        df.where(cond).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return folder


def test_play_load_survives_restarts_and_small_batches(spark, sf001):
    feed = _arrival_files(spark, sf001, "video_watched", 6)
    out = tempfile.mkdtemp(prefix="play-load-")
    for _ in range(3):  # stop after each run, restart from the same checkpoint
        stream = read_stream(spark, f"{feed}/*", VIDEO_WATCHED, max_files_per_trigger=2)
        jobs.incremental_play_load(stream, f"{out}/plays", f"{out}/quarantine", f"{out}/ck").awaitTermination()
    # Replaying a batch (a run after a failure) must change nothing either.
    batch = read_table(spark, sf001, "video_watched")
    jobs.play_loader(f"{out}/plays", f"{out}/quarantine")(batch, 0)
    assert_same(jobs.read_play_table(spark, f"{out}/plays"), streams.INCREMENTAL_PLAY_LOAD_SQL, sf001)


def test_event_counts_do_not_depend_on_batches(spark, sf001):
    feed = _arrival_files(spark, sf001, "app_events", 8)
    out = tempfile.mkdtemp(prefix="event-counts-")
    stream = read_stream(spark, f"{feed}/*", APP_EVENTS, max_files_per_trigger=1)
    for q in jobs.daily_event_counts(stream, f"{out}/counts", f"{out}/late", f"{out}/ck"):
        q.awaitTermination()
    assert_same(jobs.read_daily_event_counts(spark, f"{out}/counts"), streams.STREAM_DAILY_EVENT_COUNTS_SQL, sf001)


def test_a_wrong_device_clock_loses_no_event(spark):
    # made-up feed: one event is dated ten days ahead, one arrives three days late
    at = [("2024-04-01 10:00", "2024-04-01 10:00"), ("2024-04-11 11:00", "2024-04-01 11:00"), ("2024-04-01 12:00", "2024-04-01 12:00"),
          ("2024-04-01 09:00", "2024-04-02 12:00"), ("2024-04-01 13:00", "2024-04-04 14:00"), ("2024-04-04 15:00", "2024-04-04 15:00")]
    folder, out = tempfile.mkdtemp(prefix="clock-feed-"), tempfile.mkdtemp(prefix="clock-")
    for i, (event, received) in enumerate(at):
        row = spark.range(1).selectExpr(f"CAST({i} AS BIGINT) AS event_id", "'click' AS event_name", "1L AS user_id",
                                        f"timestamp_ntz'{event}:00' AS event_time", f"timestamp_ntz'{received}:00' AS received_at",
                                        "'ios' AS platform", "CAST(NULL AS STRING) AS video_name", "CAST(NULL AS STRING) AS properties")
        row.union(row).coalesce(1).write.parquet(f"{folder}/part={i}")
    stream = read_stream(spark, f"{folder}/*", APP_EVENTS, max_files_per_trigger=1)
    for q in jobs.daily_event_counts(stream, f"{out}/counts", f"{out}/late", f"{out}/ck"):
        q.awaitTermination()
    found = jobs.read_daily_event_counts(spark, f"{out}/counts").orderBy("event_date").collect()
    assert [(str(r.event_date), r.events) for r in found] == [("2024-04-01", 3), ("2024-04-04", 1), ("2024-04-11", 1)]
    assert [r.event_id for r in spark.read.parquet(f"{out}/late").distinct().collect()] == [4]


def test_sessions_from_a_stream_with_late_events_equal_batch(spark, sf001):
    feed = _arrival_files(spark, sf001, "app_events", 6)
    out = tempfile.mkdtemp(prefix="sessions-")
    for _ in range(2):  # stop and restart from the same checkpoint
        stream = read_stream(spark, f"{feed}/*", APP_EVENTS, max_files_per_trigger=2)
        jobs.sessionize_stream(stream, f"{out}/events", f"{out}/sessions", f"{out}/ck").awaitTermination()
    assert_same(jobs.read_sessions(spark, f"{out}/sessions"), streams.STREAM_SESSIONIZE_APP_EVENTS_SQL, sf001)


def test_late_events_reopen_and_merge_sessions(spark):
    # Made-up feed in minutes after midnight of 1 April: (event, user, minute, platform) per batch.
    batches = [[(1, 1, 0, "web"), (2, 1, 50, "ios"), (3, 1, 1430, "web"), (4, 2, 0, "tv")],
               [(5, 1, 25, "tv"), (6, 1, 1455, "web"), (1, 1, 0, "web"), (7, 2, 31, "tv")],  # joins two; past midnight; sent again
               [(8, 1, 5000, "web"), (9, 1, 80, "web"), (10, 1, -30, "web")],  # one late event and one of days later
               []]
    out = tempfile.mkdtemp(prefix="late-sessions-")
    run = jobs.session_maintainer(f"{out}/ids", f"{out}/sessions")
    schema = "event_id long, user_id long, minute int, platform string"
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, schema).withColumn(
            "event_time", F.timestamp_add("MINUTE", F.col("minute"), F.lit("2024-04-01").cast("timestamp_ntz")))
        run(batch, number)
        run(batch, number)  # a replay changes nothing
    start = F.timestamp_diff("MINUTE", F.lit("2024-04-01").cast("timestamp_ntz"), F.col("session_start")).alias("start")
    got = jobs.read_sessions(spark, f"{out}/sessions").select("user_id", start, "events", "duration_seconds", "platforms").collect()
    assert sorted(tuple(r) for r in got) == [(1, -30, 5, 6600.0, 3), (1, 1430, 2, 1500.0, 1), (1, 5000, 1, 0.0, 1),
                                             (2, 0, 1, 0.0, 1), (2, 31, 1, 0.0, 1)]


def _arrival_files_by(spark, tables_dir: str, name: str, column: str, parts: int) -> str:
    """Copy a table into ``parts`` files ordered by ``column``, as a feed would deliver it."""
    folder = tempfile.mkdtemp(prefix=f"{name}-feed-")
    df = read_table(spark, tables_dir, name)
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    step = (hi - lo) / parts
    for i in range(parts):
        a, b = lo + step * i, lo + step * (i + 1)
        cond = (F.col(column) >= F.lit(a)) & ((F.col(column) < F.lit(b)) if i < parts - 1 else F.lit(True))
        df.where(cond).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return folder


def test_hourly_users_and_error_rates_in_small_batches(spark, sf001):
    feed = _arrival_files(spark, sf001, "app_events", 5)
    out = tempfile.mkdtemp(prefix="hourly-")
    for _ in range(2):
        s1 = read_stream(spark, f"{feed}/*", APP_EVENTS, max_files_per_trigger=1)
        jobs.hourly_active_users(s1, f"{out}/hours", f"{out}/ck_hours").awaitTermination()
        s2 = read_stream(spark, f"{feed}/*", APP_EVENTS, max_files_per_trigger=1)
        jobs.error_rate_by_platform(s2, f"{out}/rates", f"{out}/ck_rates").awaitTermination()
    assert_same(jobs.read_hourly_active_users(spark, f"{out}/hours"), streams.STREAM_HOURLY_ACTIVE_USERS_SQL, sf001)
    assert_same(jobs.read_error_rate_by_platform(spark, f"{out}/rates"),
                streams.STREAM_ERROR_RATE_BY_PLATFORM_SQL, sf001)


def test_ctr_join_across_batches(spark, sf001):
    imps = _arrival_files_by(spark, sf001, "rec_impressions", "served_at", 6)
    clicks = _arrival_files_by(spark, sf001, "rec_clicks", "clicked_at", 6)
    out = tempfile.mkdtemp(prefix="ctr-")
    from playlens.sources.schemas import REC_CLICKS, REC_IMPRESSIONS
    i = read_stream(spark, f"{imps}/*", REC_IMPRESSIONS, max_files_per_trigger=1)
    c = read_stream(spark, f"{clicks}/*", REC_CLICKS, max_files_per_trigger=1)
    jobs.ctr_by_hour(i, c, f"{out}/ctr", f"{out}/ck").awaitTermination()
    assert_same(jobs.read_ctr_by_hour(spark, f"{out}/ctr"), streams.STREAM_CTR_BY_HOUR_SQL, sf001)


def test_late_impressions_and_clicks_count_in_their_hour(spark):
    # Made-up feed in minutes after 23:00 of 1 April: (impression, served) or (impression, click, clicked) per batch.
    batches = [[(1, 0, None, None), (2, 45, None, None), (9, None, 90, 5)], [(3, 5000, None, None), (2, None, 91, 75), (2, None, 92, 74)],
               [(9, 4, None, None), (1, None, 93, 31), (3, None, 94, 4999)], []]
    out = tempfile.mkdtemp(prefix="late-clicks-")
    load = jobs.click_rate_loader(out)

    def at(minute: str):
        return F.timestamp_add("MINUTE", F.col(minute), F.lit("2024-04-01 23:00:00").cast("timestamp_ntz"))

    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "impression_id long, served int, click_id long, clicked int").select(
            "impression_id", at("served").alias("served_at"), "click_id", at("clicked").alias("clicked_at"))
        load(batch, number)
        load(batch, number)  # a replay changes nothing
    got = jobs.read_ctr_by_hour(spark, out).orderBy("hour_start").collect()
    assert [(r.hour_start.day, r.hour_start.hour, r.impressions, r.clicked) for r in got] == [(1, 23, 3, 2), (5, 10, 1, 0)]
