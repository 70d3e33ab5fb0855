"""Stored user sketches against exact counts, and monitoring figures of made-up feeds."""

from __future__ import annotations

import datetime as dt

from playlens.operators import approximate, monitoring
from playlens.plans import discovery
from tests.oracle import duckdb_result


def test_sketches_are_within_five_percent_of_exact_counts(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        found = {r.country: r for r in discovery.returning_members_by_country(spark, tables).collect()}
        want = duckdb_result(discovery.RETURNING_MEMBERS_BY_COUNTRY_SQL, tables).astype(object)
        want = {None if r.country != r.country else r.country: r for r in want.itertuples()}
        assert found.keys() == want.keys()
        for country, exact in want.items():
            for column in ("first_users", "second_users", "both_users", "either_users"):
                assert abs(found[country][column] - getattr(exact, column)) <= 0.05 * exact.either_users


def test_large_ranges_and_hours_come_from_the_same_sketches(spark):
    first, second = (dt.date(2024, 1, 1),) * 2, (dt.date(2024, 1, 2),) * 2
    rows = spark.range(200_000).selectExpr(
        "id % 150000 AS user_id", "CASE WHEN id < 100000 THEN date'2024-01-01' ELSE date'2024-01-02' END AS event_date",
        "CAST(id % 2 AS INT) AS event_hour", "' PERU ' AS user_country")
    sketches = approximate.user_sketches(rows).checkpoint()
    (found,) = approximate.returning_users(sketches, first, second).collect()
    assert found.country == "peru"
    for name, exact in {"first_users": 100_000, "second_users": 100_000, "both_users": 50_000, "either_users": 150_000}.items():
        assert abs(found[name] - exact) < 0.05 * 150_000
    (even,) = approximate.returning_users(sketches, first, second, hours=[0]).collect()
    assert abs(even.either_users - 75_000) < 0.05 * 75_000


def test_planted_gap_is_flagged_and_a_quiet_sunday_is_not(spark):
    # a made-up feed: 100 events a day, 20 on Sundays, and 10 on one Wednesday
    gap, start = dt.date(2024, 3, 20), dt.date(2024, 3, 4)
    days = [start + dt.timedelta(days=i) for i in range(56)]
    rows = [(i * 1000 + n, " click", dt.datetime.combine(day, dt.time(12))) for i, day in enumerate(days)
            for n in range(10 if day == gap else 20 if day.weekday() == 6 else 100 + i % 3)]
    events = spark.createDataFrame(rows, "event_id long, event_name string, event_time timestamp_ntz")
    found = monitoring.event_feed_anomalies(events, start, days[-1]).where("status <> 'normal'").collect()
    assert [(r.event_date, r.event_name, r.status) for r in found] == [(gap, "CLICK", "gap")]


def test_churn_curve_counts_members_who_are_still_there(spark):
    # 1 leaves after 2 days and comes back later, 2 after 0 days, 3 and 4 are still active
    days = {1: [0, 2, 20], 2: [5], 3: [0, 6, 12, 18, 20], 4: [19]}
    rows = [(u, dt.date(2024, 3, 1) + dt.timedelta(days=d)) for u, ds in days.items() for d in ds]
    found = monitoring.time_to_churn(spark.createDataFrame(rows, "user_id long, event_date date")).orderBy("duration_days").collect()
    assert [tuple(r)[:4] for r in found] == [(0, 4, 1, 1), (2, 2, 1, 0), (20, 1, 0, 1)]
    assert [round(r.survival, 9) for r in found] == [0.75, 0.375, 0.375]


def test_shift_inside_one_old_decile_raises_the_alert(spark):
    split = dt.date(2024, 4, 1)
    rows = [(split - dt.timedelta(days=1), 0.50 + i / 10_000) for i in range(500)] + [(split, 0.53 + i / 50_000) for i in range(500)]
    df = spark.createDataFrame(rows, "event_date date, video_watched_percentage double")
    assert not monitoring.data_drift_psi(df, split).first().drift_alert
    profile = monitoring.drift_profile(df.where("event_date < date'2024-04-01'"), ["video_watched_percentage"])
    assert monitoring.weekly_drift(df, profile, split).first().drift_alert


def test_frequent_videos_keep_their_bounds_on_many_titles(spark):
    # made-up plays: 60,000 titles once each, and a few in a share of all around the limit
    heavy = {"a": 1200, "b": 1005, "c": 850, "d": 40_000}
    rows = spark.range(60_000).selectExpr("CAST(id AS STRING) AS video_name")
    for name, n in heavy.items():
        rows = rows.union(spark.range(n).selectExpr(f"'{name}' AS video_name"))
    total = 60_000 + sum(heavy.values())
    found = {r.video_name: r.approx_plays for r in approximate.heavy_hitter_videos(rows.repartition(7), 0.01).collect()}
    assert {v for v, n in heavy.items() if n >= 0.01 * total} <= found.keys()
    assert found.keys() <= {v for v, n in heavy.items() if n >= 0.009 * total}
    assert all(abs(n - heavy[v]) <= 0.001 * total for v, n in found.items())
