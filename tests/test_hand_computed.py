"""Figures computed by hand on a few made-up rows, and promises that sample tables don't put to the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from playlens.operators import monitoring
from playlens.streaming.sinks import append_new_keys

DAY = dt.date(2024, 3, 4)


def test_null_is_a_drift_bin_of_its_own(spark):
    before = [(DAY, 0.05)] * 4
    after = [(DAY + dt.timedelta(days=9), None)] * 4
    plays = spark.createDataFrame(before + after, "event_date date, video_watched_percentage double")
    row = monitoring.data_drift_psi(plays, DAY + dt.timedelta(days=5)).first()
    expected = 2 * (1 - 1e-6) * math.log(1e6)
    assert row.drift_alert and math.isclose(row.psi, expected, rel_tol=1e-9)
    every = monitoring.drift_all_columns(plays, DAY + dt.timedelta(days=5), ["video_watched_percentage"]).collect()
    assert math.isclose(every[0].psi, expected, rel_tol=1e-9)
    none = monitoring.drift_all_columns(plays.limit(0), DAY, ["video_watched_percentage"]).collect()
    assert [(r.column_name, r.psi) for r in none] == [("video_watched_percentage", None)]


def test_idle_periods_have_a_churn_row(spark):
    days = [(1, 0), (2, 0), (1, 29), (1, 41)]
    plays = spark.createDataFrame([(u, DAY + dt.timedelta(days=d)) for u, d in days], "user_id long, event_date date")
    rows = monitoring.churn_rate(plays).orderBy("period_start").collect()
    assert [(r.active_users, r.churned_users, r.churn_rate) for r in rows] == [
        (2, 2, 1.0), (0, 0, None), (0, 0, None), (0, 0, None), (1, 0, 0.0)]
    row = monitoring.churn_vs_baseline(plays, DAY + dt.timedelta(days=14)).first()
    assert (row.baseline_churn, row.current_churn, row.diff_points) == (1.0, 0.0, -100.0)


def test_a_play_sent_again_with_another_date_is_stored_once(spark, tmp_path):
    table = str(tmp_path / "plays")
    for day in (DAY, DAY + dt.timedelta(days=1)):
        append_new_keys(spark.createDataFrame([(1, day)], "event_id long, event_date date"), table, "event_id",
                        partition_by="event_date", repeats_move=True)
    assert spark.read.parquet(table).count() == 1
