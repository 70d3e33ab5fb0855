"""Demand forecast and uplift of recommendations on plays with a known pattern."""

from __future__ import annotations

import datetime as dt

import pytest

from playlens.operators.forecast import play_demand_forecast
from playlens.operators.uplift import recommendation_uplift
from playlens.plans import catalog

SPLIT = dt.date(2024, 5, 15)


def test_a_steady_pattern_is_continued(spark):
    # Made-up plays: class 1 has two a day and four on Sundays for eight weeks, class 2 starts after the split.
    plays = [(1, SPLIT - dt.timedelta(days=d)) for d in range(1, 57) for _ in range(4 if (SPLIT - dt.timedelta(days=d)).weekday() == 6 else 2)]
    plays += [(1, SPLIT), (2, SPLIT), (None, SPLIT), (1, None)]
    got = play_demand_forecast(spark.createDataFrame(plays, "class_id long, event_date date"), SPLIT).collect()
    assert len(got) == 14 and {r.class_id for r in got} == {1}
    assert {r.forecast_date: r.actual_plays for r in got if r.actual_plays} == {SPLIT: 1}
    for r in got:
        assert r.forecast_plays == pytest.approx(4 if r.forecast_date.weekday() == 6 else 2, rel=0.05)


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    matched = catalog.plays_with_catalog_class(spark, sf001).where("class_id IS NOT NULL AND event_date IS NOT NULL")
    last = {(r.class_id, r.event_date): r["count"] for r in matched.where(f"event_date BETWEEN DATE'{SPLIT}' - 7 AND DATE'{SPLIT}' - 1")
            .groupBy("class_id", "event_date").count().collect()}
    ours = simple = 0
    for r in catalog.play_demand_forecast(spark, sf001).collect():
        weeks = (r.forecast_date - SPLIT).days // 7 + 1
        simple += abs(last.get((r.class_id, r.forecast_date - dt.timedelta(days=7 * weeks)), 0) - r.actual_plays)
        ours += abs(r.forecast_plays - r.actual_plays)
    assert ours <= 0.9 * simple


def test_planted_uplift_is_found(spark):
    # Made-up plays in three whole weeks: users 1 to 4 see class 7 in the second week; plays of class 8 don't change.
    monday = dt.date(2024, 4, 1)
    plays = [(1, monday, 7)] + [(u, monday + dt.timedelta(days=15), 7) for u in (1, 2, 3, 3)]
    plays += [(u, monday + dt.timedelta(days=d), 8) for u in (1, 2) for d in (6, 20)]
    shown = [(u, 7, dt.datetime(2024, 4, 8 + u), "made-up") for u in (1, 2, 3, 4, 4)] + [(1, 8, dt.datetime(2024, 4, 1), "too early")]
    got = recommendation_uplift(spark.createDataFrame(plays, "user_id long, event_date date, class_id long"),
                                spark.createDataFrame(shown, "user_id long, class_id long, served_at timestamp_ntz, model_version string"))
    assert [tuple(r) for r in got.collect()] == [("made-up", 4, 1, 3, 2, 2, 3.0)]
