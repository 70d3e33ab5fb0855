"""The recommender backtest, on plays made up for the test and against SQL."""

from __future__ import annotations

import datetime as dt

import numpy as np

from playlens.operators import backtest

SPLIT = dt.date(2024, 5, 15)


def plays_of(spark, rows):
    early, late = dt.date(2024, 5, 1), dt.date(2024, 5, 20)
    return spark.createDataFrame([(u, v, early if d == 0 else late if d == 1 else None, 1.0) for u, v, d in rows],
                                 "user_id long, video_name string, event_date date, video_watched_percentage double")


def test_model_learns_taste_that_popularity_misses(spark):
    # Two groups with a taste of their own; each member leaves one video of it for later.
    rows = [(u, f"{u % 2}-{v}", int(v == u // 2 % 6)) for u in range(60) for v in range(6)]
    rows += [(1000 + i, f"hit {i % 12}", 0) for i in range(600)]
    rows += [(None, "0-1", 1), (1, None, 1), (2, "0-3", 2), (3, "never seen before", 1), (5000, "0-1", 1)]
    seen, relevant = backtest.new_plays(plays_of(spark, rows), SPLIT)
    assert {(r.user_id, r.video_name) for r in relevant.collect()} == {(u, f"{u % 2}-{u // 2 % 6}") for u in range(60)}
    found = backtest.recommender_backtest(plays_of(spark, rows), SPLIT, k=3).first()
    assert (found.users, found.relevant, found.popular_hits) == (60, 60, 0)
    assert found.model_recall > 0.9


def test_popular_picks_skip_played_videos(spark):
    rows = [(9, v, 0) for v in "aaabbc"] + [(1, "a", 0), (1, "c", 1), (2, "c", 0), (2, "b", 1), (2, "a", 1)]
    found = backtest.popular_hits(*backtest.new_plays(plays_of(spark, rows), SPLIT), k=1).collect()
    assert [tuple(r) for r in found] == [(2, "a")]


def test_nothing_to_find(spark):
    found = backtest.recommender_backtest(plays_of(spark, [(1, "a", 0)]), SPLIT).first()
    assert tuple(found) == (0, 0, 0, None, 0, None)
