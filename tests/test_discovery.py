"""Approximate results stay inside their error bounds; exact ones match SQL."""

from __future__ import annotations

import pytest

from playlens.operators.similarity import co_watch_counts
from playlens.plans import discovery
from playlens.plans.plays import INGESTED_PLAYS_SQL, plays
from tests.oracle import assert_same, duckdb_result


@pytest.mark.parametrize("name", ["approx_heavy_hitter_videos", "co_watched_videos",
                                  "popular_unwatched_recommendations"])
def test_exact_results_match_sql(spark, sf001, name):
    query = getattr(discovery, name)
    assert_same(query(spark, sf001), getattr(discovery, name.upper() + "_SQL"), sf001)


def test_approx_unique_users_within_five_percent(spark, sf001):
    got = {r.event_date: r for r in discovery.approx_unique_users_daily(spark, sf001).collect()}
    exact = duckdb_result(INGESTED_PLAYS_SQL, sf001)
    exact = exact[exact.user_id.notna() & exact.event_date.notna()]
    per_day = exact.groupby(exact.event_date.dt.date).agg(u=("user_id", "nunique"), n=("user_id", "size"))
    assert len(got) == len(per_day)
    for d, row in per_day.iterrows():
        assert got[d].plays == row.n
        assert abs(got[d].approx_users - row.u) <= 0.05 * row.u


def _within_rank(values, v, q):
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return v in s and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_quartiles_numeric(spark, sf001):
    exact = duckdb_result(INGESTED_PLAYS_SQL, sf001)
    for r in discovery.approx_quartiles_numeric(spark, sf001).collect():
        values = exact[r.column_name].dropna().astype(float).tolist()
        assert r["count"] == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _within_rank(values, v, q)


def test_co_watching_is_the_same_in_narrow_bands(spark, sf001):
    pairs = (plays(spark, sf001).where("user_id IS NOT NULL AND video_name IS NOT NULL")
             .selectExpr("user_id", "abs(xxhash64(video_name)) AS v").distinct())
    whole = co_watch_counts(pairs)
    assert whole.count() > 0
    banded = co_watch_counts(pairs, videos_per_band=7)
    assert banded.exceptAll(whole).isEmpty() and whole.exceptAll(banded).isEmpty()
