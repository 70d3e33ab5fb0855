"""Intervals from redrawn members, against single reports and simulated data."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from playlens.operators import uncertainty
from playlens.plans import monitoring
from playlens.plans.plays import plays

SPLIT = dt.date(2024, 4, 18)


def test_estimates_equal_the_single_reports(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        found = {r.metric: r for r in monitoring.recommender_impact_intervals(spark, tables).collect()}
        want = {"watched": monitoring.engagement_vs_baseline(spark, tables).first().diff_points,
                "churn": monitoring.churn_vs_baseline(spark, tables).first().diff_points,
                "events": monitoring.event_volume_vs_baseline(spark, tables).first().relative_change}
        assert {m: r.estimate for m, r in found.items()} == pytest.approx(want)
        assert all(r.lower < r.estimate < r.upper for r in found.values())


def test_interval_ends_match_whole_redraws(spark, sf001):
    """The share of members redrawn with replacement that falls outside is near 2.5% on each side."""
    row = monitoring.recommender_impact_intervals(spark, sf001).where("metric = 'watched'").first()
    parts = uncertainty.watched_parts(plays(spark, sf001), SPLIT).toPandas()
    fixed = parts[parts.member.isna()][uncertainty.SUMS].sum().to_numpy(float)
    own = parts[parts.member.notna()][uncertainty.SUMS].to_numpy(float)
    pick = np.random.default_rng(1)
    a, b, c, d = (pick.multinomial(len(own), np.full(len(own), 1 / len(own)), size=20_000) @ own + fixed).T
    changes = (c / d - a / b) * 100
    assert 0.01 < (changes < row.lower).mean() < 0.04 and 0.01 < (changes > row.upper).mean() < 0.04


def test_intervals_hold_the_true_change_about_95_times_in_100(spark):
    # simulated members with tastes of their own; watching truly rises by 5 points
    pick = np.random.default_rng(2)
    rows = []
    for world in range(200):
        taste = pick.normal(0.5, 0.1, size=80)
        for member, own in enumerate(taste):
            n = 1 + member % 4
            rows.append((str(world), member + 1000 * world, float(pick.normal(own, 0.1, n).sum()), float(n),
                         float(pick.normal(own + 0.05, 0.1, n).sum()), float(n)))
    parts = spark.createDataFrame(rows, "metric string, member long, a double, b double, c double, d double")
    sums = uncertainty.redrawn_sums(parts, redraws=400).toPandas()
    sums["change"] = sums.c / sums.d - sums.a / sums.b
    ends = sums[sums.redraw > 0].groupby("metric").change.quantile([0.025, 0.975]).unstack()
    held = ((ends[0.025] <= 0.05) & (ends[0.975] >= 0.05)).mean()
    assert 0.89 <= held <= 0.99


def test_same_seed_gives_the_same_interval_on_other_partitions(spark):
    parts = spark.range(500).selectExpr("'m' AS metric", "id AS member", "CAST(id % 7 AS DOUBLE) AS a", "1D AS b", "CAST(id % 5 AS DOUBLE) AS c", "1D AS d")
    one, two, other = (uncertainty.redrawn_sums(parts.repartition(n), 50, seed).orderBy("redraw").toPandas().a.to_numpy()
                       for n, seed in ((1, 3), (9, 3), (9, 4)))
    assert one == pytest.approx(two) and (one[1:] != other[1:]).any() and one[0] == pytest.approx(other[0])
