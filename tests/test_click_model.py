"""The click model against planted factors and a slow search for better ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.operators import click_model
from playlens.plans import monitoring
from playlens.sources.tables import read_table
from playlens.operators.recommendations import clicked_flags


def mean_likelihood(rows: list, factors: dict) -> float:
    total, n = 0.0, 0
    for position, class_id, shown, clicked in rows:
        chance = factors["position", position] * factors["class", class_id]
        total += (clicked * np.log(max(chance, 1e-300)) if clicked else 0) + (
            (shown - clicked) * np.log(max(1 - chance, 1e-300)) if shown > clicked else 0)
        n += shown
    return total / n


def expectation_maximisation(rows: list, steps: int) -> float:
    """Best mean likelihood after many plain steps, which only ever improve it."""
    position, class_id, shown, clicked = (np.array(x) for x in zip(*rows))
    positions, p = np.unique(position, return_inverse=True)
    classes, c = np.unique(class_id, return_inverse=True)
    v, a = np.full(len(positions), 0.9), np.full(len(classes), 0.5)
    v[0] = 1.0
    for _ in range(steps):
        miss = 1 - v[p] * a[c] + 1e-15
        v_new = np.bincount(p, clicked + (shown - clicked) * v[p] * (1 - a[c]) / miss) / np.bincount(p, shown)
        a_new = np.bincount(c, clicked + (shown - clicked) * a[c] * (1 - v[p]) / miss) / np.bincount(c, shown)
        v, a = v_new, a_new
    return mean_likelihood(rows, {("position", x): v[i] for i, x in enumerate(positions)} | {("class", x): a[i] for i, x in enumerate(classes)})


def test_planted_factors_are_recovered(spark):
    # made-up clicks: appealing classes stand in the least visible places
    visible, appeal, shown = {1: 1.0, 2: 0.6, 3: 0.3}, {10: 0.2, 11: 0.4, 12: 0.8}, 40_000
    rows = [(p, c, n, n * v * a) for p, v in visible.items() for c, a in appeal.items() for n in [shown * (1 + 3 * (p - c % 10 == 1))]]
    flags = spark.createDataFrame([(p, c, int(n), round(k)) for p, c, n, k in rows], "slate_position int, class_id long, n int, k int")
    flags = flags.select("slate_position", "class_id", F.explode(F.sequence(F.lit(1), "n")).alias("i"), "k").withColumn("clicked", F.expr("i <= k"))
    found = {(r.kind, r.id): r.factor for r in click_model.click_factors(flags).collect()}
    want = {("position", p): v for p, v in visible.items()} | {("class", c): a for c, a in appeal.items()}
    assert found == pytest.approx(want, abs=0.002)


def test_no_factors_are_much_likelier(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        flags = clicked_flags(read_table(spark, tables, "rec_impressions"), read_table(spark, tables, "rec_clicks"))
        rows = [tuple(r) for r in flags.groupBy("slate_position", "class_id").agg(F.count("*"), F.count_if("clicked")).collect()]
        found = monitoring.click_position_bias(spark, tables).collect()
        factors = {(r.kind, r.id): r.factor for r in found}
        assert all(0 <= f <= 1 for f in factors.values()) and max(f for (kind, _), f in factors.items() if kind == "position") == 1
        assert mean_likelihood(rows, factors) > expectation_maximisation(rows, 20_000) - 1e-6
        total = monitoring.recommendation_ctr(spark, tables).first()
        for kind in ("position", "class"):
            assert sum(r.impressions for r in found if r.kind == kind) == total.impressions
            assert sum(r.clicked for r in found if r.kind == kind) == total.clicked_impressions


def test_no_clicks_and_no_impressions(spark):
    flags = spark.createDataFrame([(1, 7, False), (2, 7, False)], "slate_position int, class_id long, clicked boolean")
    assert {(r.kind, r.id): r.factor for r in click_model.click_factors(flags).collect()} == {
        ("position", 1): 1, ("position", 2): 1, ("class", 7): 0}
    assert click_model.click_factors(flags.limit(0)).collect() == []
