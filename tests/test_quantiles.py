"""Exact order statistics against numpy, on numbers made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from playlens.operators import quantiles


@pytest.mark.parametrize("margin", [quantiles.MARGIN, 0.02])
def test_quartiles_equal_sorted_values(spark, margin, monkeypatch):
    monkeypatch.setattr(quantiles, "MARGIN", margin)
    pick = np.random.default_rng(5)
    n = 20_000
    columns = {"spread": pick.normal(size=n), "few": pick.choice([0.25, 0.5, 1.0], size=n), "same": np.full(n, 7.0),
               "two": np.repeat([1.0, 2.0], n // 2)}
    rows = [tuple(map(float, r)) + (None, float(i) if i < 6 else None) for i, r in enumerate(zip(*columns.values()))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*columns, "none", "six"])).repartition(5)
    found, _ = quantiles.interpolated(df, df.columns, [0, .25, .5, .75, 1])
    for name, values in columns.items():
        assert found[name] == pytest.approx(np.quantile(values, [0, .25, .5, .75, 1]), rel=1e-12)
    assert found["none"] == [None] * 5 and found["six"] == [0, 1.25, 2.5, 3.75, 5]


def test_a_missed_bracket_is_widened(spark):
    df = spark.range(50_000)
    found, _ = quantiles.ranked_values(df, ["id"], [0.5], lambda n: [[n // 2 + 500]])
    assert found == {"id": [[25_500.0]]}


def test_tenths_name_each_edge_once(spark):
    df = spark.createDataFrame([(float(x),) for x in [1] * 70 + [2] * 25 + [3] * 5], "x double")
    assert quantiles.tenths(df, ["x"]) == {"x": [1.0, 2.0]}
    assert quantiles.tenths(df.limit(0), ["x"]) == {"x": []}
