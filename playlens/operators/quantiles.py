"""Exact order statistics without a task that holds all values.

A quantile sketch (KLL) first brackets each wanted value from both sides. A
second pass counts the values below the bracket and sorts only those inside,
well under a thousandth of all for a column of many distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

# Size of the sketches, and how far a bracket reaches to both sides, as a share of all values: four times their error.
SKETCH_SIZE, MARGIN = 65_535, 0.0004


def ranked_values(df: DataFrame, columns: Sequence[str], shares: Sequence[float], places: Callable[[int], list[list[int]]],
                  also: Sequence[Column] = (), margin: float = MARGIN) -> tuple[dict[str, list[list[float]]], Row]:
    """For each column and share of its non-null values: the values at given places in ascending order.

    ``places(n)`` lists, for each of ``shares``, places from 0 that lie near
    that share of ``n`` values. A column without values has an empty list. The
    second result is the row of ``also``, aggregates that are computed in the
    first pass.
    """
    values = [F.col(f"`{c}`").cast("double") for c in columns]
    near = [max(0.0, min(1.0, s + m)) for s in shares for m in (-margin, margin)]
    counted = df.agg(*[F.count(x).alias(f"n{i}") for i, x in enumerate(values)],
                     *[F.kll_sketch_agg_double(x, SKETCH_SIZE).alias(f"s{i}") for i, x in enumerate(values)], *also)
    one = counted.select("*", *[
        F.when(F.col(f"n{i}") > 0, F.kll_sketch_get_quantile_double(f"s{i}", F.array(*[F.lit(q) for q in near]))).alias(f"q{i}")
        for i in range(len(values))]).drop(*[f"s{i}" for i in range(len(values))]).first()
    marks = []
    for i, x in enumerate(values):
        n, bounds = one[f"n{i}"], one[f"q{i}"]
        for j, wanted in enumerate(places(n) if n else []):
            # so few values are all taken, as a place can be further from its share than the margin
            whole = n * margin < 2
            low, high = (-math.inf, math.inf) if whole else bounds[2 * j:2 * j + 2]
            marks.append((i, j, x, low, high, wanted))
    found = [[[math.nan] * len(wanted) for wanted in places(one[f"n{i}"])] if one[f"n{i}"] else [] for i in range(len(values))]
    if not marks:
        return dict(zip(columns, found)), one
    below = df.agg(*[F.count_if(x < low) for _, _, x, low, _, _ in marks]).first()
    inside = F.array_compact(F.array(*[F.when(x.between(low, high), F.struct(F.lit(m).alias("mark"), x.alias("value")))
                                       for m, (_, _, x, low, high, _) in enumerate(marks)]))
    counts = df.select(F.inline(inside)).groupBy("mark", "value").agg(F.count(F.lit(1)).alias("n"))
    upto = counts.withColumn("end", F.sum("n").over(Window.partitionBy("mark").orderBy("value")))
    wanted = F.get(F.array(*[F.array(*[F.lit(p - b) for p in wanted]) for (*_, wanted), b in zip(marks, below)]), F.col("mark"))
    # a row for each wanted place at most
    hits = upto.where(F.exists(wanted, lambda p: (p >= F.col("end") - F.col("n")) & (p < F.col("end")))).collect()
    for hit in hits:
        i, j, *_, wanted = marks[hit.mark]
        for at, place in enumerate(wanted):
            if hit.end - hit.n <= place - below[hit.mark] < hit.end:
                found[i][j][at] = hit.value
    if any(math.isnan(v) for column in found for group in column for v in group):
        return ranked_values(df, columns, shares, places, also, margin * 8)  # a sketch was further off than expected
    return dict(zip(columns, found)), one


def interpolated(df: DataFrame, columns: Sequence[str], shares: Sequence[float], also: Sequence[Column] = ()
                 ) -> tuple[dict[str, list[float | None]], Row]:
    """Linearly interpolated quantiles of each column, null without values, and the row of ``also``."""
    def around(n: int) -> list[list[int]]:
        return [[math.floor((n - 1) * s), math.ceil((n - 1) * s)] for s in shares]

    found, one = ranked_values(df, columns, shares, around, also)
    quantiles = {}
    for i, c in enumerate(columns):
        spots = [(one[f"n{i}"] - 1) * s % 1 for s in shares]
        quantiles[c] = [(1 - spot) * low + spot * high for spot, (low, high) in zip(spots, found[c])] or [None] * len(shares)
    return quantiles, one


def tenths(df: DataFrame, columns: Sequence[str], parts: int = 10) -> dict[str, list[float]]:
    """Per column: the least values that at least 1, 2, ... of ``parts`` equal shares of its values don't exceed, each once."""
    found, _ = ranked_values(df, columns, [i / parts for i in range(1, parts)],
                             lambda n: [[-(-i * n // parts) - 1] for i in range(1, parts)])
    return {c: sorted({value for (value,) in found[c]}) for c in columns}
