"""Position-based click model: how visible a slate position is, and how appealing a class.

An impression is clicked with probability ``visibility * appeal``. Given the
visibility of the few positions, every class has its own best appeal, so tasks
fit classes on their own. They hand back the likelihood with its first and
second derivatives by position, which are enough for a Newton step: a dozen
small passes over one row per class find the best factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.sources.workspace import shared_dir

# Gain in mean log-likelihood below which the fit ends, and the least visibility that is looked at.
TOLERANCE, LEAST = 1e-9, 1e-9
HALVINGS = 60


def best_appeal(visibility: np.ndarray, clicked: np.ndarray, unclicked: np.ndarray) -> np.ndarray:
    """The appeal in 0 to 1 that makes each class's clicks most likely, by bisection of the slope."""
    total, low, high = clicked.sum(1), np.zeros(len(clicked)), np.ones(len(clicked))
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        rising = total / middle > (unclicked * visibility / (1 - np.minimum(visibility * middle[:, None], 1 - 1e-15))).sum(1)
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return np.where(total > 0, high, 0.0)


def likelihood(visibility: np.ndarray, clicked: np.ndarray, unclicked: np.ndarray) -> np.ndarray:
    """Log-likelihood at the best appeals, its slope and its curvature by the logarithms of visibility, in one row."""
    appeal = best_appeal(visibility, clicked, unclicked)[:, None]
    chance = np.minimum(visibility * appeal, 1 - 1e-12)
    value = (clicked * np.log(np.maximum(chance, 1e-300)) + unclicked * np.log1p(-chance)).sum()
    odds = unclicked * chance / (1 - chance)
    slope, bend = clicked - odds, odds / (1 - chance)
    # the appeal follows the visibility, unless it is 0 or 1 or no other value is as likely
    free = (appeal[:, 0] > 0) & (appeal[:, 0] < 1 - 1e-9) & (bend.sum(1) > 0)
    follow = bend[free] / np.sqrt(bend[free].sum(1))[:, None]
    curvature = follow.T @ follow - np.diag(bend.sum(0))
    return np.concatenate(([value], slope.sum(0), curvature.ravel()))


def _matrices(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    clicked, shown = (np.array(batch.column(c).to_pylist(), float).reshape(len(batch), -1) for c in ("clicked", "shown"))
    return clicked, shown - clicked


def _parts(visibility: np.ndarray):
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(likelihood(visibility, *_matrices(batch)) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    return parts


def fit_visibility(classes: DataFrame, first: np.ndarray, impressions: int) -> np.ndarray:
    """Visibility of each position, the greatest being 1, from counts per class and position."""
    size = len(first)

    def measured(visibility: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        rows = classes.mapInArrow(_parts(visibility), "at long, value double").groupBy("at").agg(F.sum("value")).collect()
        whole = np.array([v for _, v in sorted(rows)])
        return whole[0], whole[1:size + 1], whole[size + 1:].reshape(size, size)

    now = first
    value, slope, curvature = measured(now)
    while True:
        # only ratios of visibility matter, so one direction is flat
        step, length = np.clip(-np.linalg.pinv(curvature, rcond=1e-9, hermitian=True) @ slope, -3, 3), 1.0
        while True:
            ahead = np.maximum(now * np.exp(length * step), LEAST)
            ahead /= ahead.max()
            found = measured(ahead)
            if found[0] > value or length < 1e-3:
                break
            length /= 4
        gain = (found[0] - value) / impressions
        if gain > 0:
            now, (value, slope, curvature) = ahead, found
        if gain < TOLERANCE:
            return now


def click_factors(flags: DataFrame) -> DataFrame:
    """Visibility of every slate position and appeal of every class, with their impressions and clicks.

    ``flags`` has one row per impression with ``slate_position``, ``class_id``
    and ``clicked``. Columns: ``kind`` (``position`` or ``class``), ``id``,
    ``impressions``, ``clicked`` and ``factor``. Without any click, all
    positions are equally visible and no class appeals.
    """
    shared_dir(flags.sparkSession)
    counts = flags.groupBy("class_id", "slate_position").agg(
        F.count(F.lit(1)).alias("shown"), F.count_if("clicked").alias("clicked")).checkpoint()
    # one row for each position of a slate
    positions = counts.groupBy("slate_position").agg(F.sum("shown").alias("shown"), F.sum("clicked").alias("clicked")).orderBy(
        "slate_position").collect()
    order = {r.slate_position: i for i, r in enumerate(positions)}
    if not order:
        return flags.sparkSession.createDataFrame([], "kind string, id long, impressions long, clicked long, factor double")

    def by_position(column: str):
        return F.array(*[F.coalesce(F.sum(F.when(F.col("slate_position") == p, F.col(column))), F.lit(0)) for p in order]).alias(column)

    classes = counts.groupBy("class_id").agg(by_position("shown"), by_position("clicked")).checkpoint()
    rates = np.array([max(r.clicked / r.shown, LEAST) for r in positions])
    visibility = fit_visibility(classes, rates / rates.max(), sum(r.shown for r in positions))

    def appeals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clicked, unclicked = _matrices(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("class_id"), pa.array((clicked + unclicked).sum(1).astype(int)), pa.array(clicked.sum(1).astype(int)),
                 pa.array(best_appeal(visibility, clicked, unclicked))], ["id", "impressions", "clicked", "factor"])

    fitted = classes.withColumn("class_id", F.col("class_id").cast("long")).mapInArrow(
        appeals, "id long, impressions long, clicked long, factor double")
    rows = [("position", p, positions[i].shown, positions[i].clicked, float(visibility[i])) for p, i in order.items()]
    return flags.sparkSession.createDataFrame(rows, "kind string, id long, impressions long, clicked long, factor double").union(
        fitted.select(F.lit("class"), "id", "impressions", "clicked", "factor"))
