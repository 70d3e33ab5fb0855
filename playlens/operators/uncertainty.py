"""How certain are differences between two periods? Intervals from redrawn members.

Plays of one member belong together, so members are redrawn, not rows (a
bootstrap over clusters). Every member's weight in every redraw follows from a
hash of the seed, the member and the redraw: a Poisson number with mean 1. So
redraws need no shuffle of members, are the same however the data are spread,
and a task only keeps one set of sums for each redraw.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.operators.monitoring import churn_flags

PCT = "video_watched_percentage"
REDRAWS = 2000
# Members that are weighted at a time, which bounds a task's memory.
SLICE_ROWS = 256
SUMS = ["a", "b", "c", "d"]
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(17)])


def member_weights(members: np.ndarray, redraws: int, seed: int) -> np.ndarray:
    """How often each member is drawn, by member and redraw; redraw 0 takes everybody once."""
    def mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return x ^ x >> np.uint64(31)

    own = mixed(members.astype(np.int64).view(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    draws = mixed(own[:, None] + np.arange(redraws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    weights = np.searchsorted(_POISSON, (draws >> np.uint64(11)) * 2.0 ** -53, side="right").astype(float)
    weights[:, 0] = 1
    return weights


def _redraw(redraws: int, seed: int):
    """For (metric, member, a, b, c, d): the weighted sums of each metric and redraw, without member once in each."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            metrics = np.array(batch.column("metric").to_pylist())
            known = batch.column("member").is_valid().to_numpy(zero_copy_only=False)
            members = batch.column("member").fill_null(0).to_numpy()
            values = np.stack([batch.column(c).to_numpy() for c in SUMS] + [known.astype(float)], 1)
            for metric in set(metrics.tolist()):
                total = totals.setdefault(metric, np.zeros((redraws + 1, 9)))
                mine = np.flatnonzero((metrics == metric) & known)
                for start in range(0, len(mine), SLICE_ROWS):
                    some = mine[start:start + SLICE_ROWS]
                    total[:, :5] += member_weights(members[some], redraws, seed).T @ values[some]
                total[:, 5:] += values[(metrics == metric) & ~known, :4].sum(0)
        for metric, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([metric] * len(total)), pa.array(np.arange(len(total)), pa.int32()), *[pa.array(x) for x in total.T.copy()]],
                ["metric", "redraw", *SUMS, "drawn", *[f"fixed_{c}" for c in SUMS]])

    return sums


def redrawn_sums(parts: DataFrame, redraws: int = REDRAWS, seed: int = 0) -> DataFrame:
    """``a`` to ``d`` summed over each redraw of each metric's members; redraw 0 is the data itself.

    ``parts`` has ``metric``, ``member`` and the member's own sums. Rows without
    member count once in every redraw. Sums are scaled to as many members as there are.
    """
    numbers = ", ".join(f"{c} double" for c in [*SUMS, "drawn", *[f"fixed_{c}" for c in SUMS]])
    found = parts.mapInArrow(_redraw(redraws, seed), f"metric string, redraw int, {numbers}").groupBy("metric", "redraw").agg(
        *[F.sum(c).alias(c) for c in [*SUMS, "drawn", *[f"fixed_{c}" for c in SUMS]]])
    everybody = found.where("redraw = 0").select("metric", F.col("drawn").alias("members"))  # a row for each metric
    scale = F.coalesce(F.try_divide(F.col("members"), F.col("drawn")), F.lit(0.0))
    return found.join(F.broadcast(everybody), "metric").select(
        "metric", "redraw", *[(F.col(c) * scale + F.col(f"fixed_{c}")).alias(c) for c in SUMS])


def watched_parts(plays: DataFrame, split: dt.date) -> DataFrame:
    """Per member: sum and number of watched fractions before and from the split."""
    early = F.col("event_date") < F.lit(split)
    rated = plays.where(F.col("event_date").isNotNull() & F.col(PCT).isNotNull())
    return rated.groupBy(F.col("user_id").alias("member")).agg(
        F.sum(F.when(early, F.col(PCT)).otherwise(0.0)).alias("a"), F.count_if(early).alias("b"),
        F.sum(F.when(~early, F.col(PCT)).otherwise(0.0)).alias("c"), F.count_if(~early).alias("d"))


def churn_parts(plays: DataFrame, split: dt.date, period_days: int = 7) -> DataFrame | None:
    """Per member: periods before and from the split that no play followed, and all active ones."""
    flags, _ = churn_flags(plays, period_days)
    if flags is None:
        return None
    early, late = F.date_add("period_start", 2 * period_days) <= F.lit(split), F.col("period_start") >= F.lit(split)
    return flags.groupBy(F.col("user_id").alias("member")).agg(
        F.count_if(early & F.col("churned")).alias("a"), F.count_if(early).alias("b"),
        F.count_if(late & F.col("churned")).alias("c"), F.count_if(late).alias("d"))


def event_parts(events: DataFrame, split: dt.date, days: int = 45) -> DataFrame:
    """Per member: distinct events in the days before and from the split."""
    start, end = split - dt.timedelta(days=days), split + dt.timedelta(days=days)
    window = events.where((F.col("event_time") >= C.ntz_literal(start)) & (F.col("event_time") < C.ntz_literal(end)))
    once = window.groupBy("event_id").agg(F.max("user_id").alias("member"), F.min("event_time").alias("at"))
    early = F.col("at") < C.ntz_literal(split)
    return once.groupBy("member").agg(F.count_if(early).alias("a"), F.lit(1).alias("b"), F.count_if(~early).alias("c"), F.lit(1).alias("d"))


def impact_intervals(plays: DataFrame, events: DataFrame, split: dt.date, seed: int = 0, redraws: int = REDRAWS) -> DataFrame:
    """Change of watched fraction and churn (points) and of event volume (relative), each with a 95% interval.

    The interval says how much the change would vary with other members like
    these. It is null where the change is.
    """
    parts = {"watched": watched_parts(plays, split), "churn": churn_parts(plays, split), "events": event_parts(events, split)}
    rows = [df.select(F.lit(name).alias("metric"), F.col("member").cast("long").alias("member"), *[F.col(c).cast("double").alias(c) for c in SUMS])
            for name, df in parts.items() if df is not None]
    together = rows[0]
    for other in rows[1:]:
        together = together.union(other)

    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part), F.col(whole))

    change = F.when(F.col("metric") == "events", F.try_divide(F.col("c") - F.col("a"), F.col("a"))).otherwise(
        (share("c", "d") - share("a", "b")) * 100)
    changes = redrawn_sums(together, redraws, seed).select("metric", "redraw", change.alias("change"))
    drawn = F.when(F.col("redraw") > 0, F.col("change"))
    found = changes.groupBy("metric").agg(F.max(F.when(F.col("redraw") == 0, F.col("change"))).alias("estimate"),
                                          F.percentile(drawn, F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    names = plays.sparkSession.createDataFrame([(name,) for name in parts], "metric string")
    known = F.col("estimate").isNotNull()
    return names.join(found, "metric", "left").select(
        "metric", "estimate", F.when(known, F.col("ends")[0]).alias("lower"), F.when(known, F.col("ends")[1]).alias("upper"))
