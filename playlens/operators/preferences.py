"""How members' choice of music styles changes over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rhythm_shift(plays: DataFrame, split_date: dt.date) -> DataFrame:
    """Share of each member's plays per music style before and from ``split_date``.

    The concentration is the sum of squared shares: 1 for a single style, less
    for a wider taste. Plays are counted per member and style first, so the
    window holds a member's styles, not their plays.
    """
    known = plays.where("user_id is not null and event_date is not null and class_rhythms is not null")
    split = F.lit(split_date)
    counts = known.groupBy("user_id", F.col("class_rhythms").alias("rhythm")).agg(
        F.count_if(F.col("event_date") < split).alias("baseline_plays"),
        F.count_if(F.col("event_date") >= split).alias("current_plays"))
    member = Window.partitionBy("user_id")

    def share(period: str) -> Column:
        return F.try_divide(F.col(f"{period}_plays"), F.sum(f"{period}_plays").over(member)).cast("double")

    shares = counts.withColumn("baseline_share", share("baseline")).withColumn("current_share", share("current"))
    return (shares.withColumn("baseline_concentration", F.sum(F.pow("baseline_share", F.lit(2))).over(member))
            .withColumn("current_concentration", F.sum(F.pow("current_share", F.lit(2))).over(member)))
