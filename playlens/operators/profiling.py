"""Profiling: schema, descriptive statistics, missing values, previews.

Each statistic set is one aggregation pass over the data that yields a
single row, which is then unpivoted into one row per column; the shuffle
carries one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions import columns as C
from playlens.operators.quantiles import interpolated

NUMERIC_PLAY_COLUMNS = ["event_hour", "video_watched_percentage", "video_length_min", "video_rating",
                        "user_class_per_week_goal"]

MICROS_PER_DAY = 86_400_000_000


def schema_report(spark, schema: T.StructType) -> DataFrame:
    """One row per column: 1-based position, name and Spark type string."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def describe_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_PLAY_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    stats = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        stats += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    quartiles, one = interpolated(df, columns, [.25, .5, .75], stats)
    rows = [(c, one[f"n{i}"], one[f"mean{i}"], one[f"std{i}"], one[f"min{i}"], *quartiles[c], one[f"max{i}"])
            for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, count long, mean double, std double, min double, p25 double, p50 double, p75 double, max double")


def _days_to_instant(days) -> F.Column:
    """Fractional days since the epoch to a timestamp without zone (microseconds, truncated)."""
    return F.timestamp_add("MICROSECOND", F.floor(days * MICROS_PER_DAY).cast("bigint"),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def describe_date(df: DataFrame, column: str = "event_date") -> DataFrame:
    """Count, mean, min, interpolated quartiles and max of a date column, as instants."""
    d = F.unix_date(F.col(column))
    one = df.agg(F.count(d).alias("n"), F.sum(d).alias("s"), F.min(d).alias("lo"), F.max(d).alias("hi"),
                 F.percentile(d, F.array(F.lit(.25), F.lit(.5), F.lit(.75))).alias("q"))
    # The mean is computed exactly: sum of days times micros per day, divided by n.
    mean_micros = F.floor(F.col("s").cast("decimal(38,0)") * F.lit(MICROS_PER_DAY).cast("decimal(38,0)")
                          / F.col("n").cast("decimal(38,0)"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return one.select(
        F.col("n").alias("count"),
        F.when(F.col("n") > 0, F.timestamp_add("MICROSECOND", mean_micros.cast("bigint"), epoch)).alias("mean"),
        _days_to_instant(F.col("lo")).alias("min"),
        _days_to_instant(F.col("q")[0]).alias("p25"),
        _days_to_instant(F.col("q")[1]).alias("p50"),
        _days_to_instant(F.col("q")[2]).alias("p75"),
        _days_to_instant(F.col("hi")).alias("max"))


def null_report(df: DataFrame, top: int = 29) -> DataFrame:
    """Missing values per column (null, NaN or a missing marker), most missing first."""
    types = dict(df.dtypes)
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(C.is_missing(c, types[c])).alias(f"m{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                              F.col(f"m{i}").alias("missing")) for i, c in enumerate(cols)])
    long = one.select("_rows", F.explode(rows).alias("r")).select("r.*", "_rows")
    # At most one row per column: ranking them in one partition is cheap.
    w = Window.orderBy(F.col("missing").desc(), F.col("position").asc())
    return (long.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("rank", "column_name", "missing",
                    (F.try_divide(F.col("missing"), F.col("_rows")) * 100).cast("double").alias("missing_pct")))


def preview(df: DataFrame, order_by: str, n: int = 10) -> DataFrame:
    """The first n rows by a key (Spark has no stable row order without one)."""
    return df.orderBy(order_by).limit(n)
