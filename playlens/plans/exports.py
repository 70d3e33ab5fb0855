"""Loading play exports that arrive as CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.operators import content, kpis, profiling, temporal
from playlens.operators.cleaning import clean_plays, select_columns
from playlens.sources import csv, play_export
from playlens.sources.schemas import VIDEO_WATCHED
from playlens.sources.tables import task_shares
from playlens.sources.workspace import run_dir

# Bytes of a CSV export whose rows one task sorts in memory.
CSV_SHARE = 128 << 20


def load_csv_plays(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV export into a new typed play table and return the table.

    Rows with a malformed date or a field that doesn't fit its type go to a
    quarantine table beside it, with the raw row as JSON and a reason.
    """
    out = run_dir(spark, "load_csv_plays")
    text = csv.read_csv_text(spark, path)
    rows = csv.apply_schema(text.withColumn("_raw", F.to_json(F.struct("*"))), VIDEO_WATCHED, keep=["_raw"])
    misfit = F.size(csv.MISFIT) > 0
    reason = F.when(misfit, F.concat(F.lit("misfit: "), F.array_join(csv.MISFIT, ", "))).otherwise(
        play_export.MALFORMED_DATE)
    (rows.where(misfit | C.is_malformed_date("event_date")).select(F.col("_raw").alias("raw"), reason.alias("reason"))
     .write.parquet(f"{out}/quarantine"))
    partitions = task_shares(spark, path, CSV_SHARE)
    play_export.write_play_table(play_export.ingest_play_export(rows.where(~misfit), partitions), f"{out}/plays")
    return play_export.read_play_table(spark, f"{out}/plays")


def csv_column_types(spark: SparkSession, path: str) -> DataFrame:
    """Position, name and inferred type of every column of a CSV export without a schema."""
    return csv.infer_types(csv.read_csv_text(spark, path))


def write_cleaned(loaded: DataFrame, path: str) -> DataFrame:
    """Write the cleaned form of ``loaded`` and return how many values each column missed before cleaning.

    The counts are gathered while the table is written, so the plays are read
    once, and stay in the order of dates in which they are stored. They are taken in the tasks that write: each of those counts once,
    also when tasks are run again.
    """
    counts = Observation()
    missing = [F.count_if(C.is_missing(c, kind)).alias(c) for c, kind in loaded.dtypes]
    watched = loaded.observe(counts, F.count(F.lit(1)).alias("_rows"), *missing)
    clean_plays(watched).write.parquet(path)
    found = counts.get
    rows = [(c, found[c], found[c] / found["_rows"] * 100 if found["_rows"] else None) for c in loaded.columns]
    return loaded.sparkSession.createDataFrame(rows, "column_name string, missing long, missing_pct double")


def long_form(report: DataFrame, name: str, item: Column, *left_out: str) -> DataFrame:
    """One row per metric: ``report``, ``item``, ``metric`` and its ``number_value`` or ``text_value``.

    ``left_out`` are the columns that make up the item or only order the rows.
    """
    def entry(column: str, kind: str) -> Column:
        text = {"string": F.col(column), "date": F.date_format(column, "yyyy-MM-dd")}.get(kind)
        number = F.col(column).cast("double") if text is None else F.lit(None).cast("double")
        return F.struct(F.lit(column).alias("metric"), number.alias("number_value"),
                        (F.lit(None).cast("string") if text is None else text).alias("text_value"))

    entries = F.array(*[entry(c, kind) for c, kind in report.dtypes if c not in left_out])
    return report.select(F.lit(name).alias("report"), item.cast("string").alias("item"), F.inline(entries))


def engagement_report(spark: SparkSession, path: str, country: str = "Colombia") -> DataFrame:
    """The whole exploratory report of a CSV export: every headline figure, trend, matrix and ranking in long form.

    Writes, in one new folder: ``column_types``, ``statistics`` and
    ``missing_values`` of the loaded plays, the ``cleaned`` play table, from
    which the reports are computed, and the ``length_watched_grid``.
    """
    out = run_dir(spark, "engagement_report")
    loaded = load_csv_plays(spark, path)
    profiling.schema_report(spark, loaded.schema).write.parquet(f"{out}/column_types")
    profiling.describe_numeric(select_columns(loaded, profiling.NUMERIC_PLAY_COLUMNS)).write.parquet(f"{out}/statistics")
    write_cleaned(loaded, f"{out}/cleaned").write.parquet(f"{out}/missing_values")
    plays = spark.read.schema(clean_plays(loaded).schema).parquet(f"{out}/cleaned")
    content.duration_vs_completion(plays).write.parquet(f"{out}/length_watched_grid")
    heatmap = temporal.weekday_hour_matrix(temporal.filter_contains(plays, "user_country", country))
    return reduce(DataFrame.union, [
        long_form(kpis.kpi_summary(plays), "kpi_summary", F.lit("all")),
        long_form(temporal.daily_stats(plays), "daily_stats", F.date_format("event_date", "yyyy-MM-dd"), "event_date"),
        long_form(heatmap, "weekday_hour_heatmap", F.col("day_of_week"), "day_of_week", "day_order"),
        long_form(content.completion_summary(plays), "completion_summary", F.col("bucket"), "bucket", "bucket_order"),
        long_form(content.top_videos_by_plays(plays), "top_videos_by_plays", F.col("rank"), "rank"),
        long_form(content.top_videos_by_minutes(plays), "top_videos_by_minutes", F.col("rank"), "rank")])
