"""Play reports read one stored play table, which follows the export it was made from."""

from __future__ import annotations

from pyspark.sql import functions as F

from playlens.plans import  plays
from playlens.sources import play_export
from playlens.sources.schemas import VIDEO_WATCHED
from playlens.sources.stored import export_version
from playlens.sources.tables import file_splits, task_shares


def test_a_date_filter_reaches_the_stored_table(spark, sf001):
    day = plays.plays(spark, sf001).where("event_date = DATE'2024-04-01'")
    assert "PushedFilters: [IsNotNull(event_date), EqualTo(event_date" in day._jdf.queryExecution().executedPlan().toString()


def test_a_changed_export_is_read_again(spark, odd_dir, tmp_path):
    export = f"{tmp_path}/video_watched.parquet"
    rows = spark.read.schema(VIDEO_WATCHED).parquet(f"{odd_dir}/video_watched.parquet")
    rows.limit(50).write.parquet(export)
    first, version = plays.plays(spark, str(tmp_path)).count(), export_version(spark, export)
    assert export_version(spark, export) == version
    rows.write.mode("append").parquet(export)
    assert export_version(spark, export) != version
    assert plays.plays(spark, str(tmp_path)).count() > first


def test_stored_plays_are_dealt_once_and_in_shares_that_grow_with_the_export(spark, sf001, tmp_path, monkeypatch):
    export = f"{sf001}/video_watched.parquet"
    small = task_shares(spark, export, 1 << 30)
    assert small == spark.sparkContext.defaultParallelism and task_shares(spark, export, 1 << 14) > 2 * small

    monkeypatch.setattr(play_export, "SORTED_SHARE", 1 << 14)
    spark.read.parquet(export).write.parquet(f"{tmp_path}/video_watched.parquet")
    stored = plays.plays(spark, str(tmp_path))
    assert len(stored.inputFiles()) > 2 * small
    dates = [r.event_date for r in spark.read.parquet(stored.inputFiles()[0]).select("event_date").collect()]
    assert dates == sorted(dates, key=lambda d: (d is not None, d))
    assert plays.cleaned_plays(spark, str(tmp_path)).count() == stored.count()


def test_a_task_sorts_a_few_megabytes_of_a_large_export(spark, tmp_path):
    export = f"{tmp_path}/video_watched.parquet"
    made = {"event_id": F.col("id"), "received_at": F.lit("2024-05-01 10:00:00")}
    (spark.range(1_500_000).select(*[(made.get(f.name, F.rand(7) if f.dataType.simpleString() == "double" else F.lit(None)))
                                     .cast(f.dataType).alias(f.name) for f in VIDEO_WATCHED.fields]).write.parquet(export))
    size = spark.read.format("binaryFile").load(export).agg(F.sum("length")).first()[0]
    stored = plays.plays(spark, str(tmp_path))
    assert stored.count() == 1_500_000 and size > 40 << 20
    assert size / len(stored.inputFiles()) < 5 << 20


def test_files_are_read_in_smaller_splits_inside_the_block_only(spark, tmp_path):
    spark.range(10, numPartitions=1).write.option("parquet.block.size", 1).parquet(f"{tmp_path}/rows")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")

    def tasks():
        return spark.read.parquet(f"{tmp_path}/rows").rdd.getNumPartitions()

    whole = tasks()
    with file_splits(spark, 100):
        assert tasks() > whole
    assert tasks() == whole and spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_cleaned_plays_lie_as_the_typed_ones_do(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/video_watched.parquet").write.parquet(f"{tmp_path}/video_watched.parquet")
    typed, cleaned = [f(spark, str(tmp_path)).select("event_id", F.input_file_name().alias(name))
                      for f, name in ((plays.plays, "typed"), (plays.cleaned_plays, "cleaned"))]
    assert typed.join(cleaned, "event_id").select("typed", "cleaned").distinct().count() == typed.select("typed").distinct().count()
