"""Hand-written plays with the awkward cases: null ids, NaN, exact 1, above 1, ties, missing dates."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.operators import cleaning, content, kpis, monitoring, profiling
from playlens.sources import play_export
from playlens.sources.csv import csv_scan
from playlens.sources.schemas import VIDEO_WATCHED

D1, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
AT = dt.datetime(2024, 1, 4, 0, 0)
NAN = float("nan")

# Made-up plays: (event_id, date, hour, user, country, video, length, fraction, rating).
ROWS = [
    (1, D1, 8, 1, "Colombia", "A", 10.0, 1.0, 1.0),
    (2, D1, 8, 1, "Colombia", "A", 10.0, 0.25, None),
    (3, D1, 9, 2, "Bogota, COLOMBIA", "B", 20.0, 0.0, 0.5),
    (4, D3, 8, None, "colombia", "B", 20.0, 0.9, None),
    (5, D3, 20, 3, None, None, 30.0, 0.8, 0.0),
    (6, D3, 20, 3, "Mexico", "C", 40.0, None, None),
    (7, None, 7, 1, "Mexico", "D", 5.0, 1.2, None),
]

SCHEMA = ("event_id bigint, event_date date, event_hour int, user_id bigint, user_country string, "
          "video_name string, video_length_min double, video_watched_percentage double, video_rating double")


@pytest.fixture()
def typed(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return (df.withColumn("user_age", F.lit(30)).withColumn("user_gender_identity", F.lit(None).cast("string"))
            .withColumn("user_class_per_week_goal", F.lit(None).cast("double"))
            .withColumn("class_rhythms", F.lit("Salsa")).withColumn("class_intensity", F.lit("Low"))
            .withColumn("received_at", F.lit(AT).cast("timestamp_ntz")))


def test_kpis_default_cleaning(typed):
    r = kpis.kpi_summary(cleaning.clean_plays(typed)).first()
    assert (r.first_date, r.last_date, r.unique_users, r.events) == (D1, D3, 4, 7)
    assert r.mean_plays_per_user == pytest.approx(1.75) and r.p90_plays_per_user == pytest.approx(2.7)
    assert r.mean_watched == pytest.approx(0.691667, abs=1e-6) and r.mean_rating == pytest.approx(0.5)
    assert (r.reach_90, r.reach_80, r.reach_50) == (0.5, 0.75, 0.75)


def test_kpis_with_null_ids_kept(typed):
    r = kpis.kpi_summary(cleaning.clean_plays(typed, keep_null_users=True)).first()
    assert r.unique_users == 3 and r.events == 7
    assert r.mean_plays_per_user == pytest.approx(2.0) and r.p90_plays_per_user == pytest.approx(2.8)


def test_kpis_on_empty_input(typed):
    r = kpis.kpi_summary(cleaning.clean_plays(typed.limit(0))).first()
    assert r.unique_users == 0 and r.events == 0
    assert r.mean_plays_per_user is None and r.reach_90 is None and r.first_date is None


def test_completion_buckets_both_forms(typed):
    clean = cleaning.clean_plays(typed)
    rows = content.completion_summary(clean).orderBy("bucket_order").collect()
    assert [r.total_events for r in rows] == [1, 1, 0, 2]
    closed = content.completion_summary(clean, close_last=True).orderBy("bucket_order").collect()
    assert [r.total_events for r in closed] == [1, 1, 0, 3]
    assert [r.share_users_pct for r in rows][0] == 25.0


def test_rankings_break_ties_by_name(typed):
    clean = cleaning.clean_plays(typed)
    plays = [(r.video_name, r.plays) for r in content.top_videos_by_plays(clean).orderBy("rank").collect()]
    assert plays == [("A", 2), ("B", 2), ("C", 1), ("D", 1), ("Desconocido", 1)]
    minutes = [(r.video_name, r.minutes) for r in content.top_videos_by_minutes(clean).orderBy("rank").collect()]
    assert minutes == [("Desconocido", 24.0), ("B", 18.0), ("A", 12.5), ("D", 6.0), ("C", 0.0)]


def test_fill_hits_every_non_excluded_column(typed):
    filled = cleaning.impute_constant(typed.select("event_id", "video_length_min", "video_rating"),
                                      exclude=["event_id", "video_length_min"])
    assert dict(filled.dtypes)["video_rating"] == "string"
    assert filled.where(F.col("video_rating") == "Desconocido").count() == 4


def test_share_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 16)], "part int, total int")
    assert df.select(kpis.percent_of_total(F.col("part"), F.col("total"))).first()[0] == 6.2


def test_reach_never_rises_with_the_threshold(typed):
    r = kpis.threshold_reach(cleaning.clean_plays(typed), (0.5, 0.8, 0.9, 1.0)).first()
    assert r.reach_50 >= r.reach_80 >= r.reach_90 >= r.reach_100


def test_results_survive_repartitioning(typed):
    clean = cleaning.clean_plays(typed)
    a = kpis.kpi_summary(clean).first()
    b = kpis.kpi_summary(clean.repartition(5, "event_id")).first()
    assert a == b


def test_drift_between_identical_periods_is_zero(spark, typed):
    before = typed.withColumn("event_date", F.lit(D1))
    after = typed.withColumn("event_date", F.lit(D3))
    r = monitoring.data_drift_psi(before.unionByName(after), D3).first()
    assert r.psi == pytest.approx(0.0) and r.drift_alert is False


def test_shifted_sample_raises_the_drift_alert(typed):
    before = typed.withColumn("event_date", F.lit(D1))
    after = typed.withColumn("event_date", F.lit(D3)).withColumn("video_watched_percentage", F.lit(0.05))
    assert monitoring.data_drift_psi(before.unionByName(after), D3).first().drift_alert is True


def test_describe_numeric_and_dates(typed):
    stats = {r.column_name: r for r in profiling.describe_numeric(typed).collect()}
    pct = stats["video_watched_percentage"]
    assert pct["count"] == 6 and pct.max == 1.2 and pct.min == 0.0
    d = profiling.describe_date(typed).first()
    assert d["count"] == 6 and d.min == dt.datetime(2024, 1, 1) and d.max == dt.datetime(2024, 1, 3)
    assert d.p50 == dt.datetime(2024, 1, 2)


def test_raw_ingest_quarantines_bad_dates_and_keeps_first_delivery(spark):
    # Made-up raw export rows with malformed dates, markers, NaN and a re-delivery.
    t0, t1 = dt.datetime(2024, 3, 5, 1), dt.datetime(2024, 3, 6, 1)
    raw = [(1, "2024-03-04", 1, 5, "NA", 30, None, 1.0, "X", 10.0, NAN, 0.5, "Salsa", "low", t0),
           (1, "2024-03-04", 1, 5, "NA", 30, None, 1.0, "X", 10.0, NAN, 0.5, "Salsa", "low", t1),
           (2, "2024-03-04 00:00:00", 2, None, "", None, None, NAN, "", 20.0, 0.3, None, None, None, t0),
           (3, "31/04/2024", 2, 6, "Peru", 20, None, 2.0, "Y", 20.0, 0.3, None, None, None, t0),
           (4, "2024-02-30", 2, 6, "Peru", 20, None, 2.0, "Y", 20.0, 0.3, None, None, None, t0),
           (5, "N/A", 2, 6, "Peru", 20, None, 2.0, "Y", 20.0, 0.3, None, None, None, t0)]
    df = spark.createDataFrame(raw, VIDEO_WATCHED)
    typed = {r.event_id: r for r in play_export.ingest_play_export(df).collect()}
    assert set(typed) == {1, 2, 5}
    assert typed[1].received_at == t0 and typed[1].user_country is None and typed[1].video_watched_percentage is None
    assert typed[2].event_date == dt.date(2024, 3, 4) and typed[2].video_name is None
    assert typed[5].event_date is None
    bad = play_export.quarantined_plays(df).select("event_id", "reason").collect()
    assert sorted(r.event_id for r in bad) == [3, 4] and bad[0].reason == "malformed_date"


def test_csv_round_trip_keeps_nulls(spark, typed):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "plays")
    typed.select("event_id", "event_date", "user_id", "user_country", "video_watched_percentage") \
        .write.option("header", True).option("nullValue", "NA").csv(folder)
    schema = spark.createDataFrame([], "event_id bigint, event_date date, user_id bigint, user_country string, "
                                       "video_watched_percentage double").schema
    back = csv_scan(spark, folder, schema)
    assert dict(back.dtypes)["video_watched_percentage"] == "double"
    got = sorted(back.collect(), key=lambda r: r.event_id)
    assert got[3].user_id is None and got[4].user_country is None and got[5].video_watched_percentage is None
    assert got[6].event_date is None and got[0].event_date == D1
    assert not any(isinstance(r.video_watched_percentage, float) and math.isnan(r.video_watched_percentage)
                   for r in got)
