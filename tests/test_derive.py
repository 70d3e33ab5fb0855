"""Column-adding operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from playlens.operators import derive


def test_parse_date_truncates_and_keeps_missing(spark):
    df = spark.createDataFrame([("2024-01-03 10:20:00",), ("2024-01-01",), ("NA",), (None,)], "d string")
    got = [r.d for r in derive.parse_date(df, "d").collect()]
    assert got == [dt.date(2024, 1, 3), dt.date(2024, 1, 1), None, None]


def test_parse_date_raises_on_bad_text(spark):
    df = spark.createDataFrame([("not a date",)], "d string")
    with pytest.raises(PySparkException):
        derive.parse_date(df, "d").collect()


def test_bucket_labels_and_minutes(spark):
    df = spark.createDataFrame([(0.0, 10.0), (0.25, 20.0), (0.99, 30.0), (1.0, 40.0), (None, 5.0)],
                               "video_watched_percentage double, video_length_min double")
    out = derive.with_watched_minutes(derive.with_completion_bucket(df)).collect()
    assert [r.completion_bucket for r in out] == ["0 - 25%", "25 - 50%", "75 - 100%", None, None]
    assert [r.actual_watched_video_min for r in out] == [0.0, 5.0, 29.7, 40.0, None]
    closed = derive.with_completion_bucket(df, close_last=True).collect()
    assert closed[3].completion_bucket == "75 - 100%"


def test_day_of_week_is_the_full_name(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 4),)], "event_date date")
    assert derive.with_day_of_week(df).first().day_of_week == "Monday"
