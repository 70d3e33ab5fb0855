"""CSV exports: nothing of a value is lost, and fields that don't fit are set aside."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from playlens.plans import exports
from playlens.sources.csv import csv_scan, read_csv_text
from playlens.sources.schemas import VIDEO_WATCHED

COLUMNS = [f.name.upper() for f in VIDEO_WATCHED.fields]
# Made-up rows: a title with commas, quotes, a backslash, a line break and padding; a re-delivery; misfits.
TITLE = ' Salsa, "básica" \\ uno\ndos '
ROWS = {
    "first": {"EVENT_ID": "1", "EVENT_DATE": "2024-03-04", "EVENT_HOUR": "8", "VIDEO_NAME": TITLE, "USER_AGE": "31",
              "VIDEO_LENGTH_MIN": "30.0", "USER_COUNTRY": "NA", "RECEIVED_AT": "2024-03-05 01:00:00.000001"},
    "again": {"EVENT_ID": "1", "EVENT_DATE": "2024-03-04", "EVENT_HOUR": "9", "RECEIVED_AT": "2024-03-06 01:00:00"},
    "no_hour": {"EVENT_ID": "2", "EVENT_DATE": "2024-03-04", "EVENT_HOUR": "unknown", "RECEIVED_AT": "2024-03-05 01:00:00"},
    "bad_date": {"EVENT_ID": "3", "EVENT_DATE": "2024-02-30", "EVENT_HOUR": "7", "RECEIVED_AT": "2024-03-05 01:00:00"},
}


def write(path, columns, rows) -> str:
    quoted = [["" if r.get(c) is None else '"' + r[c].replace('"', '""') + '"' for c in columns] for r in rows]
    path.write_text("\n".join([",".join(columns), *map(",".join, quoted)]) + "\n", encoding="utf-8")
    return str(path)


def test_export_is_loaded_whatever_the_column_order(spark, tmp_path):
    path = write(tmp_path / "plays.csv", COLUMNS[::-1], ROWS.values())
    rows = exports.load_csv_plays(spark, path).collect()
    assert [(r.event_id, r.event_hour, r.video_name, r.video_length_min, r.user_country) for r in rows] == [
        (1, 8, TITLE, 30.0, None)]
    assert rows[0].received_at.microsecond == 1


def test_missing_column_and_misfit_are_errors_in_a_plain_scan(spark, tmp_path):
    with pytest.raises(ValueError, match="user_id"):
        csv_scan(spark, write(tmp_path / "a.csv", [c for c in COLUMNS if c != "USER_ID"], ROWS.values()), VIDEO_WATCHED)
    with pytest.raises(PySparkException, match="event_hour"):
        csv_scan(spark, write(tmp_path / "b.csv", COLUMNS, ROWS.values()), VIDEO_WATCHED).collect()


def test_types_are_inferred_from_all_rows(spark, tmp_path):
    path = write(tmp_path / "plays.csv", COLUMNS, ROWS.values())
    types = {r.column_name: r.data_type for r in exports.csv_column_types(spark, path).collect()}
    assert types["EVENT_ID"] == types["USER_AGE"] == "bigint" and types["VIDEO_LENGTH_MIN"] == "double"
    assert types["EVENT_HOUR"] == types["EVENT_DATE"] == types["USER_ID"] == "string"
    assert dict(csv_scan(spark, path).dtypes)["EVENT_ID"] == "bigint"


def test_a_large_file_is_read_by_many_tasks_unless_a_row_has_line_breaks(spark, tmp_path):
    plain = [ROWS["again"] | {"EVENT_ID": str(i), "VIDEO_NAME": 'a "b", c'} for i in range(2000)]
    one, broken = write(tmp_path / "one.csv", COLUMNS, plain), write(tmp_path / "broken.csv", COLUMNS, [*plain, ROWS["first"]])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        for path, titles in ((one, {'a "b", c'}), (broken, {'a "b", c', TITLE})):
            text = read_csv_text(spark, path)
            assert text.count() == len(plain) + len(titles) - 1
            assert {r.VIDEO_NAME for r in text.select("VIDEO_NAME").distinct().collect()} == titles
            assert (text.rdd.getNumPartitions() > 4) == (path == one)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
