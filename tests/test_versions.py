"""Comparing two versions of a table."""

from __future__ import annotations

import pytest

from playlens.operators.versions import diff_versions

SCHEMA = "id long, name string, share double, note string"


def test_added_removed_and_changed_rows(spark):
    nan = float("nan")
    old = spark.createDataFrame([(1, "a", 1.0, None), (2, "b", nan, "x"), (3, "c", 0.5, None), (4, "Ñ ", None, ""), (5, None, None, None)], SCHEMA)
    new = spark.createDataFrame([(1, "a", 1.0, None), (2, "b", nan, "x"), (4, "Ñ", 0.0, None), (5, "e", None, None), (6, None, None, None)], SCHEMA)
    want = {(3, "removed", None), (4, "changed", "name,share,note"), (5, "changed", "name"), (6, "added", None)}
    assert {tuple(r) for r in diff_versions(old, new, "id").collect()} == want
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in diff_versions(new, old, "id").collect()} == {(i, swapped[c], n) for i, c, n in want}
    assert diff_versions(old, old, "id").isEmpty()


def test_other_columns_are_refused(spark):
    old = spark.createDataFrame([], SCHEMA)
    with pytest.raises(ValueError, match="different columns"):
        diff_versions(old, old.drop("note"), "id")
