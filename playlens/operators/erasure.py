"""Erase members who deleted their account from every stored table.

The tables are written anew without the erased rows, and read back to prove
it. Source tables stay as they are: whoever runs the job replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.members import merge_changes
from playlens.sources.workspace import shared_dir


def deleted_members(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Ids of users with a delete among their changes who are not members after all changes."""
    deletes = changes.where(F.col("op") == "delete").select("user_id").distinct()
    return deletes.join(merge_changes(members, changes), "user_id", "left_anti")


def erase_members(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each table to ``out``/<name>.parquet without the deleted members' rows; one row of counts per table.

    ``tables`` holds at least members, member_updates and rec_impressions; all
    have a ``user_id``. Rows without a user stay, but a row that names an
    impression of an erased member goes with it. Kept rows keep all their
    columns. Raises ``RuntimeError`` if a written table still holds an erased
    member.
    """
    spark = tables["members"].sparkSession
    shared_dir(spark)
    erased = deleted_members(tables["members"], tables["member_updates"]).checkpoint()
    impressions = tables["rec_impressions"].join(erased, "user_id", "left_semi").select("impression_id").distinct().checkpoint()

    counts = []
    for name, rows in tables.items():
        traces = [("user_id", erased)] + ([("impression_id", impressions)] if "impression_id" in rows.columns else [])
        kept = rows
        for key, ids in traces:
            kept = kept.join(ids, key, "left_anti")
        path = f"{out}/{name}.parquet"
        kept.select(*rows.columns).write.mode("errorifexists").parquet(path)
        written = spark.read.schema(rows.schema).parquet(path)
        if any(not written.join(ids, key, "left_semi").isEmpty() for key, ids in traces):
            raise RuntimeError(f"{path} still holds rows of erased members")
        before, left = rows.count(), written.count()
        counts.append((name, before, before - left, left))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
