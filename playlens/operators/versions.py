"""Differences between two versions of a table that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that are in one version only or differ in any column, with the names of the columns that differ.

    ``key`` is never null and unique in each version. Null equals null; text is
    compared exactly. ``changed_columns`` lists names in the order of ``old``,
    joined by commas, and is null for added and removed rows. Each version is
    shuffled once, by its key.
    """
    if old.columns != new.columns:
        raise ValueError(f"the versions have different columns: {old.columns} and {new.columns}")
    values = [c for c in old.columns if c != key]
    a = old.select(key, F.struct(*values).alias("_old"))
    b = new.select(key, F.struct(*values).alias("_new"))
    differing = F.array_compact(F.array(*[F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in values]))
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    return (a.join(b, key, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(key, F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
                    .otherwise("changed").alias("change"),
                    F.when(both, F.array_join(differing, ",")).alias("changed_columns")))
