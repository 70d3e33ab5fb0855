"""Idempotent micro-batch sinks.

Structured Streaming replays a micro-batch after a failure, so every sink
here may see the same batch twice. Two patterns keep the result exact:

* ``append_new_keys``: append only rows whose key is not in the table yet
  (the table itself is the record of what was written);
* ``UpdateLog``: append the batch's updated aggregate rows tagged with the
  batch id; readers keep the row of the latest batch per key, so a replayed
  batch rewrites identical rows and changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table, or an empty one with this schema before the first row arrives."""
    stored = read_if_exists(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored


def append_new_keys(rows: DataFrame, path: str, key: str, partition_by: str | None = None,
                    repeats_move: bool = False) -> None:
    """Append rows whose ``key`` is not yet stored.

    With ``partition_by``, only the partitions named by the batch are read
    to look for existing keys, so the lookup cost follows the batch, not the
    table. Set ``repeats_move`` where a repeat can carry another partition
    value: then the keys of the whole table are compared.
    """
    spark = rows.sparkSession
    existing = read_if_exists(spark, path)
    if existing is not None:
        if partition_by and not repeats_move:
            values = [r[0] for r in rows.select(partition_by).distinct().collect()]
            known = [v for v in values if v is not None]
            cond = F.col(partition_by).isin(known) if known else F.lit(False)
            if any(v is None for v in values):
                cond = cond | F.col(partition_by).isNull()
            existing = existing.where(cond)
        rows = rows.join(existing.select(key), key, "left_anti")
    if partition_by:
        # Adaptive execution sizes the writer tasks per partition value.
        rows.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
    else:
        rows.write.mode("append").parquet(path)


class UpdateLog:
    """Latest value per key of a continuously updated aggregate."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path, self.keys = path, list(keys)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame | None:
        log = read_if_exists(spark, self.path)
        if log is None:
            return None
        values = [c for c in log.columns if c not in self.keys and c != "_batch"]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
