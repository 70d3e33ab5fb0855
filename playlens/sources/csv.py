"""CSV exports: header row, quoted fields, missing markers as null, checked types.

Every field is read as text first, so that no value is lost while its type is
checked. Header names match the declared columns whatever their case and order.
Large files are read by many tasks, unless quoted fields hold line breaks: then
each file is read by one, and exports should come as many files of moderate size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions.columns import null_if_marker

MISFIT = "_misfit"
_WHOLE_NUMBER = r"^[+-]?\d+$"
_NUMBER = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))$"


def has_broken_rows(spark: SparkSession, path: str) -> bool:
    """Whether a row may go on in the next line: a line has an odd number of quotes, or only white space."""
    line = F.col("value")
    odd = F.length(F.translate(line, '"', "")) % 2 != F.length(line) % 2
    return not spark.read.text(path).where(odd | line.rlike(r"^\s+$")).isEmpty()


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated files with a header, every column as text, unchanged."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", has_broken_rows(spark, path))
            .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path))


def apply_schema(text: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Columns of ``schema`` from columns of text, and ``_misfit``, the names of fields that don't fit.

    Missing markers in columns of other types than text are null; text columns
    are taken as they are. A declared column that is absent is an error. Columns
    named in ``keep`` are passed on.
    """
    found = {c.lower(): c for c in text.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in found]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    typed, misfits = [], []
    for f in schema.fields:
        field = F.col(f"`{found[f.name.lower()]}`")
        if isinstance(f.dataType, T.StringType):
            typed.append(field.alias(f.name))
            continue
        value = null_if_marker(field)
        cast = value.try_cast(f.dataType)
        typed.append(cast.alias(f.name))
        misfits.append(F.when(value.isNotNull() & cast.isNull(), F.lit(f.name)))
    names = F.array_compact(F.array(*misfits)) if misfits else F.array().cast("array<string>")
    return text.select(*typed, names.alias(MISFIT), *keep)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files by ``schema``, or with inferred types (whole numbers, numbers, text).

    Missing markers are null. A field that doesn't fit a declared type is an
    error when the row is read; ``apply_schema`` sets such rows aside instead.
    """
    text = read_csv_text(spark, path)
    if schema is None:
        types = {r["column_name"]: r["data_type"] for r in infer_types(text).collect()}
        return text.select(*[null_if_marker(F.col(f"`{c}`")).cast(types[c]).alias(c) for c in text.columns])
    rows = apply_schema(text, schema)
    message = F.concat(F.lit("fields that do not fit their type: "), F.array_join(MISFIT, ", "))
    checked = F.when(F.size(MISFIT) > 0, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return rows.where(checked).select(
        *[null_if_marker(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in schema.fields])


def infer_types(text: DataFrame) -> DataFrame:
    """The narrowest of bigint, double and string that holds every value of each text column.

    Missing markers are passed over; a column without values is a string. One
    pass over all rows, so a single stray value anywhere decides.
    """
    def flags(c: str) -> Column:
        value = null_if_marker(F.col(f"`{c}`"))
        whole = F.when(value.isNotNull(), value.rlike(_WHOLE_NUMBER) & value.try_cast("bigint").isNotNull())
        return F.struct(F.min(whole).alias("whole"), F.min(value.rlike(_NUMBER)).alias("number"))

    one = text.agg(*[flags(c).alias(f"c{i}") for i, c in enumerate(text.columns)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("is"))
                     for i, c in enumerate(text.columns)])
    kind = F.when(F.col("r.is.whole"), "bigint").when(F.col("r.is.number"), "double").otherwise("string")
    return one.select(F.explode(rows).alias("r")).select("r.position", "r.column_name", kind.alias("data_type"))
