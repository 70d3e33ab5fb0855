"""Column selection, constant imputation and the standard cleaning.

The standard cleaning fills missing text and missing user ids with the marker
'Desconocido' so that every report sees the same filled table. Filling user
ids makes all plays without a user count as one extra user named
'Desconocido'; reports built on the cleaned table keep that behaviour.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.columns import UNKNOWN

# Columns the standard cleaning fills with the unknown marker.
FILLED_COLUMNS = ["user_id", "user_country", "user_gender_identity", "video_name",
                  "class_rhythms", "class_intensity"]


def select_columns(df: DataFrame, include: Iterable[str] | None = None,
                   exclude: Iterable[str] | None = None) -> DataFrame:
    """Keep the listed columns, or all but the excluded ones (unknown names ignored)."""
    if include is not None:
        return df.select(*include)
    drop = set(exclude or [])
    return df.select(*[c for c in df.columns if c not in drop])


def impute_constant(df: DataFrame, exclude: Iterable[str] = (), fill: str = UNKNOWN) -> DataFrame:
    """Fill nulls in every column not excluded, whatever its type, with ``fill``.

    Non-text columns that are filled become text, so the marker can be stored.
    """
    skip = set(exclude)
    cols = [F.col(c) if c in skip else F.coalesce(F.col(c).cast("string"), F.lit(fill)).alias(c)
            for c in df.columns]
    return df.select(*cols)


def clean_plays(plays: DataFrame, keep_null_users: bool = False) -> DataFrame:
    """The standard cleaning of the typed play table.

    Text fields and ``user_id`` (as decimal text) get 'Desconocido' for null;
    every other column is copied unchanged, nulls included. With
    ``keep_null_users`` user ids stay null (as text).
    """
    filled = [c for c in FILLED_COLUMNS if not (keep_null_users and c == "user_id")]
    out = []
    for c in plays.columns:
        if c in filled:
            out.append(F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c))
        elif c == "user_id":
            out.append(F.col(c).cast("string").alias(c))
        else:
            out.append(F.col(c))
    return plays.select(*out)
