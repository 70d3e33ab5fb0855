"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in the raw exports (exact match, no trimming).
MISSING_MARKERS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>"]

# Marker written into missing text fields by the standard cleaning ("unknown" in Spanish).
UNKNOWN = "Desconocido"

# Accepted play-date text: a calendar date, optionally followed by a time of day.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$"

# Weekday names, Monday first, as produced by date_format(d, 'EEEE').
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Completion buckets of the watched fraction: label, lower edge, upper edge.
COMPLETION_BUCKETS = [
    ("0 - 25%", 0.0, 0.25),
    ("25 - 50%", 0.25, 0.5),
    ("50 - 75%", 0.5, 0.75),
    ("75 - 100%", 0.75, 1.0),
]

# Consumption bands of the watched fraction shown on the monitoring dashboard.
ENGAGEMENT_BANDS = ["Abandoned (0%)", "Low (1-50%)", "Medium (51-99%)", "Complete (100%)"]

# Canonical class intensities.
INTENSITIES = ["Low", "Medium", "High"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_marker(c: str | Column) -> Column:
    """Text equal to a missing marker becomes null; other text is kept as is."""
    c = col(c)
    return F.when(~c.isin(MISSING_MARKERS), c)


def null_if_nan(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column, data_type: str) -> Column:
    """True when a raw value is null, NaN or a missing marker."""
    c = col(c)
    if data_type == "string":
        return c.isNull() | c.isin(MISSING_MARKERS)
    if data_type in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def parse_play_date(text: str | Column) -> Column:
    """Date from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' text; null otherwise."""
    t = null_if_marker(text)
    # The pattern fixes the shape, so a plain cast of the first ten characters
    # parses it; try_cast gives null for impossible dates such as 2024-02-30.
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def is_malformed_date(text: str | Column) -> Column:
    """Present, non-marker date text that does not name a real calendar date."""
    t = null_if_marker(text)
    return t.isNotNull() & parse_play_date(text).isNull()


def day_of_week(date: str | Column) -> Column:
    """Full English weekday name."""
    return F.date_format(col(date), "EEEE")


def day_order(date: str | Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(col(date)) + 1).cast("int")


def week_start(date: str | Column) -> Column:
    """Monday of the date's week (pure date arithmetic, independent of the session time zone)."""
    d = col(date)
    return F.date_sub(d, F.weekday(d))


def contains_ignore_case(c: str | Column, word: str) -> Column:
    """Unanchored, case-insensitive (Unicode) match of a literal word; null is false."""
    return F.coalesce(col(c).rlike("(?iu)" + re.escape(word)), F.lit(False))


def completion_bucket_order(pct: str | Column, close_last: bool = False) -> Column:
    """1..4 for the left-closed completion buckets; null outside them.

    With ``close_last`` the last bucket also holds a fraction of exactly 1.
    """
    p = col(pct)
    expr = None
    for i, (_, lo, hi) in enumerate(COMPLETION_BUCKETS, start=1):
        upper = (p <= hi) if (close_last and i == len(COMPLETION_BUCKETS)) else (p < hi)
        cond = (p >= lo) & upper
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def engagement_band_order(pct: str | Column) -> Column:
    """1 abandoned (= 0), 2 low (0, .5], 3 medium (.5, 1), 4 complete (= 1); else null."""
    p = col(pct)
    return (
        F.when(p == 0, F.lit(1))
        .when((p > 0) & (p <= 0.5), F.lit(2))
        .when((p > 0.5) & (p < 1), F.lit(3))
        .when(p == 1, F.lit(4))
    )


def label_of(order: str | Column, labels: list[str]) -> Column:
    """Label for a 1-based ordinal, from a fixed list; null outside it."""
    o = col(order)
    expr = F.when(o == 1, F.lit(labels[0]))
    for i, label in enumerate(labels[1:], start=2):
        expr = expr.when(o == i, F.lit(label))
    return expr


def normalize_intensity(c: str | Column) -> Column:
    """'Low', 'Medium' or 'High' from text of any case and padding; null otherwise."""
    t = F.lower(F.trim(col(c)))
    return F.when(t.isin([x.lower() for x in INTENSITIES]), F.initcap(t))


def watched_minutes(length: str | Column = "video_length_min",
                    pct: str | Column = "video_watched_percentage") -> Column:
    """Video length times watched fraction; null if either is null."""
    return col(length) * col(pct)


def round_half_even(x: str | Column, digits: int = 1) -> Column:
    """Round on the double value with ties to even (6.25 -> 6.2)."""
    scale = 10.0 ** digits
    return F.rint(col(x) * scale) / scale


def event_instant(date: str | Column, hour: str | Column) -> Column:
    """Date plus hour hours (hour 0 when missing) as a timestamp without zone."""
    return F.timestamp_add("HOUR", F.coalesce(col(hour), F.lit(0)), col(date).cast("timestamp_ntz"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / 1e6


def normalize_event_name(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def dominant_labels(counts: dict[str, str | Column], order: list[str]) -> Column:
    """Labels whose count is the largest (and positive), joined by '/' in ``order``.

    ``counts`` maps label to a count column; null when every count is 0 or null.
    """
    cs = {k: F.coalesce(col(v), F.lit(0)) for k, v in counts.items()}
    top = F.greatest(*cs.values())
    parts = [F.when((cs[k] == top) & (top > 0), F.lit(k)) for k in order]
    joined = F.concat_ws("/", *parts)
    return F.when(top > 0, joined)


def ntz_literal(value) -> Column:
    """A timestamp-without-zone literal from a date, datetime or ISO text (zone-independent)."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value} 00:00:00" if hasattr(value, "year") \
        else str(value)
    return F.lit(text).cast("timestamp_ntz")


_EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), col(ts))


def hour_start(ts: str | Column) -> Column:
    """A wall-clock timestamp truncated to its hour, without going through a time zone."""
    hour = 3_600_000_000
    floored = F.floor(epoch_micros(ts) / hour) * hour
    return F.timestamp_add("MICROSECOND", floored.cast("bigint"), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def as_instant(ts: str | Column) -> Column:
    """A wall-clock UTC timestamp as a zone-aware instant, whatever the session time zone."""
    return F.timestamp_micros(epoch_micros(ts))
