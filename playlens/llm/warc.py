"""Resolving not-modified revisit records of web archives.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Each is matched to the latest earlier full response for the same canonical
url; if the validators agree, it takes that response's body and its headers,
updated by the ones a 304 answer may change.

Captures are range-partitioned by url and time, so the captures of one url can
spread over many tasks; only the last full response of each partition is
carried on to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.sources.workspace import shared_dir

# Headers that describe the stored body or one connection; a 304 answer must not change them.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port, no fragment, ``/`` for an empty path."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    written = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*", 0)
    rest, head = F.substr(url, F.length(written) + 1), F.lower(written)  # in lower case it can be longer
    head = F.regexp_replace(F.regexp_replace(head, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(head, F.when((head != "") & ~rest.startswith("/"), F.lit("/")).otherwise(F.lit("")), rest)


def plain_headers(headers: Column) -> Column:
    """Headers with lower-case names; where names repeat in other case, the last in order of name and value counts."""
    entries = F.array_sort(F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                                       lambda e: F.struct(F.lower(F.trim(e["key"])).alias("key"), e["value"].alias("value"))))
    last = F.filter(entries, lambda e, i: (F.get(entries, i + 1)["key"] != e["key"]) | F.get(entries, i + 1).isNull())
    return F.map_from_entries(last)


def merge_headers(stored: Column, update: Column) -> Column:
    """Stored headers with those of the 304 answer that it may change."""
    allowed = F.map_filter(update, lambda name, _: ~name.isin(FIXED_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(allowed, name)), allowed)


def _validated(revisit: Column, source: Column) -> Column:
    """Whether entity tags agree (weakly), or modification dates where a tag is missing; null without any."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(F.trim(headers["etag"]), "^W/", "")

    return F.coalesce(tag(revisit) == tag(source), revisit["last-modified"] == source["last-modified"])


def latest_response(captures: DataFrame) -> DataFrame:
    """Each revisit's ``source``: the latest full response captured before it under the same key.

    ``captures`` has ``record_id``, ``key``, ``at``, ``full`` and ``headers``.
    """
    order = ["at", "full", "record_id"]  # at one instant revisits come first, so only earlier responses count
    ranged = captures.repartitionByRange("key", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    response = F.when(F.col("full"), F.struct("record_id", "headers"))
    here = Window.partitionBy("part", "key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    known = ranged.withColumn("found", F.last(response, ignorenulls=True).over(here)).where("not full")
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("key", "part").agg(F.max_by(response, F.when(F.col("full"), F.struct(*order))).alias("last"))
    carried = parts.select("key", "part", F.last("last", ignorenulls=True).over(before).alias("carried")).where(
        "carried is not null")
    return known.join(carried, ["key", "part"], "left").select(
        "record_id", "key", "at", "headers", F.coalesce("found", "carried").alias("source"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record, completed from the response it refers to.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``record_type``
    (``response`` or ``revisit``), ``headers`` (map of strings) and ``payload``;
    other columns are ignored. New columns: ``canonical_url``, ``source_id``,
    ``outcome``, merged ``headers`` and ``payload``. ``outcome`` is ``resolved``;
    ``no_response`` if no earlier full response exists; ``changed`` if the
    validators differ; ``unvalidated`` if there are none to compare. Only
    resolved records get headers and payload of the response. Records without
    url or time can't be matched and count as ``no_response``. A repeated
    response record is used once.
    """
    shared_dir(records.sparkSession)
    known = F.col("record_type").isin("response", "revisit")
    keyed = records.where(known).select(
        "record_id", canonical_url(F.col("url")).alias("key"), F.col("captured_at").alias("at"),
        (F.col("record_type") == "response").alias("full"), plain_headers(F.col("headers")).alias("headers"))
    placed = F.col("key").isNotNull() & F.col("at").isNotNull()
    matched = latest_response(keyed.where(placed))
    lost = keyed.where(~placed & ~F.col("full")).select(
        "record_id", "key", "at", "headers", F.lit(None).cast(matched.schema["source"].dataType).alias("source"))
    valid = _validated(F.col("headers"), F.col("source")["headers"])
    outcome = F.when(F.col("source").isNull(), "no_response").when(valid, "resolved").when(~valid, "changed").otherwise(
        "unvalidated")
    judged = matched.union(lost).withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    merged = judged.select(
        "record_id", F.col("key").alias("canonical_url"), F.col("at").alias("captured_at"), "outcome",
        F.when(resolved, F.col("source")["record_id"]).alias("source_id"),
        F.when(resolved, merge_headers(F.col("source")["headers"], F.col("headers"))).otherwise(F.col("headers")).alias("headers"))
    bodies = records.where("record_type = 'response'").groupBy(F.col("record_id").alias("source_id")).agg(
        F.first("payload").alias("payload"))
    # records without a source would all meet in one task
    whole = merged.where("source_id is not null").join(bodies, "source_id", "left").unionByName(
        merged.where("source_id is null").withColumn("payload", F.lit(None).cast(bodies.schema["payload"].dataType)))
    return whole.select("record_id", "canonical_url", "captured_at", "source_id", "outcome", "headers", "payload")
