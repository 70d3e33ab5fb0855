"""Exact deduplication over content-defined chunk recipes.

Every normalised text is cut at places that depend only on its content. Equal
chunks get one verified identifier, so two texts are equal exactly when their
lists of identifiers are. Each distinct chunk is shuffled once to verify its
identifier; after that only the short lists are moved and compared.

An identifier is the chunk's 64-bit hash. Where different chunks turn out to
share a hash, the chunk's rank among them is added, so no collision can make
different texts equal. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.frames import rows_with_keys
from playlens.sources.workspace import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A chunk ends after a full stop or line end, once it has the least length; it never exceeds the greatest.
LEAST_CHUNK, GREATEST_CHUNK = 1000, 8000
CHUNK = rf"(?s).{{{LEAST_CHUNK},{GREATEST_CHUNK}}}?[.\n]|.{{1,{GREATEST_CHUNK}}}"


def normalised(text: Column) -> Column:
    """A-Z in lower case, everything else as it is; null is an empty text."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.coalesce(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), F.lit(""))


def chunks(text: Column) -> Column:
    """The content-defined chunks of a text, in order; together they are the whole text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def recipes(docs: DataFrame, id_col: str, text_col: str, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """Row key, id, digest and chunk identifiers of every document."""
    text = normalised(F.col(f"`{text_col}`"))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"))
    listed = texts.select("id", F.sha2("text", 256).alias("text_sha256"),
                          F.transform(chunks(F.col("text")), chunk_hash).alias("recipe"))
    listed = listed.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    pieces = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(
        chunk_hash(F.col("chunk")).alias("hash"), "chunk").distinct()
    shared = pieces.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash").checkpoint()
    if shared.isEmpty():
        return listed
    return _ranked(listed, texts, shared, chunk_hash)


def _ranked(listed: DataFrame, texts: DataFrame, shared: DataFrame, chunk_hash: Callable) -> DataFrame:
    """Add to each shared hash the chunk's rank among the chunks that have it."""
    # texts are told apart by their digest here; only those with a shared hash are cut again
    cut = texts.select(F.sha2("text", 256).alias("text_sha256"), F.posexplode(chunks(F.col("text"))).alias("at", "chunk"))
    held = cut.withColumn("hash", chunk_hash(F.col("chunk"))).join(shared, "hash", "left_semi")
    ranks = held.groupBy("hash").agg(F.sort_array(F.collect_set("chunk")).alias("all"))
    places = held.join(ranks, "hash").select("text_sha256", "at", F.array_position("all", F.col("chunk")).alias("rank"))
    extra = places.distinct().groupBy("text_sha256").agg(
        F.sort_array(F.collect_list(F.struct("at", "rank"))).alias("extra"))
    joined = listed.join(extra, "text_sha256", "left")
    whole = F.concat("recipe", F.coalesce(F.flatten(F.transform("extra", lambda x: F.array(x["at"].cast("long"), x["rank"]))),
                                          F.array().cast("array<bigint>")))
    return joined.select("id", "text_sha256", whole.alias("recipe"), "row").checkpoint()


def _chunk_hash(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     chunk_hash: Callable[[Column], Column] = _chunk_hash) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty. Of equal texts the row with the largest id stays
    (``kept``), and ``keep_id`` is its id. Where rows repeat both id and text,
    exactly one of them stays. Null ids rank below all others.
    ``text_sha256`` is the digest of the lower-cased text.
    """
    shared_dir(docs.sparkSession)
    listed = recipes(docs, id_col, text_col, chunk_hash)
    groups = listed.groupBy("recipe").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size"))
    found = listed.join(groups, "recipe")
    return found.select(F.col("id").alias(id_col), F.col("keep")["id"].alias("keep_id"), "group_size",
                        (F.col("row") == F.col("keep")["row"]).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row also has; columns are unchanged.

    Of equal texts the row with the largest id stays. Rows that repeat both id
    and text count as one.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept")
    digest = F.sha2(normalised(F.col(f"`{text_col}`")), 256)
    return rows_with_keys(docs, _row_key(F.col(f"`{id_col}`"), digest),
                          kept.select(_row_key(F.col(f"`{id_col}`"), F.col("text_sha256")).alias("key")))


def _row_key(row_id: Column, digest: Column) -> Column:
    return F.concat_ws(":", digest, row_id.cast("string"))
