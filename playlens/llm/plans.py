"""Corpus jobs over whole tables: each is a function ``(spark, tables_dir) -> DataFrame``.

Every job applies one operator of this subpackage to a whole table with
production parameters and returns one row per document (or page), with digests
in place of long texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playlens.llm import bpe, decontamination, exact_dedup, language_id, line_dedup, nearest, page_texts, simhash, substrings, url_rules
from playlens.llm.frames import byte_slices, with_fields

# File name of the vocabulary, in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and in which."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_digests(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    shared = spark.sparkContext.broadcast(bpe.read_vocabulary(path))

    @arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                     hashlib.sha256(shared.value.decode(ids).encode()).hexdigest())
                    for texts in bpe.chunks(column) for ids in shared.value.encode(texts)]
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([r[2] for r in rows], pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return with_fields(docs.select("doc_id", "text"), digests("text"),
                       ["n_tokens", "ids_sha256", "decoded_sha256"]).drop("text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return language_id.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the document that stays in its place, and the size of its group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"))


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many repeated ones it loses, and a digest of what stays."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = line_dedup.with_dropped(docs, line_dedup.repeated_lines(docs))

    def digests(texts: pa.Array, maps: pa.Array) -> pa.Array:
        kept = [line_dedup.keep_lines(t, m)
                for t, m in zip((t for some in byte_slices(texts) for t in some), maps.to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array([k[0] for k in kept], pa.int64()), pa.array([k[1] for k in kept], pa.int64()),
             pa.array([hashlib.sha256(k[2]).hexdigest() for k in kept], pa.string())],
            ["n_lines", "n_dropped", "kept_sha256"])

    fields = ["n_lines", "n_dropped", "kept_sha256"]
    struct = arrow_udf(digests, "struct<n_lines:bigint,n_dropped:bigint,kept_sha256:string>")("text", "dropped")
    return with_fields(marked, struct, fields).select("doc_id", *fields)


def repeated_document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document, how many stand in long repeated strings, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block or allow the url of every page; rules are mined from the pages that hold a text with a toxicity label."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    labels = table(spark, tables_dir, "labels").select("doc_id", (F.col("toxic") == 1).alias("unwanted"))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = url_rules.mine_rules(page_texts.label_pages(pages, docs, labels))
    return url_rules.judge(pages.drop("html"), rules).select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest rows for every twentieth row of the embeddings."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
