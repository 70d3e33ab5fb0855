"""The corpus pipeline: from raw documents to training tokens, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. A stage that
fails can so be run again on its own.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import bpe, decontamination, exact_dedup, language_id, simhash
from playlens.llm.plans import VOCABULARY, table
from playlens.sources.workspace import materialize, run_dir


# Languages of the texts to keep, as the documents' labels name them; None keeps all that are labelled.
LANGUAGES: tuple[str, ...] | None = None


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, tables_dir: str,
                          languages: Collection[str] | None = None) -> DataFrame:
    """Keep texts predicted to be in one of ``languages``, by default those of ``LANGUAGES``."""
    return language_id.keep_languages(docs, LANGUAGES if languages is None else languages)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that mostly consist of them."""
    clean = decontamination.remove_contamination(docs, table(spark, tables_dir, "benchmark"))
    if "n_chars" not in clean.columns:
        return clean
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in place of its text."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).drop("text")


STAGES = [
    ("language identification", keep_wanted_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = table(spark, tables_dir, "documents")
    out = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{out}/{number}")
    return docs
