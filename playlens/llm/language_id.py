"""Language identification: naive Bayes over hashed character n-grams.

``train`` counts hashed character pairs and triples per language in a bounded
sample of labelled texts; the log-probability matrix is small (languages times
buckets) and is broadcast. ``predict`` scores every whole text with it.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playlens.llm.frames import byte_slices, free_name, with_fields

UNDETERMINED = "und"
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
# Labelled texts per language that the model is fitted on (about this many, chosen by a hash).
TRAIN_TEXTS_PER_LANGUAGE = 2000
SPACE = 32


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages in alphabetical order, log priors and a buckets x languages matrix."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Per code point: its lower-case letter, or a space for everything that is no letter."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngram_buckets(text: bytes | None) -> np.ndarray:
    """Buckets of the letter pairs and triples of a text; empty when it has no letter.

    Case is folded, and every stretch without letters counts as one space.
    """
    codes = np.frombuffer((text or b"").decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate(([SPACE], _letters()[codes], [SPACE])).astype(np.uint32)
    blank = codes == SPACE
    if blank.all():
        return np.empty(0, np.int64)
    codes = codes[~(blank & np.concatenate(([False], blank[:-1])))]
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
    return (np.concatenate((pairs, triples)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        langs = iter(batch.column(1).to_pylist())
        for some in byte_slices(batch.column(0)):
            for text, lang in zip(some, langs):
                if lang not in counts:
                    counts[lang], texts[lang] = np.zeros(BUCKETS, np.int64), 0
                counts[lang] += np.bincount(ngram_buckets(text), minlength=BUCKETS)
                texts[lang] += 1
    for lang, seen in counts.items():
        used = np.flatnonzero(seen)
        # bucket -1 carries the number of texts
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(used) + 1), pa.string()), pa.array(np.append(used, -1), pa.int32()),
             pa.array(np.append(seen[used], texts[lang]), pa.int64())], ["lang", "bucket", "n"])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          texts_per_language: int = TRAIN_TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on about ``texts_per_language`` distinct texts of each language.

    The sample is chosen by a hash of the text, so it does not depend on row
    order or partitioning; languages with fewer texts are used whole. A text
    that many rows of a language repeat counts once. Rows with
    a null text or language are left out. Without any labelled text the model
    knows no language and ``predict`` answers ``und`` throughout.
    """
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).where(
        "text is not null and lang is not null").withColumn("hash", F.xxhash64("text"))
    sizes = rows.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("texts"))
    spread = 1_000_000
    share = F.least(F.lit(spread), F.ceil(F.lit(spread * texts_per_language) / F.col("texts")))
    limits = {r["lang"]: r["share"] for r in sizes.select("lang", share.alias("share")).collect()}
    if not limits:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.col("lang"))
    sample = rows.where(F.pmod("hash", F.lit(spread)) < limit).dropDuplicates(["lang", "hash"])
    counted = sample.select("text", "lang").mapInArrow(_count_ngrams, "lang string, bucket int, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    names = table["lang"].to_numpy(zero_copy_only=False)
    languages, index = np.unique(names.astype(str), return_inverse=True)
    bucket, n = table["bucket"].to_numpy(), table["n"].to_numpy()
    texts, counts = np.zeros(len(languages)), np.full((BUCKETS, len(languages)), 0.5)
    texts[index[bucket < 0]] = n[bucket < 0]
    counts[bucket[bucket >= 0], index[bucket >= 0]] += n[bucket >= 0]
    return LanguageModel(languages.tolist(), np.log(texts / texts.sum()), np.log(counts / counts.sum(axis=0)))


def classify(text: bytes | None, model: LanguageModel) -> tuple[str, float]:
    """The most probable language of one text and its posterior probability."""
    buckets = ngram_buckets(text)
    if not len(buckets) or not model.languages:
        return UNDETERMINED, 0.0
    if len(buckets) > BUCKETS:
        likelihood = np.bincount(buckets, minlength=BUCKETS) @ model.log_prob
    else:
        likelihood = model.log_prob[buckets].sum(axis=0)
    total = likelihood + model.log_prior
    best = int(total.argmax())
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def prediction(df: DataFrame, text_col: str, model: LanguageModel) -> Column:
    """Expression struct<lang_pred, score> for a text column."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang_pred:string,score:double>")
    def predict_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [classify(text, shared.value) for some in byte_slices(column) for text in some]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["lang_pred", "score"])

    return predict_batches(F.col(f"`{text_col}`"))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (posterior probability, 0 to 1).

    Whole texts are scored, only by their text. A text that is null, empty or
    has no letter gets ``und`` and score 0. Ties go to the first language in
    alphabetical order. Every row is kept, repeated ones included.
    """
    return with_fields(docs, prediction(docs, text_col, model), ["lang_pred", "score"])


def keep_languages(docs: DataFrame, languages: Collection[str] | None = None, text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is predicted to be in one of ``languages``.

    The model is learned from the labelled rows of ``docs``; a row's own label
    does not decide. By default all learned languages are wanted. Texts that are
    null, empty or without a letter are dropped in any case. If no row is
    labelled, texts with a letter stay by default. A wanted language that no row
    is labelled with can't be told and raises ValueError, unless ``docs`` is empty.
    """
    model = train(docs, text_col, lang_col)
    unknown = sorted(set(languages or ()).difference(model.languages))
    if unknown and not docs.isEmpty():
        raise ValueError(f"no labelled texts to learn these languages from: {', '.join(unknown)}")
    if not model.languages:
        return docs.where(F.col(f"`{text_col}`").rlike(r"\p{L}"))
    wanted = model.languages if languages is None else list(languages)
    name = free_name(docs, "_predicted")
    predicted = docs.withColumn(name, prediction(docs, text_col, model))
    return predicted.where(F.col(name)["lang_pred"].isin(wanted)).drop(name)


def held_out(docs: DataFrame, id_col: str = "doc_id", parts: int = 3, part: int = 1) -> Column:
    """True for the ids that training must not see: CRC-32 of the id as text, modulo ``parts``.

    A null id is never held out.
    """
    digest = F.crc32(docs[f"`{id_col}`"].cast("string").cast("binary"))
    return F.coalesce(digest % parts == part, F.lit(False))


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             texts_per_language: int = TRAIN_TEXTS_PER_LANGUAGE) -> DataFrame:
    """``docs`` with ``held_out``, ``lang_pred`` and ``score``, learned from its own labelled rows.

    Rows that are held out take no part in training, so the accuracy on them
    is an honest estimate.
    """
    flag = free_name(docs, "_held_out")
    flagged = docs.withColumn(flag, held_out(docs, id_col))
    model = train(flagged.where(~F.col(flag)), text_col, lang_col, texts_per_language)
    scored = predict(flagged, model, text_col)
    kept = [F.col(f"`{c}`") for c in scored.columns if c.lower() != "held_out" and c not in (flag, "lang_pred", "score")]
    return scored.select(*kept, F.col(flag).alias("held_out"), "lang_pred", "score")
