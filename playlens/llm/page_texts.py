"""Which document's text a web page holds, so that labels of documents can serve for pages.

Page and document ids are unrelated. Both texts are reduced to their letters
and digits, as markup changes white space and entities but not those, and are
compared by a 128-bit digest.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playlens.llm.frames import byte_slices

_ARTICLE = re.compile(r"(?is)<article\b[^>]*>(?:\s*<h1\b.*?</h1\s*>)?(.*?)(?:</article\s*>|$)")
_MARKUP = re.compile(r"(?is)<!--.*?(?:-->|$)|<(script|style)\b.*?(?:</\1\s*>|$)|<[^<>]*>")
_OTHER = re.compile(r"[\W_]+")


def article_text(page: str) -> str:
    """The text of a page's first article below its heading; empty without an article."""
    found = _ARTICLE.search(page)
    return html.unescape(_MARKUP.sub(" ", found[1])) if found else ""


def _digest(text: str) -> bytes | None:
    letters = _OTHER.sub("", text)
    return hashlib.blake2b(letters.encode("utf-8", "replace"), digest_size=16).digest() if letters else None


def _key(column: Column, read: Callable[[str], str]) -> Column:
    def digests(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([_digest(read((t or b"").decode("utf-8", "replace"))) for some in byte_slices(texts) for t in some],
                           pa.binary())

    # a join on the key must not make Spark read the texts a second time
    return arrow_udf(digests, "binary").asNondeterministic()(column)


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame, label_col: str = "unwanted") -> DataFrame:
    """``url`` and label of every page that holds the whole text of a labelled document.

    ``pages`` has ``url`` and ``html``, ``docs`` has ``doc_id`` and ``text``,
    ``labels`` has ``doc_id`` and a boolean label. Where documents with equal
    texts have different labels, true wins.
    """
    label = F.col(f"`{label_col}`")
    keys = docs.select("doc_id", _key(F.col("text"), str).alias("text_key"))
    known = keys.join(labels.where(label.isNotNull()), "doc_id").groupBy("text_key").agg(F.max(label).alias(label_col))
    return pages.select("url", _key(F.col("html"), article_text).alias("text_key")).join(known, "text_key").drop("text_key")
