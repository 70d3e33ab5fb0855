"""Benchmark decontamination with a generalised suffix automaton over words.

The automaton holds every word sequence of the test items. Each document's
words are streamed through it while the length of the longest match ending at
the current word is tracked; once that length reaches the window, the words of
the window are marked. Items are handled in blocks of bounded size, one after
the other: a large benchmark means more passes over the documents, not a larger
broadcast. What a pass finds is stored before the next block is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playlens.llm.frames import byte_slices, free_name, with_fields
from playlens.sources.workspace import run_dir, shared_dir

WINDOW = 10
# Words of test items in one automaton (a few hundred bytes each in every Python worker).
BLOCK_WORDS = 500_000
# A word is a run of digits, a-z and bytes above ASCII; A-Z are lower-cased first.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))
_WORD = re.compile(rb"[^ ]+")

# ``clean`` is the text without its marked words, or null where no word is marked.
RESULT = ("struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,"
          "spans:array<struct<first:int,last:int>>,clean:string>")
# What one block of items marks in a text.
PART = "item_ids array<string>, spans array<struct<first:int,last:int>>"


def words_of(text: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text; a null text has none."""
    return (text or b"").translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of the word sequences of many test items.

    ``step`` maps (state, word) to the next state; ``link`` is the state of the
    longest suffix in another class, ``length`` the longest sequence of a state.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = window
        sequences = [(name, [self.ids.setdefault(w, len(self.ids)) for w in words]) for name, words in items if words]
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self._name_windows(sequences)

    def _new(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the shorter sequences of ``target`` a state of their own."""
        clone = self._new(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._new(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.step[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _name_windows(self, sequences: list[tuple[str | None, list[int]]]) -> None:
        """Note which items hold each window; an item shorter than the window is one itself."""
        self.named: dict[tuple[int, int], set[str | None]] = {}
        for name, sequence in sequences:
            size, state = min(self.window, len(sequence)), 0
            self.shortest = min(self.shortest, size)
            for i, word in enumerate(sequence):
                state = self.step[state][word]
                if i + 1 >= size:
                    self.named.setdefault((self._suffix(state, size), size), set()).add(name)
        self.sizes = sorted({size for _, size in self.named})

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str | None]]:
        """Mark the words inside occurring windows; name the items they come from."""
        hit, found = np.zeros(len(words), bool), set()
        ids = np.fromiter((self.ids.get(w, -1) for w in words), np.int64, len(words))
        # a match cannot cross a word that no item has, so only runs of known words are streamed
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False]))))
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start < self.shortest:
                continue
            state = matched = 0
            for at, word in enumerate(ids[start:end].tolist(), start):
                while state and word not in self.step[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state, matched = self.step[state][word], matched + 1
                for size in self.sizes:
                    if size > matched:
                        break
                    names = self.named.get((self._suffix(state, size), size))
                    if names:
                        hit[at - size + 1:at + 1] = True
                        found |= names
        return hit, found


def _runs(hit: np.ndarray) -> np.ndarray:
    """First and last index of each run of marked words."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])))).reshape(-1, 2)
    return edges - [0, 1]


def _pieces(window: int, size: int):
    """Cut item texts into overlapping pieces that hold every window, so that no single row is large."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = iter(batch.column(0).to_pylist())
            for some in byte_slices(batch.column(1)):
                for text, name in zip(some, names):
                    words = words_of(text)
                    starts = range(0, max(1, len(words) - window + 1), size) if words else []
                    parts = [b" ".join(words[s:s + size + window - 1]).decode("utf-8", "replace") for s in starts]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(parts), pa.string()), pa.array(parts, pa.string()),
                         pa.array([p.count(" ") + 1 for p in parts], pa.int64())], ["item_id", "words", "n"])

    return cut


def find_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", window: int = WINDOW,
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with the words that also stand in test items.

    New columns: ``n_words``, ``n_hit`` (words inside any occurrence of
    ``window`` consecutive item words, or of a whole shorter item),
    ``item_ids`` (distinct ids of those items as text, sorted) and ``spans``
    (first and last word number of each marked run). Null texts have no words
    and items without words match nothing. A repeated item counts once; an item
    without an id marks words but is not named. Every row of ``docs`` is kept.
    """
    marked, name = _mark(docs, items, text_col, item_id_col, item_text_col, window, block_words)
    return with_fields(marked, F.col(name), ["n_words", "n_hit", "item_ids", "spans"]).drop(name)


def _mark(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
          item_text_col: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, str]:
    """``docs`` with one more column, a struct of what was found, and that column's name."""
    shared_dir(docs.sparkSession)
    pieces = items.select(F.col(f"`{item_id_col}`").cast("string").alias("item_id"),
                          F.col(f"`{item_text_col}`").alias("words")).mapInArrow(
        _pieces(window, max(window, block_words // 20)), "item_id string, words string, n long")
    pieces = pieces.distinct().checkpoint()
    blocks = 1 + int(pieces.agg(F.sum("n")).first()[0] or 0) // block_words
    name, text = free_name(docs, "_found"), F.col(f"`{text_col}`")
    if blocks == 1:
        scan, _ = _scanner(docs, _collected(pieces), window)
        return docs.withColumn(name, scan(text)), name
    out, key = run_dir(docs.sparkSession, "decontamination"), free_name(docs, "_text_key")
    for i in range(blocks):
        scan, shared = _scanner(docs, _collected(pieces.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == i)), window)
        found = docs.select(_text_key(text).alias(key), scan(text).alias("found")).where("found.n_hit > 0")
        found.select(key, "found.item_ids", "found.spans").write.parquet(f"{out}/block={i}")
        shared.destroy()
    # equal texts have equal spans, so the set of them has one entry per block
    parts = docs.sparkSession.read.schema(f"`{key}` string, {PART}").parquet(*[f"{out}/block={i}" for i in range(blocks)])
    united = parts.groupBy(key).agg(F.collect_set(F.struct("item_ids", "spans")).alias(name))
    joined = docs.withColumn(key, _text_key(text)).join(united, key, "left").drop(key)
    return joined.withColumn(name, arrow_udf(_merge_blocks, RESULT).asNondeterministic()(text, F.col(name))), name


def _text_key(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _collected(pieces: DataFrame) -> list[tuple[str | None, list[bytes]]]:
    return [(r[0], r[1].encode().split()) for r in pieces.select("item_id", "words").collect()]


def _scanner(docs: DataFrame, items: list[tuple[str | None, list[bytes]]], window: int):
    """Arrow UDF that streams texts through the automaton of one block of items, and the broadcast it reads."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def scan_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ItemAutomaton(shared.value, window)
        for column in columns:
            yield _results([_scan(automaton, text) for some in byte_slices(column) for text in some])

    # a filter on the result must not make Spark scan the texts a second time
    return arrow_udf(scan_texts, RESULT).asNondeterministic(), shared


def _scan(automaton: ItemAutomaton, text: bytes | None) -> tuple[int, np.ndarray, list[str], bytes | None]:
    words = words_of(text)
    hit, found = automaton.scan(words)
    runs = _runs(hit)
    return len(words), runs, sorted(x for x in found if x is not None), _cut(text, runs)


def _results(rows: list[tuple[int, np.ndarray, list[str], bytes | None]]) -> pa.Array:
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    spans = [[{"first": a, "last": b} for a, b in runs.tolist()] for _, runs, _, _ in rows]
    return pa.StructArray.from_arrays(
        [pa.array([n for n, _, _, _ in rows], pa.int64()),
         pa.array([int((runs[:, 1] - runs[:, 0] + 1).sum()) for _, runs, _, _ in rows], pa.int64()),
         pa.array([names for _, _, names, _ in rows], pa.list_(pa.string())), pa.array(spans, kind),
         pa.array([clean for _, _, _, clean in rows], pa.binary()).cast(pa.string())],
        ["n_words", "n_hit", "item_ids", "spans", "clean"])


def _merge_blocks(texts: pa.Array, blocks: pa.Array) -> pa.Array:
    """Unite what the blocks of items marked in the same documents."""
    rows = []
    marked = iter(blocks.to_pylist())
    for some in byte_slices(texts):
        for text, parts in zip(some, marked):
            hit, names = np.zeros(len(words_of(text)), bool), set()
            for part in parts or []:
                names.update(part["item_ids"])
                for span in part["spans"]:
                    hit[span["first"]:span["last"] + 1] = True
            runs = _runs(hit)
            rows.append((len(hit), runs, sorted(names), _cut(text, runs)))
    return _results(rows)


def _cut(text: bytes | None, runs: np.ndarray) -> bytes | None:
    """A text without the marked runs of words; null if there are none."""
    if text is None or not len(runs):
        return None
    at = [m.span() for m in _WORD.finditer(text.translate(_WORD_BYTES))]
    end, parts = 0, []
    for first, last in runs.tolist():
        parts.append(text[end:at[first][0]])
        end = at[last][1]
    return b"".join([*parts, text[end:]])


def remove_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", max_coverage: float = 0.5,
                         **options) -> DataFrame:
    """``docs`` without benchmark text, in the same columns.

    Every marked run of words is cut out of the text. A document of which more
    than ``max_coverage`` of the words were marked is dropped whole. Documents
    without a marked word come back unchanged.
    """
    marked, name = _mark(docs, items, text_col, **options)
    found, text = F.col(name), F.col(f"`{text_col}`")
    clean = marked.where(found["n_hit"] <= found["n_words"] * max_coverage)
    return clean.withColumn(text_col, F.coalesce(found["clean"], text)).drop(name)
