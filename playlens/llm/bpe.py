"""Byte-pair encoding with a pair occurrence index, and decoding.

The distinct words of a partition are encoded together: an index maps every
adjacent pair of symbols to all its positions, the merge ranks that occur are
applied in ascending order, and only the pairs around a merge are looked up
again. Each document's ids are then read from the table of encoded words.

The vocabulary is read from a tokenizer description in JSON whose model is BPE
with an end-of-word suffix: text is put in NFC and lower case, white space only
separates words, and words are split into byte symbols.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playlens.llm.frames import byte_slices, with_fields

# Encoded stretches of text without white space that a Python worker remembers before it starts afresh.
REMEMBERED_STRETCHES = 150_000
# Bytes of text whose new words are encoded together.
CHUNK_BYTES = 2 << 20
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


@dataclass
class Vocabulary:
    """Tokens by id, merges by rank, and the strings that are always one token."""

    tokens: dict[int, str]
    merges: np.ndarray  # rank -> left id, right id, merged id
    first_symbols: np.ndarray  # byte -> id inside a word, id at a word's end
    specials: dict[str, int]
    pattern: str
    encoded: dict[str | int, bytes] = field(default_factory=dict)

    @classmethod
    def read(cls, text: str) -> Vocabulary:
        """Parse a tokenizer description; raise ValueError if its model is of another kind."""
        spec = json.loads(text)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or spec.get("decoder"):
            raise ValueError("the vocabulary must be BPE with an end-of-word suffix and without a decoder")
        ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        triples = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        symbols = np.array([(ids[s], ids[s + suffix]) for s in byte_symbols()], np.int64)
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        tokens = {i: t for t, i in ids.items()} | {i: t for t, i in specials.items()}
        return cls(tokens, triples, symbols, specials, split["pattern"]["Regex"])

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pair keys in order, and the rank of each."""
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        order = np.argsort(keys, kind="stable")
        return keys[order], order

    @cached_property
    def _splitter(self) -> regex.Pattern:
        return regex.compile(self.pattern.replace(r"\s", r"\p{White_Space}"))

    @cached_property
    def _special_splitter(self) -> re.Pattern:
        names = sorted(self.specials, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, names)) + ")")

    def split(self, text: str) -> list[str | int]:
        """The stretches of a text between white space; special tokens among them as their ids.

        Only the exact string is a special token, not one that lower-casing makes equal to it.
        """
        if not any(s in text for s in self.specials):
            return self._split_plain(text)
        parts = self._special_splitter.split(text)
        return [w for i, part in enumerate(parts) for w in ([self.specials[part]] if i % 2 else self._split_plain(part))]

    def _split_plain(self, text: str) -> list[str]:
        if not text.isascii():
            # lower-case letter by letter: no special form of sigma at a word's end
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # Python also splits at information separators, which are symbols here
        return _WHITE_SPACE.split(text) if _SEPARATORS.search(text) else text.split()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, or -1."""
        keys, order = self._pairs
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        return np.where(keys[at] == wanted, order[at], -1) if len(keys) else np.full(len(left), -1)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(sizes)
        last = np.zeros(int(sizes.sum()), np.int64)
        last[ends - 1] = 1
        symbols = self.first_symbols[np.frombuffer(b"".join(raw), np.uint8), last]
        after = np.where(last == 1, -1, np.arange(1, len(symbols) + 1))
        before = np.arange(-1, len(symbols) - 1)
        before[np.concatenate(([0], ends[:-1]))] = -1
        PairIndex(self, symbols, before, after).merge_all()
        alive = symbols >= 0
        counts = np.cumsum(alive)[ends - 1] * 4
        ids = symbols[alive].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *counts.tolist()], counts.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.encoded) > REMEMBERED_STRETCHES:
            self.encoded.clear()
        known = self.encoded
        known[""] = b""
        for i in self.specials.values():
            known[i] = np.array([i], "<u4").tobytes()
        split = [self.split(t) for t in texts]
        new = {s: self._splitter.findall(s) for s in set().union(*split).difference(known)}
        words = list({w for parts in new.values() for w in parts})
        if words:
            ids = dict(zip(words, self.encode_words(words)))
            known.update((s, b"".join([ids[w] for w in parts])) for s, parts in new.items())
        return [b"".join(map(known.__getitem__, parts)) for parts in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces; ids without a token are passed over."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist() if i in tokens])


def _distinct(places: np.ndarray) -> np.ndarray:
    places = np.sort(places)
    return places[np.append(True, places[1:] != places[:-1])[:len(places)]]


class PairIndex:
    """All positions of every mergeable pair in linked lists of symbols."""

    def __init__(self, vocabulary: Vocabulary, symbols: np.ndarray, before: np.ndarray, after: np.ndarray):
        self.vocabulary, self.symbols, self.before, self.after = vocabulary, symbols, before, after
        self.places: dict[int, list[np.ndarray]] = defaultdict(list)
        self.active: list[int] = []
        self._add(np.flatnonzero(after >= 0))

    def _add(self, at: np.ndarray) -> None:
        """Enter the pairs that start at these positions under their ranks."""
        ranks = self.vocabulary.ranks(self.symbols[at], self.symbols[self.after[at]])
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
            if end > start:
                rank = int(ranks[start])
                if rank not in self.places:
                    heapq.heappush(self.active, rank)
                self.places[rank].append(at[start:end])

    def merge_all(self) -> None:
        """Apply the ranks that occur, lowest first, until none is left."""
        while self.active:
            rank = heapq.heappop(self.active)
            self._merge(*self.vocabulary.merges[rank], _distinct(np.concatenate(self.places.pop(rank))))

    def _merge(self, left: int, right: int, merged: int, at: np.ndarray) -> None:
        symbols, before, after = self.symbols, self.before, self.after
        at = at[(symbols[at] == left) & (after[at] >= 0)]
        at = at[symbols[after[at]] == right]
        if left == right:
            at = self._apart(at)
        if not len(at):
            return
        gone = after[at]
        following = after[gone]
        symbols[at], symbols[gone] = merged, -1
        after[at] = following
        inner = following >= 0
        before[following[inner]] = at[inner]
        preceding = before[at]
        self._add(_distinct(np.concatenate((preceding[preceding >= 0], at[inner]))))

    def _apart(self, at: np.ndarray) -> np.ndarray:
        """Of overlapping pairs of one symbol, those that are taken from the left."""
        taken, gone = [], set()
        for place in at.tolist():
            if place not in gone:
                taken.append(place)
                gone.add(int(self.after[place]))
        return np.array(taken, np.int64)


def chunks(column: pa.Array) -> Iterator[list[str]]:
    """Texts of a column in lists of bounded size; null is an empty text."""
    held, size = [], 0
    for some in byte_slices(column):
        for text in some:
            held.append((text or b"").decode("utf-8", "replace"))
            size += len(held[-1])
            if size > CHUNK_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def encode(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (array of token ids) and ``n_tokens``.

    Null and empty texts have no tokens. Special-token strings inside a text
    are encoded as those tokens. Every row is kept, repeated ones included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @arrow_udf("struct<ids:array<int>,n_tokens:bigint>")
    def encode_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for texts in chunks(column):
                found = shared.value.encode(texts)
                offsets = np.cumsum([0, *[len(x) // 4 for x in found]])
                values = pa.array(np.frombuffer(b"".join(found), "<i4"), pa.int32())
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), pa.array(np.diff(offsets))],
                    ["ids", "n_tokens"])

    return with_fields(docs, encode_texts(F.col(f"`{text_col}`")), ["ids", "n_tokens"])


def decode(encoded: DataFrame, vocabulary_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of the token ids; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @arrow_udf("string")
    def decode_ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([shared.value.decode(np.array(ids or [], "<u4").tobytes()) for ids in column.to_pylist()],
                           pa.string())

    return with_fields(encoded, F.struct(decode_ids(F.col(f"`{ids_col}`")).alias("decoded")), ["decoded"])


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a local file of the driver; tasks get it by broadcast (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary.read(file.read())
