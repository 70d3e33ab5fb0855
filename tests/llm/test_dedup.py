"""Deduplication operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from playlens.llm import components, exact_dedup, line_dedup, simhash, substrings

SCHEMA = "doc_id long, text string, fingerprint string, dropped string"


def made_up_texts() -> list[tuple]:
    """Odd rows: nulls, empty and very long texts, repeated rows and ids, near and exact copies."""
    pick = random.Random(5)
    words = ["of", "the", "Élan", "river", "stone", "7", "salt", "moon", "ash", "tree"]
    shared = " ".join(pick.choices(words, k=70))
    texts = [None, "", "   ", "a", "A", shared, shared.upper(), "x" * 700, "x" * 450, "ab. " * 4000]
    for i in range(40):
        body = " ".join(pick.choices(words, k=pick.randrange(5, 120)))
        texts.append(body + "\n" + "  This line stands in many documents, padded and RE-CASED. " * (i % 3 > 0) + "\n" + shared * (i % 4 == 0))
    rows = [(i, t, "own", None) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[12], (None, "x" * 700, None, None), (7, "another text under a known id", "own", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(5)


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates_keep_one_row_of_each_text(docs, weak):
    options = {"chunk_hash": lambda c: F.length(c).cast("long")} if weak else {}
    found = exact_dedup.exact_duplicates(docs, **options).collect()
    groups = defaultdict(list)
    for row in made_up_texts():
        groups[lower(row[1])].append(row[0])
    assert len(found) == len(made_up_texts())
    assert sum(r.kept for r in found) == len(groups)
    sizes = Counter(r.text_sha256 for r in found)
    assert all(r.group_size == sizes[r.text_sha256] for r in found)
    largest = {max((i for i in ids if i is not None), default=None) for ids in groups.values()}
    assert {r.keep_id for r in found} == largest


def test_drop_duplicates_keeps_columns_and_one_row_per_text(docs):
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [lower(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({lower(r[1]) for r in made_up_texts()})


def test_chunks_cover_the_whole_text(docs):
    assert docs.where(F.concat_ws("", exact_dedup.chunks(F.col("text"))) != F.col("text")).isEmpty()


def bits(text: str | None) -> int:
    words = lower(text).split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs):
    found = simhash.near_duplicates(docs).collect()
    assert Counter(r.fingerprint % 2**64 for r in found) == Counter(bits(r[1]) for r in made_up_texts())


@pytest.mark.parametrize("node_limit", [1000, 4])
def test_links_span_all_close_fingerprints(spark, node_limit):
    pick = random.Random(9)
    base = [pick.getrandbits(64) for _ in range(20)]
    near = [b ^ sum(1 << i for i in pick.sample(range(64), pick.randrange(5))) for b in base for _ in range(12)]
    values = sorted({0, 2**64 - 1, *base, *near})
    frame = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "f long")
    links = simhash.link_fingerprints(frame, 2, node_limit)
    found = {r.node % 2**64: r.component for r in components.connected_components(links).collect()}
    parent = {v: v for v in values}

    def root(v):
        return v if parent[v] == v else root(parent[v])

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= 2:
                parent[root(a)] = root(b)
    for i, a in enumerate(values):
        for b in values[:i]:
            assert (root(a) == root(b)) == (found.get(a, a) == found.get(b, b))


def test_drop_near_duplicates_keeps_one_of_each_component(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == simhash.near_duplicates(docs).select("component").distinct().count()


@pytest.mark.parametrize("partitions", ["3", "60"])
def test_repeated_lines_stay_in_the_largest_document_only(spark, docs, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = line_dedup.drop_repeated_lines(docs, min_chars=20, min_docs=3).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    holders = defaultdict(set)
    for row_id, text, *_ in made_up_texts():
        for line in (text or "").split("\n"):
            if len(key := lower(line.strip(" \t\n\r\v\f"))) >= 20:
                holders[key].add(-1 if row_id is None else row_id)
    last = {k: max(ids) for k, ids in holders.items() if len(ids) >= 3}

    def cut(row_id, text):
        own = -1 if row_id is None else row_id
        return text and "\n".join(x for x in text.split("\n") if last.get(lower(x.strip(" \t\n\r\v\f")), own) == own)

    assert Counter((r.doc_id, r.text) for r in found) == Counter((r[0], cut(*r[:2])) for r in made_up_texts())


def test_repeated_strings_are_removed_byte_for_byte(docs):
    length = 200
    texts = [(t or "").encode() for _, t, *_ in made_up_texts()]
    starts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if starts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        expected[len(text), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__(), bytes(b for b, g in zip(text, gone) if not g)] += 1
    found = substrings.remove_repeated_strings(docs, length=length).collect()
    assert Counter((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected


def test_overfull_keys_are_cut_again(spark, docs, monkeypatch):
    whole = substrings.remove_repeated_strings(docs).select("doc_id", "n_removed").collect()
    monkeypatch.setattr(substrings, "BLOCK_SYMBOLS", 500)
    split = substrings.remove_repeated_strings(docs).select("doc_id", "n_removed").collect()
    assert Counter(map(tuple, whole)) == Counter(map(tuple, split))


@pytest.mark.parametrize("apply", [exact_dedup.exact_duplicates, exact_dedup.drop_duplicates, simhash.near_duplicates,
                                   simhash.drop_near_duplicates, line_dedup.drop_repeated_lines,
                                   substrings.remove_repeated_strings])
def test_empty_tables(spark, apply):
    assert apply(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_cut_in_windows(spark, monkeypatch):
    monkeypatch.setattr(substrings, "WINDOW", 500)
    pick = random.Random(8)
    body = "".join(pick.choices("abcdef ", k=5000))
    rows = [(1, body), (2, "start " + body[1200:3100] + " end"), (3, "".join(pick.choices("uvwxyz ", k=900)))]
    found = substrings.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found} == {1: 1900, 2: 1900, 3: 0}


def test_dropping_lines_keeps_columns_of_any_name(spark):
    line = "a line made up for this test, long enough to count"
    rows = spark.createDataFrame([(i, line, "x", 7) for i in range(6)], "doc_id long, text string, Dropped string, _dropped int")
    kept = line_dedup.drop_repeated_lines(rows)
    assert kept.columns == rows.columns
    assert sorted(map(tuple, kept.collect())) == [(i, line if i == 5 else "", "x", 7) for i in range(6)]
