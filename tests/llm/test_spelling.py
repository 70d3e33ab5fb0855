"""Spelling variants against brute force, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from playlens.llm import spelling


def made_up_words() -> list[str | None]:
    """Variants of a few stems, with repeated letters, accents, very long words and nulls."""
    pick = random.Random(4)
    stems = ["running", "balloon", "éclairés", "aaaaaaa", "bookkeeper", "z" * 3000]
    words = stems * 30 + [None, "", "short"]
    for _ in range(400):
        stem = pick.choice(stems[:5])
        at, letter = pick.randrange(len(stem)), pick.choice("anké")
        words += [pick.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]])]
    return words + ["z" * 2999, "z" * 2999]


def brute_force(words: list[str | None]) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= 7 and c >= 2}
    near, gaps = defaultdict(set), defaultdict(set)
    for word in n:
        for at in range(len(word)):
            less = word[:at] + word[at + 1:]
            gaps[at, less].add(word)
            if less in n:
                near[word].add(less)
                near[less].add(word)
    for group in gaps.values():
        for word in group:
            near[word] |= group - {word}
    best = {w: min(near[w], key=lambda u: (-n[u], u)) for w in n if near[w]}
    form = {w: u for w, u in best.items() if n[u] >= 10 * n[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


@pytest.mark.parametrize("ranges", ["1", "6"])
def test_variants_equal_brute_force(spark, ranges):
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        words = spark.createDataFrame([(w, 1) for w in made_up_words()], "word string, n int").repartition(3)
        found = [tuple(r) for r in spelling.spelling_variants(words).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    want = brute_force(made_up_words())
    assert len(found) == len(want) and set(found) == want
    assert any(row[1] for row in found)


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Running, ÉCLAIRÉS2balloons x\nrun"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(map(tuple, spelling.document_words(docs).collect())) == [(1, "balloons"), (1, "running"), (1, "ÉclairÉs")]


def test_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
