"""Grouping of spelling variants, with pairs of trie nodes as keys.

All prefixes of the words are the nodes of one trie, all suffixes those of a
second one over the reversed words; both get integer numbers. A word with one
letter skipped, and a word split at a place, are then pairs of integers: the
node before the place and the node after it. Two words that share such a pair
differ by exactly one letter, and all such words do.

Nodes are numbered along the sorted words: a word keeps the numbers of the
prefix that it shares with the one before. Sorted words lie in ranges, one for
a task; a prefix can only reach from one range into the next if the first word
of the next has it, so those few words are numbered beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.exact_dedup import normalised
from playlens.sources.workspace import shared_dir

LETTERS = "a-zÀ-ÿ"
LEAST_LETTERS, LEAST_COUNT = 7, 2
# How much more frequent a word must be to count as the proper form of another.
FORM_RATIO = 10
# Numbers of one task's nodes and words start at its own number times this.
TASK_NUMBERS = 1 << 40
_PAIRS = "before bigint, after bigint, word bigint, n bigint, kind int"
# What a pair of nodes is to a word: itself, cut in two; or without a letter, once more for the last of equal letters.
SPLIT, SKIPPED, SKIPPED_LAST = 0, 1, 2


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``least`` letters, A-Z in lower case; a null text has none."""
    runs = F.regexp_extract_all(normalised(F.col(f"`{text_col}`")), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.explode(runs).alias("word"))


def _nodes(word: str, before: str, known: list[int], fresh: Iterator[int]) -> list[int]:
    """Node numbers of all prefixes of ``word``, which follows the word ``before`` with nodes ``known``."""
    shared = known[:len(commonprefix((word, before))) + 1]
    return shared + [next(fresh) for _ in range(len(word) + 1 - len(shared))]


def _number(first_words: list[str]):
    """For sorted (task, word, ...): the same rows with a number for the word and those of its prefixes.

    The empty prefix is node 0; nodes of the tasks' first words have negative numbers.
    """
    edges, nodes = [("", [0])], [0]
    fresh = count(-1, -1)
    for word in first_words:
        nodes = _nodes(word, edges[-1][0], nodes, fresh)
        edges.append((word, nodes))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fresh = None
        for batch in batches:
            numbers, listed = [], []
            for task, word in zip(batch.column("task").to_pylist(), batch.column("word").to_pylist()):
                if fresh is None:
                    fresh, row = count(task * TASK_NUMBERS + 1), count(task * TASK_NUMBERS)
                    before, known = edges[task + 1]
                    last, its_nodes = edges[task + 2] if task + 2 < len(edges) else ("", [0])
                ahead = its_nodes[:len(commonprefix((word, last))) + 1]
                shared = known[:len(commonprefix((word, before))) + 1]
                known = shared + ahead[len(shared):]
                known += [next(fresh) for _ in range(len(word) + 1 - len(known))]
                before = word
                numbers.append(next(row))
                listed.append(known)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array(listed, pa.list_(pa.int64())), *batch.columns[1:]],
                ["number", "nodes", *batch.schema.names[1:]])

    return number


def numbered(words: DataFrame) -> DataFrame:
    """``words`` with ``number``, which rises with ``word``, and ``nodes``, the numbers of its prefixes from the empty one."""
    ranges = words.repartitionByRange("word").sortWithinPartitions("word").select(F.spark_partition_id().alias("task"), *words.columns)
    ranges = ranges.checkpoint()
    # one word for each task; tasks without words are passed over
    firsts = dict(ranges.groupBy("task").agg(F.min("word")).collect())
    order = {task: i for i, task in enumerate(sorted(firsts))}
    names = [f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema]
    place = F.lit(0) if not order else F.get(F.array(*[F.lit(order.get(i, 0)) for i in range(max(order) + 1)]), F.col("task"))
    return ranges.withColumn("task", place).mapInArrow(
        _number([firsts[t] for t in sorted(firsts)]), ", ".join(["number bigint, nodes array<bigint>", *names]))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (word, number, n, prefixes, suffixes): the word's pairs of nodes."""
    for batch in batches:
        columns = [[np.empty(0, np.int64)] for _ in range(5)]
        for word, number, n, prefixes, suffixes in zip(*[c.to_pylist() for c in batch.columns]):
            ahead, back, size = np.array(prefixes), np.array(suffixes)[::-1], len(word)
            letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
            last = np.append(letters[1:] != letters[:-1], True)
            columns[0] += [ahead, ahead[:-1]]
            columns[1] += [back, back[1:]]
            columns[2].append(np.full(2 * size + 1, number))
            columns[3].append(np.full(2 * size + 1, n))
            columns[4] += [np.full(size + 1, SPLIT), np.where(last, SKIPPED_LAST, SKIPPED)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns[:4]] + [pa.array(np.concatenate(columns[4]), pa.int32())],
                                         ["before", "after", "word", "n", "kind"])


def near_words(words: DataFrame) -> DataFrame:
    """For (word, number, n, nodes, suffixes): ``number``, ``n_near`` and ``best``, the near word of largest ``n``.

    A pair of nodes belongs to one word cut in two and to those that one more
    letter, a different one for each, stands between; so no group is larger
    than the alphabet. Two words meet only once: of equal neighbouring letters,
    the last one counts as skipped.
    """
    pairs = words.select("word", "number", "n", "nodes", "suffixes").mapInArrow(_pairs, _PAIRS)
    groups = pairs.groupBy("before", "after").agg(
        F.collect_list(F.struct("n", (-F.col("word")).alias("below"), "kind")).alias("words")).where(F.size("words") > 1)

    def near(one: Column) -> Column:
        return F.filter("words", lambda other: (other["below"] != one["below"]) & (other["kind"] + one["kind"] >= SKIPPED_LAST))

    members = groups.select(F.explode(F.transform("words", lambda w: F.struct(
        (-w["below"]).alias("number"), F.size(near(w)).cast("long").alias("near"), F.array_max(near(w)).alias("best")))).alias("m"))
    return members.where("m.near > 0").groupBy("m.number").agg(F.sum("m.near").alias("n_near"), F.max("m.best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``number`` to ``form`` until a word without one; every step at least multiplies the count, so there are few."""
    roots = forms.select("number", F.col("form").alias("root")).checkpoint()
    step = roots.select(F.col("number").alias("root"), F.col("root").alias("next"))
    while True:
        ahead = roots.join(step, "root")
        if ahead.isEmpty():
            return roots
        roots = roots.join(step, "root", "left").select("number", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      form_ratio: int = FORM_RATIO) -> DataFrame:
    """Words with the more frequent words that they are probably variants of.

    ``words`` has one row with a ``word`` for every occurrence; other columns
    and null words are ignored. Words with fewer letters or occurrences than
    the least are left out. Columns: ``word``; ``form``, its most frequent near
    word (ties: the first in code-point order), if that is ``form_ratio`` times
    as frequent, else null; ``root``, the end of the chain of forms, the word
    itself without one; ``n`` occurrences; ``n_near`` near words; ``form_n``
    occurrences of the form. Words are near if one inserted, deleted or
    replaced code point turns one into the other.
    """
    shared_dir(words.sparkSession)
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= least_count).checkpoint()
    known = numbered(counted).checkpoint()
    reverse = numbered(known.select(F.reverse("word").alias("word"), F.col("number").alias("id"))).select(
        F.col("id").alias("number"), F.col("nodes").alias("suffixes"))
    near = near_words(known.join(reverse, "number")).checkpoint()
    judged = known.select("number", "word", "n").join(near, "number", "left")
    chosen = F.when(F.col("best.n") >= form_ratio * F.col("n"), -F.col("best.below"))
    judged = judged.select("number", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), chosen.alias("form"),
                           F.when(chosen.isNotNull(), F.col("best.n")).alias("form_n")).checkpoint()
    roots = _roots(judged.where("form is not null"))
    names = known.select("number", "word")
    found = judged.join(roots, "number", "left")
    found = found.join(names.withColumnsRenamed({"number": "form", "word": "form_word"}), "form", "left")
    found = found.join(names.withColumnsRenamed({"number": "root", "word": "root_word"}), "root", "left")
    return found.select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
