"""Language, decontamination, token, chat, url and archive operators on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from playlens.llm import bpe, chat_format, decontamination, language_id, plans, url_rules, warc

WORDS = {"en": "the of and to in that was for with his they this have from".split(),
         "de": "der die und den von nicht mit ist auch eine über für sich wird".split(),
         "fr": "les des est dans que pour une qui sur pas été même très où".split()}


def sentences(lang: str, n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS[lang], k=pick.randrange(4, 40))) for _ in range(n)]


def test_language_is_learned_and_held_out_rows_are_right(spark):
    rows = [(i, t, lang, "x") for lang in WORDS for i, t in enumerate(sentences(lang, 60, len(lang) + ord(lang[0])))]
    odd = [(900, None, "en", "x"), (901, "", "de", "x"), (902, "12 !?", "fr", "x"), (None, "the of and", None, "x"), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    found = language_id.identify(docs).collect()
    assert len(found) == len(rows) + len(odd)
    assert {r.lang_pred for r in found if r.doc_id in (900, 901, 902)} == {"und"}
    judged = [r for r in found if r.held_out and r.lang_pred != "und"]
    assert np.mean([r.lang_pred == r.lang for r in judged]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    kept = language_id.keep_languages(docs)
    assert kept.columns == docs.columns and kept.count() == len(found) - 3
    assert language_id.identify(docs.limit(0)).count() == 0


def test_only_wanted_languages_are_kept(spark):
    rows = [(t, lang) for lang in WORDS for t in sentences(lang, 60, ord(lang[0]))]
    # the last two have a wrong label and none; the text decides
    docs = spark.createDataFrame([*rows, (None, "en"), ("12", "en"), ("der die und nicht mit", "en"), ("the of and to in", None)],
                                 "text string, lang string")
    kept = [tuple(r) for r in corpus_pipeline.keep_wanted_languages(spark, docs, "", ["en", "fr"]).collect()]
    assert sorted(kept, key=str) == sorted([r for r in rows if r[1] != "de"] + [("the of and to in", None)], key=str)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.keep_languages(unlabelled).count() == len(rows) + 2
    with pytest.raises(ValueError, match="xx"):
        language_id.keep_languages(docs, ["en", "xx"])
    assert language_id.keep_languages(docs.limit(0), ["en"]).count() == 0


def test_repeated_texts_count_once_in_training(spark):
    few = [(t, "de") for t in sentences("de", 3, 1)] * 400
    many = [(t, "en") for t in sentences("en", 6, 2)]
    model = language_id.train(spark.createDataFrame(few + many, "text string, lang string"), texts_per_language=6)
    assert model.languages == ["de", "en"]
    assert np.exp(model.log_prior) == pytest.approx([3 / 9, 6 / 9])


def brute_hits(texts: list[str | None], items: list[tuple], window: int) -> list[tuple]:
    split = [[w.decode() for w in decontamination.words_of((t or "").encode())] for t in texts]
    parts = []
    for name, text in items:
        words = [w.decode() for w in decontamination.words_of((text or "").encode())]
        size = min(window, len(words))
        parts += [(words[i:i + size], name) for i in range(len(words) - size + 1) if size]
    out = []
    for words in split:
        hit, names = set(), set()
        for part, name in parts:
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    names.add(name)
        out.append((len(words), len(hit), sorted(str(n) for n in names if n is not None)))
    return out


@pytest.mark.parametrize("block_words", [500_000, 15])
def test_contamination_matches_brute_force(spark, block_words):
    pick = random.Random(4)
    texts = [None, "", "...", *[" ".join(pick.choices("a b c D é".split(), k=pick.randrange(1, 60))) for _ in range(60)]]
    items = [(i, " ".join(pick.choices("a b c d é zz".split(), k=pick.randrange(1, 25)))) for i in range(12, 24)]
    items += [(30, None), (31, "!"), (None, "a b c d a b"), items[0]]
    items = [x for x in items if x[1] is None or len(x[1].split()) > 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_words long, text string")
    found = decontamination.find_contamination(docs.withColumn("id", F.col("n_words")),
                                               spark.createDataFrame(items, "item_id long, text string"),
                                               window=6, block_words=block_words).orderBy("id").collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in found] == brute_hits(texts, items, 6)


def test_blocks_of_items_are_scanned_one_at_a_time(spark):
    passages = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(6)]
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    rest = " and more " * 20
    texts = [f"{passages[0]}{rest}{passages[5]}", f"{passages[0]}{rest}{passages[5]}", rest, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_contamination(docs, items, block_words=12)
    # the blocks' results are stored, so no automaton is left in the plan
    assert "scan_texts" not in found._jdf.queryExecution().toString()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in found.orderBy("doc_id").collect()] == [
        (64, 24, ["0", "5"]), (64, 24, ["0", "5"]), (40, 0, []), (0, 0, [])]
    clean = decontamination.remove_contamination(docs, items, block_words=12).orderBy("doc_id").collect()
    assert [r.text for r in clean] == [rest, rest, rest, None]


def test_marked_passages_are_cut_out(spark):
    item = "Which rivers meet near the old stone bridge of the town"
    docs = spark.createDataFrame([(1, f"Before it: {item.upper()}! And much more is said after it, on and on, é.", 7),
                                  (2, item, 7), (3, "Clean.", 7), (4, None, 7)], "doc_id long, text string, n_hit long")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {r.doc_id: r for r in decontamination.remove_contamination(docs, items).collect()}
    assert {k: r.text for k, r in kept.items()} == {1: "Before it: ! And much more is said after it, on and on, é.",
                                                   3: "Clean.", 4: None}
    assert {r.n_hit for r in kept.values()} == {7}
    assert decontamination.remove_contamination(docs, items.limit(0)).count() == 4


def test_tokens_equal_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    pick = random.Random(2)
    texts = ["", "  \n", "aaaaaaaa aaa", "ΑΣ ΟΔΟΣ", "It's <|endoftext|>done<|startoftext|>", "a <|ENDOFTEXT|> b <|endoftext|>",
             "é \x1c\x1d x\x85y", "😀😀!!",
             "z" * 5000, *["".join(pick.choices("ab cdE'sé.,12\n", k=80)) for _ in range(200)]]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    encoded = bpe.encode(docs, path)
    found = {r.doc_id: r for r in bpe.decode(encoded, path).collect()}
    for i, expected in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert found[i].ids == expected.ids and found[i].n_tokens == len(expected.ids)
        assert found[i].decoded == library.decode(expected.ids, skip_special_tokens=False)
    assert found[-1].ids == [] and found[-1].decoded == ""
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_chat_round_trip(spark):
    # made-up turns, some with the template's own control strings
    turns = [(1, 0, "user", "a<|end|>\\<|turn:x|>"), (1, 1, "assistant", "<\\|next|>"), (1, 2, "assistant", "<|>|\\>\\\\"),
             (1, 3, "user", None), (2, 5, "assistant", ""), (2, 5, "assistant", ""), (2, None, None, "é"), (None, 1, "us|>er", "x\ny")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat_format.format_conversations(frame).select(
        "*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.loss_text(F.col("segments")).alias("loss")).collect()
    for row in found:
        own = sorted((t for t in turns if t[0] == row.conv_id), key=lambda t: (t[1] is not None, t[1] or 0))
        assert [(t.role, t.text) for t in row.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert row.loss == "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert row.formatted == "".join(s.text for s in row.segments)
    assert next(r for r in found if r.conv_id == 1).formatted.count("<|turn:") == 3
    assert chat_format.format_conversations(frame.limit(0)).count() == 0


def test_mined_and_listed_url_rules(spark):
    rows = [(f"http://site{i}.example.org/{'casino/bonus' if i % 4 == 0 else 'news'}/{i}", i % 4 == 0) for i in range(200)]
    rules = url_rules.mine_rules(spark.createDataFrame([*rows, (None, True), ("x", None)], "url string, unwanted boolean"))
    assert {tuple(r.tokens) for r in rules.collect()} >= {("casino",)} or {tuple(r.tokens) for r in rules.collect()} >= {("bonus",)}
    urls = ["https://new.example.com/casino/bonus/1", "https://new.example.com/news/1", "http://A.Example.NET/en/x?casino", "http://b.net",
            "http://b.net/", "http://notexample.net/en/", "no scheme", None, "http://b.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "host long, url string")
    found = url_rules.judge(pages.withColumn("id", F.col("host")), rules).orderBy("id").collect()
    assert [(r.rule, r.verdict) for r in found] == [
        (None, "block"), (None, "allow"), ("example.net/en/", "allow"), (None, "allow"), ("net/", "block"), ("net/", "block"),
        (None, "allow"), (None, "allow"), ("net/", "block")]
    assert (found[2].host, found[2].path) == ("a.example.net", "/en/x")
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_url_rules_are_mined_from_the_labels_of_the_texts_that_pages_hold(spark, tmp_path):
    # made-up pages; the page with id i holds the text of document 99 - i
    texts = {i: f"Text {i} says: 1 < {i} & so on.\nMore of it_{i}." for i in range(100)}
    bad = {i for i in texts if i % 4 == 0}
    pages = [(99 - i, f"http://site{i}.example.org/{'casino' if i in bad else 'news'}/{i}",
              f"<nav>Home</nav><article><h1>Text {i}</h1><p>Text {i} says: 1 &lt; <b>{i}</b> &amp; so on.</p><!-- ad --><p>More of it_{i}."
              "</p></article><footer>End</footer>") for i in texts]
    pages += [(100, "http://new.example.org/casino/", None), (101, None, "<p>No article</p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([*texts.items(), (100, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in bad)) for i in [*texts, 100]], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.page_id: (r.verdict, r.mined_rule) for r in plans.page_url_verdicts(spark, str(tmp_path)).collect()}
    assert found == {i: ("block", "casino") if i == 100 or 99 - i in bad else ("allow", None) for i in range(102)}


@pytest.mark.parametrize("partitions", ["1", "9"])
def test_revisits_take_the_latest_earlier_response(spark, partitions):
    day = dt.datetime(2024, 1, 1)
    kinds = random.Random(3).choices(["response", "revisit"], k=120)
    records = [(f"{i}", "HTTP://Example.org:80#x" if i % 2 else "http://example.org/", day + dt.timedelta(hours=i), kind,
                {"ETag": '"a"' if i % 5 else '"b"', "Content-Length": str(i), "X": str(i)}, f"body {i}" if kind == "response" else None)
               for i, kind in enumerate(kinds)]
    records += [("n", None, day, "revisit", None, None), ("t", "http://example.org/", None, "revisit", {}, None),
                ("u", "http://example.org/", day + dt.timedelta(hours=500), "revisit", {}, None)]
    frame = spark.createDataFrame(records, "record_id string, url string, captured_at timestamp, record_type string, "
                                           "headers map<string,string>, payload string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    found = {r.record_id: r for r in warc.resolve_revisits(frame).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == sum(r[3] == "revisit" for r in records)
    for i, kind in enumerate(kinds):
        if kind == "revisit":
            source = max((j for j in range(i) if kinds[j] == "response"), default=None)
            row = found[str(i)]
            if source is None:
                assert row.outcome == "no_response"
            elif bool(i % 5) != bool(source % 5):
                assert row.outcome == "changed" and row.payload is None
            else:
                assert (row.outcome, row.source_id, row.payload) == ("resolved", str(source), f"body {source}")
                assert (row.headers["content-length"], row.headers["x"]) == (str(source), str(i))
    assert [found[k].outcome for k in "ntu"] == ["no_response", "no_response", "unvalidated"]
    assert warc.resolve_revisits(frame.limit(0)).count() == 0
    assert Counter(r.canonical_url for r in found.values()).keys() == {None, "http://example.org/"}


def test_canonical_url_keeps_the_path_where_lower_case_is_longer(spark):
    urls = spark.createDataFrame([("http://İİ.com/ab",), ("HTTP://Example.org:80#x",)], "url string")
    assert [r[0] for r in urls.select(warc.canonical_url(F.col("url"))).collect()] == ["http://i̇i̇.com/ab", "http://example.org/"]
