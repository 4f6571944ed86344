"""Operators on single texts: round trips, brute force and hand-written results."""

from __future__ import annotations

import base64
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from sectorscope.llm import decontamination as bench
from sectorscope.llm import language, packing, personal_data, queries
from sectorscope.llm.chat_views import speaker_views
from sectorscope.llm.html_text import extract_text, visible_text
from sectorscope.llm.token_counts import count_tokens
from sectorscope.llm.tokens import tokenizer_path

# An invented page with omitted end tags, hidden parts and a table.
PAGE = """<html><head><title>no</title><script>var a = "<p>no</p>"</script><body>
<h1>Head &amp; more</h1><ul><li>first<li>second<ol><li>inner</ol></ul>
<p>A <b>bold</b>
   word<p>next<br>line<div style="display:none">no<p>no</div><div hidden>no</div>
<table><tr><th>Name<th>N<tr><td>long name<td>1</table><pre>  kept
   space</pre>1 < 2 <a title="x>y">link</a></article>"""
SHOWN = """Head & more

- first
- second
  1. inner

A bold word

next
line

Name       N
long name  1

  kept
   space

1 < 2 link"""


def test_visible_text(spark):
    assert visible_text(PAGE) == SHOWN
    assert visible_text("<div>" * 5000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (None, "u", "<td>x<li>y")],
                                  "page_id long, url string, html string")
    assert [r["text"] for r in extract_text(pages).collect()] == ["", "", "x\n- y"]


def test_speaker_views(spark):
    # Invented turns, with a repeated row, a null text and a turn without a conversation.
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bob", "yo"), (1, 2, "bob", "yo"),
             (1, 3, "cem", None), (1, 300, "ann", "late"), (None, 0, None, "alone")]
    views = speaker_views(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(views) == 3 + 1
    for view in views:
        at, trained = 0, ""
        for run in view["mask_runs"]:
            trained += view["text"][at:at + run["length"]] if run["trained"] else ""
            at += run["length"]
        assert at == len(view["text"])
        own = [m["content"] for m in view["messages"] if m["role"] == "assistant"]
        assert trained == "".join(f"{content}<|end|>\n" for content in own)
    ann = next(v for v in views if v["perspective"] == "ann" and v["segment"] == 0)
    assert [(m["role"], m["name"]) for m in ann["messages"]] == [
        ("system", None), ("assistant", None), ("user", "bob"), ("user", "cem"), ("assistant", None)]


def test_long_conversations_continue_in_segments(spark):
    # Invented turns: one conversation without turn numbers, one with a single number, one of rules.
    turns = [(conv, turn, "ann" if i % 3 else "bob", f"{i:03}") for conv, turn in ((1, None), (2, 5))
             for i in range(100)]
    turns += [(1, None, "system", "rules"), (2, 1, "system", "rules"), (2, 9, "system", "late")]
    turns += [(3, i, "system", f"{i:03}") for i in range(25)] + [(4, 1000, "ann", "short")]
    views = speaker_views(spark.createDataFrame(
        turns + turns[:50], "conv_id long, turn long, role string, text string"), 10).collect()
    for conv in (1, 2, 3, 4):
        said = sorted({(-1 if t is None else t, role, text) for c, t, role, text in turns if c == conv})
        for speaker in {role for _, role, _ in said if role != "system" or conv == 3}:
            own = sorted((v for v in views if (v["conv_id"], v["perspective"]) == (conv, speaker)),
                         key=lambda v: v["segment"])
            assert [v["segment"] for v in own] == list(range(-(-len(said) // 10)))
            for view in own:
                at = 10 * view["segment"]
                before = [text for _, role, text in said[:at] if role == "system" and conv != 3]
                assert [m["content"] for m in view["messages"]] == before + [t[2] for t in said[at:at + 10]]


def test_packing_keeps_every_token(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "x1"], k=rng.randrange(90)))) for i in range(150)]
    rows += [(None, None), (7, ""), (7, ""), (500, "word " * 200)]
    rows += [(501, "one<|endoftext|>two <|endoftext|>\n\n it's")]
    published = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    capacity = 64
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = packing.pack(packing.token_pieces(docs, tokenizer_path(), capacity), capacity,
                         block_pieces=60).toPandas()
    expected = []
    for doc_id, text in rows:
        ids = np.array([*published.encode(text or "").ids, 0], "<u4")
        cuts = sorted({0, *range(len(ids) % capacity, len(ids), capacity)})
        for piece, (start, end) in enumerate(zip(cuts, [*cuts[1:], len(ids)])):
            expected.append((-1 if doc_id is None else doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(found[columns].fillna(-1).astype(int).itertuples(index=False, name=None)) == sorted(expected)
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert ends.iloc[-1] <= capacity and (ends - sequence["length"] == sequence["offset"]).all()
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // capacity) + 5


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("a1.@-+ ( )%7"), max_size=60))
def test_plain_addresses_match_the_pattern(text):
    found = [span[1:] for span in personal_data.detect(text) if span[0] == "email"]
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    assert found == [m.span() for m in re.finditer(pattern, text)]


# Invented contact details.
@pytest.mark.parametrize("text, hidden", [
    ("mail joe at example dot com now", "joe at example dot com"),
    ("mail joe at example.com now", "joe at example.com"),
    ("joe at example\ndot com", "joe at example\ndot com"),
    ("joe@example\tDOT\ncom", "joe@example\tDOT\ncom"),
    ("joe [at] example (dot) com", "joe [at] example (dot) com"),
    ("call plus one five five five one two three four five six seven!",
     "plus one five five five one two three four five six seven"),
    ("ｊoe@example.com", "ｊoe@example.com"),
    ("he was at the dot once, one two", None), ("card 1 2 3", None)])
def test_disguises_map_back_to_the_source(text, hidden):
    spans = personal_data.disguised(text)
    assert [text[start:end] for _, start, end in spans] == ([hidden] if hidden else [])


def _distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=40))
def test_best_match_is_the_edit_distance(item, text):
    distance, end = bench.best_match(item, text)
    assert distance == _distance(item, text)
    assert distance == len(item) or _distance(item, text[:end]) == distance


def test_benchmark_matches(spark):
    rng = random.Random(5)
    items = [(i, " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(12))) for i in range(4)]
    edited = items[1][1].replace(items[1][1][20:23], "zzz", 1)
    far = "".join(c if i % 4 else "z" for i, c in enumerate(items[2][1]))
    docs = [(1, f"start {items[0][1].upper()} end"), (2, f"so {edited}\n"), (3, far), (4, None), (5, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (8, None), (9, " ")], "item_id long, text string")
    found = bench.benchmark_matches(docs, benchmark).select("doc_id", "item_id", "distance").collect()
    assert sorted(map(tuple, found)) == [(1, 0, 0), (2, 1, 3)]
    assert [r["doc_id"] for r in bench.without_benchmark_passages(docs, benchmark)
            .orderBy("doc_id").collect()] == [3, 4, 5]
    assert bench.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_gradients_are_the_slope_of_the_loss():
    model = language.train([b"abc de", b"xyz", b"ab"], ["a", "b", "a"], hidden=4, epochs=1)
    data, labels = language._side_by_side([b"ab ca", b"xy", b"q r"]), np.array([0, 1, 2])
    for name, gradient in model.gradients(data, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for change in (1e-2, -2e-2):
            model.weights[name][at] += change
            found = model.positions(data)[labels, :, np.arange(3)].T
            losses.append(-np.log(found)[data > 0].mean())
        model.weights[name][at] += 1e-2
        assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=2e-2)


def test_every_position_of_running_text_counts_once():
    model = language.train([b"the cat sat", b"der hund lief"], ["en", "de"], epochs=20)
    texts = [b"", b"cat", b"the hund " * 28, b"der cat sat the " * 400]  # made up for the test
    sums = model.text_sums(texts)
    for text, found in zip(texts, sums):
        assert model.text_sums([text])[0] == pytest.approx(found, rel=1e-4)  # whatever stands beside it
        if text:
            whole = model.positions(language._side_by_side([text]))[:-1].sum(axis=(1, 2))
            assert found == pytest.approx(whole, rel=2e-2)
    ahead, back = (model.positions(language._side_by_side([text]))[:, 4:7, 0]
                   for text in (b"the cat sat", b"der cat lief"))
    assert np.abs(ahead - back).max() > 1e-3  # the words around a word bear on its labels


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit_language_model(docs.filter("doc_id % 4 <> 2"), documents=400)
    held = docs.filter("doc_id % 4 = 2").select("doc_id", "text", "lang")
    found = language.identify_languages(held, model).join(held, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "é" * 90)], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language.identify_languages(odd, model).orderBy("doc_id")
            .collect()] == [True, True, True, False]


def test_pipeline_drops_what_is_no_language(spark, sf001):
    rng = random.Random(8)
    # Invented texts in no language of the corpus: random letters, encoded bytes, another script.
    planted = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(60)),
               base64.b64encode(rng.randbytes(600)).decode(),
               " ".join("".join(rng.choices("абвгдежзиклмнопрст", k=6)) for _ in range(60)), "12 !?"]
    clean = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    short = clean.selectExpr("-doc_id - 1000 AS doc_id", "substring_index(text, ' ', 4) AS text", "lang")
    odd = spark.createDataFrame([(-i, text, None) for i, text in enumerate(planted, 1)], clean.schema)
    docs = clean.union(short.filter("text rlike '[a-z]'")).union(odd)
    kept = corpus_pipeline.keep_known_languages(spark, docs, sf001)
    assert [r["doc_id"] for r in docs.join(kept, "doc_id", "left_anti").orderBy("doc_id").collect()] \
        == [-4, -3, -2, -1]


@pytest.mark.parametrize("rows", [[], [(1, "some words", None), (2, "12", None), (3, None, None)],
                                  [(1, "some words", None), (2, "12", "en")]])
def test_languages_without_labelled_text(spark, tmp_path, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_languages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["lang_pred"], r["score"]) for r in found] == [(r[0], "und", 0) for r in rows]
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()
    assert [r["doc_id"] for r in kept] == [r[0] for r in rows[:1]]


def test_copies_count_once_in_training(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(language, "train", lambda texts, labels: taken.append(
        sorted(zip(texts, labels))) or language.LanguageModel([], {}))
    monkeypatch.setattr(language.LanguageModel, "text_sums", lambda self, texts: np.ones((len(texts), 1)))
    # Invented one-word texts; one of them has thousands of copies.
    texts = [(f"{a}{b}", "en" if a < "n" else "de") for a in "abcdnopq" for b in "klmnopqrst"]
    for copies in (1, 4000):
        docs = spark.createDataFrame(texts + texts[:1] * copies, "text string, lang string")
        language.fit_language_model(docs, documents=80)
    assert taken[0] == taken[1] == sorted((text.encode(), lang) for text, lang in texts)


def test_counts_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(6)
    files, expected = [], []
    for number, size in enumerate((0, 1, 400)):
        tokens = rng.choice(9, size, p=[0.05, *[0.95 / 8] * 8]).astype("<u2")
        path = f"file://{tmp_path}/{number}.bin"
        (tmp_path / f"{number}.bin").write_bytes(tokens.tobytes())
        files.append((path, tokens.nbytes))
        ends = np.flatnonzero(tokens == 0)
        starts = [0, *(ends + 1)]
        expected += [(path, i, s, e - s, True) for i, (s, e) in enumerate(zip(starts, ends))]
        if starts[-1] < size:
            expected.append((path, len(ends), starts[-1], size - starts[-1], False))
    found = count_tokens(spark.createDataFrame(files, "path string, n_bytes long"), 0, block_tokens=7)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_pipeline_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
