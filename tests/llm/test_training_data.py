"""Fill-in-the-middle texts, stored token tables and hard negatives against plain versions."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sectorscope.llm import hard_negatives as negatives
from sectorscope.llm import infilling, token_tables, tokens
from sectorscope.session import new_workspace

# Texts made up for these tests, with characters of one to four bytes.
TEXTS = ["", "a", "plain words", "naïve 漢字 🙂 text\n" * 40, "holds <P> a mark", "<", "🙂" * 700 + "x" * 900,
         "ends with <P", "é", "two\n\nlines ", None, "<S", "x <|endoftext|> y"]


def _documents(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(150)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id")], "doc_id long, text string")


def _cut_plainly(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b, c = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return doc_id, n, "spm", low, high - low, f"<S>{c}<P>{a}<M>{b}"
    return doc_id, n, "psm", low, high - low, f"<P>{a}<S>{c}<M>{b}"


def test_infilling_equals_plain_cuts_and_is_undone(spark):
    docs = _documents(spark).withColumn("output", F.lit("another column of that name"))
    found = infilling.fill_in_middle(docs)
    expected = [_cut_plainly(*row) for row in docs.select("doc_id", "text").collect()]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    undone = found.select("doc_id", infilling.original_text(F.col("output"), F.col("form")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")))
    assert sorted(undone.collect(), key=str) == sorted(texts.collect(), key=str)
    assert infilling.fill_in_middle(docs.limit(0)).collect() == []


@pytest.mark.parametrize("chunk", [1, 7, 64, 1 << 20])
def test_rank_index_gives_every_character_start(chunk):
    text = "ascii " * 300 + "🙂" * 500 + "é漢" * 300 + "x" * 100
    index = infilling.RankIndex(text.encode(), chunk)
    starts = np.cumsum([0] + [len(c.encode()) for c in text])
    assert (index.offsets(np.arange(len(text) + 1)) == starts).all()
    if chunk > 64:
        assert len(index.ranks) < len(text) / 50 and index.residuals.dtype == np.int8


def test_token_table_round_trip(spark):
    path = f"{new_workspace(spark, 'token-table-test')}/t"
    docs = _documents(spark)
    token_tables.write_token_table(docs.repartition(5), path, tokens.tokenizer_path())
    stored = token_tables.read_token_table(spark, path)
    encode = Tokenizer.from_file(tokens.tokenizer_path("byte_bpe_50k.json")).encode
    ids = sorted(((-1 if row.doc_id is None else row.doc_id,
                   [*encode(row.text or "", add_special_tokens=False).ids, 2]) for row in docs.collect()))
    rows = sorted(stored.collect(), key=lambda row: row.start)
    assert [(-1 if row.doc_id is None else row.doc_id, row.token_ids) for row in rows] == ids
    assert [row.start for row in rows] == np.cumsum([0] + [len(i) for _, i in ids])[:-1].tolist()
    sums = {(row.start, row.n_tokens): row.ids_crc32 for row in token_tables.with_checksums(stored).collect()}
    assert sums == {(row.start, len(row.token_ids)):
                    zlib.crc32(np.array(row.token_ids, "<u4").tobytes()) for row in rows}


def test_token_table_has_indexes_and_takes_filters(spark):
    path = f"{new_workspace(spark, 'token-table-test')}/t"
    docs = spark.range(5000).selectExpr("2 * id AS doc_id", "concat('text ', id) AS text").coalesce(1)
    token_tables.write_token_table(docs, path, tokens.tokenizer_path(), index_rows=1000)
    jvm = spark.sparkContext._jvm
    [file] = {row[0] for row in spark.read.orc(path).select(F.input_file_name()).distinct().collect()}
    orc = jvm.org.apache.orc.OrcFile
    reader = orc.createReader(jvm.org.apache.hadoop.fs.Path(file),
                              orc.readerOptions(spark.sparkContext._jsc.hadoopConfiguration()))
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    kinds = {(stream.getColumn(), stream.getKind().toString()) for stream in footer.getStreamsList()}
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= kinds
    assert footer.getColumns(1).getKind().toString() == "DIRECT_V2"  # run-length encoded integers
    found = token_tables.read_token_table(spark, path).filter("doc_id = 4242")
    assert "EqualTo(doc_id,4242)" in found._jdf.queryExecution().executedPlan().toString()
    assert [row.doc_id for row in found.collect()] == [4242]


def test_empty_token_table(spark):
    path = f"{new_workspace(spark, 'token-table-test')}/t"
    token_tables.write_token_table(_documents(spark).limit(0), path, tokens.tokenizer_path())
    assert token_tables.with_checksums(token_tables.read_token_table(spark, path)).collect() == []


def _mined_plainly(rows, count=5):
    """Every anchor against every row, in Python integers."""
    good = {i: (label, [int(np.floor(256 * float(x))) for x in vector]) for i, label, vector in rows
            if label is not None and vector is not None
            and all(x is not None and np.isfinite(x) for x in vector)}
    found = []
    for anchor in (i for i in good if i % 10 == 0):
        label, own = good[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(own, vector)), i, other == label)
                        for i, (other, vector) in good.items() if i != anchor)
        for score, positive, _ in [row for row in ranked if row[2]][:count]:
            window = [row for row in ranked if not row[2] and 80 * -score <= 100 * -row[0] <= 100 * -score]
            found += [(anchor, positive, rank, i, -score, -other)
                      for rank, (other, i, _) in enumerate(window[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [1.0, 3e4])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale):
    random = np.random.default_rng(5)
    centres = random.normal(size=(3, 9))
    rows = [(i, i % 3 if i % 5 else (i + 1) % 3, [float(np.float32(x * scale)) for x in
             centres[i % 3] + 0.4 * random.normal(size=9)]) for i in range(300)]
    rows += [(i, i % 2, rows[20][2]) for i in range(300, 330)]     # ties
    rows += [(330, None, rows[0][2]), (340, 1, None), (350, 1, [1.0, None]), (360, 1, [float("nan")] * 9),
             (370, 1, [float("inf")] * 9), (380, 2, []), (390, 0, rows[0][2][:4])]
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 37)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 8)
    table = spark.createDataFrame([*rows, rows[7], rows[7]], "vec_id long, label int, embedding array<float>")
    found = negatives.hard_negatives(table.withColumn("score", F.lit("x")), F.col("vec_id") % 10 == 0)
    expected = _mined_plainly(rows)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_vectors_beyond_exact_scores_take_no_part(spark):
    rows = [(0, 1, [1.0, 0.5]), (1, 1, [1.0, 0.5]), (2, 2, [1.0, 0.4]), (3, 1, [1e30, 0.0]), (4, 2, [3e38, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    found = negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [(row.positive_id, row.negative_id) for row in found] == [(1, 2)]


@pytest.mark.parametrize("bound, width", [(10, 3), (1 << 21, 700), ((1 << 60) - 1, 5)])
def test_residue_products_are_exact(bound, width):
    random = np.random.default_rng(1)
    size = int((bound / width) ** 0.5)
    a, b = (random.integers(-size, size + 1, (20, width)) for _ in range(2))
    expected = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
    assert negatives.exact_scores(a, b, bound).tolist() == expected
