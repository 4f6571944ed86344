"""Exact and near duplicates, components and repeated lines against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from sectorscope.llm import near_duplicates as near
from sectorscope.llm.components import components
from sectorscope.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from sectorscope.llm.repeated_lines import without_repeated_lines

SCHEMA = "doc_id long, text string, kept string"  # a column that clashes with a result column


def made_up_documents(seed: int) -> list[tuple]:
    """Invented texts: random words, edited and exact copies, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for group in range(12):
        base = rng.choices(words, k=rng.choice([3, 8, 60, 120]))
        for _ in range(rng.choice([1, 2, 9])):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), rng.choice([" ", "\n"]).join(text), "x"))
    rows += [(900, None, None), (901, "", None), (902, " \t ", None), (None, rows[0][1], None),
             (903, "one two", None), (904, "ONE\ttwo", None), rows[5], rows[5], (905, "é" * 3000, None)]
    return rows


def shingle_set(text: str | None) -> set:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_duplicates(spark):
    rows = made_up_documents(1)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = exact_duplicates(docs, prefix_chars=2, digest_all=True).collect()
    assert len(found) == len(rows)
    groups: dict[str, list] = {}
    for doc_id, text, _ in rows:
        groups.setdefault(hashlib.sha256((text or "").encode()).hexdigest(), []).append(doc_id)
    for row in found:
        ids = groups[row["text_sha256"]]
        assert row["doc_id"] in ids and row["group_size"] == len(ids)
        assert row["keep_id"] == max((i for i in ids if i is not None), default=None)
    kept = [r["text_sha256"] for r in found if r["kept"]]
    assert sorted(kept) == sorted(groups)
    rest = without_exact_duplicates(docs).collect()
    assert sorted(hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in rest) == sorted(groups)
    assert rest[0].asDict().keys() == {"doc_id", "text", "kept"}


@pytest.mark.parametrize("group_shingles", [near.GROUP_SHINGLES, 150])
def test_near_duplicates_match_brute_force(spark, group_shingles):
    rows = made_up_documents(2)
    sets = [shingle_set(text) for _, text, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = []
    for (doc_id, _, _), own, g in zip(rows, sets, group):
        ids = [r[0] for r, other in zip(rows, group) if other == g and r[0] is not None]
        component = min(ids, default=None) if own else doc_id
        expected.append((doc_id, len(own), component))
    found = near.near_duplicates(spark.createDataFrame(rows, SCHEMA), group_shingles=group_shingles)
    key = str
    assert sorted((tuple(r) for r in found.select("doc_id", "n_shingles", "component_id").collect()),
                  key=key) == sorted(expected, key=key)


def test_pages_of_one_template_fall_apart_without_losing_links(spark):
    rng = random.Random(5)
    common = set(range(60))  # three fifths of every page
    sets = [common | {1000 * page + i for i in range(1, 41)} for page in range(1, 31)]
    for page in (3, 3, 11):  # edited copies
        sets.append(set(rng.sample(sorted(sets[page]), 95)) | {10 ** 6 + len(sets)})
    rows = [(b"all", bytes([i]) * 16, len(own), np.array(sorted(own), np.int64).tobytes())
            for i, own in enumerate(sets)]
    table = spark.createDataFrame(
        rows, "component binary, set_id binary, n_shingles long, shingles binary")
    found = near.groups_by_rare_shingles(table.drop("shingles"), table.select("set_id", "shingles"), 75)
    groups = {}
    for row in found.collect():
        groups.setdefault(bytes(row["component"]), set()).add(row["set_id"][0])
    assert sorted(map(sorted, groups.values())) == [[3, 30, 31], [11, 32]]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == without_exact_duplicates(docs).count() == 0
    assert near.near_duplicates(docs).count() == 0
    assert without_repeated_lines(docs).count() == 0


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices("abcdefgh", k=n)) for n in (0, 1, 2, 2, 3, 5)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)))) for i in range(25)]
    rows += [(50, None), (51, ""), (52, "\n".join(lines * 3)), (None, rows[3][1])]
    minimum = 6
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, expected = set(), {}
    for doc_id, text in order:
        own = (text or "").split("\n")
        gone = set()
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                run = tuple(own[i:j])
                if sum(len(line.split()) for line in run) >= minimum:
                    if run in seen:
                        gone.update(range(i, j))
                    seen.add(run)
        expected[doc_id] = None if text is None else "\n".join(
            line for i, line in enumerate(own) if i not in gone)
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), minimum)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_linked_sets_connect_exactly_the_similar_ones(percent):
    rng = random.Random(percent)
    for _ in range(60):
        shared, sets = set(range(rng.choice([0, 4, 30]))), []
        for family in range(5):
            base = [1000 * (family + 1) + i for i in range(rng.choice([1, 4, 40]))]
            for copy in range(rng.randrange(1, 7)):
                own = {10_000 * (copy + 1) + x if rng.random() < 0.1 else x for x in base}
                sets.append(sorted(own | shared if rng.random() < 0.5 else own))
        wanted, found = list(range(len(sets))), list(range(len(sets)))
        similar = [(i, j) for i in range(len(sets)) for j in range(i)
                   if 100 * len({*sets[i]} & {*sets[j]}) >= percent * len({*sets[i], *sets[j]})]
        links = near.linked_sets(list(range(len(sets))),
                                 [np.array(s, np.uint64) for s in sets], percent)
        for names, edges in ((wanted, similar), (found, links)):
            for i, j in edges:
                names[:] = [min(names[i], names[j]) if n in (names[i], names[j]) else n for n in names]
        assert found == wanted
