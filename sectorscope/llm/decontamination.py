"""Benchmark passages in documents, found by pigeonhole pieces and Myers' edit distance.

A test item may occur with a share of its characters edited. With an error budget of k edits,
one of any k + 1 pieces of the item must survive unchanged, so every copy holds an exact piece.
An Aho-Corasick automaton finds all pieces of all items in one pass over a text; around each hit
the bit-parallel distance decides. Case and white space are normalised first.

Defined results: null and empty texts match nothing; items that are null or empty after
normalising are ignored; equal items match alike; an empty benchmark matches nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.workspace import drop_rows

ERROR_RATE = 0.07
# Characters of test items in one automaton; larger benchmarks take several passes.
BLOCK_CHARS = 4_000_000


def normalised(text: str) -> str:
    return " ".join(text.lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget`` + 1 consecutive pieces of nearly equal length, with their end positions."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(end, item[start:end]) for start, end in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any substring of ``text``, and where that ends.

    Myers' algorithm: one bit of an integer for each character of the item.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        masks[char] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = full, 0, len(item)
    best, at = distance, 0
    for position, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | (~(diagonal | plus) & full)
        down = plus & diagonal
        distance += (1 if up & last else 0) - (1 if down & last else 0)
        up = (up << 1) & full
        down = (down << 1) & full
        plus = down | (~(diagonal | up) & full)
        minus = up & diagonal
        if distance < best:
            best, at = distance, position
    return best, at


def _automaton(items: list[tuple[int, str]], error_rate: float) -> ahocorasick.Automaton:
    found: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for number, (_, item) in enumerate(items):
        for end, piece in pieces(item, int(error_rate * len(item))):
            found[piece].append((number, end))
    automaton = ahocorasick.Automaton()
    for piece, uses in found.items():
        automaton.add_word(piece, uses)
    automaton.make_automaton()
    return automaton


def matches(text: str, items: list[tuple[int, str]], automaton: ahocorasick.Automaton,
            error_rate: float) -> Iterator[tuple[int, int, int]]:
    """(item_id, distance, end) of the best copy of each item in a normalised text."""
    starts = defaultdict(set)
    for end, uses in automaton.iter(text):
        for number, piece_end in uses:
            starts[number].add(end + 1 - piece_end)
    for number, guesses in starts.items():
        item_id, item = items[number]
        exact = next((s for s in guesses if s >= 0 and text.startswith(item, s)), None)
        if exact is not None:
            yield item_id, 0, exact + len(item)
            continue
        budget = int(error_rate * len(item))
        best, reach = (budget + 1, 0), None
        windows = []
        for start in sorted(guesses):  # overlapping windows are searched once
            low, high = max(0, start - budget), start + len(item) + budget
            if reach is not None and low <= reach:
                windows[-1][1] = reach = high
            else:
                windows.append([low, high])
                reach = high
        for low, high in windows:
            distance, end = best_match(item, text[low:high])
            best = min(best, (distance, low + end))
        if best[0] <= budget:
            yield item_id, *best


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    held, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").dropna().toLocalIterator():
        item = normalised(text)
        if item:
            held.append((item_id, item))
            size += len(item)
        if size >= BLOCK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _scan(docs: DataFrame, items: list[tuple[int, str]], error_rate: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items, error_rate)
        for batch in batches:
            rows: list[tuple] = []
            for i, text in enumerate(batch.column("text")):
                for found in matches(normalised(text.as_py() or ""), items, automaton, error_rate):
                    rows.append((i, *found))
            at, item_ids, distances, ends = zip(*rows) if rows else ((), (), (), ())
            own = batch.select(["doc_id", "text_key"]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(item_ids, pa.int64()), pa.array(distances, pa.int32()),
                 pa.array(ends, pa.int64())],
                ["doc_id", "text_key", "item_id", "distance", "match_end"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        search, "doc_id long, text_key long, item_id long, distance int, match_end long")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame,
                      error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per document and test item found in it, with the least edit distance.

    ``match_end`` is where the best copy ends in the normalised text. A row of ``docs`` that
    occurs twice is reported twice.
    """
    found = None
    for items in _blocks(benchmark):
        part = _scan(docs, items, error_rate)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else _scan(docs.limit(0), [(0, " ")], error_rate)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                               error_rate: float = ERROR_RATE) -> DataFrame:
    """``docs``, all columns, without documents that hold a test item."""
    return drop_rows(docs, benchmark_matches(docs, benchmark, error_rate))
