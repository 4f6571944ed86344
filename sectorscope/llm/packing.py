"""Best-fit packing of documents into token sequences by a grouping genetic algorithm.

Documents become token ids followed by an end id. Texts longer than a sequence are cut so that
only their first piece may be shorter; full pieces fill a sequence alone and all other pieces
are packed. The pieces are dealt at random into blocks, each a packing problem of bounded size.
Several islands evolve every block: a crossover injects whole well-filled sequences of one
packing into another, removes the sequences that hold the same pieces, and puts displaced pieces
where they fit best. After each epoch every island's best packing migrates to the next island,
and at last all of them meet and the best one is taken.

Defined results: a null or empty text is one piece that holds the end id alone; repeated rows are
packed once for each row; an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.tokens import encode_with_marks
from sectorscope.llm.workspace import stored

CAPACITY = 2048
END_ID = 0
BLOCK_PIECES = 16384   # pieces that one task packs
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 6        # crossovers of an island in an epoch
POPULATION = 3

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, place long"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """One row per piece of each document, with a random ``place`` that spreads the pieces."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng()
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text")):
                ids = array("I", encode_with_marks(vocabulary, text.as_py() or ""))
                ids.append(end_id)
                data, start = memoryview(ids), 0
                end = len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    rows.append((i, piece, start, end - start, zlib.crc32(data[start:end])))
                    piece, start, end = piece + 1, end, end + capacity
            at, *columns = zip(*rows) if rows else ((),) * 5
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns, types)),
                 pa.array(random.integers(0, 1 << 62, len(rows)))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "place"])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECE)


def _best_fit(pieces: list[int], lengths: list[int], bins: list[list[int]], capacity: int) -> None:
    """Put pieces, longest first, into the sequence they fill best; open new ones as needed.

    ``room`` lists the sequences by free space and ``free`` has a bit for each space in use, so
    the tightest fit is the lowest set bit from the piece's length on.
    """
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for number, held in enumerate(bins):
        space = capacity - sum([lengths[p] for p in held])
        if space:
            room[space].append(number)
            free |= 1 << space
    for piece in sorted(pieces, key=lengths.__getitem__, reverse=True):
        length = lengths[piece]
        fits = free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            number = room[space].pop()
            bins[number].append(piece)
            if not room[space]:
                free ^= 1 << space
        else:
            space, number = capacity, len(bins)
            bins.append([piece])
        if space > length:
            room[space - length].append(number)
            free |= 1 << (space - length)


def _quality(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences are better; among equals, unevenly filled ones, which can be emptied."""
    return -len(bins), sum(sum([lengths[p] for p in held]) ** 2 for held in bins)


def _crossover(giver: list[list[int]], taker: list[list[int]], lengths: list[int],
               capacity: int, random: np.random.Generator) -> list[list[int]]:
    """Inject well-filled sequences of one packing into another and repair the rest."""
    filled = [held for held in giver if sum([lengths[p] for p in held]) >= 0.998 * capacity]
    chosen = random.random(len(filled)) < random.uniform(0.2, 0.8)
    child = [list(held) for held, take in zip(filled, chosen) if take]
    injected = {p for held in child for p in held}
    displaced = []
    for held in taker:
        # The emptiest sequences are opened too, so that their pieces may close gaps.
        if injected.isdisjoint(held) and sum([lengths[p] for p in held]) >= 0.97 * capacity:
            child.append(list(held))
        else:
            displaced += [p for p in held if p not in injected]
    _best_fit(displaced, lengths, child, capacity)
    return child


def evolve(lengths: list[int], capacity: int, seeds: list[list[list[int]]], seed: int,
           generations: int = GENERATIONS) -> list[list[int]]:
    """The best packing after some generations, starting from ``seeds`` and random packings."""
    random = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    population = [[list(held) for held in packing] for packing in seeds]
    pieces = list(range(len(lengths)))
    if not population:
        population.append([])
        _best_fit(pieces, lengths, population[0], capacity)
    while len(population) < POPULATION and len(population[0]) > least:
        part = random.random(len(pieces)) < 0.5
        packing: list[list[int]] = []
        _best_fit([p for p in pieces if part[p]], lengths, packing, capacity)
        _best_fit([p for p in pieces if not part[p]], lengths, packing, capacity)
        population.append(packing)
    ranked = sorted(((_quality(b, lengths), i, b) for i, b in enumerate(population)), reverse=True)
    for generation in range(generations):
        if len(ranked) < 2 or len(ranked[0][2]) <= least:
            break
        giver, taker = random.permutation(len(ranked))[:2]
        child = _crossover(ranked[giver][2], ranked[taker][2], lengths, capacity, random)
        entry = (_quality(child, lengths), len(population) + generation, child)
        ranked = sorted([*ranked, entry], reverse=True)[:max(2, len(ranked))]
    return ranked[0][2]


def _evolve_rows(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Evolve one island from the packings that reached it (column ``origin``; -1 for none)."""
    packings, pieces = [], None
    for origin, packed in rows.groupby("origin"):
        pieces = packed.sort_values("place", ignore_index=True)
        if origin >= 0:
            packings.append([held.tolist() for held in
                             pieces.groupby("sequence").indices.values()])
    best = evolve(pieces["length"].tolist(), capacity, packings,
                  int(pieces["place"].iloc[0]) + int(rows["island"].iloc[0]))
    sequence = np.empty(len(pieces), np.int64)
    offset = np.empty(len(pieces), np.int64)
    lengths = pieces["length"].to_numpy()
    for number, held in enumerate(best):
        sequence[held] = number
        offset[held] = np.cumsum(lengths[held]) - lengths[held]
    return pieces.assign(origin=rows["island"].iloc[0], sequence=sequence, offset=offset)


def pack(pieces: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES,
         islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """``pieces`` (see ``token_pieces``) with the sequence and offset that each one gets."""
    pieces = stored(pieces, "pieces")
    full = pieces.filter(F.col("length") == capacity).drop("place").withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    parts = pieces.filter(F.col("length") < capacity)
    blocks = -(-parts.count() // block_pieces) or 1
    state = parts.selectExpr("*", f"place % {blocks} AS block", "-1L AS origin", "0L AS sequence",
                             "0L AS offset", f"explode(sequence(0L, {islands - 1}L)) AS island")
    for epoch in range(epochs + 1):
        state = state.groupBy("block", "island").applyInPandas(
            lambda rows: _evolve_rows(rows, capacity), state.schema)
        if epoch < epochs - 1:  # each best packing stays and also moves on to the next island
            state = stored(state, "islands").withColumn("island", F.explode(F.array(
                F.col("island"), (F.col("island") + 1) % islands)))
        elif epoch < epochs:
            state = stored(state, "islands").withColumn("island", F.lit(0).cast("long"))
    packed = state.withColumn("sequence_id", F.expr("block * 4294967296L + sequence"))
    return full.unionByName(packed.select(full.columns))
