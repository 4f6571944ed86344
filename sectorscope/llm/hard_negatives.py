"""Hard negatives for contrastive training, from exact integer scores of vectors.

Components are scaled and rounded down to integers, and a row's score is its inner product with an
anchor. Scores come from matrix products in a residue number system: the components modulo each of a
few small primes are multiplied in float32, which is exact below 2**24, and the Chinese remainder
theorem puts the signed scores together. Anchors and rows meet in blocks. A first pass finds the
positives of every anchor, a second one the negatives whose scores lie in the window below each
positive. Tasks keep only the best rows of each anchor, so results stay small however many rows
there are.

Defined results: rows with a null id, label or vector, or with a null or infinite component, take no part, nor
do those whose scores a long could not hold; equal scores rank by id; of rows that share an id the one
with the smallest label and vector counts; shorter vectors end in zeros; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.workspace import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80     # of the positive's score
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 512
HELD_BLOCKS = 64       # anchor blocks whose best rows a task holds before it hands them on
_MAX_NORM = 2.0 ** 60  # largest squared length of a vector, and so the largest score

_NONE, _NO_ID = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max


def moduli(bound: int) -> list[int]:
    """Primes below 512 whose product exceeds 2 * ``bound``, so that signed scores are unique."""
    chosen, product, candidate = [], 1, 511
    while product <= 2 * bound:
        if all(candidate % d for d in range(3, 23, 2)):
            chosen.append(candidate)
            product *= candidate
        candidate -= 2
    return chosen


def _residues(values: np.ndarray, prime: int) -> np.ndarray:
    """``values`` modulo ``prime``, centred on zero."""
    rest = values % prime
    return (rest - prime * (rest > prime // 2)).astype(np.float32)


def exact_scores(left: np.ndarray, right: np.ndarray, bound: int) -> np.ndarray:
    """Inner products of all rows of two integer matrices; none may exceed ``bound`` in size."""
    scores, weight = np.zeros((len(left), len(right)), np.int64), 1
    for prime in moduli(bound):
        a, b = _residues(left, prime), _residues(right, prime)
        width = (1 << 24) // (prime // 2) ** 2  # products that a float32 sums exactly
        found = np.full(scores.shape, bound % prime, np.int64)
        for at in range(0, a.shape[1], width):
            found += (a[:, at:at + width] @ b[:, at:at + width].T).astype(np.int64)
        # The next digit of score + bound, which is never negative.
        scores += weight * ((found - scores) % prime * pow(weight, -1, prime) % prime)
        weight *= prime
    return scores - bound


def first_by_score(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray,
                   count: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the first ``count`` allowed columns of each row.

    Higher scores come first in the choice, then smaller ids; ``ids`` must ascend. Missing ones have
    the score ``_NONE``.
    """
    scores = np.where(allowed, scores, _NONE)
    if scores.shape[1] > count:
        least = np.partition(scores, -count, axis=1)[:, -count, None]
        above, level = scores > least, scores == least
        free = count - above.sum(axis=1, keepdims=True)
        columns = np.nonzero(above | level & (np.cumsum(level, axis=1) <= free))[1]
        columns = columns.reshape(-1, count)
    else:
        columns = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    found = np.take_along_axis(scores, columns, axis=1)
    return found, np.where(found == _NONE, _NO_ID, ids[columns])


def _packed(rows: DataFrame, scale: int, size: int) -> DataFrame:
    """``rows`` (vec_id, label, embedding, limits) in blocks of up to ``size``, as arrays of bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                order = np.argsort(part.column("vec_id").to_numpy(), kind="stable")
                lists = part.column("embedding").take(pa.array(order))
                lengths = lists.value_lengths().to_numpy()
                whole = np.zeros((len(part), max(1, lengths.max())))
                whole[np.arange(whole.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
                whole = np.floor(scale * whole)
                norms = np.square(whole).sum(axis=1)
                fits = norms < _MAX_NORM
                limits = np.array(part.column("limits").to_pylist(), np.int64).reshape(len(part), -1)
                arrays = (part.column("vec_id").to_numpy()[order], part.column("label").to_numpy()[order],
                          whole, limits[order])
                if not fits.any():
                    continue
                yield pa.RecordBatch.from_arrays(
                    [pa.array([values[fits].astype("<i8").tobytes()], pa.binary()) for values in arrays]
                    + [pa.array([int(norms[fits].max())], pa.int64())],
                    ["ids", "labels", "vectors", "limits", "norm"])

    return stored(rows.mapInArrow(
        pack, "ids binary, labels binary, vectors binary, limits binary, norm long"), "vector-blocks")


def _meet(anchors: DataFrame, blocks: DataFrame, bound: int, alike: bool, count: int,
          least_percent: int) -> DataFrame:
    """anchor_id, limit, vec_id and score of the best rows for each anchor.

    With ``alike``, other rows of the anchor's label; else rows of other labels that score from
    ``least_percent`` of each of the anchor's limits up to the limit itself.
    """
    def arrays(batch: pa.RecordBatch, row: int, names: tuple[str, ...]) -> list[np.ndarray]:
        found = [np.frombuffer(batch.column(name)[row].as_buffer(), "<i8") for name in names]
        return [values.reshape(len(found[0]), -1) for values in found]

    def chosen(held: dict) -> pa.RecordBatch:
        columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(4)]
        for (ids, place), (limits, scores, found) in held.items():
            there = found != _NO_ID
            owners = np.broadcast_to(np.frombuffer(ids, "<i8")[:, None], found.shape)
            for column, values in zip(columns, (owners, np.broadcast_to(limits, found.shape), found, scores)):
                column.append(values[there])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                          ["anchor_id", "limit", "vec_id", "score"])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for row in range(len(batch)):
                ids, labels, vectors = arrays(batch, row, ("ids", "labels", "vectors"))
                own, own_labels, own_vectors, limits = arrays(
                    batch, row, ("a_ids", "a_labels", "a_vectors", "a_limits"))
                width = min(vectors.shape[1], own_vectors.shape[1])
                scores = exact_scores(own_vectors[:, :width], vectors[:, :width], bound)
                same = own_labels == labels.T
                for place in range(limits.shape[1]):
                    limit = limits[:, place, None]
                    if alike:
                        allowed = same & (own != ids.T)
                    else:  # whole numbers, compared without products that a long could not hold
                        least = limit // 100 * least_percent - (-(limit % 100) * least_percent // 100)
                        allowed = ~same & (scores >= least) & (scores <= limit)
                    best = first_by_score(scores, allowed, ids.ravel(), count)
                    key = (own.tobytes(), place)
                    if key in held:
                        best = [np.concatenate(pair, axis=1) for pair in zip(held[key][1:], best)]
                        order = np.lexsort((best[1], -best[0]), axis=1)[:, :count]
                        best = [np.take_along_axis(values, order, axis=1) for values in best]
                    held[key] = (limit, *best)
                if len(held) > HELD_BLOCKS * limits.shape[1]:
                    yield chosen(held)
                    held = {}
        yield chosen(held)

    # Spark sends the anchors to all tasks if they are few, and else pairs partitions of blocks.
    pairs = blocks.select("ids", "labels", "vectors").crossJoin(anchors.select(
        *(F.col(name).alias(f"a_{name}") for name in ("ids", "labels", "vectors", "limits"))))
    found = pairs.mapInArrow(select, "anchor_id long, limit long, vec_id long, score long")
    ranked = Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
                   scale: int = SCALE) -> DataFrame:
    """Negatives of ``rows`` (vec_id, label, embedding) for each anchor and each of its positives.

    One row per anchor_id, positive_id and rank (from 1): negative_id, positive_score and
    negative_score. A negative has another label than the anchor and scores between
    ``least_percent`` of the positive's score and that score.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    rows = stored(rows.filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND {finite}")
                  .withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
                  .groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("row"))
                  .select("vec_id", "row.*"), "vectors")
    anchors = rows.filter("anchor")
    parts = -(-anchors.count() // BLOCK_ANCHORS) or 1
    blocks = _packed(rows.withColumn("limits", F.array(F.lit(0).cast("long"))), scale, BLOCK_ROWS)
    bound = blocks.agg(F.max("norm")).first()[0] or 0

    def anchor_blocks(chosen: DataFrame) -> DataFrame:
        return _packed(chosen.coalesce(parts), scale, BLOCK_ANCHORS)

    first = anchor_blocks(anchors.withColumn("limits", F.array(F.lit(0).cast("long"))))
    near = stored(_meet(first, blocks, bound, True, positives, least_percent).selectExpr(
        "anchor_id", "vec_id AS positive_id", "score AS positive_score"), "positives")
    # A limit below zero lets nothing through, so it fills the places of missing positives.
    limits = near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores")).selectExpr(
        "anchor_id AS vec_id",
        f"transform(sequence(0, {positives - 1}), i -> coalesce(get(scores, i), -1L)) AS limits")
    second = anchor_blocks(anchors.join(limits, "vec_id"))
    far = _meet(second, blocks, bound, False, negatives, least_percent).selectExpr(
        "anchor_id", "limit AS positive_score", "rank", "vec_id AS negative_id", "score AS negative_score")
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
