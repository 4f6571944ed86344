"""Near duplicates by a chosen-path set similarity join over word shingles.

Every document is a set of distinct five-word shingles, embedded as minwise tokens. Each of
several independent trees deals the documents out by one token; nodes that stay large branch
again on tokens that the node's path selects, so only documents that agree on all tokens of a
path stay together. Small nodes are compared exhaustively on their tokens. The candidates that
this connects are then compared on their full sets, so every reported link is exact, and the
trees only decide how likely a link is to be found (over 0.9999 at the threshold).

Documents with equal sets are one class throughout, so copies are never expanded into pairs.
Groups too large for one task are first broken up by rare shingles: pages of one template, alike
but below the threshold, fall apart without being compared. What stays too large is split: all
members meet the group's pivots first, and only documents that these leave outside the largest
component are dealt against all others.

Defined results: a document without words (or with null text) has no shingles and no links;
``component_id`` is the smallest doc_id of a component, so it is null only where every doc_id
is null, and such rows are kept.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.components import components
from sectorscope.llm.shingles import shingled
from sectorscope.llm.workspace import broadcast_if_few, drop_rows, stored, text_slices

THRESHOLD_PERCENT = 75
TOKENS = 64          # minwise tokens of a document
TREES = 8            # a pair at the threshold shares no root token in 0.25 ** 8 of cases
BRANCHES = 3         # tokens on which a large node branches
LEAF_DOCS = 64       # a node up to this size is compared exhaustively
MAX_DEPTH = 6        # documents that agree on more chosen tokens are candidates as they are
GROUP_SHINGLES = 1_000_000  # shingles that one task compares at once
PIVOTS = 64          # documents that all parts of a split group share

_SCALE = np.random.Generator(np.random.PCG64(75)).integers(
    0, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text_key, n_shingles, set identity and minwise tokens of each document."""
    for batch in batches:
        for first, shingles, sizes in shingled(batch.column("text")):
            filled = np.flatnonzero(sizes)
            tokens = np.zeros((len(sizes), TOKENS), np.int32)
            ends = np.cumsum(sizes)
            if len(filled):
                starts = (ends - sizes)[filled]
                for k, scale in enumerate(_SCALE):
                    least = np.minimum.reduceat(shingles * scale, starts)
                    tokens[filled, k] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
            raw = shingles.tobytes()
            ids = [hashlib.blake2b(raw[8 * (e - n):8 * e], digest_size=16).digest() if n else None
                   for e, n in zip(ends.tolist(), sizes.tolist())]
            rows = batch.slice(first, len(sizes))
            offsets = np.arange(0, tokens.size + 1, TOKENS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_key"), pa.array(sizes),
                 pa.array(ids, pa.binary()), pa.ListArray.from_arrays(offsets, tokens.ravel())],
                ["doc_id", "text_key", "n_shingles", "set_id", "tokens"])


def _similar_in_node(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Compare all tokens of a node's members; link what seems similar to one of its group."""
    for batch in batches:
        a, b = [], []
        members = batch.column("members")
        for node in range(len(batch)):
            rows = members[node].values
            ids = rows.field("set_id").to_pylist()
            tokens = rows.field("tokens").flatten().to_numpy().reshape(len(ids), TOKENS)
            group = np.arange(len(ids))
            for i in range(len(ids) - 1):
                apart = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
                alike = apart[(tokens[apart] == tokens[i]).mean(axis=1) >= least]
                if len(alike):
                    group[np.isin(group, group[alike])] = group[i]
            for i, root in enumerate(group):
                if i != root:
                    a.append(ids[i])
                    b.append(ids[root])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())],
                                         ["a", "b"])


def _candidates(classes: DataFrame, least: float) -> DataFrame:
    """Edges that connect set identities which meet in a node of some tree and seem similar.

    Documents that agree on all tokens of a path are connected through a vertex of their node.
    """
    step = TOKENS // TREES
    level = classes.selectExpr(
        "set_id", "tokens",
        f"explode(transform(sequence(0, {TREES - 1}), t -> "
        f"xxhash64(t, tokens[t * {step}]))) AS node")
    compared, agreeing = [], []
    for depth in range(MAX_DEPTH + 1):
        nodes = stored(level.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1"),
                       "nodes")
        is_small = F.col("size") <= LEAF_DOCS
        n_small, n_large = nodes.agg(F.count_if(is_small), F.count_if(~is_small)).first()
        small = nodes.filter(is_small).select("node")
        compared.append(level.join(broadcast_if_few(small, n_small), "node")
                        .select("node", "set_id", "tokens"))
        if not n_large:
            break
        crowded = level.join(broadcast_if_few(nodes.filter(~is_small), n_large), "node")
        # A node that keeps half of the node above it holds documents that agree throughout.
        dense = F.lit(depth == MAX_DEPTH)
        if depth:
            dense = dense | (2 * F.col("size") >= F.col("size_above"))
            agreeing.append(crowded.filter(dense).selectExpr("set_id AS a", "unhex(hex(node)) AS b"))
        if depth == MAX_DEPTH:
            break
        level = stored(crowded.filter(~dense).selectExpr(
            "set_id", "tokens",
            f"explode(array_distinct(transform(sequence(1, {BRANCHES}), i -> "
            f"pmod(xxhash64(node, i), {TOKENS})))) AS chosen", "node AS parent", "size AS size_above")
            .selectExpr("set_id", "tokens", "size_above",
                        "xxhash64(parent, chosen, tokens[int(chosen)]) AS node"), "tree-level")
    members = (functools.reduce(DataFrame.unionByName, compared).groupBy("node")
               .agg(F.collect_list(F.struct("set_id", "tokens")).alias("members")))
    similar = members.select("members").mapInArrow(
        lambda batches: _similar_in_node(batches, least), "a binary, b binary")
    return functools.reduce(DataFrame.unionByName, agreeing, similar)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, shingles, sizes in shingled(batch.column("text")):
            raw, ends = shingles.tobytes(), np.cumsum(sizes)
            sets = [raw[8 * (e - n):8 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id").slice(first, len(sizes)), pa.array(sets, pa.binary())],
                ["set_id", "shingles"])


def linked_sets(ids: list[bytes], sets: list[np.ndarray],
                percent: int = THRESHOLD_PERCENT) -> list[tuple[bytes, bytes]]:
    """Links that connect all sets of which 100 * intersection >= percent * union.

    With shingles ordered from rare to common, two such sets share one of the first few of each
    (prefix filter), so a set is compared only with those that it meets there and is not yet
    connected to. The components are exact; each set gives at most one link.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, numbers, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((numbers, uses[numbers], owners))
    first_few = np.arange(len(order)) - starts[owners] <= (sizes - -(-percent * sizes // 100))[owners]
    keys, holders = numbers[order][first_few], owners[first_few]
    own_keys = np.searchsorted(holders, np.arange(len(sets) + 1))
    lengths = np.bincount(keys, minlength=len(uses))
    ends, met = np.cumsum(lengths), holders[np.argsort(keys, kind="stable")]

    marked = np.zeros(len(uses), bool)
    settled = lengths < 2  # shingles whose holders are all connected
    group = np.arange(len(ids))
    for i in range(len(ids)):
        own = keys[own_keys[i]:own_keys[i + 1]]
        own = own[~settled[own]]
        if not len(own):
            continue
        meeting = met[_ranges(ends[own] - lengths[own], lengths[own])]
        near = np.unique(meeting[group[meeting] != group[i]])
        near = near[100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])]
        if len(near):
            shingles = numbers[starts[i]:starts[i] + sizes[i]]
            marked[shingles] = True
            shared = np.add.reduceat(marked[numbers[_ranges(starts[near], sizes[near])]],
                                     np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            marked[shingles] = False
            near = near[100 * shared >= percent * (sizes[near] + sizes[i] - shared)]
            group[np.isin(group, group[near])] = group[i]
        settled[own] = np.logical_and.reduceat(group[meeting] == group[i],
                                               np.cumsum(lengths[own]) - lengths[own])
    return [(ids[i], ids[root]) for i, root in enumerate(group) if i != root]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def _links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Exact links within each group; ``groups`` has (part, set_id), ``sets`` the shingles."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id").sort_values("set_id")
        arrays = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        return pd.DataFrame(linked_sets(rows["set_id"].tolist(), arrays, percent),
                            columns=["a", "b"])

    return (groups.join(sets, "set_id").groupBy("part")
            .applyInPandas(compare, "a binary, b binary"))


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set, in place of the whole set."""
    for batch in batches:
        owners = batch.drop_columns(["shingles"])
        for first, sets in text_slices(batch.column("shingles")):
            rows = np.repeat(np.arange(first, first + len(sets)), [len(s) // 8 for s in sets])
            shingles = pa.array(np.frombuffer(b"".join(sets), np.int64))
            yield owners.take(pa.array(rows)).append_column("shingle", shingles)


def groups_by_rare_shingles(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``grouped`` (component, set_id, n_shingles) in smaller groups that lose no link.

    With shingles ordered from rare to common, two linked sets share one of the first few of each
    (prefix filter). Sets that this connects stay together; those without company are left out.
    Sets are never compared here, so the work grows with the number of shingles only.
    """
    held = stored(grouped.join(sets, "set_id").select("component", "set_id", "n_shingles", "shingles")
                  .mapInArrow(_single_shingles,
                              "component binary, set_id binary, n_shingles long, shingle long")
                  .selectExpr("set_id", "n_shingles", "xxhash64(component, shingle) AS key"),
                  "single-shingles")
    shared = stored(held.groupBy("key").agg(F.count("*").alias("uses")).filter("uses > 1"),
                    "shared-shingles")
    common_first = Window.partitionBy("set_id").orderBy(F.desc("uses"), F.desc("key"))
    rare = (held.join(broadcast_if_few(shared), "key")
            .withColumn("place", F.row_number().over(common_first))
            .filter(f"100 * place >= {percent} * n_shingles"))
    near = components(rare.selectExpr("set_id AS a", "unhex(hex(key)) AS b"))
    return (grouped.select("set_id", "n_shingles")
            .join(near.withColumnRenamed("node", "set_id"), "set_id"))


def _sized(grouped: DataFrame, group_shingles: int) -> DataFrame:
    """``grouped`` with the parts that each group is dealt into, and a place within the group."""
    sizes = grouped.groupBy("component").agg(
        F.count("*").alias("size_of_group"),
        F.ceil(F.sum("n_shingles") / group_shingles).alias("parts"))
    return grouped.join(broadcast_if_few(stored(sizes, "group-sizes")), "component").select(
        "component", "set_id", "n_shingles", "parts", "size_of_group",
        F.pmod(F.xxhash64("set_id"), F.lit(1 << 40)).alias("place"))


def _split_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Exact links of groups that are too large for one task.

    ``members`` has (component, set_id, parts, place): how many parts the group is dealt into,
    and a number that is uniform within it.
    """
    pivots = (members.groupBy("component", "parts")
              .agg(F.slice(F.sort_array(F.collect_set(
                  F.when(F.expr(f"place % greatest(1, size_of_group div {PIVOTS}) = 0"),
                         F.col("set_id")))), 1, PIVOTS).alias("pivots")))
    spread = pivots.selectExpr("component", "explode(sequence(0L, parts - 1)) AS p", "pivots")
    parts = (members.selectExpr("component", "place % parts AS p", "set_id")
             .unionByName(spread.selectExpr("component", "p", "explode(pivots) AS set_id")))
    first = stored(_links(parts.selectExpr("struct(component, p, 0L AS q) AS part", "set_id"),
                          sets, percent), "pivot-links")
    joined = components(first).withColumnsRenamed({"node": "set_id", "component": "now"})
    state = stored(members.join(joined, "set_id", "left")
                   .withColumn("now", F.coalesce("now", "set_id")), "split-state")
    counts = state.groupBy("component", "now").agg(F.count("*").alias("n"))
    largest = counts.groupBy("component").agg(F.max_by("now", F.struct("n", "now")).alias("main"))
    state = state.join(broadcast_if_few(stored(largest, "largest")), "component")
    rest = stored(state.filter("now <> main"), "outside")
    rest_parts = stored(rest.groupBy("component").agg(F.expr(
        "int(ceil(count(*) * max(parts) / max(size_of_group))) AS rest_parts")), "outside-parts")
    every = state.join(broadcast_if_few(rest_parts), "component").selectExpr(
        "component", "place % parts AS p", "explode(sequence(0, rest_parts - 1)) AS q", "set_id")
    outside = rest.join(broadcast_if_few(rest_parts), "component").selectExpr(
        "component", "explode(sequence(0L, parts - 1)) AS p", "int(place % rest_parts) AS q",
        "set_id")
    dealt = every.unionByName(outside).selectExpr(
        "struct(component, p, bigint(q) AS q) AS part", "set_id")
    return first.unionByName(_links(dealt, sets, percent))


def near_duplicates(docs: DataFrame, percent: int = THRESHOLD_PERCENT,
                    group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, n_shingles, component_id and kept.

    Two documents are linked if 100 * intersection >= ``percent`` * union of their shingle
    sets; ``component_id`` is the smallest doc_id that a document reaches over links.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    signed = stored(texts.mapInArrow(_signatures, (
        "doc_id long, text_key long, n_shingles long, set_id binary, tokens array<int>")),
        "signatures")
    classes = stored(signed.filter("n_shingles > 0").groupBy("set_id", "n_shingles").agg(
        F.min(F.struct("doc_id", "text_key")).alias("one"), F.min("doc_id").alias("least_id"),
        F.min("tokens").alias("tokens")), "classes")
    # Four standard errors of the token estimate below the threshold.
    share = percent / 100
    least = share - 4.6 * (share * (1 - share) / TOKENS) ** 0.5
    grouped = stored(components(stored(_candidates(classes, least), "candidates")),
                     "candidate-groups").withColumnRenamed("node", "set_id")

    wanted = classes.select("set_id", "n_shingles", "one").join(broadcast_if_few(grouped), "set_id")
    wanted = stored(wanted.select("set_id", "n_shingles", "component", "one.*"), "compared")
    chosen = broadcast_if_few(wanted.selectExpr("set_id", "doc_id AS _id", "text_key AS _key"))
    sets = stored(texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id"))
                             & (F.col("text_key") == F.col("_key")))
                  .select("set_id", "text").mapInArrow(_full_sets, "set_id binary, shingles binary"),
                  "full-sets")
    members = _sized(wanted, group_shingles)
    whole = [members.filter("parts = 1")]
    large = stored(members.filter("parts > 1"), "large-groups")
    split = []
    if not large.isEmpty():
        finer = stored(groups_by_rare_shingles(large, sets, percent), "finer-groups")
        members = stored(_sized(finer, group_shingles), "finer-members")
        whole.append(members.filter("parts = 1"))
        large = members.filter("parts > 1")
        if not large.isEmpty():
            split.append(_split_groups(large, sets, percent))
    whole = functools.reduce(DataFrame.unionByName, whole).selectExpr("component AS part", "set_id")
    links = functools.reduce(DataFrame.unionByName, split, _links(whole, sets, percent))
    reached = components(stored(links, "links")).withColumnRenamed("node", "set_id")

    named = classes.select("set_id", "least_id").join(reached, "set_id")
    named = stored(named, "reached")
    least_ids = named.groupBy("component").agg(F.min("least_id").alias("linked_id"))
    linked = named.join(broadcast_if_few(stored(least_ids, "component-ids")), "component")
    own = stored(classes.select("set_id", "least_id").join(
        broadcast_if_few(stored(linked.select("set_id", "linked_id"), "linked")), "set_id", "left")
        .selectExpr("set_id", "coalesce(linked_id, least_id) AS set_component"), "set-components")
    return (signed.drop("tokens").join(own, "set_id", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("set_component"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "text_key", "n_shingles", "component_id",
                    F.coalesce(F.expr("doc_id = component_id"),
                               F.expr("component_id IS NULL")).alias("kept")))


def without_near_duplicates(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``docs``, all columns, with one document of each component of near duplicates."""
    return drop_rows(docs, near_duplicates(docs, percent).filter("NOT kept"))
