"""Repeated runs of lines, found with a suffix array over the lines of all documents.

Lines become numbers, and prefix doubling ranks all suffixes of the line sequences: the ranks by
the first 2**k lines order those by the first 2**(k + 1). Suffixes that share their first m lines
are one interval of the suffix array with a common prefix of m, named by the two ranks that cover
these m lines. In each interval the first document keeps its lines and later copies lose theirs.

A line is deleted exactly if it lies in a run of whole lines that has ``min_words`` words or more
and also occurs earlier, in order of doc_id and position; occurrences may overlap. Every such run
is covered by windows that start or end at one of its lines and just reach ``min_words``, so only
these are looked up. Lines that occur once end all runs and are set aside first.

All steps are DataFrame operations. Defined results: a null text stays null; wholly equal rows are
treated alike, as one document; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.workspace import broadcast_if_few, stored

MIN_WORDS = 50
_DOC = ["doc_id", "text_key"]
_NO_LINE = -(1 << 63)  # stands for the end of a run in a pair of ranks


def _repeated_runs(docs: DataFrame) -> DataFrame:
    """Lines that occur more than once, with the run of such lines that each belongs to."""
    lines = docs.selectExpr("doc_id", "xxhash64(text) AS text_key",
                            "posexplode(split(text, '\\n')) AS (position, content)")
    lines = stored(lines.selectExpr(*_DOC, "position", "xxhash64(content) AS line",
                                    "regexp_count(content, '\\\\S+') AS words"), "lines")
    often = stored(lines.groupBy("line").count().filter("count > 1").select("line"), "often")
    lines = (lines.join(broadcast_if_few(often), "line", "left_semi")
             .repartition(*_DOC).dropDuplicates([*_DOC, "position"]))
    in_doc = Window.partitionBy(*_DOC).orderBy("position")
    return stored(lines.withColumn("run", F.col("position") - F.row_number().over(in_doc)), "runs")


def _windows(runs: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of at least ``min_words`` from each line on and up to each line."""
    run = Window.partitionBy(*_DOC, "run")
    runs = runs.withColumn("after", F.sum("words").over(
        run.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.withColumn("before", F.col("after") - F.col("words"))
    ahead = run.orderBy("before").rangeBetween(0, min_words - 1)
    behind = run.orderBy("after").rangeBetween(1 - min_words, 0)
    forward = runs.select(*_DOC, F.lit(0).alias("side"), F.col("position").alias("first"),
                          F.max("position").over(ahead).alias("last"),
                          (F.max("after").over(ahead) - F.col("before")).alias("held"))
    backward = runs.select(*_DOC, F.lit(1).alias("side"), F.min("position").over(behind).alias("first"),
                           F.col("position").alias("last"),
                           (F.col("after") - F.min("before").over(behind)).alias("held"))
    return stored(forward.unionByName(backward).filter(F.col("held") >= min_words)
                  .filter("last >= first").drop("held"), "windows")


def _numbered(pairs: DataFrame) -> DataFrame:
    """Distinct (rank, next_rank) with their place in sorted order, counted part by part."""
    parts = stored(pairs.distinct().repartitionByRange("rank", "next_rank")
                   .withColumn("part", F.spark_partition_id()), "rank-pairs")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("rank", "next_rank"))
    return parts.join(F.broadcast(offsets), "part").select(  # one row per partition
        "rank", "next_rank", (F.col("offset") + place).alias("new_rank"))


def _doubled(ranks: DataFrame, length: int) -> DataFrame:
    """Ranks of suffixes by their first 2 * ``length`` lines, from those by ``length``."""
    run = Window.partitionBy(*_DOC, "run").orderBy("position")
    pairs = stored(ranks.withColumn("next_rank", F.coalesce(
        F.lead("rank", length).over(run), F.lit(_NO_LINE))), "rank-rows")
    numbered = broadcast_if_few(stored(_numbered(pairs.select("rank", "next_rank")), "new-ranks"))
    return stored(pairs.join(numbered, ["rank", "next_rank"])
                  .select(*_DOC, "run", "position", F.col("new_rank").alias("rank")), "ranks")


def _same(left: DataFrame, right: DataFrame, position: str) -> F.Column:
    return (left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])
            & (F.expr(position) == right["at"]))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, text_key and the positions of the lines to delete, for documents that have any."""
    runs = _repeated_runs(docs.filter("text IS NOT NULL"))
    windows = _windows(runs, min_words)
    ranks = runs.select(*_DOC, "run", "position", F.col("line").alias("rank"))
    longest = windows.agg(F.max(F.expr("last - first + 1"))).first()[0] or 1
    length, named = 1, None
    while length <= longest:
        held = windows.filter(f"last - first + 1 BETWEEN {length} AND {2 * length - 1}")
        for name, position in (("head", "first"), ("tail", f"last + 1 - {length}")):
            at = ranks.select(F.col("doc_id"), F.col("text_key"), F.col("position").alias("at"),
                              F.col("rank").alias(name))
            held = held.join(at, _same(held, at, position)).select(*[held[c] for c in held.columns],
                                                                   name)
        named = held if named is None else named.unionByName(held)
        length *= 2
        if length <= longest:
            ranks = _doubled(ranks, length // 2)
    interval = ["side", "lines", "head", "tail"]
    named = stored(named.withColumn("lines", F.expr("last - first + 1"))
                   .withColumn("place", F.struct(*_DOC, "first")), "named-windows")
    firsts = stored(named.groupBy(*interval).agg(F.min("place").alias("kept"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "first-copies")
    later = named.join(broadcast_if_few(firsts), interval).filter("NOT place <=> kept")
    return (later.select(*_DOC, F.explode(F.sequence("first", "last")).alias("position"))
            .groupBy(*_DOC).agg(F.sort_array(F.collect_set("position")).alias("deleted")))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs cut from ``text``, and ``n_deleted_lines``.

    A column of that name is replaced.
    """
    lines = repeated_lines(docs, min_words).select(*_DOC, F.posexplode("deleted").alias("place", "position"))
    cuts = stored(lines.groupBy(*_DOC, F.expr("position - place AS cut")).agg(
        F.min("position").alias("first"), F.max("position").alias("last"))
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
            F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cuts")), "cut-lines")
    n_cuts = cuts.agg(F.coalesce(F.sum(F.size("cuts")), F.lit(0))).first()[0]
    # What stands before each cut and after the last one.
    rest = F.expr("""array_join(flatten(transform(sequence(0, size(cuts)), i -> slice(lines,
        if(i = 0, 0, cuts[i - 1].last + 1) + 1,
        if(i = size(cuts), size(lines), cuts[i].first) - if(i = 0, 0, cuts[i - 1].last + 1)))), '\n')""")
    cut = F.col("cuts").isNotNull()
    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    found = (docs.select(whole).join(
        broadcast_if_few(cuts, n_cuts), F.col("row.doc_id").eqNullSafe(F.col("id"))
        & (F.xxhash64("row.text") == F.col("key")), "left")
        .withColumn("lines", F.when(cut, F.split("row.text", "\n")))
        .withColumn("left", F.when(cut, rest).otherwise(F.col("row.text"))))
    deleted = F.expr("coalesce(aggregate(cuts, 0, (n, c) -> n + c.last - c.first + 1), 0)")
    return found.select(*(F.col("left").alias("text") if name == "text" else F.col(f"row.`{name}`")
                          for name in docs.columns if name != "n_deleted_lines"),
                        deleted.alias("n_deleted_lines"))
