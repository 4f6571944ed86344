"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

A first scan counts documents by (byte length, hash of the first characters). Only texts
whose length and prefix occur more than once can have a copy, and only they are digested in
full. Which ones these are is sent to all tasks as a bit map of bounded size, so no text is shuffled to
find the copies. Where two groups share a bit, a text without copies may be digested too, which
changes no result.

Defined results: a null text counts as empty; of equal texts the row with the largest doc_id
stays (a null doc_id is the smallest); of wholly equal rows exactly one stays; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.workspace import broadcast_if_few, stored

PREFIX_CHARS = 256
BITS_A_GROUP = 16
MAP_BITS = 1 << 15       # in each row of the bit map
MAX_BITS = 1 << 30       # 128 MB; with more groups than fit, more texts are digested


def _content() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _digested(docs: DataFrame, prefix_chars: int, digest_all: bool) -> DataFrame:
    """``row`` (all columns of ``docs``), doc_id, whether a copy is possible, and the digest if needed."""
    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    signed = docs.select(whole, "doc_id", _content().alias("content"), F.octet_length(_content()).alias("length"),
                         F.xxhash64(F.substring(_content(), 1, prefix_chars)).alias("prefix"))
    counts = stored(signed.groupBy("length", "prefix").agg(F.count("*").alias("n")), "signatures")
    lengths = counts.groupBy("length").agg(F.sum("n").alias("n")).filter("n > 1")
    surviving = counts.join(lengths.select("length"), "length", "left_semi").filter("n > 1")
    maps = max(1, min(MAX_BITS, BITS_A_GROUP * surviving.count()) // MAP_BITS)
    place = f"pmod(xxhash64(length, prefix), {maps * MAP_BITS}L)"
    bits = stored(surviving.selectExpr(f"{place} AS place").groupBy(F.expr(f"place div {MAP_BITS} AS map"))
                  .agg(F.expr(f"bitmap_construct_agg(place % {MAP_BITS}) AS bits")), "surviving-groups")
    # One byte of the map as a number, and the group's bit in it.
    byte = f"int(conv(hex(substring(bits, int({place} % {MAP_BITS} div 8) + 1, 1)), 16, 10))"
    possible = F.expr(f"bits IS NOT NULL AND getbit({byte}, int({place} % 8)) = 1")
    return (signed.join(F.broadcast(bits), F.expr(f"{place} div {MAP_BITS} = map"), "left")
            .select("row", "doc_id", "content", possible.alias("possible"))
            .select("row", "doc_id", "possible",
                    F.when(F.lit(digest_all) | F.col("possible"), F.sha2("content", 256)).alias("digest")))


def _groups(copies: DataFrame) -> DataFrame:
    """One row per text that may have copies: digest, the doc_id that stays and all rows."""
    return stored(copies.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                                F.sum("n").alias("group_size")), "copy-groups")


def exact_duplicates(docs: DataFrame, prefix_chars: int = PREFIX_CHARS,
                     digest_all: bool = False) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    ``text_sha256`` is null for texts that cannot have a copy, unless ``digest_all`` is set.
    """
    rows = stored(_digested(docs.select("doc_id", "text"), prefix_chars, digest_all).drop("row"), "digests")
    alone = rows.filter("NOT possible").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest AS text_sha256")
    copies = rows.filter("possible").groupBy("digest", "doc_id").agg(F.count("*").alias("n"))
    copies = stored(copies, "copies")
    found = (copies.join(broadcast_if_few(_groups(copies)), "digest")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
             .selectExpr("doc_id", "keep_id", "group_size",
                         "doc_id <=> keep_id AND copy = 1 AS kept", "digest AS text_sha256"))
    return alone.unionByName(found)


def without_exact_duplicates(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """``docs``, all columns, with one row of each group of equal texts."""
    rows = _digested(docs, prefix_chars, digest_all=False)
    copies = rows.filter("possible")
    counted = copies.groupBy("digest", "doc_id").agg(F.count("*").alias("n"))
    groups = broadcast_if_few(_groups(counted).selectExpr("digest AS of", "keep_id"))
    staying = copies.join(groups, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("keep_id")),
                          "left_semi").dropDuplicates(["digest"])
    return rows.filter("NOT possible").unionByName(staying).select("row.*")
