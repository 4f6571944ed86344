"""Stored intermediate tables, measured broadcasts and bounded batches of text."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.session import shared_dir

# Rows up to which a stored side is broadcast; its rows are narrow (keys and a few numbers).
BROADCAST_MAX_ROWS = 1_000_000
# Bytes of text that one step inside a Python task works on at a time.
SLICE_BYTES = 1 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    It cuts the lineage: a lost executor costs only the tasks that it was running.
    """
    path = f"{shared_dir(df.sparkSession)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_few(table: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a stored table for broadcast if its ``rows``, counted if unknown, allow it.

    Otherwise it is joined by a shuffle.
    """
    rows = table.count() if rows is None else rows
    return F.broadcast(table) if rows <= BROADCAST_MAX_ROWS else table


def arrow_uri(path: str) -> str:
    """``path`` with the scheme that Arrow knows its store by."""
    return re.sub("^s3[an]:", "s3:", path)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive UTF-8 texts (null as empty) of at most ``max_bytes``, or one longer text.

    Yields the position of the first text with the texts.
    """
    first, held, size = 0, [], 0
    for position, value in enumerate(texts):
        text = value.as_buffer().to_pybytes() if value.is_valid else b""
        if held and size + len(text) > max_bytes:
            yield first, held
            first, held, size = position, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose (doc_id, text_key) stand in ``dropped``.

    ``text_key`` is ``xxhash64(text)``; with it, a doc_id that several texts share drops
    only the text meant. Nulls match nulls.
    """
    dropped = broadcast_if_few(stored(dropped.select("doc_id", "text_key").distinct(), "dropped"))
    same = (docs["doc_id"].eqNullSafe(dropped["doc_id"])
            & (F.xxhash64(docs["text"]) == dropped["text_key"]))
    return docs.join(dropped, same, "left_anti")
