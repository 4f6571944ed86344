"""Token ids of documents in ORC files that readers can split and prune.

Documents lie in order of doc_id. ORC stores their ids as run-length encoded integers in stripes, which
separate tasks can read. Row indexes hold the least and greatest doc_id of every few thousand
documents, and Bloom filters tell which of these groups may hold a given one, so a lookup by doc_id
reads little more than its own group.

Defined results: a null text counts as empty and has the end id alone; rows that share a doc_id lie next
to each other in the order they were read in; a null doc_id comes first; an empty table gives an empty
table.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorscope.llm.tokens import encode_with_marks
from sectorscope.llm.workspace import text_slices

END_ID = 2
INDEX_ROWS = 10_000      # documents in a row group, which has an index entry and a Bloom filter
STRIPE_BYTES = 64 << 20

_ROWS = "doc_id long, part int, part_start long, n_tokens long, token_ids array<int>"


def write_token_table(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID,
                      index_rows: int = INDEX_ROWS, stripe_bytes: int = STRIPE_BYTES) -> None:
    """Write the token ids of all ``docs``, each followed by ``end_id``, as a new ORC table."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                ids, ends, starts = array("i"), [0], []
                for text in texts:
                    starts.append(start)
                    ids.extend(encode_with_marks(vocabulary, text.decode()))
                    ids.append(end_id)
                    start += len(ids) - ends[-1]
                    ends.append(len(ids))
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("part"), pa.array(starts, pa.int64()),
                     pa.array([high - low for low, high in zip(ends, ends[1:])], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.Array.from_buffers(pa.int32(), len(ids),
                                                                    [None, pa.py_buffer(ids)]))],
                    ["doc_id", "part", "part_start", "n_tokens", "token_ids"])

    # The place in the input splits a doc_id that many rows share.
    order = ["doc_id", "place"]
    (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("place"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .select("doc_id", "text", F.spark_partition_id().alias("part"))
     .mapInArrow(encode, _ROWS).write
     .option("orc.create.index", True).option("orc.row.index.stride", index_rows)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", stripe_bytes).orc(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and token_ids of each document.

    Filters on doc_id reach the files.
    """
    table = spark.read.schema(_ROWS).orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("held")).select(
        "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return table.join(F.broadcast(parts), "part").select(  # one row for each task that wrote
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "token_ids")


def with_checksums(table: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit numbers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids")
            ends = ids.offsets.to_numpy()
            data = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * low:4 * high]) for low, high in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()),
                 pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return table.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
