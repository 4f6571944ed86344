"""Token counts of the documents in flat token files that have no index.

A token file is nothing but token ids, with an end id after each document. Files are read in
blocks of equal size by many tasks, and each block is searched for end ids as one array. A
document may begin blocks before it ends, so the last end of the blocks before each block is
carried forward, like a prefix scan, and closes the gap.

Defined results: tokens after a file's last end id are a document that is not ``ended``; an empty
file has no documents; an end id right after another is a document without tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.workspace import arrow_uri, broadcast_if_few, stored

BLOCK_TOKENS = 4 << 20


def count_tokens(files: DataFrame, end_id: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: path, document (from 0), start, n_tokens (without end id), ended.

    ``files`` has one row per file: path (a URI that all executors reach) and n_bytes.
    """
    width = np.dtype(dtype).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(*(batch.column(c).to_pylist() for c in ("path", "block"))):
                system, name = fs.FileSystem.from_uri(arrow_uri(path))
                with system.open_input_file(name) as file:
                    data = file.read_at(width * block_tokens, width * block_tokens * block)
                ends = np.flatnonzero(np.frombuffer(data, dtype) == end_id) + block * block_tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(ends), pa.string()),
                     pa.array(np.full(len(ends), block, np.int64)),
                     pa.array(np.arange(len(ends), dtype=np.int64)), pa.array(ends)],
                    ["path", "block", "number", "end"])

    blocks = files.selectExpr("path", f"explode(sequence(0L, greatest(0L, n_bytes - 1) div "
                                      f"{width * block_tokens})) AS block")
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, 1)
    ends = stored(blocks.repartition(4 * tasks).mapInArrow(
        search, "path string, block long, number long, end long"), "document-ends")

    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.groupBy("path", "block").agg(
        F.count("*").alias("n"), F.max("end").alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("carried"))
    previous = Window.partitionBy("path", "block").orderBy("number")
    ended = (ends.withColumn("previous", F.lag("end").over(previous))
             .join(broadcast_if_few(stored(carried, "carried-ends")), ["path", "block"])
             .withColumn("start", F.coalesce("previous", "carried") + 1)
             .selectExpr("path", "documents + number AS document", "start",
                         "end - start AS n_tokens", "true AS ended"))
    last = ends.groupBy("path").agg(F.count("*").alias("n"), F.max("end").alias("last"))
    rest = (files.join(last, "path", "left")
            .selectExpr("path", "coalesce(n, 0L) AS document", "coalesce(last, -1L) + 1 AS start",
                        f"n_bytes div {width} - coalesce(last, -1L) - 1 AS n_tokens",
                        "false AS ended").filter("n_tokens > 0"))
    return ended.unionByName(rest)
