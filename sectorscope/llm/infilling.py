"""Fill-in-the-middle training texts, cut at exact characters through a learned rank index.

Texts are UTF-8, where the byte at which a character starts has to be looked up. The starts of all
characters are a rising curve over the characters' ranks. Straight segments follow it with an error
that fits in one byte, and the error at each character is kept as its residual. A cut is predicted
from the segment that its rank falls in, and the residual makes it exact. So the index takes one
byte for each character instead of eight.

Cuts, form and order depend on doc_id and ``seed`` alone. The forms are ``psm``
(``<P>prefix<S>suffix<M>middle``), ``spm`` (``<S>suffix<P>prefix<M>middle``) and ``plain``, the
text as it is. Defined results: a null text counts as empty; a text that is empty or holds one of
the marks stays plain; a null doc_id counts as empty text; repeated rows are treated alike; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.workspace import text_slices

PLAIN_PERCENT = 10
SPM_PERCENT = 20       # of the texts that are cut
MARKS = (b"<P>", b"<S>", b"<M>")
ERROR = 127            # largest distance between a segment and a character's start, in bytes
CHUNK_BYTES = 1 << 20  # text whose character starts are spelled out at once


class RankIndex:
    """Byte offset of each character of ``data``, and of its end, by rank."""

    def __init__(self, data: bytes, chunk_bytes: int = CHUNK_BYTES) -> None:
        ranks, bases, slopes, residuals = [], [], [], []
        rank = 0
        for at in range(0, len(data) + 1, chunk_bytes):
            part = np.frombuffer(data, np.uint8, min(chunk_bytes, len(data) - at), at)
            starts = np.flatnonzero((part & 0xC0) != 0x80) + at
            if at + chunk_bytes > len(data):
                starts = np.append(starts, len(data))
            pending = [(0, len(starts))] if len(starts) else []
            while pending:  # halve what one segment cannot follow
                low, high = pending.pop()
                slope = (starts[high - 1] - starts[low]) / max(1, high - 1 - low)
                off = starts[low:high] - starts[low] - _line(slope, np.arange(high - low))
                if np.abs(off).max() > ERROR:
                    middle = (low + high) // 2
                    pending += [(middle, high), (low, middle)]
                    continue
                ranks.append(rank + low)
                bases.append(starts[low])
                slopes.append(slope)
                residuals.append(off.astype(np.int8))
            rank += len(starts)
        self.ranks, self.bases, self.slopes = np.array(ranks), np.array(bases), np.array(slopes)
        self.residuals = np.concatenate(residuals)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.ranks, ranks, side="right") - 1
        predicted = self.bases[segment] + _line(self.slopes[segment], ranks - self.ranks[segment])
        return predicted + self.residuals[ranks]


def _line(slope: float | np.ndarray, steps: np.ndarray) -> np.ndarray:
    return np.floor(slope * steps).astype(np.int64)


def characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def rearranged(texts: list[bytes], draws: list[str], plain_percent: int = PLAIN_PERCENT,
               spm_percent: int = SPM_PERCENT) -> Iterator[tuple]:
    """(n, form, prefix_chars, middle_chars, output) of each text.

    ``draws`` holds 32 hexadecimal digits for each text, which decide its cuts and its form.
    """
    sizes = np.array([characters(text) for text in texts])
    firsts = np.cumsum(sizes) - sizes
    numbers = np.array([[int(draw[i:i + 8], 16) for i in range(0, 32, 8)] for draw in draws])
    cuts = np.sort(numbers[:, :2] % (sizes + 1)[:, None], axis=1)
    begins = np.cumsum([0] + [len(text) for text in texts])
    at = RankIndex(b"".join(texts)).offsets(firsts[:, None] + cuts) - begins[:-1, None]
    for text, n, (_, _, plain, spm), (low, high), (first, last) in zip(
            texts, sizes.tolist(), numbers.tolist(), cuts.tolist(), at.tolist()):
        if not text or plain % 100 >= 100 - plain_percent or any(mark in text for mark in MARKS):
            yield n, "plain", None, None, text
            continue
        prefix, middle, suffix = text[:first], text[first:last], text[last:]
        if spm % 100 < spm_percent:
            yield n, "spm", low, high - low, b"".join((b"<S>", suffix, b"<P>", prefix, b"<M>", middle))
        else:
            yield n, "psm", low, high - low, b"".join((b"<P>", prefix, b"<S>", suffix, b"<M>", middle))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                   spm_percent: int = SPM_PERCENT) -> DataFrame:
    """doc_id, n (characters), form, prefix_chars, middle_chars and output of each row of ``docs``."""
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = batch.column("draws").to_pylist()
            for first, texts in text_slices(batch.column("text")):
                rows = list(zip(*rearranged(texts, draws[first:first + len(texts)],
                                            plain_percent, spm_percent)))
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     *(pa.array(values, kind) for values, kind in zip(rows, types))],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.select("doc_id", "text", draws.alias("draws")).mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                   "output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
