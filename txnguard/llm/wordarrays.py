"""Words of many texts as numpy arrays, read straight from Arrow's UTF-8 buffers.

A word is a run of bytes that a 256-entry table marks as word bytes, so the
words of a whole record batch come from a few vector operations, without a
Python string per text. Word hashes are 64 bits wide and equal for equal
words wherever they stand; a byte table can fold letter case into the hash.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SLICE = 1 << 20  # bytes hashed at a time
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, hence invertible modulo 2**64
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Everything but the space and the control characters tab to carriage return.
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: ASCII letters and digits, and every character beyond ASCII.
ALNUM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240607).integers(0, 1 << 64, 256, dtype=np.uint64)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


FOLDED = _byte_values(True)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; only words longer than a slice need tables of their own."""
    if n > 2 * _SLICE:
        return _powers(_STEP, n), _powers(_BACK, n)
    if not _POWERS:
        _POWERS["step"], _POWERS["back"] = _powers(_STEP, 2 * _SLICE), _powers(_BACK, 2 * _SLICE)
    return _POWERS["step"], _POWERS["back"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit integers over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """The words of consecutive texts. Text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, limit: int | None = None) -> np.ndarray:
        """A 64-bit hash for each word, ASCII case folded; of its first ``limit`` bytes, if given."""
        ends = self.ends if limit is None else np.minimum(self.ends, self.starts + limit)
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            base = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.starts, base + _SLICE)))
            part = self.data[base:ends[to - 1] if limit is None else ends[at:to].max()]
            step, back = _power_tables(len(part) + 1)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(FOLDED[part] * step[:len(part)], out=sums[1:])
            s, e = self.starts[at:to] - base, ends[at:to] - base
            out[at:to] = (sums[e] - sums[s]) * back[s]
            at = to
        return mix(out)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def split_words(texts: pa.Array, table: np.ndarray = NOT_SPACE) -> Words:
    """The words of each text; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8) if whole is not None else np.zeros(0, np.uint8)
    data = data[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = table[data]
    edges = offsets[(offsets < len(data))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = edges[edges > 0] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def small_batches(batches: Iterator[pa.RecordBatch], text_col: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        lengths = batch.column(text_col).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset:lengths.offset + len(lengths) + 1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def tidy(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``function``, which gives the memory that it has used back to the system at its end.

    Spark keeps idle Python workers for later tasks; what they hold would be lacking there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
        if trim is not None:
            trim(0)
    return run


def map_texts(docs: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], added: str,
              text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Run ``function`` over batches of (document, text); it returns (document, *added*).

    ``document`` is a struct of the columns ``keep`` of each row, or of all
    of them, so a column's name can't clash with those that are added.
    """
    rows = docs.select(F.struct(*(keep or ["*"])).alias("document"), F.col(text_col).alias("text"))
    fields = T.StructType.fromDDL(added).fields
    return rows.mapInArrow(tidy(function), T.StructType([rows.schema["document"], *fields]))
