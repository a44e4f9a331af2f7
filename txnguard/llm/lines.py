"""Remove lines that repeat across a corpus, also if they differ a little.

Lines are normalised, and equal ones are one from there on. Each distinct line
has a sketch: a fixed number of slots, each with the smallest hash among the
line's runs of five bytes that fall to it. Two lines agree in a slot as often
as they have such runs in common, so lines that agree in all four slots of any
of 24 bands are candidates. So are lines that differ in few digits and nothing
else. Candidates are verified by edit similarity, digits included. Of each
connected group of lines, the first occurrence in the corpus stays.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.components import signature_components
from txnguard.llm.small import small_side
from txnguard.llm.wordarrays import mix, small_batches
from txnguard.session import scratch_path

_RUN = 5  # bytes hashed together
_SLOTS = 128
_BANDS, _ROWS = 24, 4  # candidates agree in all rows of a band
_BITS = 44  # in which the slots' last bits may differ; those of unrelated lines differ in about 60
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(32)
_SLICE = 1 << 17  # runs hashed at a time


def normalised(line: Column) -> Column:
    """A line in lower case, with each run of white space as one space."""
    return F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))


def _fill(runs: np.ndarray, line: np.ndarray, n_lines: int) -> np.ndarray:
    """The slots of each line, given the hashes of its runs.

    In each round every run falls to one slot. Lines go through more rounds
    until none of their slots is empty; the last rounds take the slots in turn.
    """
    out = np.full(n_lines * _SLOTS, _EMPTY)
    for step in range(2 * _SLOTS):
        hashes = mix(runs ^ np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        slot = ((hashes >> _HIGH) * np.uint64(_SLOTS) >> _HIGH).astype(np.int64) if step < _SLOTS else step - _SLOTS
        at = line * _SLOTS + slot
        empty = out[at] == _EMPTY
        np.minimum.at(out, at[empty], hashes[empty] & _LOW | np.uint64(step) << _HIGH)
        unfilled = (out.reshape(-1, _SLOTS) == _EMPTY).any(axis=1)
        if not unfilled.any():
            break
        again = unfilled[line]
        runs, line = runs[again], line[again]
    return out.reshape(-1, _SLOTS)


def sketches(lines: pa.Array) -> np.ndarray:
    """Each line's slots. Two lines agree in about the share of runs of bytes that they have in common."""
    lines = lines.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:lines.offset + len(lines) + 1]
    text = np.frombuffer(lines.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    # Zeros around each line let its first and last bytes be in as many runs as the others.
    first = offsets - offsets[0] + np.arange(len(offsets)) * (_RUN - 1)
    data = np.zeros(first[-1] + _RUN - 1, np.uint8)
    data[np.arange(len(text)) + np.repeat(np.arange(1, len(offsets)) * (_RUN - 1), np.diff(offsets))] = text
    out = np.full((len(lines), _SLOTS), _EMPTY)
    for at in range(0, first[-1], _SLICE):
        to = min(at + _SLICE, first[-1])
        runs = np.zeros(to - at, np.uint64)
        for i in range(_RUN):
            runs = runs << np.uint64(8) | data[at + i:to + i]
        low, high = np.searchsorted(first, at, "right") - 1, np.searchsorted(first, to)
        line = np.repeat(np.arange(high - low), np.diff(np.clip(first[low:high + 1], at, to)))
        # A line in several slices has in each slot the smallest of its parts' hashes.
        np.minimum(out[low:high], _fill(mix(runs), line, high - low), out=out[low:high])
    return out


def bands(slots: np.ndarray) -> np.ndarray:
    """A 32-bit hash for each band of each sketch."""
    rows = slots[:, :_BANDS * _ROWS].reshape(len(slots), _BANDS, _ROWS)
    out = np.zeros(rows.shape[:2], np.uint64)
    for i in range(_ROWS):
        out = mix(out ^ rows[:, :, i])
    return (out >> _HIGH).astype(np.uint32)


def last_bits(slots: np.ndarray) -> np.ndarray:
    """The last bit of every slot, in two integers for each sketch."""
    return np.packbits((slots & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)


def most_edits(length: int, similarity: float) -> int:
    """How many characters may differ between similar lines, the longer of which has ``length``."""
    return int((1 - similarity) * length + 1e-9)  # the product may fall just short of a whole number


def digit_blocks(line: str, similarity: float) -> list[int]:
    """32-bit hashes of a line's shape, digits as 0, each with one block of its digits.

    There is one block more than digits may differ, so similar lines of one
    shape have a block in common. If all digits may differ, the shape is enough.
    """
    shape = zlib.crc32(re.sub("[0-9]", "0", line).encode())
    digits = re.sub("[^0-9]", "", line).encode()
    blocks = most_edits(len(line), similarity) + 1
    if len(digits) < blocks:
        return [shape]
    ends = [len(digits) * i // blocks for i in range(blocks + 1)]
    return [zlib.crc32(digits[a:b], shape) for a, b in zip(ends, ends[1:])]


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance, a column of the table at a time held in the bits of two integers."""
    if not a:
        return len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    mask, last, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    up, down = mask, 0
    for c in b:
        match = places.get(c, 0)
        zero = (((match & up) + up) ^ up) | match | down
        right, left = (down | ~(zero | up)) & mask, up & zero
        distance += bool(right & last) - bool(left & last)
        right, left = (right << 1 | 1) & mask, left << 1 & mask
        up, down = (left | ~(zero | right)) & mask, right & zero
    return distance


def similar(a: str, b: str, similarity: float) -> bool:
    """Whether the edit distance is at most the share of the longer line that ``similarity`` leaves."""
    most = most_edits(max(len(a), len(b)), similarity)
    if abs(len(a) - len(b)) > most:
        return False
    one, other = a.split(" "), b.split(" ")
    # Replacing word by word is one way to edit; if that is short enough, no shorter one is needed.
    if len(one) == len(other) and sum(max(len(x), len(y)) for x, y in zip(one, other) if x != y) <= most:
        return True
    return edit_distance(a, b) <= most


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    split = F.posexplode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")).alias("number", "line")
    lines = docs.select(F.col(id_col).alias("id"), split).select("id", "number", normalised(F.col("line")).alias("line"))
    return lines.withColumn("key", F.xxhash64("line"))


def repeated_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, its number of lines, and the numbers (from 0) of the ``repeated`` ones to remove.

    Blank lines always stay. A null or empty text is one blank line. The first
    occurrence is the one with the smallest document id, null last, and line
    number. Rows with one id count as one document. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    root = scratch_path(spark, "lines")

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "line"):
            line = batch.column("line")
            slots = sketches(line)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * _BANDS
            own = pa.ListArray.from_arrays(ends, pa.array(bands(slots).view(np.int32).ravel()))
            bits = last_bits(slots)
            numbers: list[list[int]] = [[] for _ in range(batch.num_rows)]
            having = np.flatnonzero(pc.match_substring_regex(line, "[0-9]").to_numpy(zero_copy_only=False))
            if len(having):
                some = line.take(pa.array(having))
                bits[having] = last_bits(sketches(pc.replace_substring_regex(some, "[0-9]", "0")))
                for at, text in zip(having, some.to_pylist()):
                    numbers[at] = digit_blocks(text, similarity)
            yield pa.record_batch([batch.column("id"), batch.column("number"), batch.column("key"), own,
                                   pa.array(numbers, pa.list_(pa.int64())), pa.array(bits[:, 0]), pa.array(bits[:, 1]),
                                   pc.equal(line, "")],
                                  ["id", "number", "key", "bands", "numbers", "bits", "more_bits", "blank"])

    lines = _lines(docs, id_col, text_col)
    kind = lines.schema["id"].dataType.simpleString()
    lines.select("id", "number", "key", "line").mapInArrow(
        sketched, f"id {kind}, number int, key long, bands array<int>, numbers array<long>, bits long, more_bits long, blank boolean"
    ).write.parquet(f"{root}/lines")
    written = spark.read.parquet(f"{root}/lines")
    (written.where("not blank").groupBy("key").agg(F.first(F.struct("bands", "numbers", "bits", "more_bits")).alias("sketch"))
     .select("key", "sketch.bands", "sketch.numbers", F.struct("sketch.bits", "sketch.more_bits").alias("bits"))
     .write.parquet(f"{root}/distinct"))
    distinct = spark.read.parquet(f"{root}/distinct")
    written = written.select("id", "number", "key", "blank")
    signatures = (distinct.select(F.col("key").alias("row"), F.posexplode(F.concat("bands", "numbers")).alias("band", "hash"))
                  .select((F.shiftleft(F.col("band").cast("long"), 32) + F.col("hash")).alias("signature"), "row"))

    def few_bits(a: Column, b: Column) -> Column:
        return sum(F.bit_count(a[part].bitwiseXOR(b[part])) for part in ("bits", "more_bits")) <= _BITS

    def links(candidates: DataFrame) -> DataFrame:
        """The pairs whose sketches are near and whose lines are similar."""
        a, b = (distinct.select(F.col("key").alias(c), F.col("bits").alias(f"bits_{c}")) for c in "ab")
        path = scratch_path(spark, "line-pairs")
        (candidates.join(a, "a").join(b, "b").where(few_bits(F.col("bits_a"), F.col("bits_b")))
         .select("a", "b").write.parquet(f"{path}/near"))
        near = spark.read.parquet(f"{path}/near")
        needed = near.select(F.col("a").alias("key")).union(near.select("b")).distinct()
        texts = (_lines(docs, id_col, text_col).select("key", "line").join(small_side(needed), "key")
                 .groupBy("key").agg(F.min("line").alias("line")))
        texts.write.parquet(f"{path}/texts")
        texts = spark.read.parquet(f"{path}/texts")

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = zip(batch.column("line_a").to_pylist(), batch.column("line_b").to_pylist())
                keep = [similar(one, other, similarity) for one, other in texts]
                yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

        both = (near.join(texts.select(F.col("key").alias("a"), F.col("line").alias("line_a")), "a")
                .join(texts.select(F.col("key").alias("b"), F.col("line").alias("line_b")), "b"))
        both.select("a", "b", "line_a", "line_b").mapInArrow(verify, "a long, b long").write.parquet(f"{path}/links")
        return spark.read.parquet(f"{path}/links")

    features = distinct.select(F.col("key").alias("row"), F.col("bits").alias("feature"))
    labels = signature_components(signatures, links, features, few_bits).select(F.col("node").alias("key"), "component")
    grouped = (written.join(labels, "key", "left").withColumn("component", F.coalesce("component", "key"))
               .withColumn("place", F.struct(F.col("id").isNull().alias("no_id"), "id", "number")))
    first = grouped.where("not blank").groupBy("component").agg(F.min("place").alias("first"))
    marked = (grouped.join(first, "component", "left")
              .withColumn("repeats", ~F.col("blank") & ~F.col("place").eqNullSafe(F.col("first"))))
    return (marked.groupBy("id").agg(F.count(F.lit(1)).alias("n_lines"),
                                     F.array_sort(F.collect_list(F.when(F.col("repeats"), F.col("number")))).alias("repeated"))
            .withColumnRenamed("id", id_col))


def without_lines(text: Column, repeated: Column) -> Column:
    """A text without the lines of the given numbers."""
    lines = F.filter(F.split(text, "\n"), lambda line, number: ~F.array_contains(repeated, number))
    return F.array_join(lines, "\n")
