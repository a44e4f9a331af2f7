"""Compress vectors to short codes: one byte for each of a few parts.

Every part position has a codebook of typical parts, refined by k-means; a
vector is stored as the numbers of the entries nearest to its parts. All
arithmetic is on integers, so the codes do not depend on the order of rows, on
the number of tasks or on the machine.

The nearest entry is found on Walsh-Hadamard transforms. The transform of a part
padded with zeros to ``n`` components keeps squared distances but for the factor
``n``, and moves most of them into the first coefficients, sorted by sequency
(their number of sign changes). So the squared differences are added up
coefficient by coefficient, and an entry is given up once its partial sum exceeds
the whole distance of an entry seen before.

The codebooks are small, whatever the number of vectors. Each round reads the
vectors once; every task sends only its sums for each entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ROWS = 2048  # vectors compared with all entries at a time
_LIMIT = 1 << 30  # components beyond it, after scaling, count as this


def walsh_matrix(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, its rows sorted by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix) != 0).sum(1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, the number of the nearest row of ``entries`` and its squared distance, all integers.

    Ties go to the entry with the lowest number.
    """
    width = parts.shape[1]
    size = 1 << max(width - 1, 0).bit_length()
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 4 * size ** 3 * largest ** 2 >= 1 << 63:  # the sums would pass 64 bits: compare with whole numbers of any size
        distances = [((entries.astype(object) - part) ** 2).sum(1) for part in parts.astype(object)]
        found = np.array([min(range(len(d)), key=d.__getitem__) for d in distances], np.int64)
        return found, np.array([min(d[i], (1 << 63) - 1) for d, i in zip(distances, found)], np.int64)
    transform = walsh_matrix(size)[:, :width].T
    part, entry = parts @ transform, entries @ transform
    rows = np.arange(len(part))
    first = min(2, size)
    sums = sum((part[:, i, None] - entry[None, :, i]) ** 2 for i in range(first))
    bound = ((part - entry[sums.argmin(1)]) ** 2).sum(1)
    row, number = np.nonzero(sums <= bound[:, None])
    sums = sums[row, number]
    for i in range(first, size):
        sums += (part[row, i] - entry[number, i]) ** 2
        near = sums <= bound[row]
        row, number, sums = row[near], number[near], sums[near]
    # What is left is sorted by row and number, and every row has its nearest entry among it.
    begin = np.searchsorted(row, rows)
    least = np.minimum.reduceat(sums, begin) if len(rows) else sums
    hits = np.flatnonzero(sums == least[row])
    return number[hits[np.searchsorted(row[hits], rows)]], least // size


def _integers(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """floor(scale * component) of each vector, with zeros up to ``width`` components."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.clip(np.floor(values * scale), -_LIMIT, _LIMIT).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = scaled
    return out


def _pieces(batch: pa.RecordBatch, scale: int, parts: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch, each with its vectors as (part position, vector, component)."""
    for at in range(0, batch.num_rows, _ROWS):
        rows = batch.slice(at, _ROWS)
        vectors = _integers(rows.column("vector"), scale, parts * width)
        yield rows, vectors.reshape(len(vectors), parts, width).transpose(1, 0, 2)


def usable(vector: str | Column) -> Column:
    """Whether a vector is neither null nor holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks as an array of integers: (part position, entry, component).

    They start as the parts of the vectors with the smallest ids, of which there may be fewer
    than ``entries``. Each round assigns every part of every vector to its nearest entry and
    moves the entry to the mean of its parts, rounded down. Unusable vectors take no part;
    vectors shorter than the longest one count as filled up with zeros.
    """
    kept = vectors.where(usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    start = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    first = _integers(start["vector"].combine_chunks(), scale, parts * width)
    books = first.reshape(len(first), parts, width).transpose(1, 0, 2)

    for _ in range(rounds if len(first) and width else 0):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((*books.shape[:2], width + 1), np.int64)  # the components' sums, and the number of parts
            for batch in batches:
                for _, pieces in _pieces(batch, scale, parts, width):
                    for total, part, book in zip(totals, pieces, books):
                        nearest, _ = nearest_entries(part, book)
                        np.add.at(total, nearest, np.pad(part, ((0, 0), (0, 1)), constant_values=1))
            cells = np.flatnonzero(totals)
            yield pa.record_batch([pa.array(cells), pa.array(totals.ravel()[cells])], ["cell", "total"])

        sums = kept.select("vector").mapInArrow(add_up, "cell long, total long").groupBy("cell")
        totals = np.zeros(books.shape[0] * books.shape[1] * (width + 1), object)
        for cell, total in sums.agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():  # one row per number of a codebook
            totals[cell] = int(total)
        totals = totals.reshape(*books.shape[:2], width + 1)
        counts = totals[:, :, width:]
        books = np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books).astype(np.int64)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = 1024, vector_col: str = "embedding") -> DataFrame:
    """Usable rows as struct ``row``, with ``code`` (the nearest entry of each part, a byte each) and ``error``.

    ``error`` is the squared distance between the scaled vector and what its code stands for.
    A part of more than 256 entries can't be encoded. An empty table gives an empty one.
    """
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("a code has one byte for each part, so a codebook holds 256 entries at most")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, pieces in _pieces(batch, scale, parts, width):
                found = [nearest_entries(part, book) for part, book in zip(pieces, books)]
                codes = np.stack([number for number, _ in found], 1).astype(np.uint8)
                errors = np.minimum(np.sum([error.astype(object) for _, error in found], 0), (1 << 63) - 1)
                yield pa.record_batch([rows.column("row"), pa.array([c.tobytes() for c in codes], pa.binary()),
                                       pa.array(errors.astype(np.int64))], ["row", "code", "error"])

    rows = vectors.where(usable(vector_col)).select(F.struct("*").alias("row"), F.col(vector_col).alias("vector"))
    fields = T.StructType.fromDDL("code binary, error long").fields
    return rows.mapInArrow(encode, T.StructType([rows.schema["row"], *fields]))


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of the codebooks' numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
