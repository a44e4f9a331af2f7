"""Byte-level BPE encoding and decoding of documents.

Merging bytes is the costly part of encoding, and the same words occur again
and again. So the texts are split into pre-tokens, each distinct pre-token of
the whole corpus is encoded once, and the ids are put back at its positions.

To keep the shuffle small, each task first numbers the distinct pre-tokens of
a block of documents. Only these pairs of word and block travel to where the
word is encoded, and back to the block, where the ids take the place of the
numbers, position by position. A word that every text has travels once per
block, not once per occurrence.

The blocks are read twice, once for their words and once for the positions.
Both readings must find the same blocks, as they do over stored tables; a
block is named by its task and a fingerprint of its words, and a difference stops
the job.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard.llm.wordarrays import small_batches, tidy

#: How texts are split before bytes are merged; merges never cross a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ROWS = 500  # texts put together or decoded at a time


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte sequence of each token and its rank, from a local file of base 64 and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int, dict[str, int], list, list[np.ndarray]]]:
    """Number the distinct pre-tokens of block after block: (block, numbers, documents, numbers at each position).

    A block's name holds its place in its task and a fingerprint of its words.
    """
    find = regex.compile(SPLIT).findall
    numbers: dict[str, int] = {}
    documents: list = []
    positions: list[np.ndarray] = []
    size, done = 0, 0

    def name() -> int:
        return (done << 32) + zlib.crc32("\0".join(numbers).encode("utf-8", "surrogatepass"))

    for batch in small_batches(batches, "text"):
        documents.append(batch.column("document").take(pa.array(range(batch.num_rows))))  # a copy, without the texts
        for text in batch.column("text").to_pylist():
            at = np.fromiter((numbers.setdefault(word, len(numbers)) for word in find(text or "")), np.uint32)
            positions.append(at)
            size += len(at)
        if size >= most:
            yield name(), numbers, documents, positions
            numbers, documents, positions, size, done = {}, [], [], 0, done + 1
    if documents:
        yield name(), numbers, documents, positions


def _words(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    for block, numbers, _, _ in _blocks(batches, most):
        words = list(numbers)
        for at in range(0, len(words), 50_000):
            part = words[at:at + 50_000]
            yield pa.record_batch([pa.array(part, pa.string()), pa.array([task] * len(part), pa.int32()), pa.array([block] * len(part)),
                                   pa.array(range(at, at + len(part)), pa.int32())], ["word", "task", "block", "number"])


def _positions(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    for block, _, documents, positions in _blocks(batches, most):
        at = 0
        for part in documents:
            # Frequent words mostly have small numbers: storing the high bytes apart lets them compress.
            packed = [zlib.compress(p.view(np.uint8).reshape(-1, 4).T.tobytes(), 1) for p in positions[at:at + len(part)]]
            at += len(part)
            yield pa.record_batch([part, pa.array([task] * len(part), pa.int32()), pa.array([block] * len(part)),
                                   pa.array(packed, pa.binary())], ["document", "task", "block", "positions"])


def _reassemble(positions: pa.Table, encoded: pa.Table, spelled: pa.Array | None) -> pa.Table:
    """Put the ids of a block's words at their positions, and what they stand for beside them if tokens are ``spelled``."""
    if not positions.num_rows:
        raise RuntimeError("the documents were read in another order than before; store them first")
    numbers, lengths, ids = (np.frombuffer(b"".join(x.as_py() for x in encoded[c]), np.uint32) for c in ("numbers", "lengths", "ids"))
    starts_of, length_of = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    starts_of[numbers], length_of[numbers] = np.cumsum(lengths) - lengths, lengths
    names = ["token_ids"] if spelled is None else ["token_ids", "bytes"]
    chunks: list[list[pa.Array]] = [[] for _ in names]
    packed = positions["positions"]
    for at in range(0, max(len(packed), 1), _ROWS):
        texts = []
        for one in packed[at:at + _ROWS]:
            words = np.frombuffer(zlib.decompress(one.as_py()), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
            lengths = length_of[words]
            # The k-th id of the text is the (k - first)-th of its word.
            first = np.cumsum(lengths) - lengths
            texts.append(ids[np.repeat(starts_of[words] - first, lengths) + np.arange(lengths.sum())])
        chunks[0].append(pa.array([x.tobytes() for x in texts], pa.binary()))
        if spelled is not None:
            chunks[1].append(pa.array([_spell(x, spelled) for x in texts], pa.binary()))
    return pa.table([positions["document"], *map(pa.chunked_array, chunks)], ["document", *names])


def _token_bytes(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of each token by its id; null where there is none."""
    tokens: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def _spell(ids: np.ndarray, spelled: pa.Array) -> bytes:
    found = spelled.take(pa.array(ids))
    if found.null_count:
        raise ValueError("a token id is not in the vocabulary")
    return found.buffers()[2].to_pybytes()[:np.frombuffer(found.buffers()[1], np.int64)[len(found)]] if len(found) else b""


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", keep: list[str] | None = None,
           decoded: bool = False, block: int = 8_000_000) -> DataFrame:
    """Every row of ``docs`` as struct ``document`` (of its columns ``keep``, or all), with its ``token_ids``.

    The ids are unsigned 32-bit integers in little-endian order, the same as
    the tiktoken library gives without special tokens. Null and empty texts
    have none, and an empty table gives an empty one. ``docs`` must be read from a stored table (see
    above). With ``decoded``, the ids are also turned back into ``bytes``, by the task that has them.
    A task starts a new block after ``block`` pre-tokens; smaller ones need less memory and more shuffling.
    """
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A word is one piece already, so nothing is left to split.
        bpe = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        last, ids = None, np.zeros(0, np.uint32)
        for batch in batches:
            encoded = []
            for word in batch.column("word").to_pylist():
                if word != last:
                    last, ids = word, np.array(bpe.encode_ordinary(word), np.uint32)
                encoded.append(ids)
            # One row for each block that has words in this batch.
            tasks, blocks = batch.column("task").to_numpy(), batch.column("block").to_numpy()
            numbers = batch.column("number").to_numpy().astype(np.uint32)
            order = np.lexsort((blocks, tasks))
            new = (np.diff(blocks[order]) != 0) | (np.diff(tasks[order]) != 0)
            rows = np.split(order, np.flatnonzero(new) + 1) if len(order) else []
            yield pa.record_batch([pa.array([tasks[r[0]] for r in rows], pa.int32()), pa.array([blocks[r[0]] for r in rows], pa.int64()),
                                   pa.array([numbers[r].tobytes() for r in rows], pa.binary()),
                                   pa.array([np.array([len(encoded[i]) for i in r], np.uint32).tobytes() for r in rows], pa.binary()),
                                   pa.array([b"".join(encoded[i].tobytes() for i in r) for r in rows], pa.binary())],
                                  ["task", "block", "numbers", "lengths", "ids"])

    rows = docs.select(F.struct(*(keep or ["*"])).alias("document"), F.col(text_col).alias("text"))
    words = rows.mapInArrow(tidy(partial(_words, most=block)), "word string, task int, block long, number int")
    # Sorted, the places of a word follow each other, and it is encoded for the first of them only.
    ids = (words.repartition("word").sortWithinPartitions("word")
           .mapInArrow(tidy(encode_words), "task int, block long, numbers binary, lengths binary, ids binary"))
    document = rows.schema["document"]
    positions = rows.mapInArrow(tidy(partial(_positions, most=block)), T.StructType([document, *T.StructType.fromDDL("task int, block long, positions binary").fields]))
    spelled = _token_bytes(ranks) if decoded else None

    def reassemble(own: pa.Table, words: pa.Table) -> pa.Table:
        return _reassemble(own, words, spelled)

    added = T.StructType.fromDDL("token_ids binary, bytes binary" if decoded else "token_ids binary").fields
    return positions.groupBy("task", "block").cogroup(ids.groupBy("task", "block")).applyInArrow(
        reassemble, T.StructType([document, *added]))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ``token_ids`` by the ``bytes`` they stand for, keeping the other columns.

    The table of token bytes is as large as the vocabulary, whatever the
    corpus, so every task has it and looks the ids up by position. Null ids give no
    bytes; an id that the vocabulary lacks fails the job.
    """
    spelled = _token_bytes(ranks)
    others = [c for c in encoded.columns if c != "token_ids"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
            texts = [_spell(np.frombuffer(ids or b"", np.uint32), spelled) for ids in batch.column("token_ids").to_pylist()]
            yield pa.record_batch([*(batch.column(c) for c in others), pa.array(texts, pa.binary())], [*others, "bytes"])

    fields = [encoded.schema[c] for c in others]
    return encoded.mapInArrow(look_up, T.StructType([*fields, T.StructField("bytes", T.BinaryType())]))
