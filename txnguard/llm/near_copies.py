"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of shingles (runs of consecutive words)
have a Jaccard similarity of at least ``percent`` / 100. The join loses no
link; it finds the pairs to compare with signatures:

* Documents with equal sets are one class, of which only one goes on.
* The shingles of a set are ordered by hash. Similar sets differ in few
  shingles, so they share one among the first few, the prefix; the prefix is
  extended, so that they share several. A shingle that few prefixes have is
  rare, and a signature of its own.
* A shingle that many prefixes have is frequent, say from a passage that is
  quoted everywhere, and would pair documents that share little else. Two
  documents may share nothing but frequent shingles only if both have as many
  of those as the prefix was extended by. The whole set of such a document is
  dealt by hash into more combinations than two similar sets can differ in,
  so at least one combination is the same in both. Combinations are the
  signatures then; unrelated documents practically never share one.

Before texts are compared, pairs are told by their parities: each shingle
flips one bit of a document's parity, so the parities of two documents differ
in no more bits than their sets in shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.components import signature_components
from txnguard.llm.small import small_side
from txnguard.llm.wordarrays import map_texts, mix, small_batches, split_words, tidy
from txnguard.session import scratch_path

_FREQUENT = 8  # prefixes that have a frequent shingle, at least
_PARITY = 2048  # bits
_FOLDED = 256
_BLOCK = 1 << 20  # bytes of text whose shingles are held at a time


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes. A text of fewer words is one shingle."""
    words = split_words(texts)
    hashes = words.hashes()
    for at, to in zip(words.first[:-1], words.first[1:]):
        own = hashes[at:to]
        n = max(len(own) - width + 1, min(len(own), 1))
        joined = np.full(n, len(own) if len(own) < width else width, np.uint64)
        for i in range(min(width, len(own))):
            joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + own[i:i + n])
        yield np.unique(joined)


def _scales(n: int, percent: int) -> list[int]:
    """Powers of two to which a set of n shingles and any similar, larger one belong."""
    return sorted({n.bit_length() - 1, (n * 100 // percent).bit_length() - 1})


def _shared(n: int, percent: int) -> int:
    """How many shingles the prefixes of similar sets share at least, if the smaller set has n."""
    return 1 + n * (100 - percent) // 200


def prefix(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set, by which similar sets are found."""
    n = len(hashes)
    return hashes[:n - (n * percent + 99) // 100 + _shared(n, percent)] if n else hashes


def combinations(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Signatures for sets with frequent shingles; two similar ones share at least one.

    Sets of one scale deal their shingles into equally many parts. Similar
    sets differ in a few shingles at most, and each of those changes one part.
    So the first parts, one more than that, hold an unchanged one. A set with
    hardly more parts than that, and any set similar to it, is indexed by the
    single shingles of its prefix too.
    """
    n, out = len(hashes), []
    differ = n * (100 - percent) // percent
    for scale in _scales(n, percent):
        parts = max(4 * (2 << scale) * (100 - percent) // percent, 1)
        part = mix(hashes) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        used, first = np.unique(part[order], return_index=True)
        sums = np.add.reduceat(mix(hashes[order] + np.uint64(1)), first)
        out.append(mix(sums + used * np.uint64(64) + np.uint64(scale))[:differ + 1])
        if len(used) * percent <= differ * (100 + percent) + 2 * percent:
            out.append(prefix(hashes, percent))
    return np.unique(np.concatenate(out))


def parity(hashes: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of a set's shingles fall on them."""
    counts = np.bincount((mix(hashes + np.uint64(2)) % np.uint64(_PARITY)).astype(np.int64), minlength=_PARITY)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def _near(a: Column, b: Column, percent: int) -> Column:
    """Whether two documents may be similar by their ``n`` and ``folded`` parity; true for all that are."""
    sized = F.least(a["n"], b["n"]) * 100 >= F.greatest(a["n"], b["n"]) * percent
    differ = reduce(add, (F.bit_count(a[f"folded_{i}"].bitwiseXOR(b[f"folded_{i}"])) for i in range(_FOLDED // 64)))
    return sized & (differ * (100 + percent) <= (a["n"] + b["n"]) * (100 - percent))


def _features(sketches: DataFrame) -> DataFrame:
    """(row, feature) for ``_near``: the parities folded to few bits, since the join compares very many."""
    words = _PARITY // 64
    folded = (reduce(lambda x, y: x.bitwiseXOR(y), (F.col("parity")[j] for j in range(i, words, _FOLDED // 64))).alias(f"folded_{i}")
              for i in range(_FOLDED // 64))
    return sketches.select("row", F.struct("n", *folded).alias("feature"))


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), pa.array(flat))


def _written(table: DataFrame, name: str) -> DataFrame:
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _sketched(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", _BLOCK):
        sets = list(shingle_sets(batch.column("text"), width))
        digests = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
        least = [_shared((len(s) * percent + 99) // 100, percent) for s in sets]
        yield pa.record_batch([batch.column("document"), pa.array([len(s) for s in sets], pa.int64()), pa.array(least, pa.int64()),
                               pa.array(digests, pa.binary()), _longs([prefix(s, percent) for s in sets]),
                               _longs([combinations(s, percent) if len(s) else s for s in sets]),
                               _longs([parity(s) for s in sets])],
                              ["document", "n", "least", "digest", "prefix", "combined", "parity"])


def _sketch(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document (id, key) with its number of shingles, a digest of their set, its signatures and parity, and a row number."""
    added = "n long, least long, digest binary, prefix array<bigint>, combined array<bigint>, parity array<bigint>"
    sketched = map_texts(docs, partial(_sketched, width=width, percent=percent), added, "text", ["id", "key"])
    return _written(sketched.select("document.*", "n", "least", "digest", "prefix", "combined", "parity",
                                    F.monotonically_increasing_id().alias("row")),
                    "sketches")


def _signatures(one_each: DataFrame) -> DataFrame:
    """(signature, row): the rare shingles of each prefix, and combinations where frequent ones may be all that is shared."""
    index = one_each.select("row", F.explode("prefix").alias("signature"))
    shared = index.groupBy("signature").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    posted = _written(index.join(shared, "signature"), "postings")
    frequent = posted.where(F.col("rows") >= _FREQUENT).groupBy("row").agg(F.count(F.lit(1)).alias("frequent"))
    # The ids of these documents are found first, so that their combinations need not be shuffled if they are few.
    common = small_side(one_each.select("row", "least").join(frequent, "row").where("frequent >= least").select("row"))
    combined = one_each.select("row", "combined").join(common, "row").select(F.explode("combined").alias("signature"), "row")
    return posted.where(F.col("rows") < _FREQUENT).select("signature", "row").union(combined)


def _links(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar. Most others are told by their parities."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(small_batches(batches, "text_b", _BLOCK), "text_a", _BLOCK):
            # The first text often is the same for many pairs.
            one = batch.column("text_a").dictionary_encode()
            sets = list(shingle_sets(one.dictionary, width))
            keep = [_similar(sets[i], other, percent)
                    for i, other in zip(one.indices.to_pylist(), shingle_sets(batch.column("text_b"), width))]
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(table: DataFrame, name: str, *columns: str) -> DataFrame:
        return table.select(F.col("row").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    differ = reduce(add, (F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(_PARITY // 64)))
    likely = _written(pairs.join(side(sketches, "a", "n", "parity"), "a").join(side(sketches, "b", "n", "parity"), "b")
                      .where(differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b"), "pairs")
    rows = likely.select(F.col("a").alias("row")).union(likely.select("b")).distinct()
    # Copies have one key; one text of each is enough.
    texts = _written(docs.select("key", "text").join(small_side(sketches.select("key", "row").join(rows, "row")), "key")
                     .dropDuplicates(["row"]), "texts")
    return _written(likely.join(side(texts, "a", "text"), "a").join(side(texts, "b", "text"), "b")
                    .select("a", "b", "text_a", "text_b").mapInArrow(tidy(compare), "a long, b long"), "links")


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id``, the smallest id it is linked with, and ``kept``.

    Links reach over others: a document belongs to all it can be reached from.
    Words lie between white space, and the case of A to Z does not matter. A
    text of fewer words than ``width`` is one shingle; a null text or one
    without words has none and links with nothing. One row of each group is
    kept, and ``text_md5`` tells rows of one id apart. Null ids are never the
    smallest, unless a group has no other. Rows that repeat an id are
    documents of their own. An empty table gives an empty result.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.unhex(F.md5(text_col)).alias("key"))
    documents = _sketch(keyed, width, percent)
    first = _written(documents.where("n > 0").groupBy("digest").agg(F.min("row").alias("class")), "classes")
    # Most documents are the first of their class, so the others are the smaller side to join with.
    others = documents.where("n > 0").select("digest", "row").join(first, "digest").where("row != class").select("row")
    one_each = documents.where("n > 0").join(small_side(others), "row", "left_anti")
    labels = signature_components(_signatures(one_each), lambda pairs: _links(pairs, documents, keyed, width, percent),
                                  _features(documents), lambda a, b: _near(a, b, percent))

    in_class = (documents.select("id", "key", "n", "digest", "row").join(first, "digest", "left")
                .join(labels.withColumnRenamed("node", "class"), "class", "left")
                .withColumn("component", F.coalesce("component", "class", "row"))
                .withColumn("place", F.struct(F.col("id").isNull().alias("no_id"), "id", "row")))
    smallest = in_class.groupBy("component").agg(F.min("place").alias("first"))
    return (in_class.join(smallest, "component")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("first.id").alias("component_id"),
                    (F.col("place") == F.col("first")).alias("kept"), F.col("key").alias("text_md5")))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The documents without those that resemble an earlier one, with the columns of ``docs``.

    Rows that agree in both id and text stay or go together.
    """
    groups = near_copy_groups(docs, width, percent, id_col, text_col)
    gone = small_side(groups.groupBy(F.col(id_col).alias("gone_id"), F.col("text_md5").alias("gone_text"))
                      .agg(F.bool_or("kept").alias("kept")).where("not kept").drop("kept"))
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"), F.unhex(F.md5(text_col)).alias("key"))
    same = F.col("id").eqNullSafe(F.col("gone_id")) & F.col("key").eqNullSafe(F.col("gone_text"))
    return rows.join(gone, same, "left_anti").select("document.*")
