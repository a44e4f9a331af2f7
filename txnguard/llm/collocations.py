"""Find word sequences that occur together more often than their parts suggest.

Every position of a text starts a suffix, of which the first few words count. Each
task numbers the words of its texts, adds up equal suffixes, and sends them to
where all suffixes with the same two leading words meet. There a multikey
three-way quicksort splits them word by word into those with a smaller, an
equal and a larger word. The size of an equal part is the number of occurrences
of the phrase that its suffixes share; parts below the least number wanted are
given up, and with them all longer phrases, before they are sorted any further.

A task sends a frequent phrase once, however often its texts have it, so one very
common word or pair doesn't fill the task that counts it. There are as many parts
as ``spark.sql.shuffle.partitions`` says; each must fit in the memory of a task.
"""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnguard.llm.wordarrays import small_batches
from txnguard.session import scratch_path

_BREAK = b".,;:!?\n\v\f\r"  # ends a piece of text; no phrase crosses it
#: ASCII letters in lower case, one byte for all breaks and one for all spaces.
_FOLD = bytes.maketrans(bytes(range(65, 91)) + _BREAK + b"\t", bytes(range(97, 123)) + b"." * len(_BREAK) + b" ")
_WORDS = 4_000_000  # words whose suffixes a task adds up before it sends them


def _runs(words: np.ndarray, most: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct runs of ``most`` words and their numbers of occurrences, shorter only before a break (0).

    Runs of one word are those of all places; to these, the empty run with all words is added.
    """
    places = np.flatnonzero(words)
    padded = np.concatenate([words, np.zeros(most, words.dtype)])
    columns = [padded[places]]
    for i in range(1, most):
        columns.append(np.where(columns[-1] > 0, padded[places + i], 0))
    several = columns[1] > 0
    columns = [c[several] for c in columns]
    size = int(words.max(initial=0)) + 1
    key = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        if int(key.max(initial=0)) >= (1 << 62) // size:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + column
    _, first, numbers = np.unique(key, return_index=True, return_counts=True)
    single, occurrences = np.unique(words[places], return_counts=True)
    rest = np.zeros(len(single) + 1, words.dtype)
    out = [np.concatenate([columns[0][first], single, [0]]), *(np.concatenate([c[first], rest]) for c in columns[1:])]
    return out, np.concatenate([numbers, occurrences, [len(places)]])


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed. Most are small: storing their high bytes apart leaves little of those."""
    return zlib.compress(np.ascontiguousarray(numbers, np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def _without_rare(keys: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Give up what rare words rule out before anything is sorted: runs that begin with one, and the ends of others.

    The first column is the group. A word is rare if all runs that have it at the same place weigh less than ``least``.
    """
    for place in range(1, keys.shape[1]):
        rare = (np.bincount(keys[:, place], weights)[keys[:, place]] < least) & (keys[:, place] > 0)
        if place < 3:
            keys, weights = keys[~rare], weights[~rare]
        else:
            keys[rare, place:] = 0
    return keys, weights


def frequent_prefixes(keys: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(row, length, weight) for each prefix of the rows of ``keys`` whose rows weigh ``least`` or more together.

    A prefix is named by one of its rows and its length; weights are 1 or more. Zeros fill up short rows, and no
    prefix goes on behind a zero.
    """
    columns = np.ascontiguousarray(keys.T)

    def heavy(rows: np.ndarray) -> bool:
        return len(rows) >= least or len(rows) > 0 and weights[rows].sum() >= least

    parts = [(np.arange(len(keys)), 0)] if heavy(np.arange(len(keys))) else []
    while parts:
        rows, depth = parts.pop()
        column = columns[depth][rows]
        pivot = column[len(column) // 2]
        same = rows[column == pivot]
        if len(same) < len(rows):
            parts += [(part, depth) for part in (rows[column < pivot], rows[column > pivot]) if heavy(part)]
        weight = int(weights[same].sum())
        if weight >= least:
            yield int(same[0]), depth + 1, weight
            if pivot and depth + 1 < len(columns):
                parts.append((same, depth + 1))


def count_phrases(docs: DataFrame, most_words: int = 3, least: int = 10, text_col: str = "text",
                  group_col: str = "lang") -> DataFrame:
    """(grp, phrase, words, f): how often each phrase of up to ``most_words`` words occurs in the texts of a group.

    ``phrase`` has its ``words`` words joined by spaces. Only phrases with ``least`` or more occurrences are
    counted, overlapping ones included; the empty phrase stands for all words. A null or empty text has no words.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh() -> tuple[defaultdict, defaultdict]:
            return defaultdict(count(1).__next__, {b".": 0}), defaultdict(lambda: array("i"))

        def combined() -> Iterator[pa.RecordBatch]:
            # Numbered in byte order, the words of a part share beginnings with their neighbours, and so compress well.
            spelled = sorted(numbers, key=lambda word: (word != b".", word))
            renumbered = np.empty(len(spelled), np.int32)
            renumbered[[numbers[word] for word in spelled]] = np.arange(len(spelled))
            spread = np.fromiter(map(zlib.crc32, spelled), np.int64)
            for group, ids in texts.items():
                columns, weights = _runs(renumbered[np.frombuffer(ids, np.int32)], most_words)
                to = (spread[columns[0]] * 31 + spread[columns[1]]) % parts
                order = np.argsort(to, kind="stable")
                for rows in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
                    # The runs that go to one part, with the words they use.
                    used, runs = np.unique(np.stack([c[rows] for c in columns]), return_inverse=True)
                    own = zlib.compress(b" ".join(map(spelled.__getitem__, used.tolist())), 1)
                    yield pa.record_batch([pa.array([int(to[rows[0]])], pa.int32()), pa.array([group], pa.string()),
                                           pa.array([own]), pa.array([_packed(runs)]), pa.array([_packed(weights[rows])])],
                                          ["part", "grp", "spelled", "runs", "weights"])

        numbers, texts = fresh()
        size = 0
        for batch in small_batches(batches, "text"):
            for group, text in zip(batch.column("grp").to_pylist(), batch.column("text").to_pylist()):
                ids = texts[group]
                before = len(ids)
                ids.extend(map(numbers.__getitem__, (text or "").encode().translate(_FOLD).replace(b".", b" . ").split()))
                ids.append(0)
                size += len(ids) - before
            if size >= _WORDS:
                yield from combined()
                numbers, texts = fresh()
                size = 0
        yield from combined()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {".": 0}
        groups: dict[str, int] = {}
        keys, weights = [np.zeros((0, most_words + 1), np.int32)], [np.zeros(0, np.int64)]
        for batch in batches:
            for row in batch.to_pylist():
                words = zlib.decompress(row["spelled"]).decode().split(" ")
                own = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32)
                runs = own[_unpacked(row["runs"])].reshape(most_words, -1).T
                group = np.full((len(runs), 1), groups.setdefault(row["grp"], len(groups) + 1), np.int32)
                keys.append(np.hstack([group, runs]))
                weights.append(_unpacked(row["weights"]).astype(np.int64))
        keys, weights = _without_rare(np.concatenate(keys), np.concatenate(weights), least)
        spelled, names = list(numbers), list(groups)
        found: list[tuple] = []
        for row, length, weight in frequent_prefixes(keys, weights, least):
            # Suffixes of one word only meet if they share the next one too. A zero ends a phrase that was counted before,
            # but for those with fewer than two words.
            ended = keys[row, length - 1] == 0
            if length == 3 or length > 1 and ended == (length == 2):
                words = [spelled[w] for w in keys[row, 1:length] if w]
                found.append((names[keys[row, 0] - 1], " ".join(words), len(words), weight))
        yield pa.record_batch([pa.array([x[i] for x in found], kind) for i, kind in
                               enumerate((pa.string(), pa.string(), pa.int32(), pa.int64()))], ["grp", "phrase", "words", "f"])

    rows = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("grp"), F.col(text_col).alias("text"))
    runs = rows.mapInArrow(suffixes, "part int, grp string, spelled binary, runs binary, weights binary")
    return runs.repartitionById(parts, F.col("part")).mapInArrow(add_up, "grp string, phrase string, words int, f long")


def find_collocations(docs: DataFrame, most_words: int = 3, least: int = 10, inside_percent: int = 50, text_col: str = "text",
                      group_col: str = "lang") -> DataFrame:
    """Phrases of 2 to ``most_words`` words with at least ``least`` occurrences, scored by how their parts stick together.

    Columns: ``grp`` (null counts as ``und``), ``phrase``, ``words``, ``f`` (occurrences), ``first_f`` and ``rest_f``
    (those of its two parts), ``total`` (all words of the group) and ``score``, a million times
    f * f / (first_f * rest_f), rounded down: a million if neither part occurs elsewhere. A phrase is cut
    where this is lowest, and as early as possible among equal places. A phrase is left out if it lies inside a longer
    one that has at least ``inside_percent`` percent of its occurrences. ASCII letters count in lower case.
    An empty table gives an empty one.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrases")
    count_phrases(docs, most_words, least, text_col, group_col).write.parquet(path)
    phrases = spark.read.parquet(path)
    candidates = phrases.where("words > 1")

    def part(start: str, length: str) -> str:
        return f"array_join(slice(split(phrase, ' '), {start}, {length}), ' ')"

    cuts = candidates.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "grp", "phrase", "f", "cut", F.expr(part("1", "cut")).alias("first"), F.expr(part("cut + 1", "words - cut")).alias("rest"))
    # All parts of a frequent phrase are frequent, so they have been counted.
    first = phrases.select("grp", F.col("phrase").alias("first"), F.col("f").alias("first_f"))
    rest = phrases.select("grp", F.col("phrase").alias("rest"), F.col("f").alias("rest_f"))
    number = "cast({} as decimal(15, 0))"  # so that the products, of up to 38 digits, are exact
    score = F.expr(f"({number.format('f')} * {number.format('f')} * 1000000) div ({number.format('first_f')} * {number.format('rest_f')})")
    scored = (cuts.join(first, ["grp", "first"]).join(rest, ["grp", "rest"])
              .groupBy("grp", "phrase", "f").agg(F.min(F.struct(score.alias("score"), "cut", "first_f", "rest_f")).alias("lowest")))

    longer = (candidates.where("words > 2")
              .withColumn("length", F.explode(F.expr("sequence(2, words - 1)")))
              .withColumn("start", F.explode(F.expr("sequence(1, words - length + 1)")))
              .groupBy("grp", F.expr(part("start", "length")).alias("phrase")).agg(F.max("f").alias("longer_f")))
    totals = phrases.where("words = 0").select("grp", F.col("f").alias("total"))  # one row per group
    return (scored.join(longer, ["grp", "phrase"], "left").where(~(F.coalesce("longer_f", F.lit(0)) * 100 >= F.col("f") * inside_percent))
            .join(totals, "grp")
            .select("grp", "phrase", F.size(F.split("phrase", " ")).alias("words"), "f", "lowest.first_f", "lowest.rest_f", "total", "lowest.score"))


def best_collocations(collocations: DataFrame, most: int) -> DataFrame:
    """The ``most`` phrases of each group with the highest score, with their ``rank`` from 1.

    Of equal scores the more frequent phrase comes first, then the first in byte order.
    """
    order = Window.partitionBy("grp").orderBy(F.col("score").desc(), F.col("f").desc(), "phrase")
    return collocations.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
