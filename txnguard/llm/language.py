"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over characters. The
models share sorted arrays of n-gram keys with one column of probabilities per
language, so one binary search serves all languages. A text belongs to the
language whose model gives it the lowest cross-entropy per character.

A text is rejected when even the best model explains it no better than
midway between real texts of its language and the same texts with their
letters shuffled; short texts get some slack.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.sampling import bounded_sample
from txnguard.llm.wordarrays import map_texts, small_batches, tidy

ORDER = 4
UNKNOWN = "und"
_GAP = 32
_BLOCK = 1 << 20  # characters scored at a time
_FOLD: list[np.ndarray] = []


def _fold_table() -> np.ndarray:
    """A 16-bit code for each code point: letters keep (or hash to) one, all else is a gap."""
    if not _FOLD:
        points = np.arange(0x110000, dtype=np.uint32)
        letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
        codes = (points ^ ((points >> 16) * 40503)) & 0xFFFF
        codes[codes == _GAP] += 1  # no letter is a gap
        _FOLD.append(np.where(letter, codes, _GAP).astype(np.uint16))
    return _FOLD[0]


def letter_codes(text: str | None) -> np.ndarray:
    """The letters of a text in lower case, with one gap after each word; empty without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _fold_table()[points]
    keep = codes != _GAP
    keep[1:] |= keep[:-1] & (codes[1:] == _GAP)
    return codes[keep]


def ngrams(codes: np.ndarray) -> np.ndarray:
    """For each character, it and the three before it as one 64-bit key; gaps stand before the text."""
    wide = np.concatenate([np.full(ORDER - 1, _GAP, np.uint16), codes]).astype(np.uint64)
    key = np.zeros(len(codes), np.uint64)
    for i in range(ORDER):
        key = (key << np.uint64(16)) | wide[i:i + len(codes)]
    return key


@dataclass
class LanguageModel:
    """Models of all languages. Lists go by n-gram length, from 1; columns by language."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    log_p: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    unseen: np.ndarray | None = None
    limits: np.ndarray | None = None

    def log_probs(self, keys: np.ndarray) -> np.ndarray:
        """Natural log probability of each n-gram's last character after the others, per language."""
        out = np.zeros((len(keys), len(self.languages)), np.float32)
        rest = np.arange(len(keys))
        for n in range(ORDER, 0, -1):
            keys = keys & np.uint64((1 << 16 * n) - 1)
            at, found = _look_up(self.grams[n - 1], keys)
            out[rest[found]] += self.log_p[n - 1][at[found]]
            rest, keys = rest[~found], keys[~found]
            if n > 1 and len(rest):
                at, found = _look_up(self.contexts[n - 1], keys >> np.uint64(16))
                out[rest[found]] += self.backoff[n - 1][at[found]]
        out[rest] += self.unseen
        return out

    def cross_entropy(self, codes: np.ndarray) -> np.ndarray:
        """Per language, nats per character of one text."""
        return self.cross_entropies([codes])[0]

    def cross_entropies(self, texts: list[np.ndarray]) -> np.ndarray:
        """Per text and language, nats per character; 0 for an empty text."""
        lengths = np.array([len(t) for t in texts])
        sums = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(lengths)
        if not len(full):
            return sums
        keys = np.concatenate([ngrams(texts[i]) for i in full])
        if len(full) == 1:  # may be a very long text
            for at in range(0, len(keys), _BLOCK):
                sums[full[0]] -= self.log_probs(keys[at:at + _BLOCK]).sum(axis=0, dtype=np.float64)
        else:
            starts = np.concatenate([[0], np.cumsum(lengths[full])[:-1]])
            sums[full] = -np.add.reduceat(self.log_probs(keys).astype(np.float64), starts, axis=0)
        return sums / np.maximum(lengths, 1)[:, None]


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the summed rows of ``values``."""
    order = np.argsort(keys, kind="stable")
    distinct, first = np.unique(keys[order], return_index=True)
    return distinct, np.add.reduceat(values[order], first, axis=0)


def kneser_ney(languages: list[str], keys: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Build the models from distinct n-gram keys and their counts, one column per language."""
    tables = [_sum_by(keys, counts.astype(np.float64))]
    for n in range(ORDER - 1, 0, -1):  # shorter n-grams count the distinct characters before them
        longer, found = tables[0]
        tables.insert(0, _sum_by(longer & np.uint64((1 << 16 * n) - 1), (found > 0).astype(np.float64)))
    model = LanguageModel(languages)
    lower: np.ndarray | None = None
    for n, (grams, c) in enumerate(tables, 1):
        once, twice = (c == 1).sum(axis=0), (c == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts, total = _sum_by(grams >> np.uint64(16), c)
        _, types = _sum_by(grams >> np.uint64(16), (c > 0).astype(np.float64))
        left = np.where(total > 0, discount * types / np.maximum(total, 1), 1.0)
        row = np.searchsorted(contexts, grams >> np.uint64(16))
        if lower is None:
            below = np.full(c.shape, 1 / (len(grams) + 1))
            model.unseen = np.log(left[0] / (len(grams) + 1)).astype(np.float32)
        else:
            below = lower[np.searchsorted(tables[n - 2][0], grams & np.uint64((1 << 16 * (n - 1)) - 1))]
        lower = np.maximum(c - discount, 0) / np.maximum(total[row], 1) + left[row] * below
        model.grams.append(grams)
        model.log_p.append(np.log(lower).astype(np.float32))
        model.contexts.append(contexts)
        model.backoff.append(np.log(left).astype(np.float32))
    return model


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        by_language: dict[str, list[np.ndarray]] = {}
        for text, language in zip(batch.column("text").to_pylist(), batch.column("language").to_pylist()):
            by_language.setdefault(language, []).append(ngrams(letter_codes(text)))
        for language, parts in by_language.items():
            keys, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch([pa.array([language] * len(keys), pa.string()), pa.array(keys.view(np.int64)),
                                   pa.array(n.astype(np.int64))], ["language", "gram", "n"])


def _rank(model: LanguageModel, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: the best language, its cross-entropy, and the model's confidence in it."""
    entropy = model.cross_entropies(texts)
    best = entropy.argmin(axis=1)
    lowest = entropy.min(axis=1)
    seen = np.minimum([len(t) for t in texts], 100)
    return best, lowest, 1 / np.exp((lowest[:, None] - entropy) * seen[:, None]).sum(axis=1)


def fit(labelled: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Fit models on (id, text, language), on about ``per_language`` documents of each language.

    Counting runs on the executors; the driver gets the distinct n-grams of
    the bounded sample. Without labelled rows the model knows no language.
    """
    sample = bounded_sample(labelled, "language", per_language)
    counted = (sample.select("text", "language").mapInArrow(tidy(_count_ngrams), "language string, gram long, n long")
               .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow())
    if not counted.num_rows:
        return LanguageModel([])
    languages = sorted(set(counted["language"].to_pylist()))
    keys, row = np.unique(counted["gram"].to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    column = counted["language"].combine_chunks().dictionary_encode()
    to = np.array([languages.index(x) for x in column.dictionary.to_pylist()])
    counts[row, to[column.indices.to_numpy()]] = counted["n"].to_numpy()
    model = kneser_ney(languages, keys, counts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shuffle = np.random.default_rng(0)
        for batch in small_batches(batches, "text", _BLOCK):
            texts = [t for t in map(letter_codes, batch.column("text").to_pylist()) if len(t)]
            if texts:
                best, lowest, _ = _rank(model, texts)
                _, shuffled, _ = _rank(model, [shuffle.permutation(t) for t in texts])
                yield pa.record_batch([pa.array(best), pa.array(lowest), pa.array(shuffled)], ["best", "real", "shuffled"])

    limits = (sample.select("text").mapInArrow(tidy(measure), "best long, real double, shuffled double").groupBy("best")
              .agg((F.percentile_approx("real", 0.99) + F.percentile_approx("shuffled", 0.5)) / 2).collect())
    model.limits = np.full(len(languages), np.inf)
    for best, limit in limits:
        model.limits[best] = limit
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             keep: Sequence[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as struct ``document`` (of its columns ``keep``, or all), with ``language``, ``confidence`` (0 to 1) and ``rejected``.

    A text that is null or has no letter is of language ``und``, confidence 0,
    and rejected; so is every text if the model knows no language, but then
    those with letters are not rejected. Ties go to the language that sorts
    first. Whole texts are scored, very long ones in blocks.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _BLOCK):
            texts = [letter_codes(t) for t in batch.column("text").to_pylist()]
            length = np.array([len(t) for t in texts])
            names, confidence, rejected = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), length == 0
            if model.languages:
                best, lowest, sure = _rank(model, texts)
                names = np.where(rejected, UNKNOWN, np.array(model.languages, object)[best])
                confidence = np.where(rejected, 0.0, sure)
                rejected = rejected | (lowest > model.limits[best] + 2 / np.sqrt(np.maximum(length, 1)))
            yield pa.record_batch([batch.column("document"), pa.array(names, pa.string()), pa.array(confidence),
                                   pa.array(rejected)], ["document", "language", "confidence", "rejected"])

    return map_texts(docs, score, "language string, confidence double, rejected boolean", text_col, keep)
