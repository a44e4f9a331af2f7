"""Find licence notices in texts with a positional index of rare words.

Licence templates are short notices and the names of licences. The words of a
template that the fewest documents have are posted with their positions in it.
Each such word of a document then says where in the document the template
would start; where enough of them agree, the template's key phrase must stand
there word for word.

Document frequencies cover all documents, but only for the words that occur in
templates, so they are a small table at any scale.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.wordarrays import ALNUM, Words, map_texts, small_batches, split_words

#: Names of licences: label, words, and the phrase that must be there.
NAMES = (
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
)
#: Opening words of well-known licence notices.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
               "with the license", "licensed under the apache license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation", "gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted", "permission to use copy modify"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
_POSTED = 5  # rare words posted for a notice
_AGREE = 3  # of which so many must agree on its start

_MATCH = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.string()), ("start", pa.int64()),
                             ("coverage", pa.float64())]))


def _hashes(words: str) -> np.ndarray:
    return split_words(pa.array([words]), ALNUM).hashes()


@dataclass
class Template:
    label: str
    phrase: str
    words: np.ndarray  # hashes of all words
    weights: np.ndarray  # their inverse document frequencies
    posted: np.ndarray  # positions of the rarest
    agree: int
    key: np.ndarray  # positions of the key phrase

    def starts(self, hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the template starts and how much of it is there, given a batch's words.

        ``low`` and ``high`` bound the words of each word's document.
        """
        votes = [np.flatnonzero(hashes == self.words[at]) - at for at in self.posted]
        starts, n = np.unique(np.concatenate(votes), return_counts=True)
        starts = starts[n >= self.agree]
        anchor = starts + self.key[0]
        inside = (anchor >= 0) & (anchor + len(self.key) <= len(hashes))
        starts, anchor = starts[inside], anchor[inside]
        whole = high[anchor] >= anchor + len(self.key) if len(anchor) else np.zeros(0, bool)
        for i, at in enumerate(self.key):
            whole &= hashes[anchor + i] == self.words[at]
        starts, anchor = starts[whole], anchor[whole]
        covered = np.zeros(len(starts))
        for at, (word, weight) in enumerate(zip(self.words, self.weights)):
            there = np.clip(starts + at, 0, len(hashes) - 1)
            covered += weight * ((starts + at >= low[anchor]) & (starts + at < high[anchor]) & (hashes[there] == word))
        return anchor, covered / self.weights.sum()


def rare_word_index(docs: DataFrame, text_col: str = "text") -> list[Template]:
    """The templates with their rarest words, by how many of ``docs`` have each template word."""
    vocabulary = np.unique(np.concatenate([_hashes(words) for _, words, _ in (*NAMES, *NOTICES)]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, n_docs = np.zeros(len(vocabulary), np.int64), 0
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"), ALNUM)
            hashes = words.hashes()
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            here = np.flatnonzero(vocabulary[at] == hashes)
            document = np.searchsorted(words.first, here, "right")
            pairs = np.unique(document * len(vocabulary) + at[here])
            having += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            n_docs += batch.num_rows
        yield pa.record_batch([pa.array(np.arange(-1, len(vocabulary))), pa.array(np.append(n_docs, having))], ["word", "n"])

    counted = dict(docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, n long")
                   .groupBy("word").agg(F.sum("n")).collect())
    total = counted.get(-1, 0)
    idf = np.log((total + 2) / (np.array([counted.get(i, 0) for i in range(len(vocabulary))]) + 1))

    def template(label: str, text: str, phrase: str, posted: int, agree: int) -> Template:
        words, key = _hashes(text), _hashes(phrase)
        first = next(i for i in range(len(words)) if np.array_equal(words[i:i + len(key)], key))
        weights = idf[np.searchsorted(vocabulary, words)]
        rarest = np.argsort(-weights, kind="stable")[:posted]
        return Template(label, phrase, words, weights, rarest, agree, np.arange(first, first + len(key)))

    return [*(template(*x, 1, 1) for x in NAMES), *(template(*x, _POSTED, _AGREE) for x in NOTICES)]


def _matches(words: Words, templates: list[Template]) -> list[list[dict]]:
    hashes = words.hashes()
    counts = np.diff(words.first)
    low, high = np.repeat(words.first[:-1], counts), np.repeat(words.first[1:], counts)
    found: list[list[dict]] = [[] for _ in counts]
    for template in templates:
        starts, coverage = template.starts(hashes, low, high)
        documents = np.searchsorted(words.first, starts, "right") - 1
        for doc, start, share in zip(documents, starts, coverage):
            found[doc].append({"label": template.label, "phrase": template.phrase, "start": int(start - words.first[doc]),
                               "coverage": float(share)})
    return found


def find_licences(docs: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as struct ``document``, with ``n_words`` and the licences it mentions.

    Each of ``licences`` has a label, the phrase found, the phrase's first word
    (from 0) and the share of the template that stands around it, weighed by
    rarity. Words are runs of letters, digits and non-ASCII characters, without
    regard to the case of A to Z. Null and empty texts have no words.
    """
    templates = rare_word_index(docs, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"), ALNUM)
            yield pa.record_batch([batch.column("document"), pa.array(np.diff(words.first)),
                                   pa.array(_matches(words, templates), _MATCH)], ["document", "n_words", "licences"])

    return map_texts(docs, scan, "n_words long, licences array<struct<label: string, phrase: string, start: bigint, "
                                 "coverage: double>>", text_col, keep)
