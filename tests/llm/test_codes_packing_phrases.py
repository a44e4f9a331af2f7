"""Vector codes, sequence packing and collocations against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from txnguard.llm import collocations, encoding, packing, queries, vector_codes


def test_nearest_entries_equal_plain_distances():
    rng = np.random.default_rng(5)
    for width in (1, 2, 3, 5, 16):
        parts, entries = rng.integers(-9, 10, (300, width)), rng.integers(-9, 10, (40, width))
        distances = ((parts[:, None] - entries) ** 2).sum(2)
        number, distance = vector_codes.nearest_entries(parts, entries)
        assert (number == distances.argmin(1)).all() and (distance == distances.min(1)).all()
        far, _ = vector_codes.nearest_entries(parts * 2 ** 26, entries * 2 ** 26)  # beyond 64 bits
        assert (far == number).all()
    changes = (np.diff(vector_codes.walsh_matrix(16)) != 0).sum(1)
    assert changes.tolist() == list(range(16))


def _plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for i, _ in kept:
                members[nearest(cut[i][p], books[p])[1]].append(cut[i][p])
            for n, own in members.items():
                books[p][n] = [sum(column) // len(own) for column in zip(*own)]
    found = {i: [nearest(part, book) for part, book in zip(cut[i], books)] for i, _ in kept}
    return {i: (bytes(n for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_vector_codes_equal_plain_rounds(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)]) for i in range(300)]
    rows += [(900, None), (901, [None] + [0.0] * 11), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, rows[0][1])]
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, v, "x", i % 3) for i, v in rows], "vec_id long, embedding array<double>, code string, error int")
    books = vector_codes.fit_codebooks(table.repartition(5), entries=20)
    got = {r.row.vec_id: (bytes(r.code), r.error) for r in vector_codes.encode_vectors(table, books).collect()}
    assert got == _plain_codes(rows, 4, 20, 4)


def test_vector_codes_of_an_empty_table(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    books = vector_codes.fit_codebooks(table)
    assert vector_codes.encode_vectors(table, books).count() == 0


def test_vector_code_query(spark, data_dir):
    got = queries.vector_codes_with_errors(spark, f"{data_dir}/odd")
    source = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").select("vec_id", "label", "embedding").collect()
    want = _plain_codes([(r.vec_id, r.embedding) for r in source], 4, 256, 4)
    labels = Counter()
    label_of = {r.vec_id: r.label for r in source}
    for i, (_, error) in want.items():
        labels[label_of[i]] += error
    assert {(r.vec_id, r.code, r.error, r.label_error) for r in got.collect()} == {
        (i, code.hex(), error, labels[label_of[i]]) for i, (code, error) in want.items()}
    assert got.select("codebooks_sha256").distinct().count() == 1


def _check_packing(packed, capacity):
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("lengths", [
    [], [5], [100] * 7, [100, 1, 99] * 30, [34] * 100, [51] * 9 + [49] * 9, [1] * 250,
    [min(100, 1 + int(random.Random(i).expovariate(0.03))) for i in range(700)]], ids=lambda x: f"{len(x)}")
def test_packing_is_tight_and_whole(spark, lengths):
    pieces = spark.createDataFrame([(i, n, 7) for i, n in enumerate(lengths)], "doc int, length long, size int")
    packed = packing.pack_pieces(pieces, 100).collect()
    assert sorted((r.doc, r.length, r.size) for r in packed) == [(i, n, 7) for i, n in enumerate(lengths)]
    bins: list[int] = []  # best fit, longest first, one after another
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, free in enumerate(bins) if free >= n]
        if fitting:
            bins[min(fitting, key=bins.__getitem__)] -= n
        else:
            bins.append(100 - n)
    assert len(bins) <= _check_packing(packed, 100) <= math.ceil(1.03 * len(bins))


def test_pieces_hold_all_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    texts = [None, "", " ", "One two  three\n", "é 漢字 " * 9, "a" * 3000, "x y " * 500, "<|endoftext|>", "One two  three\n"]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id int, text string, piece int, length int")
    ranks = encoding.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    rows = packing.cut_documents(docs, ranks, 16).orderBy("document.doc_id", "piece").collect()
    for i, text in enumerate(texts):
        own = [r for r in rows if r.document.doc_id == i]
        ids = [np.frombuffer(r.token_ids, "<u4").tolist() for r in own]
        assert sum(ids, []) == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.length for r in own] == [len(x) for x in ids] and all(len(x) == 16 for x in ids[1:])
        assert [(r.piece, r.start) for r in own] == [(k, sum(map(len, ids[:k]))) for k in range(len(ids))]
    assert packing.cut_documents(docs.limit(0), ranks).count() == 0


def _plain_phrases(docs, most, least, inside):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1))
    found = {k: f for k, f in counts.items() if len(k) > 2 and f >= least}
    out = {}
    for (lang, *words), f in found.items():
        hidden = any(lang == other[0] and len(other) > len(words) + 1 and 100 * g >= inside * f
                     and any(list(other[i:i + len(words)]) == words for i in range(1, len(other) - len(words) + 1))
                     for other, g in found.items())
        if not hidden:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, first, rest = min((1_000_000 * f * f // (a * b), k, a, b) for k, (a, b) in enumerate(cuts))
            out[lang, " ".join(words)] = (f, first, rest, totals[lang], score)
    return out


@pytest.mark.parametrize("most", [2, 3, 4])
def test_collocations_equal_plain_counts(spark, most):
    rng = random.Random(most)
    vocabulary = ["the", "The", "of", "é", "ÉA", "x y", "new york city", "a-b", "in the end", "\x1c", "z."]
    docs = [(rng.choice([" ", "  ", "\t"]).join(rng.choice(vocabulary[:rng.randint(2, 11)]) for _ in range(rng.randint(0, 60)))
             + rng.choice(["", "\n", "?!"]), rng.choice(["en", "fr", None])) for _ in range(150)]
    docs += [(None, "en"), ("", "de"), (" . ", None), ("the of " * 4000, "en")]
    table = spark.createDataFrame([(t, g, "x", 1) for t, g in docs], "text string, lang string, phrase string, f int").repartition(5)
    found = collocations.find_collocations(table, most, 5)
    got = {(r.grp, r.phrase): (r.f, r.first_f, r.rest_f, r.total, r.score) for r in found.collect()}
    assert got == _plain_phrases(docs, most, 5, 50)
    assert collocations.find_collocations(table.limit(0)).count() == 0


def test_collocation_query(spark, data_dir):
    docs = [(r.text, r.lang) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text", "lang").collect()]
    by_lang = defaultdict(list)
    for (lang, phrase), (f, first, rest, total, score) in _plain_phrases(docs, 3, 10, 50).items():
        by_lang[lang].append((-score, -f, phrase.encode(), first, rest, total))
    want = [(lang, rank, phrase.decode(), -f, first, rest, total, -score) for lang, rows in by_lang.items()
            for rank, (score, f, phrase, first, rest, total) in enumerate(sorted(rows)[:2000], 1)]
    got = queries.language_collocations(spark, f"{data_dir}/sf0.001")
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert all(kind == "bigint" for name, kind in got.dtypes if name not in ("lang", "phrase"))


def test_packing_query(spark, data_dir):
    packed = queries.packed_documents(spark, f"{data_dir}/odd")
    rows = packed.collect()
    assert {r.doc_id for r in rows} == {r[0] for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select(F.col("doc_id")).collect()}
    assert _check_packing(rows, 2048) <= math.ceil(1.01 * sum(r.length for r in rows) / 2048)
