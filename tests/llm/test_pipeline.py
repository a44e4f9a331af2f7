"""Each stage of the corpus pipeline on small documents made up for the test, odd ones included."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest

FRENCH = "le chat de la maison est sur la table et il regarde par la fenêtre les oiseaux du jardin qui chantent "
ENGLISH = "the cat of the house is on the table and it watches the birds of the garden that sing by the window "
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, scratch, texts):
    rows = [(i, text, lang, source, len(text or "")) for i, (text, lang, source) in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    return spark.read.parquet(f"{scratch}/documents.parquet")


@pytest.fixture()
def docs(spark, scratch):
    varied = [(f"{base} {' '.join(base.split()[i:i + 7])} {i} ", lang, "web") for base, lang in ((FRENCH, "fr"), (ENGLISH, "en"))
              for i in range(12)]
    long = " ".join(f"{w}{i}" for i, w in enumerate((ENGLISH * 8).split()))
    return _docs(spark, scratch, varied + [
        (None, "en", "a"), ("", None, None), ("123 456", "en", "a"), ("漢字" * 40, None, "a"),
        (long, "en", "a"), (long, "en", "b"), (long + " more", "en", "b")])


def test_stages(spark, scratch, docs):
    known = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    kept = {r.doc_id for r in known.collect()}
    assert known.columns == docs.columns and not kept & {24, 25, 26, 27} and kept >= set(range(24))
    unique = corpus_pipeline.drop_exact_copies(spark, docs, scratch)
    assert unique.columns == docs.columns and {r.doc_id for r in unique.collect()} == set(range(31)) - {25, 29}
    apart = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()}
    assert len(apart & {28, 29, 30}) == 1 and {24, 25} <= apart
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch)
    assert mixed.columns == docs.columns and max(Counter(r.doc_id for r in mixed.collect()).values()) <= 3
    tokens = {r.doc_id: (r.n_tokens, r.text) for r in corpus_pipeline.encode_texts(spark, docs, scratch).collect()}
    assert {i: text for i, (_, text) in tokens.items()} == {r.doc_id: r.text or "" for r in docs.collect()}
    assert tokens[24][0] == tokens[25][0] == 0


def test_whole_pipeline(spark, scratch, docs):
    done = corpus_pipeline.run(spark, scratch)
    assert done.count() > 0 and done.columns == ["doc_id", "n_tokens", "token_ids", "text"]


def test_empty_table(spark, scratch):
    empty = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).count() == 0
