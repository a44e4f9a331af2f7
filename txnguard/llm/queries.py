"""The corpus queries: each operator applied to its whole table.

``folder`` holds the tables as Parquet: ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id,
embedding, label). Each function returns one row per document or result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm import (collocations, copies, encoding, language, licences, lines, mixing, near_copies, neighbours, packing,
                          secrets, vector_codes)
from txnguard.llm.sampling import held_out
from txnguard.llm.small import small_side
from txnguard.session import scratch_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the equal document that stays, and the size of its group of copies."""
    decided, _ = copies.find_copies(_documents(spark, folder))
    return decided.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                          F.col("digest").alias("text_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words the mix of sources takes."""
    mixed = mixing.mix_sources(_documents(spark, folder))
    return mixed.select("document.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language by character models, which learn from two thirds of the documents."""
    test = held_out("doc_id", 3, 1)
    docs = _documents(spark, folder)
    learn = docs.where(~test & F.col("lang").isNotNull())
    model = language.fit(learn.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("language")))
    found = language.identify(docs.withColumn("held_out", test), model, keep=["doc_id", "held_out"])
    return found.select("document.doc_id", "document.held_out", F.col("language").alias("lang_pred"),
                        F.col("confidence").alias("score"), "rejected")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the places that name a licence, and the licences its notices belong to."""
    found = licences.find_licences(_documents(spark, folder), keep=["doc_id"])
    names = F.array(*[F.lit(phrase) for _, phrase, _ in licences.NAMES])
    named = F.filter("licences", lambda x: F.array_contains(names, x["phrase"]))
    starts = F.transform(named, lambda x: x["start"])

    def labels(matches: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(matches, lambda x: x["label"]))))

    return found.select("document.doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(named).alias("base_labels"), labels(F.col("licences")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licences", lambda x: x["coverage"])), F.lit(0.0)).alias("score"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many credentials of each kind it holds, and where."""
    found = secrets.find_secrets(_documents(spark, folder), keep=["doc_id"])

    def joined(spans: Column | str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select("document.doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of what they decode to.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names, unless ``ranks_file`` is given.
    """
    ranks = encoding.read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return (encoding.encode(_documents(spark, folder), ranks, keep=["doc_id"], decoded=True)
            .select("document.doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256")))


def near_copies_by_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the smallest document it is linked with by shared runs of three words, at 90 percent."""
    return near_copies.near_copy_groups(_documents(spark, folder), width=3, percent=90)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 20 == 0)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: which of its lines repeat an earlier line of the corpus, exactly or nearly."""
    return lines.repeated_lines(_documents(spark, folder))


def vector_codes_with_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: its code of four bytes, what the code loses, and the sum of that over its label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    books = vector_codes.fit_codebooks(vectors)
    path = scratch_path(spark, "codes")
    (vector_codes.encode_vectors(vectors.select("vec_id", "embedding", "label"), books)
     .select("row.vec_id", F.lower(F.hex("code")).alias("code"), "error", "row.label").write.parquet(path))
    codes = spark.read.parquet(path)
    by_label = small_side(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(vector_codes.fingerprint(books)).alias("codebooks_sha256")))


def packed_documents(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Per piece of a document: the training sequence of 2,048 tokens that it goes into, and its place there.

    The vocabulary is found as in ``byte_bpe_round_trip``.
    """
    ranks = encoding.read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = (packing.cut_documents(_documents(spark, folder), ranks, keep=["doc_id"])
              .select("document.doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))
    return packing.pack_pieces(pieces)


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words stick together most."""
    best = collocations.best_collocations(collocations.find_collocations(_documents(spark, folder)), 2000)
    return best.select(F.col("grp").alias("lang"), "rank", "phrase", F.col("f").alias("a"), F.col("first_f").alias("l"),
                       F.col("rest_f").alias("r"), F.col("total").alias("n"), "score")
