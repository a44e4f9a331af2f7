"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.small import small_side
from txnguard.session import scratch_path

_DRAWS = 1 << 40


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the held-out part: the id's CRC-32 modulo ``parts`` is ``part``. Never for a null id."""
    crc = F.crc32(F.col(id_col).cast("string").cast("binary"))
    return F.coalesce(crc % parts == part, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, per_label: float, id_col: str = "id", text_col: str = "text",
                   size: Column | None = None) -> DataFrame:
    """About ``per_label`` rows of each label (or rows of that total ``size``), or all if there are fewer.

    Each row is drawn by a hash of its id and text, so no label is sorted or
    gathered and reruns draw the same rows. The sample is written to shared
    storage, since fitting reads it more than once.
    """
    weight = F.lit(1) if size is None else size
    path = scratch_path(rows.sparkSession, "sample")
    _drawn(rows, label, per_label, weight, _draw(id_col, text_col)).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _draw(id_col: str, text_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col, text_col), F.lit(_DRAWS)) / F.lit(float(_DRAWS))


def _drawn(rows: DataFrame, label: str, per_label: float, weight: Column, draw: Column) -> DataFrame:
    totals = small_side(rows.groupBy(F.col(label).alias("total_of")).agg(F.sum(weight).alias("in_all")))
    chance = F.lit(float(per_label)) / F.greatest("in_all", F.lit(1))
    return rows.join(totals, F.col(label).eqNullSafe(F.col("total_of"))).where(draw < chance).drop("total_of", "in_all")


def bounded_sample_of(docs: DataFrame, labels: DataFrame, label: str, per_label: float, size: Column, id_col: str = "id",
                      text_col: str = "text") -> DataFrame:
    """The same kind of sample, of documents whose labels are in a table of their own, (id, label).

    Only ids, sizes and draws are joined with the labels. The texts stay where they are until the
    sample is known, which is small enough to be sent to them.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "sample")
    (docs.select(id_col, size.alias("size"), _draw(id_col, text_col).alias("draw")).join(labels.select(id_col, label), id_col)
     .write.parquet(f"{path}/labelled"))
    chosen = small_side(_drawn(spark.read.parquet(f"{path}/labelled"), label, per_label, F.col("size"), F.col("draw"))
                        .select(id_col, label).distinct())
    docs.join(chosen, id_col).write.parquet(f"{path}/texts")
    return spark.read.parquet(f"{path}/texts")
