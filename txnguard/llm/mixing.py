"""Mix the documents of several sources to target weights.

Every source gets a share of all words by its weight, but never more than
``max_repeat`` times what it has; what a source cannot take is shared among
the others. A document is then repeated: at a repetition rate of 2.4 it is
taken twice, and a third time with probability 0.4, decided by a hash of the
document, so that reruns agree.

Only the per-source totals are shuffled. They are one row per source; the
documents themselves stay where they were read, however large their source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard.llm.small import small_side

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """The number of words between white space; 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """Per source: its size, target and repetition rate.

    ``sizes`` has a source's rows as (source, size). Weights go to the sources
    in code point order, null last, and start again when used up. Sources
    sorted by the level at which they are full are filled like connected
    vessels: the level is the first one at which no further source is full.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_rank = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    weighed = (totals.withColumn("weight", by_rank)
               .withColumn("most", F.col("source_size") * F.lit(float(max_repeat)))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    leveled = weighed.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))
    return (leveled.withColumn("level", F.min(fits).over(everything)["level"])
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .withColumn("rate", F.coalesce(F.least(F.expr("try_divide(target, source_size)"), F.lit(float(max_repeat))), F.lit(0.0)))
            .select("source", "source_size", "target", "rate"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: float = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with how often the mix takes it.

    The result has the row as struct ``document`` (so its columns may have any
    name), ``size`` in words, ``source_size``, ``target`` and ``copies``.
    A null or empty text has size 0; sources of size 0 are taken 0 times; null
    is a source of its own. Repeated rows get the same number of copies. An
    empty table gives an empty one.
    """
    sized = docs.select(F.struct("*").alias("document"), F.col(source_col).alias("source"),
                        word_count(text_col).alias("size"),
                        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"))
    targets = source_targets(sized.select("source", "size"), weights, max_repeat)
    joined = sized.join(small_side(targets.withColumnRenamed("source", "target_source")),
                        F.col("source").eqNullSafe(F.col("target_source")))
    chance = F.pmod("draw", F.lit(1 << 40)) / F.lit(float(1 << 40))
    whole = F.floor("rate")
    copies = whole + (chance < F.col("rate") - whole).cast("long")
    return joined.select("document", "size", "source_size", "target", copies.alias("copies"))


def take_mix(mixed: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    times = F.explode(F.expr("array_repeat(0, cast(copies as int))")).alias("time")
    return mixed.where("copies > 0").select("document", times).select("document.*")
