"""Connected components of a graph held as a table of links.

Labels spread from neighbour to neighbour, and after each step every node also
takes over the label of the node it is labelled with, so long chains need few
rounds. Minima are taken within each task before the shuffle, so a node
with very many links loads no task; joins leave hot keys to Spark's skew
handling. Each round is written to shared storage and read back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard.session import scratch_path

_EARLIER = 4  # signatures of a row that are remembered at its next one
_LARGE = 64  # rows of one signature that are compared with pivots
_PIVOTS = 8


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); a component is named by its smallest node.

    Null ends, loops and repeated links change nothing. Nodes without a link
    to another one are left out; without links the result is empty.
    """
    spark = links.sparkSession
    root = scratch_path(spark, "components")
    clean = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    clean.select("a", "b").union(clean.select("b", "a")).write.parquet(f"{root}/links")
    both = spark.read.parquet(f"{root}/links")
    both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).write.parquet(f"{root}/0")
    labels = spark.read.parquet(f"{root}/0")
    step, changed = 0, not labels.isEmpty()
    while changed:
        step += 1
        offered = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                   .agg(F.min("component").alias("offer")))
        nearer = (labels.join(offered, "node")
                  .select("node", F.col("component").alias("before"), F.least("component", "offer").alias("component")))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        (nearer.join(jump, F.col("component") == F.col("via"), "left")
         .select("node", "before", F.least("component", "further").alias("component"))
         .write.parquet(f"{root}/{step}"))
        written = spark.read.parquet(f"{root}/{step}")
        changed = not written.where("component != before").isEmpty()
        labels = written.select("node", "component")
    return labels


def _earlier(a: Column, b: Column) -> Column:
    """Whether two rows have one of the signatures in common that come right before this one in each."""
    return F.coalesce(reduce(or_, (a[i] == b[j] for i in range(_EARLIER) for j in range(_EARLIER))), F.lit(False))


def _pivots(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of each row in a large group with a few rows that are picked by hash, the same ones for most of the group."""
    large = shared.where(F.col("rows") >= _LARGE)
    picked = [F.struct(F.xxhash64("row", F.lit(i)).alias("order"), F.col("row").alias("pivot")) for i in range(_PIVOTS)]
    of_group = large.groupBy("signature").agg(*(F.min(pick).alias(f"pivot_{i}") for i, pick in enumerate(picked)))
    of_row = (large.select("signature", "row").join(of_group, "signature").groupBy("row")
              .agg(F.array(*(F.min(f"pivot_{i}")["pivot"] for i in range(_PIVOTS))).alias("pivots")))
    return (of_row.select("row", F.explode("pivots").alias("pivot")).where("row != pivot")
            .select(F.least("row", "pivot").alias("a"), F.greatest("row", "pivot").alias("b")))


def signature_components(signatures: DataFrame, links: Callable[[DataFrame], DataFrame], features: DataFrame,
                         near: Callable[[Column, Column], Column]) -> DataFrame:
    """(node, component) for similar rows, given (signature, row) and a function that keeps the similar ones of pairs (a, b).

    Similar rows share a signature. Each row is first compared with the smallest
    that it shares a signature with and, in large groups, with a few pivots;
    then with the first row of each of its signatures, and at last with all
    others, but only with rows that still are in a different component. So a
    large group of rows that resemble each other takes a few comparisons per
    row, and no link is lost.
    ``features`` has one (row, feature) each; ``near`` holds for the features of
    all similar rows and of few others, so the join makes hardly any pair in
    vain. Rows that share many signatures meet at few of them: a pair is left
    out where it has met at one of the signatures right before.
    """
    spark = signatures.sparkSession
    path = scratch_path(spark, "signatures")
    groups = (signatures.groupBy("signature").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
              .where("rows > 1"))
    signatures.join(groups, "signature").where("row != first").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    nearest = shared.groupBy(F.col("row").alias("b")).agg(F.min("first").alias("a")).select("a", "b")
    found = links(nearest.union(_pivots(shared)).distinct())
    labels = component_labels(found)

    def labelled(rows: DataFrame, row: str, component: str) -> DataFrame:
        return (rows.join(labels.select(F.col("node").alias(row), F.col("component").alias(component)), row, "left")
                .withColumn(component, F.coalesce(component, row)))

    firsts = labelled(labelled(shared.select("first", "row").distinct(), "row", "component"), "first", "first_component")
    firsts.where("component != first_component").select(F.col("first").alias("a"), F.col("row").alias("b")).write.parquet(f"{path}/firsts")
    more = links(spark.read.parquet(f"{path}/firsts"))
    if not more.isEmpty():
        found = found.union(more)
        labels = component_labels(found)

    others = labelled(shared.select("signature", "row"), "row", "component")
    apart = (others.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("signature"))
    before = Window.partitionBy("row").orderBy("signature")
    (others.join(apart, "signature").withColumn("earlier", F.array(*(F.lag("signature", i + 1).over(before) for i in range(_EARLIER))))
     .join(features, "row").select("signature", "row", "component", "earlier", "feature").write.parquet(f"{path}/apart"))
    one, other = (spark.read.parquet(f"{path}/apart")
                  .select("signature", *(F.col(c).alias(f"{c}_{side}") for c in ("row", "component", "earlier", "feature")))
                  for side in "ab")
    (one.join(other, "signature")
     .where((F.col("row_a") < F.col("row_b")) & (F.col("component_a") != F.col("component_b"))
            & near(F.col("feature_a"), F.col("feature_b")) & ~_earlier(F.col("earlier_a"), F.col("earlier_b")))
     .select(F.col("row_a").alias("a"), F.col("row_b").alias("b")).distinct().write.parquet(f"{path}/rest"))
    rest = spark.read.parquet(f"{path}/rest")
    if rest.isEmpty():
        return labels
    rest = links(rest)
    return labels if rest.isEmpty() else component_labels(found.union(rest))
