"""Account rings: connected components of accounts linked by alerts.

Alerts with a receiving account link the paying and receiving accounts.
Rings are found with the alternating large-star / small-star method
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014):
each round is a pair of joins and aggregations over the edge list, and the
number of rounds grows with the logarithm of the ring size, not with its
diameter. Each round's edges are written once to a fresh folder under the
shared checkpoint folder and read back, so lineage stays one round long and a
lost executor replays at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.session import scratch_path


def alert_links(stored: DataFrame) -> DataFrame:
    """Undirected links (account_orig, account_dest) of alerts with a receiver."""
    return (stored.where(F.col("account_dest") != F.lit(""))
            .where(F.col("account_orig").isNotNull() & F.col("account_dest").isNotNull())
            .select(F.col("account_orig").alias("a"), F.col("account_dest").alias("b")))


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    # For every node u, link each larger neighbour to the smallest of u's
    # closed neighbourhood.
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return (both.where(F.col("b") > F.col("a")).join(low, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # For every node u, link u and each smaller neighbour to the smallest of them.
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = ordered.groupBy("a").agg(F.min("b").alias("m"))
    moved = ordered.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    keep = low.select("a", F.col("m").alias("b"))
    return moved.unionByName(keep).where(F.col("a") != F.col("b")).distinct()


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _differ(before: DataFrame, after: DataFrame) -> bool:
    """Whether two edge sets differ, in one job."""
    both = (before.withColumn("_old", F.lit(1))
            .join(after.withColumn("_new", F.lit(1)), ["a", "b"], "full_outer"))
    return both.where(F.col("_old").isNull() | F.col("_new").isNull()).limit(1).count() > 0


def ring_labels(links: DataFrame) -> DataFrame:
    """(account, ring) for every linked account; ring is the smallest account of its component."""
    root = scratch_path(links.sparkSession, "rings")
    edges = _written(_canonical(links).where(F.col("a") != F.col("b")), f"{root}/round-0")
    changed, i = True, 0
    while changed:
        i += 1
        after = _written(_small_star(_large_star(edges)), f"{root}/round-{i}")
        changed = _differ(edges, after)
        edges = after
    # After convergence every edge joins a node (a) to its component's minimum (b).
    nodes = links.select(F.col("a").alias("account")).unionByName(links.select(F.col("b").alias("account"))).distinct()
    labels = edges.select(F.col("a").alias("account"), F.col("b").alias("ring"))
    return (nodes.join(labels, "account", "left")
            .select("account", F.coalesce(F.col("ring"), F.col("account")).alias("ring")))


def alert_account_rings(stored: DataFrame) -> DataFrame:
    """Per linked account: its ring, the ring's size and distinct links within it."""
    links = alert_links(stored)
    labels = ring_labels(links)
    sizes = labels.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_size"))
    pairs = _canonical(links).join(labels.withColumnRenamed("account", "a"), "a")
    link_counts = pairs.groupBy("ring").agg(F.count(F.lit(1)).alias("links"))
    return (labels.join(sizes, "ring").join(link_counts, "ring", "left")
            .select("account", "ring", "ring_size",
                    F.coalesce(F.col("links"), F.lit(0)).cast("long").alias("links")))
