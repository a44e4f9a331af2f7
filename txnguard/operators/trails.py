"""Follow stolen money: every account that the money of a labelled transfer may have reached.

The search goes one transfer further in each step. It keeps the earliest time at
which an account can have had the money; every later payment of that account may
pass it on. A step starts only from accounts whose time the last step made earlier, and
uses only the payments that this adds, so no payment is used twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.operators.delivery import DEDUPLICATE_TRANSACTIONS_SQL
from txnguard.session import scratch_path

# The transaction fields that trails are made of.
TRAIL_INPUT = ["transaction_id", "type", "amount", "nameOrig", "nameDest", "isFraud", "event_time"]

_REACHED = "account string, at timestamp, until timestamp, hops int"


def reached_accounts(transfers: DataFrame) -> DataFrame:
    """(account, reached_at, hops) for every account at which a trail of ``transfers`` ends.

    A trail begins with a transfer labelled as fraud, and goes on with payments of the account last reached, at the
    same time or later. ``reached_at`` is the earliest arrival of any trail, ``hops`` the fewest transfers of
    any, even of one that arrives later. The number of steps is that of the longest trail that still
    brings an arrival forward. Each step's news are written to the shared folder, so a lost executor repeats one step.
    """
    spark = transfers.sparkSession
    root = scratch_path(spark, "trails")
    (transfers.where("event_time is not null and nameDest is not null")
     .groupBy(F.col("nameOrig").alias("payer"), F.col("nameDest").alias("payee"), F.col("event_time").alias("paid_at"))
     .agg(F.coalesce(F.max("isFraud") == 1, F.lit(False)).alias("stolen"))
     .write.parquet(f"{root}/transfers"))
    paid = spark.read.parquet(f"{root}/transfers")

    def written(news: DataFrame, hops: int) -> DataFrame:
        """Store the accounts reached earlier than before; ``until`` is the time known before."""
        path = f"{root}/reached/step={hops}"
        news.select("account", "at", "until", F.lit(hops).alias("hops")).write.parquet(path)
        return spark.read.schema(_REACHED).parquet(path)

    first = paid.where("stolen").groupBy(F.col("payee").alias("account")).agg(F.min("paid_at").alias("at"))
    hops, news = 1, written(first.withColumn("until", F.lit(None).cast("timestamp")), 1)
    while not news.isEmpty():
        hops += 1
        passed_on = (F.col("payer") == F.col("account")) & (F.col("paid_at") >= F.col("at"))
        added = F.col("until").isNull() | (F.col("paid_at") < F.col("until"))
        arrivals = paid.join(news, passed_on & added).groupBy("payee").agg(F.min("paid_at").alias("arrival"))
        known = (spark.read.schema(_REACHED).parquet(f"{root}/reached").groupBy("account").agg(F.min("at").alias("known")))
        earlier = arrivals.join(known, F.col("payee") == F.col("account"), "left").where("known is null or arrival < known")
        news = written(earlier.select(F.col("payee").alias("account"), F.col("arrival").alias("at"), F.col("known").alias("until")), hops)
    return (spark.read.schema(_REACHED).parquet(f"{root}/reached")
            .groupBy("account").agg(F.min("at").alias("reached_at"), F.min("hops").alias("hops")))


def stolen_money(txns: DataFrame) -> DataFrame:
    """Every account that stolen money may have reached, since when, over how many transfers, and its cash since then.

    ``txns`` holds each transaction once, in a form that is cheap to read several times. ``cashed_out`` adds up the
    account's own cash-outs from ``reached_at`` on.
    """
    reached = reached_accounts(txns.where("type = 'TRANSFER'"))
    cash = txns.where("type = 'CASH_OUT'").select(F.col("nameOrig").alias("account"), "amount", "event_time")
    taken = (cash.join(reached, "account").where("event_time >= reached_at")
             .groupBy("account").agg(F.sum("amount").alias("cashed_out")))
    return (reached.join(taken, "account", "left")
            .select("account", "reached_at", "hops", F.coalesce("cashed_out", F.lit(0.0)).alias("cashed_out")))


# DuckDB SQL stating the reached accounts over a view ``txn_topic``: it visits every arrival of money once,
# fewest transfers first.
STOLEN_MONEY_SQL = f"""
WITH RECURSIVE t AS MATERIALIZED (SELECT * FROM ({DEDUPLICATE_TRANSACTIONS_SQL}) WHERE event_time IS NOT NULL),
p AS MATERIALIZED (SELECT nameOrig, nameDest, event_time, isFraud FROM t WHERE "type" = 'TRANSFER' AND nameDest IS NOT NULL),
r(account, arrival, hops) USING KEY (account, arrival) AS (
  SELECT DISTINCT nameDest, event_time, 1 FROM p WHERE isFraud = 1
  UNION
  SELECT DISTINCT p.nameDest, p.event_time, r.hops + 1
  FROM r JOIN p ON p.nameOrig = r.account AND p.event_time >= r.arrival
  WHERE NOT EXISTS (SELECT 1 FROM recurring.r AS seen WHERE seen.account = p.nameDest AND seen.arrival = p.event_time)),
a AS (SELECT account, min(arrival) AS reached_at, min(hops) AS hops FROM r GROUP BY account)
SELECT a.account, reached_at, hops,
       coalesce((SELECT sum(amount) FROM t WHERE "type" = 'CASH_OUT' AND nameOrig = a.account AND event_time >= a.reached_at), 0)::DOUBLE
         AS cashed_out
FROM a
"""
