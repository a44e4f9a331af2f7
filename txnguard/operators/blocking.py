"""What blocking accounts at their first alert would have stopped.

An alert is only worth its interruption if it stops more fraud than honest
business. The simulation replays the topic against the alerts it raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.operators.delivery import DEDUPLICATE_TRANSACTIONS_SQL
from txnguard.operators.rules import ALL_ALERTS_SQL


def first_alerts(alerts: DataFrame) -> DataFrame:
    """(account, blocked_at): each account that an alert names as payer or payee, with its earliest alert."""
    named = alerts.where("event_time is not null").select(F.explode(F.array("account_orig", "account_dest")).alias("account"), "event_time")
    return named.where("account != ''").groupBy("account").agg(F.min("event_time").alias("blocked_at"))


def block_simulation(txns: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per transaction type: frauds and honest transactions, and how many, and what amounts, the blocks stop.

    A transaction is stopped if its payer was blocked before it; at the very instant of the first alert it still
    passes. ``txns`` holds each transaction once. Those without an event time are left out, those without a payer are
    never stopped, and a missing label counts as honest. There is one block per account, so the join
    makes no rows, and Spark can split a busy payer.
    """
    fraud = F.coalesce(F.col("isFraud") == 1, F.lit(False))
    stopped = F.coalesce(F.col("event_time") > F.col("blocked_at"), F.lit(False))

    def figures(rows: Column, name: str, amount: str) -> list[Column]:
        return [F.count_if(rows).alias(name), F.count_if(rows & stopped).alias(f"{name}_stopped"),
                F.coalesce(F.sum(F.when(rows & stopped, F.col("amount"))), F.lit(0.0)).alias(amount)]

    timed = txns.where("event_time is not null").select("type", "amount", "isFraud", "event_time", "nameOrig")
    return (timed.join(first_alerts(alerts), F.col("nameOrig") == F.col("account"), "left")
            .groupBy("type").agg(*figures(fraud, "frauds", "fraud_amount_stopped"),
                                 *figures(~fraud, "honest", "honest_amount_stopped")))


# DuckDB SQL stating the simulation over a view ``txn_topic``.
BLOCK_SIMULATION_SQL = f"""
WITH a AS ({ALL_ALERTS_SQL}),
b AS (SELECT account, min(event_time) AS blocked_at
      FROM (SELECT account_orig AS account, event_time FROM a UNION ALL SELECT account_dest, event_time FROM a)
      WHERE account != '' GROUP BY account),
t AS (SELECT d."type", coalesce(amount, 0) AS amount, coalesce(isFraud = 1, FALSE) AS fraud,
             coalesce(event_time > blocked_at, FALSE) AS stopped
      FROM ({DEDUPLICATE_TRANSACTIONS_SQL}) d LEFT JOIN b ON nameOrig = account WHERE event_time IS NOT NULL)
SELECT "type", count(*) FILTER (fraud) AS frauds, count(*) FILTER (fraud AND stopped) AS frauds_stopped,
       coalesce(sum(amount) FILTER (fraud AND stopped), 0)::DOUBLE AS fraud_amount_stopped,
       count(*) FILTER (NOT fraud) AS honest, count(*) FILTER (NOT fraud AND stopped) AS honest_stopped,
       coalesce(sum(amount) FILTER (NOT fraud AND stopped), 0)::DOUBLE AS honest_amount_stopped
FROM t GROUP BY "type"
"""
