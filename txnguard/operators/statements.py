"""Account statements: every movement of an account in order, with breaks in its recorded balance.

A record is an entry of its payer and one of its payee. So that a busy account
doesn't fill one task, its entries are numbered per hour, and each hour then starts
where the one before it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnguard.functions import timecols
from txnguard.operators.delivery import DEDUPLICATE_TRANSACTIONS_SQL

# The transaction fields that statements are made of.
STATEMENT_INPUT = ["transaction_id", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
                   "nameDest", "oldbalanceDest", "newbalanceDest", "event_time"]
_ORDER = ["event_time", "timestamp", "partition", "offset", "side"]


def entries(txns: DataFrame) -> DataFrame:
    """One row per record and side that names an account: payers are side 0, payees side 1."""
    def side(number: int, role: str, account: str, opening: str, closing: str):
        return F.struct(F.lit(number).alias("side"), F.lit(role).alias("role"), F.col(account).alias("account"),
                        F.col(opening).alias("opening"), F.col(closing).alias("closing"))

    sides = F.array(side(0, "payer", "nameOrig", "oldbalanceOrg", "newbalanceOrig"),
                    side(1, "payee", "nameDest", "oldbalanceDest", "newbalanceDest"))
    return (txns.where("event_time is not null")
            .select("partition", "offset", "timestamp", "event_time", "type", "amount", F.inline(sides))
            .where("account is not null"))


def account_statements(txns: DataFrame, range_hours: int = 1) -> DataFrame:
    """Every account's entries, numbered from 1 in order of event time, then of writing, the payer's first.

    ``txns`` holds each transaction once; those without an event time are in no statement. ``balance_break`` is
    the opening balance minus the closing balance of the account's entry before, null where either is missing.
    ``range_hours`` changes how the work is divided, not the result.
    """
    span = timecols.bucket_of(F.col("event_time"), range_hours * 3600 * 1_000_000)
    rows = entries(txns).withColumn("span", span)
    spans = rows.groupBy("account", "span").agg(F.count(F.lit(1)).alias("entries"),
                                                F.max_by("closing", F.struct(*_ORDER)).alias("last_closing"))
    by_span = Window.partitionBy("account").orderBy("span")
    carried = spans.select("account", "span", F.lag("last_closing").over(by_span).alias("carried"),
                           (F.sum("entries").over(by_span) - F.col("entries")).alias("earlier"))

    inside = Window.partitionBy("account", "span").orderBy(*_ORDER)
    numbered = rows.select("*", F.row_number().over(inside).alias("place"), F.lag("closing").over(inside).alias("previous"))
    before = F.when(F.col("place") == 1, F.col("carried")).otherwise(F.col("previous"))
    return (numbered.join(carried, ["account", "span"])
            .select("account", (F.col("earlier") + F.col("place")).alias("entry"), "role", "partition", "offset", "event_time",
                    "type", "amount", "opening", "closing", (F.col("opening") - before).alias("balance_break")))


# DuckDB SQL stating the statements over a view ``txn_topic``.
ACCOUNT_STATEMENTS_SQL = f"""
WITH t AS (SELECT * FROM ({DEDUPLICATE_TRANSACTIONS_SQL}) WHERE event_time IS NOT NULL),
e AS (
  SELECT nameOrig AS account, 'payer' AS role, 0 AS side, oldbalanceOrg AS opening, newbalanceOrig AS closing, t.* FROM t
  UNION ALL
  SELECT nameDest, 'payee', 1, oldbalanceDest, newbalanceDest, t.* FROM t)
SELECT account, row_number() OVER w AS entry, role, "partition", "offset", event_time, "type", amount, opening, closing,
       opening - lag(closing) OVER w AS balance_break
FROM e WHERE account IS NOT NULL
WINDOW w AS (PARTITION BY account ORDER BY event_time, "timestamp", "partition", "offset", side)
"""
