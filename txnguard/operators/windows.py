"""Every window of the two sliding-window rules, with its figures and its verdict.

The rules themselves report only windows that alert. A reviewer who has to explain
an alert, or its absence, needs the others too; so does a job that has to take
an alert back because a late record changed its window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.operators import rules
from txnguard.sources.topic import DECODED_RECORDS_SQL


def _judged(txns: DataFrame, rule: str, size: str, slide: str, balance: Column, alerted: Column, mark: Column | None) -> DataFrame:
    marked = [] if mark is None else [F.count_if(mark).alias("marked")]
    windows = rules.sliding_panes(
        txns, size, slide,
        [F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("amount"), F.max(balance).alias("opening_balance"),
         F.max("transaction_id").alias("transaction_id"), F.max("event_time").alias("event_time"), *marked],
        {"txns": "sum", "amount": "sum", "opening_balance": "max", "transaction_id": "max", "event_time": "max",
         **({"marked": "sum"} if marked else {})})
    if windows is None:
        raise ValueError("a window must be a whole number of slides long")
    start = F.col("_ws") * rules.duration_seconds(slide)
    return windows.select(F.lit(rule).alias("rule"), F.col("nameOrig").alias("account"),
                          F.timestamp_seconds(start).alias("window_start"),
                          F.timestamp_seconds(start + rules.duration_seconds(size)).alias("window_end"),
                          "txns", "amount", "opening_balance", "transaction_id", "event_time",
                          F.coalesce(alerted, F.lit(False)).alias("alerted"), *(["marked"] if marked else []))


def rule_windows(txns: DataFrame, max_count: int = 3, ratio: float = 0.8, mark: Column | None = None) -> DataFrame:
    """One row per rule, account and window that holds a transaction the rule counts.

    RAPID_FIRE counts all transactions in 60-second windows that start every 10 seconds, DRAIN_ACCOUNT
    the outflows in 10-minute windows that start every minute. A window alerts when it holds more than
    ``max_count`` transactions, or when its outflows exceed ``ratio`` of the largest opening balance, if
    that is positive. Transactions without an event time are in no window; a null account is one account.
    With a condition ``mark``, the column ``marked`` tells how many of the transactions meet it.
    """
    rapid = _judged(txns, rules.RAPID_FIRE, "60 seconds", "10 seconds", F.lit(None).cast("double"), F.col("txns") > max_count, mark)
    drain = _judged(txns.where(rules.is_outflow()), rules.DRAIN_ACCOUNT, "10 minutes", "1 minute", F.col("oldbalanceOrg"),
                    (F.col("opening_balance") > 0) & (F.col("amount") > F.col("opening_balance") * F.lit(ratio)), mark)
    return rapid.unionByName(drain)


def window_alerts(windows: DataFrame, points_per_txn: float = 20.0, drain_score: float = 90.0) -> list[Column]:
    """The columns of the alert that each row of ``windows`` stands for, if it alerts."""
    rapid = F.least(F.lit(100.0), windows["txns"].cast("double") * F.lit(points_per_txn))
    score = F.when(windows["rule"] == rules.RAPID_FIRE, rapid).otherwise(F.lit(drain_score))
    return [windows["transaction_id"], windows["account"].alias("account_orig"), F.lit("").alias("account_dest"),
            F.lit("MULTI").alias("txn_type"), windows["amount"], windows["rule"].alias("rule_triggered"),
            score.alias("risk_score"), windows["event_time"], F.current_timestamp().alias("detected_at")]


# DuckDB SQL stating every window over a view ``txn_topic``.
def _windows_sql(rule: str, size: int, slide: int, rows: str, balance: str, alerted: str) -> str:
    return f"""
SELECT '{rule}' AS "rule", nameOrig AS account, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + {size}) * 1000000) AS window_end, count(*) AS txns, sum(amount) AS amount,
       max({balance}) AS opening_balance, max(transaction_id) AS transaction_id, max(event_time) AS event_time,
       coalesce({alerted}, FALSE) AS alerted
FROM (SELECT *, unnest(generate_series(epoch_us(event_time) // {slide * 1000000} * {slide} - {size - slide},
                                       epoch_us(event_time) // {slide * 1000000} * {slide}, {slide})) AS ws
      FROM ({DECODED_RECORDS_SQL}) WHERE event_time IS NOT NULL AND {rows})
GROUP BY nameOrig, ws"""


RULE_WINDOWS_SQL = (
    _windows_sql("RAPID_FIRE", 60, 10, "TRUE", "CAST(NULL AS DOUBLE)", "count(*) > 3") + "\nUNION ALL"
    + _windows_sql("DRAIN_ACCOUNT", 600, 60, "\"type\" IN ('TRANSFER', 'CASH_OUT')", "oldbalanceOrg",
                   "max(oldbalanceOrg) > 0 AND sum(amount) > max(oldbalanceOrg) * 0.8::DOUBLE"))
