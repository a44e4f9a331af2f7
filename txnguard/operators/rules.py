"""The four fraud rules and their union.

Each rule takes typed transactions (``transaction_id``, the eleven fields,
``event_time``) and returns alerts in the in-flight alert shape. The same
functions serve bounded tables and streams; for a stream, pass
``streaming=True``: sliding windows then use ``F.window`` under the
watermark, and row conditions are kept above the watermark (a filter
moved below it would let the rows it drops stop advancing event time).

Rules:

* HIGH_AMOUNT   - an outflow (TRANSFER or CASH_OUT) above a threshold.
* RAPID_FIRE    - more than three transactions of one account in a sliding
  one-minute window (slide 10 s); one alert per window.
* DRAIN_ACCOUNT - outflows of one account in a sliding ten-minute window
  (slide 1 min) exceeding 80 % of the largest opening balance among them.
* TYPE_PATTERN  - a TRANSFER whose recipient cashes out at least 90 % of it
  within five minutes; one alert per matching pair.

Sliding windows are epoch aligned and half open, as ``F.window`` builds
them. Overlapping windows raise separate, possibly identical, alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard import schemas
from txnguard.functions import timecols
from txnguard.sources.topic import DECODED_RECORDS_SQL

OUTFLOW_TYPES = ["TRANSFER", "CASH_OUT"]

HIGH_AMOUNT = "HIGH_AMOUNT"
RAPID_FIRE = "RAPID_FIRE"
DRAIN_ACCOUNT = "DRAIN_ACCOUNT"
TYPE_PATTERN = "TYPE_PATTERN"
RULES = [HIGH_AMOUNT, RAPID_FIRE, DRAIN_ACCOUNT, TYPE_PATTERN]

# The transaction fields each rule reads.
RULE_INPUTS = {
    HIGH_AMOUNT: ["transaction_id", "type", "amount", "nameOrig", "nameDest", "event_time"],
    RAPID_FIRE: ["transaction_id", "amount", "nameOrig", "event_time"],
    DRAIN_ACCOUNT: ["transaction_id", "type", "amount", "nameOrig", "oldbalanceOrg", "event_time"],
    TYPE_PATTERN: ["transaction_id", "type", "amount", "nameOrig", "nameDest", "event_time"],
}


def _detected(detected_at: Column | None) -> Column:
    return F.current_timestamp() if detected_at is None else detected_at


def _alert(transaction_id, account_orig, account_dest, txn_type, amount, rule, risk_score,
           event_time, detected_at) -> list[Column]:
    return [
        transaction_id.cast("string").alias("transaction_id"),
        account_orig.cast("string").alias("account_orig"),
        account_dest.cast("string").alias("account_dest"),
        txn_type.cast("string").alias("txn_type"),
        amount.cast("double").alias("amount"),
        F.lit(rule).alias("rule_triggered"),
        risk_score.cast("double").alias("risk_score"),
        event_time.cast("timestamp").alias("event_time"),
        detected_at.alias("detected_at"),
    ]


_STRETCH = 64  # windows' lengths in which an account's panes are handled together

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def duration_seconds(text: str) -> int:
    """Whole seconds of a duration such as '60 seconds' or '10 minutes'."""
    amount, unit = text.split()
    return int(amount) * _UNIT_SECONDS[unit.rstrip("s")]


def sliding_panes(txns: DataFrame, size: str, slide: str, partial: list[Column],
                  final: dict[str, str]) -> DataFrame | None:
    """Aggregate per account over sliding windows by way of panes.

    A window of ``size`` starting at every multiple of ``slide`` is the union
    of ``size / slide`` consecutive panes of length ``slide``. Rows are first
    aggregated per account and pane (``partial``), so that many rows of one
    account in one pane collapse. ``final`` names these columns and says how
    a window combines them: ``sum`` or ``max``.
    The result has ``nameOrig`` and ``_ws``, the window's start in panes.
    Returns None when ``size`` is not a multiple of ``slide``.

    Panes, not windows, are shuffled and sorted. Each account's panes are cut
    into stretches of time, so a busy account is no single group. Beside its own
    panes, a stretch gets those of the next one that its last windows reach. A pane
    yields the windows in which it is the first, with the panes that follow it.
    """
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    if size_s % slide_s:
        return None
    span = size_s // slide_s
    length = _STRETCH * span
    pane = timecols.bucket_of(F.col("event_time"), slide_s * 1_000_000)
    per_pane = (txns.where(F.col("event_time").isNotNull())
                .groupBy("nameOrig", pane.alias("_pane")).agg(*partial))
    stretches = F.array_distinct(F.array(*(timecols.floor_div(F.col("_pane") - back, length) for back in (0, span - 1))))
    account = Window.partitionBy("nameOrig", "_stretch").orderBy("_pane")
    ahead = per_pane.withColumn("_stretch", F.explode(stretches)).select(
        "nameOrig",
        F.greatest(F.lag("_pane").over(account) + 1, F.col("_pane") - (span - 1), F.col("_stretch") * length).alias("_from"),
        F.least(F.col("_pane"), (F.col("_stretch") + 1) * length - 1).alias("_to"),
        F.collect_list(F.struct("_pane", *final)).over(account.rangeBetween(0, span - 1)).alias("_ahead"))
    inside = (ahead.where("_from <= _to").withColumn("_ws", F.explode(F.sequence("_from", "_to")))
              .select("nameOrig", "_ws", F.filter("_ahead", lambda p: p["_pane"] < F.col("_ws") + span).alias("_inside")))

    def combined(name: str, how: str) -> Column:
        values = F.col("_inside")[name]
        if how == "max":
            return F.array_max(values)
        nothing = F.lit(None).cast(per_pane.schema[name].dataType)
        return F.aggregate(values, nothing, lambda total, value: F.coalesce(total + value, total, value))

    return inside.select("nameOrig", "_ws", *(combined(name, how).alias(name) for name, how in final.items()))


def keep_where(df: DataFrame, condition: Column, streaming: bool = False) -> DataFrame:
    """Rows meeting ``condition``.

    In a stream the condition is first computed as a generated column: the
    optimizer cannot move a filter on a generated column below the generator,
    so the filter stays above the watermark, which thus keeps seeing every
    row and keeps event time moving for all rules.
    """
    if not streaming:
        return df.where(condition)
    flagged = df.select("*", F.explode(F.array(condition)).alias("_keep"))
    return flagged.where(F.col("_keep")).drop("_keep")


def is_outflow(type_col: Column | None = None) -> Column:
    """Type is exactly TRANSFER or CASH_OUT (case and spaces count)."""
    return (F.col("type") if type_col is None else type_col).isin(OUTFLOW_TYPES)


def high_amount(txns: DataFrame, threshold: float = 200000.0, score_divisor: float = 2000.0,
                detected_at: Column | None = None, streaming: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """One alert per outflow whose amount is strictly above ``threshold``.

    The score is ``amount / score_divisor`` capped at 100; a null amount
    never alerts. Stateless, so late records alert too. Alerts also get the
    columns ``extra`` of their transaction.
    """
    hits = keep_where(txns, is_outflow() & (F.col("amount") > F.lit(threshold)), streaming)
    return hits.select(*_alert(
        F.col("transaction_id"), F.col("nameOrig"), F.col("nameDest"), F.col("type"),
        F.col("amount"), HIGH_AMOUNT,
        F.least(F.lit(100.0), F.col("amount") / F.lit(score_divisor)),
        F.col("event_time"), _detected(detected_at)), *extra)


def rapid_fire(txns: DataFrame, size: str = "60 seconds", slide: str = "10 seconds",
               max_count: int = 3, points_per_txn: float = 20.0,
               detected_at: Column | None = None, streaming: bool = False) -> DataFrame:
    """One alert per account and sliding window holding more than ``max_count`` rows.

    Every type counts. The alert carries the window's largest id (string
    order), summed amount, latest event time and ``count * points`` capped
    at 100. Rows without an event time belong to no window. Bounded input
    is aggregated by panes; a stream uses ``F.window`` under its watermark.
    """
    windows = None
    if not streaming:
        windows = sliding_panes(
            txns, size, slide,
            [F.count(F.lit(1)).alias("n"), F.max("transaction_id").alias("max_id"),
             F.sum("amount").alias("total"), F.max("event_time").alias("last_time")],
            {"n": "sum", "max_id": "max", "total": "sum", "last_time": "max"})
    if windows is None:
        windows = (txns
                   .groupBy(F.col("nameOrig"), F.window("event_time", size, slide))
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.max("transaction_id").alias("max_id"),
                        F.sum("amount").alias("total"),
                        F.max("event_time").alias("last_time")))
    hits = windows.where(F.col("n") > F.lit(max_count))
    return hits.select(*_alert(
        F.col("max_id"), F.col("nameOrig"), F.lit(""), F.lit("MULTI"), F.col("total"),
        RAPID_FIRE, F.least(F.lit(100.0), F.col("n").cast("double") * F.lit(points_per_txn)),
        F.col("last_time"), _detected(detected_at)))


def drain_account(txns: DataFrame, size: str = "10 minutes", slide: str = "1 minute",
                  ratio: float = 0.8, score: float = 90.0, detected_at: Column | None = None,
                  streaming: bool = False) -> DataFrame:
    """One alert per account and sliding window whose outflows drain the balance.

    Over outflows only: the largest opening balance B among them must be
    positive and their summed amount above ``B * ratio``. Nulls are skipped.
    """
    source = keep_where(txns, is_outflow(), streaming)
    n_out = F.count(F.lit(1)).alias("n_out")
    windows = None
    if not streaming:
        windows = sliding_panes(
            source, size, slide,
            [n_out, F.max("transaction_id").alias("max_id"), F.sum("amount").alias("total"),
             F.max("oldbalanceOrg").alias("balance"), F.max("event_time").alias("last_time")],
            {"n_out": "sum", "max_id": "max", "total": "sum", "balance": "max", "last_time": "max"})
    if windows is None:
        windows = (source
                   .groupBy(F.col("nameOrig"), F.window("event_time", size, slide))
                   .agg(n_out,
                        F.max("transaction_id").alias("max_id"),
                        F.sum("amount").alias("total"),
                        F.max("oldbalanceOrg").alias("balance"),
                        F.max("event_time").alias("last_time")))
    hits = windows.where((F.col("n_out") > 0) & (F.col("balance") > F.lit(0.0))
                         & (F.col("total") > F.col("balance") * F.lit(ratio)))
    return hits.select(*_alert(
        F.col("max_id"), F.col("nameOrig"), F.lit(""), F.lit("MULTI"), F.col("total"),
        DRAIN_ACCOUNT, F.lit(score), F.col("last_time"), _detected(detected_at)))


def transfer_cashout_pairs(txns: DataFrame, within_seconds: int = 300, min_ratio: float = 0.9,
                           extra: tuple[str, ...] = (), streaming: bool = False) -> DataFrame:
    """Pairs of a TRANSFER and a CASH_OUT by its recipient within the horizon.

    The cash-out's time lies in [transfer time, transfer time + horizon],
    both ends included, and its amount is at least ``min_ratio`` times the
    transfer's. To keep a busy recipient from forming one huge join group,
    the equi-key adds a time bucket as long as the horizon: a cash-out in
    bucket b can only pair with transfers of bucket b or b - 1, so each
    transfer is offered to both buckets and each pair is found exactly once.

    Columns: ``t_*`` for the transfer, ``c_*`` for the cash-out, over
    transaction_id, nameOrig, nameDest, amount, event_time and ``extra``.
    """
    bucket_us = within_seconds * 1_000_000
    cols = ["transaction_id", "nameOrig", "nameDest", "amount", "event_time", *extra]
    transfers = (keep_where(txns, (F.col("type") == F.lit("TRANSFER")) & F.col("nameDest").isNotNull()
                            & F.col("event_time").isNotNull() & F.col("amount").isNotNull(), streaming)
                 .select(*[F.col(c).alias(f"t_{c}") for c in cols])
                 .withColumn("_b", F.explode(F.array(
                     timecols.bucket_of(F.col("t_event_time"), bucket_us),
                     timecols.bucket_of(F.col("t_event_time"), bucket_us) + 1))))
    cashouts = (keep_where(txns, (F.col("type") == F.lit("CASH_OUT")) & F.col("nameOrig").isNotNull()
                           & F.col("event_time").isNotNull() & F.col("amount").isNotNull(), streaming)
                .select(*[F.col(c).alias(f"c_{c}") for c in cols])
                .withColumn("_b", timecols.bucket_of(F.col("c_event_time"), bucket_us)))
    cond = ((F.col("t_nameDest") == F.col("c_nameOrig"))
            & (transfers["_b"] == cashouts["_b"])
            & (F.col("c_event_time") >= F.col("t_event_time"))
            & (F.col("c_event_time") <= F.col("t_event_time") + F.expr(f"INTERVAL {within_seconds} SECONDS"))
            & (F.col("c_amount") >= F.col("t_amount") * F.lit(min_ratio)))
    return transfers.join(cashouts, cond, "inner").drop("_b")


def transfer_cashout(txns: DataFrame, within_seconds: int = 300, min_ratio: float = 0.9,
                     score: float = 85.0, detected_at: Column | None = None, streaming: bool = False,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """One TYPE_PATTERN alert per transfer / cash-out pair.

    The alert carries the cash-out's id and time, the transfer's accounts
    and the two amounts added together. It also gets the columns ``extra`` of
    both, as ``t_*`` for the transfer and ``c_*`` for the cash-out.
    """
    pairs = transfer_cashout_pairs(txns, within_seconds, min_ratio, extra, streaming=streaming)
    return pairs.select(*_alert(
        F.col("c_transaction_id"), F.col("t_nameOrig"), F.col("t_nameDest"), F.lit("TRANSFER_CASHOUT"),
        F.col("t_amount") + F.col("c_amount"), TYPE_PATTERN, F.lit(score),
        F.col("c_event_time"), _detected(detected_at)), *[f"{side}_{c}" for side in "tc" for c in extra])


def all_alerts(txns: DataFrame, rules: list[str] | None = None, detected_at: Column | None = None,
               streaming: bool = False) -> DataFrame:
    """Bag union of the chosen rules' alerts (all four by default); no dedup, no order."""
    return all_alerts_over(lambda fields: txns, rules, detected_at, streaming)


def all_alerts_over(source, rules: list[str] | None = None, detected_at: Column | None = None,
                    streaming: bool = False) -> DataFrame:
    """Bag union of the chosen rules' alerts, each rule over ``source(fields)``.

    ``source`` maps the list of fields a rule reads (``RULE_INPUTS``) to
    transactions holding at least those fields, so a decoder can convert
    only what each rule uses.
    """
    chosen = RULES if rules is None else rules
    builders = {HIGH_AMOUNT: high_amount, RAPID_FIRE: rapid_fire,
                DRAIN_ACCOUNT: drain_account, TYPE_PATTERN: transfer_cashout}
    parts = []
    for rule in chosen:
        if rule not in builders:
            raise ValueError(f"unknown rule {rule}")
        parts.append(builders[rule](source(RULE_INPUTS[rule]), detected_at=detected_at, streaming=streaming))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*schemas.ALERT_FIELDS)


# DuckDB SQL stating each rule's alerts. ``rules_sql`` takes the SQL of the
# typed transactions (by default, the decoded records of a view
# ``txn_topic``). Sliding windows are enumerated with integer arithmetic: a
# time t lies in the windows starting at floor(t / slide) - j slides,
# j = 0 .. size/slide - 1. detected_at is the time of detection and has no
# fixed value.
_HIGH_AMOUNT_BODY = """
SELECT transaction_id, nameOrig AS account_orig, nameDest AS account_dest, "type" AS txn_type,
       amount, 'HIGH_AMOUNT' AS rule_triggered, least(100.0, amount / 2000.0) AS risk_score,
       event_time, CAST(NULL AS TIMESTAMP) AS detected_at
FROM d WHERE "type" IN ('TRANSFER', 'CASH_OUT') AND amount > 200000
"""

_RAPID_FIRE_BODY = """
, w AS (
  SELECT d.*, epoch_us(event_time) // 10000000 - j AS ws
  FROM d, range(6) r(j) WHERE event_time IS NOT NULL)
SELECT max(transaction_id) AS transaction_id, nameOrig AS account_orig, '' AS account_dest,
       'MULTI' AS txn_type, sum(amount) AS amount, 'RAPID_FIRE' AS rule_triggered,
       least(100.0, count(*) * 20.0) AS risk_score, max(event_time) AS event_time,
       CAST(NULL AS TIMESTAMP) AS detected_at
FROM w GROUP BY nameOrig, ws HAVING count(*) > 3
"""

_DRAIN_ACCOUNT_BODY = """
, w AS (
  SELECT d.*, epoch_us(event_time) // 60000000 - j AS ws
  FROM d, range(10) r(j)
  WHERE event_time IS NOT NULL AND "type" IN ('TRANSFER', 'CASH_OUT'))
SELECT max(transaction_id) AS transaction_id, nameOrig AS account_orig, '' AS account_dest,
       'MULTI' AS txn_type, sum(amount) AS amount, 'DRAIN_ACCOUNT' AS rule_triggered,
       90.0 AS risk_score, max(event_time) AS event_time, CAST(NULL AS TIMESTAMP) AS detected_at
FROM w GROUP BY nameOrig, ws
HAVING max(oldbalanceOrg) > 0 AND sum(amount) > max(oldbalanceOrg) * 0.8
"""

_TRANSFER_CASHOUT_BODY = """
SELECT c.transaction_id, t.nameOrig AS account_orig, t.nameDest AS account_dest,
       'TRANSFER_CASHOUT' AS txn_type, t.amount + c.amount AS amount, 'TYPE_PATTERN' AS rule_triggered,
       85.0 AS risk_score, c.event_time, CAST(NULL AS TIMESTAMP) AS detected_at
FROM d t JOIN d c ON t.nameDest = c.nameOrig
WHERE t."type" = 'TRANSFER' AND c."type" = 'CASH_OUT'
  AND c.event_time BETWEEN t.event_time AND t.event_time + INTERVAL 5 MINUTE
  AND c.amount >= t.amount * 0.9
"""


def rules_sql(source_sql: str = DECODED_RECORDS_SQL) -> dict[str, str]:
    """SQL of each rule, and of their union under ``ALL``, over ``source_sql``."""
    bodies = {HIGH_AMOUNT: _HIGH_AMOUNT_BODY, RAPID_FIRE: _RAPID_FIRE_BODY,
              DRAIN_ACCOUNT: _DRAIN_ACCOUNT_BODY, TYPE_PATTERN: _TRANSFER_CASHOUT_BODY}
    out = {rule: f"WITH d AS ({source_sql}) {body}" for rule, body in bodies.items()}
    out["ALL"] = " UNION ALL ".join(f"SELECT * FROM ({out[r]})" for r in RULES)
    return out


_TOPIC_RULES_SQL = rules_sql()
HIGH_AMOUNT_ALERTS_SQL = _TOPIC_RULES_SQL[HIGH_AMOUNT]
RAPID_FIRE_ALERTS_SQL = _TOPIC_RULES_SQL[RAPID_FIRE]
DRAIN_ACCOUNT_ALERTS_SQL = _TOPIC_RULES_SQL[DRAIN_ACCOUNT]
TRANSFER_CASHOUT_ALERTS_SQL = _TOPIC_RULES_SQL[TYPE_PATTERN]
ALL_ALERTS_SQL = _TOPIC_RULES_SQL["ALL"]
