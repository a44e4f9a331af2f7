"""Monitoring reports over the stored alert table.

Every report reads the whole table: identical alerts from overlapping
windows and rows stored twice all count. Amount sums are exact decimal
sums, so they count the same money once per rule and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard.functions import bands, timecols
from txnguard.operators import rules

SUM_TYPE = T.DecimalType(25, 2)
AVG_RISK_TYPE = T.DecimalType(5, 1)


def total_alerts(stored: DataFrame) -> DataFrame:
    """One row: the number of stored alerts (0 for an empty table)."""
    return stored.agg(F.count(F.lit(1)).alias("total_alerts"))


def alerts_by_rule(stored: DataFrame) -> DataFrame:
    """Alerts per rule value, compared exactly; rules without alerts have no row."""
    return (stored.groupBy(F.col("rule_triggered").alias("rule"))
            .agg(F.count(F.lit(1)).alias("alerts")))


def _rounded_mean(total, count, scale: int):
    """Exact mean of a decimal column rounded half up to ``scale`` decimals.

    Dividing the exact decimal sum by the count keeps at least 15 decimals,
    so rounding the quotient once more is exact for any realistic count.
    """
    return F.round(total / count.cast(T.DecimalType(20, 0)), scale)


def avg_risk_by_rule(stored: DataFrame) -> DataFrame:
    """Mean risk per rule to 1 decimal, highest first, ties by rule."""
    per_rule = (stored.groupBy(F.col("rule_triggered").alias("rule"))
                .agg(F.sum(F.col("risk_score").cast("decimal(18,2)")).alias("_sum"), F.count(F.lit(1)).alias("_n")))
    return (per_rule
            .select("rule", _rounded_mean(F.col("_sum"), F.col("_n"), 1).cast(AVG_RISK_TYPE).alias("avg_risk"))
            .orderBy(F.col("avg_risk").desc(), F.col("rule").asc()))


def total_alert_amount(stored: DataFrame) -> DataFrame:
    """One row: the exact sum of alert amounts (null for an empty table)."""
    return stored.agg(F.sum("amount").cast(SUM_TYPE).alias("total_amount"))


def rule_alert_count(stored: DataFrame, rule: str) -> DataFrame:
    """One row: the number of alerts of exactly ``rule`` (0 when none)."""
    return (stored.where(F.col("rule_triggered") == F.lit(rule))
            .agg(F.count(F.lit(1)).alias("alerts")))


def alerts_over_time(stored: DataFrame) -> DataFrame:
    """Alerts per minute of detection and rule, oldest first, ties by rule."""
    return (stored.groupBy(timecols.minute_of(F.col("detected_at")).alias("time"),
                           F.col("rule_triggered").alias("rule"))
            .agg(F.count(F.lit(1)).alias("alerts"))
            .orderBy("time", "rule"))


def top_alert_accounts(stored: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` paying accounts with the most alerts, ties to the smaller account."""
    return (stored.groupBy(F.col("account_orig").alias("account"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.sum("amount").cast(SUM_TYPE).alias("total_amount"),
                 F.max("risk_score").alias("max_risk"))
            .orderBy(F.col("alerts").desc(), F.col("account").asc())
            .limit(k))


def recent_alerts(stored: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most recently detected alerts, newest first, with full tie-breaks."""
    return (stored.select(F.col("detected_at").alias("time"), F.col("rule_triggered").alias("rule"),
                          "account_orig", "account_dest", "txn_type", "amount",
                          F.col("risk_score").alias("risk"))
            .orderBy(F.col("time").desc(), "rule", "account_orig", "account_dest", "txn_type", "amount", "risk")
            .limit(k))


def total_alerts_severity(stored: DataFrame) -> DataFrame:
    """The alert total with its colour band."""
    return total_alerts(stored).withColumn(
        "severity", bands.band(F.col("total_alerts"), bands.TOTAL_ALERT_BANDS, bands.TOTAL_ALERT_BASE))


def rule_risk_severity(stored: DataFrame) -> DataFrame:
    """Average risk per rule with its colour band, in the order of ``avg_risk_by_rule``."""
    return (avg_risk_by_rule(stored)
            .withColumn("severity", bands.band(F.col("avg_risk"), bands.RISK_BANDS, bands.RISK_BASE))
            .orderBy(F.col("avg_risk").desc(), F.col("rule").asc()))


def account_alert_summary(stored: DataFrame) -> DataFrame:
    """Per paying account: alerts by rule, exact amount sum, risk and time spans."""
    def rule_count(rule: str):
        return F.count(F.when(F.col("rule_triggered") == F.lit(rule), F.lit(1)))

    return (stored.groupBy(F.col("account_orig").alias("account"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 rule_count(rules.HIGH_AMOUNT).alias("high_amount"),
                 rule_count(rules.RAPID_FIRE).alias("rapid_fire"),
                 rule_count(rules.DRAIN_ACCOUNT).alias("drain_account"),
                 rule_count(rules.TYPE_PATTERN).alias("type_pattern"),
                 F.sum("amount").cast(SUM_TYPE).alias("total_amount"),
                 F.max("risk_score").alias("max_risk"),
                 F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event"),
                 F.max("detected_at").alias("last_detected")))


INCIDENT_COLUMNS = ["transaction_id", "account_orig", "account_dest", "txn_type", "amount",
                    "rule_triggered", "risk_score", "event_time"]


def distinct_alert_incidents(stored: DataFrame) -> DataFrame:
    """Collapse copies of one alert (same content, any id or detection time)."""
    return (stored.groupBy(*INCIDENT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("detected_at").alias("first_detected"),
                 F.max("detected_at").alias("last_detected")))


def detection_delay_by_rule(stored: DataFrame) -> DataFrame:
    """Per rule: how long after the event its alerts were made, in milliseconds."""
    delay = timecols.millis_between(F.col("detected_at"), F.col("event_time"))
    return (stored.select(F.col("rule_triggered").alias("rule"), delay.alias("delay"))
            .groupBy("rule")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.min("delay").alias("min_delay_ms"),
                 F.max("delay").alias("max_delay_ms"),
                 F.avg(F.col("delay").cast("double")).alias("avg_delay_ms"),
                 F.count(F.when(F.col("delay") > F.lit(60000), F.lit(1))).alias("over_minute")))


def top_accounts_per_rule(stored: DataFrame, k: int = 10) -> DataFrame:
    """Per rule, the ``k`` accounts with most alerts of that rule, ties by account.

    The rank filter lets Spark keep only the top rows of each rule inside
    every task before the shuffle, so a rule with many accounts never lands
    whole in one task.
    """
    per_pair = (stored.groupBy(F.col("rule_triggered").alias("rule"), F.col("account_orig").alias("account"))
                .agg(F.count(F.lit(1)).alias("alerts"), F.sum("amount").cast(SUM_TYPE).alias("total_amount")))
    order = Window.partitionBy("rule").orderBy(F.col("alerts").desc(), F.col("account").asc())
    return (per_pair.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= F.lit(k))
            .select("rule", F.col("rank").cast("int").alias("rank"), "account", "alerts", "total_amount"))


def rule_overlap_accounts(stored: DataFrame) -> DataFrame:
    """For every pair of distinct rule values, the accounts alerted by both.

    Pairs with no shared account are listed with 0. The pairs of rule values
    are formed by a join that spreads over tasks, however many there are.
    """
    account_rules = stored.select(F.col("account_orig").alias("account"),
                                  F.col("rule_triggered").alias("rule")).distinct()
    rule_list = account_rules.select("rule").distinct()
    a = account_rules.select("account", F.col("rule").alias("rule_a"))
    b = account_rules.select("account", F.col("rule").alias("rule_b"))
    shared = (a.join(b, "account").where(F.col("rule_a") < F.col("rule_b"))
              .groupBy("rule_a", "rule_b").agg(F.count(F.lit(1)).alias("accounts")))
    pairs = (rule_list.select(F.col("rule").alias("rule_a"))
             .join(rule_list.select(F.col("rule").alias("rule_b")), F.col("rule_a") < F.col("rule_b")))
    return (pairs.join(shared, ["rule_a", "rule_b"], "left")
            .select("rule_a", "rule_b", F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts")))


# DuckDB SQL stating each report over a view ``fraud_alerts``.
TOTAL_ALERTS_SQL = "SELECT count(*) AS total_alerts FROM fraud_alerts"

ALERTS_BY_RULE_SQL = "SELECT rule_triggered AS rule, count(*) AS alerts FROM fraud_alerts GROUP BY 1"

AVG_RISK_BY_RULE_SQL = """
SELECT rule_triggered AS rule,
       CAST(round(sum(risk_score)::DECIMAL(38, 2) / count(*), 1) AS DECIMAL(5, 1)) AS avg_risk
FROM fraud_alerts GROUP BY 1 ORDER BY avg_risk DESC, rule ASC
"""

TOTAL_ALERT_AMOUNT_SQL = "SELECT CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount FROM fraud_alerts"

HIGH_AMOUNT_ALERT_COUNT_SQL = "SELECT count(*) AS alerts FROM fraud_alerts WHERE rule_triggered = 'HIGH_AMOUNT'"

DRAIN_ACCOUNT_ALERT_COUNT_SQL = "SELECT count(*) AS alerts FROM fraud_alerts WHERE rule_triggered = 'DRAIN_ACCOUNT'"

ALERTS_OVER_TIME_SQL = """
SELECT date_trunc('minute', detected_at::TIMESTAMP) AS time, rule_triggered AS rule, count(*) AS alerts
FROM fraud_alerts GROUP BY 1, 2 ORDER BY 1, 2
"""

TOP_ALERT_ACCOUNTS_SQL = """
SELECT account_orig AS account, count(*) AS alerts, CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount,
       max(risk_score) AS max_risk
FROM fraud_alerts GROUP BY 1 ORDER BY alerts DESC, account ASC LIMIT 20
"""

RECENT_ALERTS_SQL = """
SELECT detected_at::TIMESTAMP AS time, rule_triggered AS rule, account_orig, account_dest, txn_type, amount,
       risk_score AS risk
FROM fraud_alerts
ORDER BY time DESC, rule, account_orig, account_dest, txn_type, amount, risk LIMIT 50
"""

TOTAL_ALERTS_SEVERITY_SQL = """
SELECT count(*) AS total_alerts,
       CASE WHEN count(*) >= 10000 THEN 'red' WHEN count(*) >= 1000 THEN 'yellow' ELSE 'green' END AS severity
FROM fraud_alerts
"""

RULE_RISK_SEVERITY_SQL = f"""
SELECT rule, avg_risk,
       CASE WHEN avg_risk >= 80 THEN 'red' WHEN avg_risk >= 50 THEN 'orange' ELSE 'green' END AS severity
FROM ({AVG_RISK_BY_RULE_SQL}) ORDER BY avg_risk DESC, rule ASC
"""

ACCOUNT_ALERT_SUMMARY_SQL = """
SELECT account_orig AS account, count(*) AS alerts,
       count(*) FILTER (WHERE rule_triggered = 'HIGH_AMOUNT') AS high_amount,
       count(*) FILTER (WHERE rule_triggered = 'RAPID_FIRE') AS rapid_fire,
       count(*) FILTER (WHERE rule_triggered = 'DRAIN_ACCOUNT') AS drain_account,
       count(*) FILTER (WHERE rule_triggered = 'TYPE_PATTERN') AS type_pattern,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount, max(risk_score) AS max_risk,
       min(event_time)::TIMESTAMP AS first_event, max(event_time)::TIMESTAMP AS last_event,
       max(detected_at)::TIMESTAMP AS last_detected
FROM fraud_alerts GROUP BY 1
"""

DISTINCT_ALERT_INCIDENTS_SQL = """
SELECT transaction_id, account_orig, account_dest, txn_type, amount, rule_triggered, risk_score,
       event_time::TIMESTAMP AS event_time, count(*) AS copies,
       min(detected_at)::TIMESTAMP AS first_detected, max(detected_at)::TIMESTAMP AS last_detected
FROM fraud_alerts GROUP BY transaction_id, account_orig, account_dest, txn_type, amount, rule_triggered,
         risk_score, event_time
"""

DETECTION_DELAY_BY_RULE_SQL = """
WITH d AS (
  SELECT rule_triggered AS rule,
         CAST(floor((epoch_us(detected_at) - epoch_us(event_time)) / 1000.0) AS BIGINT) AS delay
  FROM fraud_alerts)
SELECT rule, count(*) AS alerts, min(delay) AS min_delay_ms, max(delay) AS max_delay_ms,
       avg(delay)::DOUBLE AS avg_delay_ms, count(*) FILTER (WHERE delay > 60000) AS over_minute
FROM d GROUP BY rule
"""

TOP_ACCOUNTS_PER_RULE_SQL = """
WITH p AS (
  SELECT rule_triggered AS rule, account_orig AS account, count(*) AS alerts,
         CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount
  FROM fraud_alerts GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY rule ORDER BY alerts DESC, account ASC) AS rnk FROM p)
SELECT rule, CAST(rnk AS INTEGER) AS rank, account, alerts, total_amount FROM r WHERE rnk <= 10
"""

RULE_OVERLAP_ACCOUNTS_SQL = """
WITH ar AS (SELECT DISTINCT account_orig AS account, rule_triggered AS rule FROM fraud_alerts),
rs AS (SELECT DISTINCT rule FROM ar),
pairs AS (SELECT a.rule AS rule_a, b.rule AS rule_b FROM rs a JOIN rs b ON a.rule < b.rule),
shared AS (
  SELECT x.rule AS rule_a, y.rule AS rule_b, count(*) AS accounts
  FROM ar x JOIN ar y ON x.account = y.account AND x.rule < y.rule GROUP BY 1, 2)
SELECT p.rule_a, p.rule_b, coalesce(s.accounts, 0) AS accounts
FROM pairs p LEFT JOIN shared s ON p.rule_a = s.rule_a AND p.rule_b = s.rule_b
"""
