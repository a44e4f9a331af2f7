"""What was known about payer and payee before each transaction: training data for fraud models.

Every figure covers only transactions with a strictly earlier event time, so a model
trained on it learns nothing that it could not know when it scores a payment.

Transactions are first added up per account and instant. Running totals are then
taken within ranges of ten minutes and carried from range to range, so a busy account
spreads over as many tasks as it has ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard.functions import timecols
from txnguard.operators.delivery import DEDUPLICATE_TRANSACTIONS_SQL

# The transaction fields that the training table is made of.
HISTORY_INPUT = ["transaction_id", "type", "amount", "nameOrig", "nameDest", "isFraud", "event_time"]

# The longest window of the alert rules.
RECENT_SECONDS = 600


def _sums(instants: DataFrame) -> list[str]:
    return [c for c in instants.columns if c not in ("account", "event_time")]


def _span(time: Column, seconds: int) -> Column:
    return timecols.bucket_of(time, seconds * 1_000_000)


def totals_before(instants: DataFrame, seconds: int = RECENT_SECONDS) -> DataFrame:
    """Per row of ``instants`` (one per account and event time): the sums of its figures over all earlier ones.

    Each figure ``x`` gives ``x_before``, null if there is no earlier instant; ``latest`` is the last earlier one.
    Null accounts count as one account.
    """
    names = _sums(instants)
    rows = instants.withColumn("span", _span(F.col("event_time"), seconds))
    spans = rows.groupBy("account", "span").agg(*[F.sum(c).alias(c) for c in names], F.max("event_time").alias("end"))
    earlier = Window.partitionBy("account").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(F.col("account").alias("of"), F.col("span").alias("of_span"), F.max("end").over(earlier).alias("end"),
                           *[F.sum(c).over(earlier).alias(f"{c}_carried") for c in names])

    inside = Window.partitionBy("account", "span").orderBy("event_time").rowsBetween(Window.unboundedPreceding, -1)
    running = rows.select("account", "event_time", "span", F.max("event_time").over(inside).alias("last"),
                          *[F.sum(c).over(inside).alias(f"{c}_inside") for c in names])

    def total(name: str) -> Column:
        carried_sum, inside_sum = F.col(f"{name}_carried"), F.col(f"{name}_inside")
        return F.coalesce(carried_sum + inside_sum, carried_sum, inside_sum).alias(f"{name}_before")

    return (running.join(carried, F.col("account").eqNullSafe(F.col("of")) & (F.col("span") == F.col("of_span")))
            .select("account", "event_time", F.coalesce("last", "end").alias("latest"), *[total(c) for c in names]))


def recent_totals(instants: DataFrame, seconds: int = RECENT_SECONDS) -> DataFrame:
    """Per row of ``instants``: the sums of its figures over earlier ones at most ``seconds`` older, as ``x_recent``.

    The last ``seconds`` before an instant are the start of its own range and the end of the range before. Each
    instant therefore also asks, from ``seconds`` earlier, for the sum up to that range's end. Both parts are
    running sums, so the cost doesn't grow with the number of instants that a window holds.
    """
    names = _sums(instants)
    asked = F.timestamp_micros(F.unix_micros("event_time") - seconds * 1_000_000)
    points = (instants.select("account", "event_time", F.col("event_time").alias("at"), F.lit(False).alias("asks"), *names)
              .unionByName(instants.select("account", "event_time", asked.alias("at"), F.lit(True).alias("asks"),
                                           *[F.lit(None).cast(instants.schema[c].dataType).alias(c) for c in names]))
              .withColumn("span", _span(F.col("at"), seconds)))
    from_start = Window.partitionBy("account", "span").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    to_end = Window.partitionBy("account", "span").orderBy(F.unix_micros("at").desc()).rangeBetween(Window.unboundedPreceding, 0)
    parts = points.select("account", "event_time", *[
        F.when(F.col("asks"), F.sum(c).over(to_end)).otherwise(F.sum(c).over(from_start)).alias(c) for c in names])
    return parts.groupBy("account", "event_time").agg(*[F.sum(c).alias(f"{c}_recent") for c in names])


def training_table(txns: DataFrame) -> DataFrame:
    """Each transaction beside the earlier activity of its payer and payee.

    ``txns`` holds each transaction once, in a form that is cheap to read several times; those without an event time
    are left out. Of the payer: ``payer_txns`` and ``payer_mean`` (number and mean amount of all earlier
    transactions), ``idle_ms`` since the latest, ``recent_txns`` and ``recent_amount`` of the last ten minutes. Of the
    payee: ``payee_payers``, how many accounts had paid it. ``new_payee``: this payer had never paid this payee.
    Null names count as one account, but not as a payer in ``payee_payers``.
    """
    timed = txns.where("event_time is not null")
    one = F.lit(1).cast("long")
    paid = (timed.groupBy(F.col("nameOrig").alias("account"), "event_time")
            .agg(F.count(F.lit(1)).alias("txns"), F.count("amount").alias("amounts"), F.sum("amount").alias("amount")))
    recent = recent_totals(paid.select("account", "event_time", "txns", "amount"))
    payers = (totals_before(paid).alias("all")
              .join(recent.alias("recent"), F.col("all.account").eqNullSafe(F.col("recent.account"))
                    & (F.col("all.event_time") == F.col("recent.event_time")))
              .select(F.col("all.account").alias("payer"), F.col("all.event_time").alias("paid_at"),
                      F.coalesce("txns_before", F.lit(0)).alias("payer_txns"),
                      F.when(F.col("amounts_before") > 0, F.col("amount_before") / F.col("amounts_before")).alias("payer_mean"),
                      timecols.millis_between(F.col("all.event_time"), F.col("latest")).alias("idle_ms"),
                      F.coalesce("txns_recent", F.lit(0)).alias("recent_txns"),
                      F.coalesce("amount_recent", F.lit(0.0)).alias("recent_amount")))

    # The first payment of each pair brings the payee a new payer.
    pairs = timed.groupBy(F.col("nameOrig").alias("first_payer"), F.col("nameDest").alias("first_payee")).agg(F.min("event_time").alias("first_at"))
    came = pairs.select(F.col("first_payee").alias("account"), F.col("first_at").alias("event_time"),
                        F.when(F.col("first_payer").isNotNull(), one).otherwise(0).alias("payers"))
    was_paid = timed.select(F.col("nameDest").alias("account"), "event_time", F.lit(0).cast("long").alias("payers"))
    received = came.unionByName(was_paid).groupBy("account", "event_time").agg(F.sum("payers").alias("payers"))
    payees = totals_before(received).select(F.col("account").alias("payee"), F.col("event_time").alias("received_at"),
                                            F.coalesce("payers_before", F.lit(0)).alias("payee_payers"))

    return (timed.join(payers, F.col("nameOrig").eqNullSafe(F.col("payer")) & (F.col("event_time") == F.col("paid_at")))
            .join(payees, F.col("nameDest").eqNullSafe(F.col("payee")) & (F.col("event_time") == F.col("received_at")))
            .join(pairs, F.col("nameOrig").eqNullSafe(F.col("first_payer")) & F.col("nameDest").eqNullSafe(F.col("first_payee")))
            .select("partition", "offset", "type", "amount", "isFraud", "payer_txns", "payer_mean", "idle_ms", "recent_txns",
                    "recent_amount", "payee_payers", (F.col("first_at") == F.col("event_time")).alias("new_payee")))


# DuckDB SQL stating the training table over a view ``txn_topic``.
TRAINING_TABLE_SQL = f"""
SELECT "partition", "offset", "type", amount, isFraud, count(*) OVER payer AS payer_txns, avg(amount) OVER payer AS payer_mean,
       CAST(floor((epoch_us(event_time) - epoch_us(max(event_time) OVER payer)) / 1000.0) AS BIGINT) AS idle_ms,
       count(*) OVER recent AS recent_txns, coalesce(sum(amount) OVER recent, 0) AS recent_amount,
       count(DISTINCT nameOrig) OVER (PARTITION BY nameDest ORDER BY event_time
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS payee_payers,
       min(event_time) OVER (PARTITION BY nameOrig, nameDest) = event_time AS new_payee
FROM ({DEDUPLICATE_TRANSACTIONS_SQL}) WHERE event_time IS NOT NULL
WINDOW payer AS (PARTITION BY nameOrig ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       recent AS (PARTITION BY nameOrig ORDER BY event_time RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
