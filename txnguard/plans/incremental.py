"""Keep the alerts of the whole topic up to date while reading only new records.

Each run lands its records, typed, by hour of event time. Then it looks again only at
what these records can change: their own high-amount alerts, the sliding windows
that hold them, and the transfer/cash-out pairs that they complete. Records of
earlier runs are read for the accounts and hours concerned only.

Every alert in the table has a ``source``: the record, pair or window that raised it.
New verdicts replace the alerts of the same source. An alert that stays
the same keeps its detection time; one that a late record takes back is marked as
withdrawn. The table is laid out by hour, and a run rewrites only hours it touches.
A repeated run replaces its own records and comes to the same verdicts, so it changes
nothing, also if later runs have been done since.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard import schemas, session
from txnguard.functions import timecols
from txnguard.operators import rules, windows
from txnguard.plans.batch import RULE_INPUT
from txnguard.sinks.targets import read_written
from txnguard.sources import topic

_HOUR_US = 3600 * 1_000_000
_NO_HOUR = -1  # of records without an event time, which only the high-amount rule sees
_RECORD = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                        *[schemas.TRANSACTION[c] for c in RULE_INPUT],
                        T.StructField("hour", T.LongType()), T.StructField("run", T.StringType())])
_LEDGER = T.StructType([*schemas.ALERT.fields, T.StructField("source", T.StringType()),
                        T.StructField("withdrawn", T.BooleanType()), T.StructField("hour", T.LongType())])


def _hour(time: str) -> Column:
    return F.coalesce(timecols.bucket_of(F.col(time), _HOUR_US), F.lit(_NO_HOUR))


def _source(rule: str | Column, *parts: str | Column) -> Column:
    return F.concat_ws("|", F.lit(rule) if isinstance(rule, str) else rule, *parts)


def _verdicts(fresh: DataFrame, earlier: DataFrame) -> DataFrame:
    """What the four rules say about everything that ``fresh`` records take part in, given ``earlier`` ones nearby.

    Alerts with ``source``, ``hour`` and ``alerted``; the latter is false for windows that do not alert,
    whose other columns are null.
    """
    place = ("partition", "offset")
    high = (rules.high_amount(fresh, extra=place)
            .select(*schemas.ALERT_FIELDS, _source(rules.HIGH_AMOUNT, *place).alias("source"), _hour("event_time").alias("hour"),
                    F.lit(True).alias("alerted")))

    # A new pair has a new transfer and any cash-out, or an earlier transfer and a new cash-out.
    mixed = [fresh.unionByName(earlier.where("type = 'CASH_OUT'")),
             earlier.where("type = 'TRANSFER'").unionByName(fresh.where("type = 'CASH_OUT'"))]
    pairs = reduce(DataFrame.unionByName, [rules.transfer_cashout(txns, extra=place) for txns in mixed]).select(
        *schemas.ALERT_FIELDS, _source(rules.TYPE_PATTERN, "t_partition", "t_offset", "c_partition", "c_offset").alias("source"),
        _hour("event_time").alias("hour"), F.lit(True).alias("alerted"))

    accounts = fresh.select(F.col("nameOrig").alias("of_account")).distinct()
    theirs = earlier.join(accounts, F.col("nameOrig").eqNullSafe(F.col("of_account")), "left_semi")
    both = fresh.withColumn("fresh", F.lit(True)).unionByName(theirs.withColumn("fresh", F.lit(False)))
    # Only windows with earlier records can have an alert to take back.
    seen = windows.rule_windows(both, mark=F.col("fresh")).where("marked > 0 and (alerted or marked < txns)")
    # A null account adds nothing to the source; a named one adds its name behind a colon.
    window = _source(seen["rule"], F.unix_micros(seen["window_start"]).cast("string"), F.concat(F.lit(":"), seen["account"]))
    judged = seen.select(*windows.window_alerts(seen), window.alias("source"), _hour("window_start").alias("hour"), "alerted")
    # Of windows that don't alert, only the source matters.
    return high.unionByName(pairs).unionByName(judged.select(
        *[F.when(F.col("alerted"), F.col(c)).alias(c) for c in schemas.ALERT_FIELDS], "source", "hour", "alerted"))


def _same_alert() -> Column:
    """Whether an old and a new alert of one source agree, but for detection time and the order in which amounts were added up."""
    equal = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in schemas.ALERT_FIELDS if c not in ("amount", "detected_at")]
    old, new = F.col("old.amount"), F.col("new.amount")
    return reduce(Column.__and__, equal, old.eqNullSafe(new) | F.coalesce(F.abs(old - new) <= F.abs(old) * 1e-12, F.lit(False)))


def detect_new(records: DataFrame, root: str, run_id: str) -> None:
    """Bring the alerts under ``root`` up to date with newly arrived topic ``records``.

    ``run_id`` names the run; the same records must come under the same name when a run is repeated.
    No records change nothing.
    """
    spark = records.sparkSession
    decoded = topic.decode_values(records, keep=("partition", "offset"), fields=RULE_INPUT)
    (decoded.withColumn("hour", _hour("event_time")).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("hour").parquet(f"{root}/records/run={run_id}"))
    landed = read_written(spark, f"{root}/records", _RECORD)
    fresh = landed.where(F.col("run") == run_id)
    # One number per hour of event time, which the driver needs to name the folders to read.
    hours = {r.hour for r in fresh.select("hour").distinct().collect()}
    # Windows begin, and pairs end, within the hour before or after.
    near = sorted({h + d for h in hours - {_NO_HOUR} for d in (-1, 0, 1)} | (hours & {_NO_HOUR}))
    if not near:
        return
    earlier = landed.where((F.col("run") != run_id) & F.col("hour").isin(near))
    old = read_written(spark, f"{root}/alerts", _LEDGER).where(F.col("hour").isin(near)).alias("old")
    new = _verdicts(fresh, earlier).alias("new")
    keeps = F.col("new.source").isNull() | (F.col("new.alerted") & ~F.coalesce("old.withdrawn", F.lit(True)) & _same_alert())
    merged = (old.join(new, (F.col("old.source") == F.col("new.source")) & (F.col("old.hour") == F.col("new.hour")), "full_outer")
              # A window that never alerted needs no row.
              .where("old.source is not null or new.alerted")
              .withColumn("keeps", keeps)
              .select(*[F.when(F.col("keeps") | ~F.col("new.alerted"), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c)
                        for c in [*schemas.ALERT_FIELDS, "source"]],
                      F.when(F.col("keeps"), F.col("old.withdrawn")).otherwise(~F.col("new.alerted")).alias("withdrawn"),
                      F.coalesce("old.hour", "new.hour").alias("hour")))
    # The table can't be overwritten while it is read.
    path = session.scratch_path(spark, "alerts")
    merged.write.parquet(path)
    (spark.read.schema(_LEDGER).parquet(path).repartition("hour", F.pmod(F.xxhash64("source"), F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(f"{root}/alerts"))


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts of all records seen so far, in the in-flight alert shape."""
    return read_written(spark, f"{root}/alerts", _LEDGER).where("not withdrawn").select(*schemas.ALERT_FIELDS)


def arrival_slices(records: DataFrame, runs: int) -> list[DataFrame]:
    """``records`` cut into ``runs`` equal spans of arrival time, as a schedule would find them."""
    first, last = records.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    if first is None:
        return []
    edges = [first + (last + 1 - first) * i // runs for i in range(runs + 1)]
    times = [F.timestamp_micros(F.lit(edge)) for edge in edges]
    return [records.where((F.col("timestamp") >= a) & (F.col("timestamp") < b)) for a, b in zip(times, times[1:])]
