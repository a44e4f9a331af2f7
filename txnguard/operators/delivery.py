"""Delivery checks on the transactions topic: copies, duplicates, lateness.

Producers retry, so a transaction can reach the topic more than once; and a
partition can carry events behind later ones. These operators find both,
distributed over all tasks: no topic partition is ever handled by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnguard.functions import timecols
from txnguard.sources.topic import DECODED_RECORDS_SQL


def repeated_deliveries(decoded: DataFrame) -> DataFrame:
    """Transaction ids carried by two or more records.

    ``copies`` counts the records; ``first_partition`` / ``first_offset``
    name the copy with the earliest timestamp (ties: smaller partition, then
    offset); ``same_value`` tells whether all copies are byte-identical.
    Needs ``value`` next to the decoded columns.
    """
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (decoded.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"),
                 (F.min("value") == F.max("value")).alias("same_value"))
            .where(F.col("copies") > 1)
            .select("transaction_id", "copies",
                    F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset"),
                    "same_value"))


def deduplicate(decoded: DataFrame) -> DataFrame:
    """One record per transaction id: the copy with the earliest timestamp.

    Ties go to the smaller partition, then offset. Records without an id are
    all kept: each forms its own group, keyed by its partition and offset,
    so many of them never pile into one task. The choice is an aggregate,
    combined inside each task before the shuffle, so an id with very many
    copies stays cheap, and the topic is read once.
    """
    cols = decoded.columns
    order = ["timestamp", "partition", "offset"]
    rest = [c for c in cols if c not in order and c != "transaction_id"]
    no_id = F.col("transaction_id").isNull()
    kept = (decoded.groupBy("transaction_id",
                            F.when(no_id, F.col("partition")).alias("_np"),
                            F.when(no_id, F.col("offset")).alias("_no"))
            .agg(F.min(F.struct(*order, *rest)).alias("_k"))
            .select("transaction_id", *[F.col(f"_k.{c}").alias(c) for c in order + rest]))
    return kept.select(*cols)


def record_lags(decoded: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Every record with ``max_seen`` and ``_lag_us`` against earlier records of its partition.

    Within a partition, in offset order, ``max_seen`` is the largest event
    time among earlier records (null event times are skipped) and
    ``_lag_us`` is how far the record's event time lies behind it. The
    running maximum is computed in two levels so that no topic partition goes
    through a single task: offsets are cut into chunks of ``chunk``; a small
    table carries each chunk's maximum and the running maximum of earlier
    chunks, and each chunk then scans only its own rows.
    """
    rows = (decoded.select("partition", "offset", "transaction_id", "event_time")
            .withColumn("_chunk", timecols.floor_div(F.col("offset"), chunk)))
    chunk_max = rows.groupBy("partition", "_chunk").agg(F.max("event_time").alias("_cmax"))
    before = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select("partition", "_chunk", F.max("_cmax").over(before).alias("_prev"))
    within = Window.partitionBy("partition", "_chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_local", F.max("event_time").over(within)).join(prefix, ["partition", "_chunk"])
    max_seen = F.greatest(F.col("_local"), F.col("_prev"))
    return (scanned.withColumn("max_seen", max_seen)
            .withColumn("_lag_us", F.unix_micros("max_seen") - F.unix_micros("event_time"))
            .drop("_chunk", "_local", "_prev"))


def late_records(decoded: DataFrame, delay_seconds: int = 5, chunk: int = 100_000) -> DataFrame:
    """Records arriving more than ``delay_seconds`` behind their partition's event time.

    A record is late when its event time is more than the delay before the
    largest event time of earlier records in its partition (see
    ``record_lags``); records without an event time are never late.
    """
    lagged = record_lags(decoded, chunk)
    return (lagged.where(F.col("event_time").isNotNull() & (F.col("_lag_us") > F.lit(delay_seconds * 1_000_000)))
            .select("partition", "offset", "transaction_id", "event_time", "max_seen",
                    timecols.millis_between(F.col("max_seen"), F.col("event_time")).alias("lag_ms")))


# Candidate watermark delays, in seconds.
DELAYS = [5, 30, 60, 300, 3600]


def watermark_delay_sweep(decoded: DataFrame, delays: list[int] | None = None, chunk: int = 100_000) -> DataFrame:
    """For candidate watermark delays: how many records would arrive too late.

    One pass over the record lags with a conditional count per delay; the
    share is over records with an event time.
    """
    chosen = DELAYS if delays is None else delays
    lagged = record_lags(decoded, chunk).where(F.col("event_time").isNotNull())
    aggs = [F.count(F.lit(1)).alias("records")]
    aggs += [F.count(F.when(F.col("_lag_us") > F.lit(d * 1_000_000), F.lit(1))).alias(f"l{i}")
             for i, d in enumerate(chosen)]
    totals = lagged.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(d).cast("long").alias("delay_seconds"), F.col(f"l{i}").alias("late"))
                               for i, d in enumerate(chosen)]))
    return (totals.select(rows.alias("r"), "records")
            .select("r.delay_seconds", "records", F.col("r.late").alias("late_records"),
                    F.when(F.col("records") > 0, F.col("r.late") / F.col("records")).alias("late_share")))


# DuckDB SQL stating the delivery checks over a view ``txn_topic``.
REPEATED_DELIVERIES_SQL = f"""
WITH d AS (SELECT r.*, t.value FROM ({DECODED_RECORDS_SQL}) r
           JOIN txn_topic t ON r."partition" = t."partition" AND r."offset" = t."offset"),
g AS (
  SELECT transaction_id, count(*) AS copies,
         arg_min(struct_pack(p := "partition", o := "offset"), struct_pack(ts := "timestamp", p := "partition", o := "offset")) AS f,
         count(DISTINCT value) = 1 AS same_value
  FROM d WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
SELECT transaction_id, copies, f.p AS first_partition, f.o AS first_offset, same_value FROM g
"""

DEDUPLICATE_TRANSACTIONS_SQL = f"""
WITH d AS ({DECODED_RECORDS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp", "partition", "offset") AS rn
      FROM d WHERE transaction_id IS NOT NULL)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
UNION ALL
SELECT * FROM d WHERE transaction_id IS NULL
"""

WATERMARK_DELAY_SWEEP_SQL = f"""
WITH d AS ({DECODED_RECORDS_SQL}),
m AS (SELECT event_time,
             epoch_us(max(event_time) OVER (PARTITION BY "partition" ORDER BY "offset"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
               - epoch_us(event_time) AS lag_us
      FROM d),
t AS (SELECT unnest([5, 30, 60, 300, 3600])::BIGINT AS delay_seconds)
SELECT t.delay_seconds,
       (SELECT count(*) FROM m WHERE event_time IS NOT NULL) AS records,
       (SELECT count(*) FROM m WHERE event_time IS NOT NULL AND lag_us > t.delay_seconds * 1000000) AS late_records,
       (SELECT count(*) FROM m WHERE event_time IS NOT NULL AND lag_us > t.delay_seconds * 1000000)::DOUBLE
         / nullif((SELECT count(*) FROM m WHERE event_time IS NOT NULL), 0) AS late_share
FROM t
"""

WATERMARK_LATE_RECORDS_SQL = f"""
WITH d AS ({DECODED_RECORDS_SQL}),
m AS (SELECT "partition", "offset", transaction_id, event_time,
             max(event_time) OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
      FROM d)
SELECT "partition", "offset", transaction_id, event_time, max_seen,
       CAST(floor((epoch_us(max_seen) - epoch_us(event_time)) / 1000.0) AS BIGINT) AS lag_ms
FROM m WHERE event_time IS NOT NULL AND epoch_us(max_seen) - epoch_us(event_time) > 5000000
"""
