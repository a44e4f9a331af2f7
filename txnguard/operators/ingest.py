"""Ingest of export rows: ids, event times and topic records.

Validated export rows become transactions: each gets an id and an event
time (the simulation start plus ``step`` hours), and is encoded as a keyed
JSON record for the transactions topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard import schemas
from txnguard.functions import ids, timecols
from txnguard.operators import records


def with_transaction_id(rows: DataFrame, run_key: str | None = None) -> DataFrame:
    """Add ``transaction_id``: a UUID unique to each row, fixed for this run.

    Rows must carry their source position (``_file``, ``_row``), which the
    export readers keep; repeated rows thus get different ids.
    """
    key = run_key or ids.new_run_key()
    return rows.withColumn("transaction_id", ids.uuid_from_position(key, F.col("_file"), F.col("_row")))


def with_event_time(rows: DataFrame, base: str = timecols.SIMULATION_START) -> DataFrame:
    return rows.withColumn("event_time", timecols.event_time_from_step(F.col("step"), base))


def to_transactions(valid_with_position: DataFrame, run_key: str | None = None) -> DataFrame:
    """Validated export rows as transactions in topic field order (position kept)."""
    out = with_event_time(with_transaction_id(valid_with_position, run_key))
    return out.select(*schemas.TRANSACTION_FIELDS, "_file", "_row")


def replay_records(txns: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Topic records for transactions: key and JSON value as text, beside the fields and the columns ``extra``."""
    return txns.select(
        F.col("nameOrig").alias("key"),
        records.transaction_json(txns).alias("value"),
        *schemas.TRANSACTION_FIELDS, *extra)


def publish_order(recs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Arrange records so each account's records are written in event-time order.

    Records of an account land in one task (a Kafka partition keeps order
    per key) and are sorted there by event time.
    """
    spread = recs.repartition(partitions, "key") if partitions else recs.repartition("key")
    return spread.sortWithinPartitions("key", "event_time")


def time_slices(recs: DataFrame, slice_hours: int) -> list[tuple[int, int]]:
    """Bounds, in epoch microseconds, of the event-time slices holding records.

    One (start, end) pair per slice of ``slice_hours`` with at least one
    record, oldest first; the list grows with the time span, not the rows.
    Records without an event time form no slice.
    """
    size = slice_hours * 3600 * 1_000_000
    starts = (recs.where(F.col("event_time").isNotNull())
              .select((timecols.bucket_of(F.col("event_time"), size) * F.lit(size)).alias("s"))
              .distinct().orderBy("s").collect())
    return [(r.s, r.s + size) for r in starts]


def in_slice(recs: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """The records of one slice; comparing with instants lets a stored table skip the files of others."""
    start, end = (F.timestamp_micros(F.lit(us)) for us in (start_us, end_us))
    return recs.where((F.col("event_time") >= start) & (F.col("event_time") < end))


def slice_length(recs: DataFrame, most: int) -> int | None:
    """Hours per slice so that a steady account has at most about ``most`` records in one; None if no account has more in all."""
    busiest = recs.groupBy("key").count().agg(F.max("count")).first()[0] or 0
    if busiest <= most:
        return None
    first, last = recs.agg(F.min(F.unix_micros("event_time")), F.max(F.unix_micros("event_time"))).first()
    if first is None:
        return None
    return max((last - first) // 3_600_000_000 * most // busiest, 1)
