"""A per-minute metrics table kept exact under late records.

Append-only windowed metrics drop records that arrive after their minute
closed. Here each batch is added up per minute and type, and these partial sums are
kept. Every UTC hour that the batch touches is then put together anew from the
partial sums of all batches, and replaces that hour's rows in the metrics table. Hence:

* the table equals the metrics over all records seen, late ones included;
* it does not depend on how records were cut into batches;
* a batch reads its own records once, and of earlier ones only the sums of the hours
  that it touches, whose folders it names;
* repeating a batch changes nothing: its sums are stored under a fingerprint of its
  records' offsets, also when it comes under a new batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnguard import schemas
from txnguard.functions import timecols
from txnguard.operators import metrics
from txnguard.sinks.targets import read_written
from txnguard.sources import topic

_HOUR_US = 3600 * 1_000_000
_SUMS = T.StructType([*schemas.METRICS.fields, T.StructField("hour_id", T.LongType())])


def _fingerprint(batch_records: DataFrame) -> str:
    """A name for the records of a batch, whatever their order."""
    place = F.xxhash64("partition", "offset")
    n, mixed = batch_records.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(place), F.lit(0))).first()
    return f"{n}-{mixed & (1 << 64) - 1:016x}"


def merge_batch(batch_records: DataFrame, sums_path: str, metrics_path: str) -> None:
    """Merge one batch of topic records into the metrics table at ``metrics_path``."""
    spark = batch_records.sparkSession
    own = f"{sums_path}/batch={_fingerprint(batch_records)}"
    hour = timecols.bucket_of(F.col("window_start"), _HOUR_US).alias("hour_id")
    sums = metrics.transaction_metrics(topic.decode_values(batch_records, keep=(), fields=metrics.METRICS_INPUT)).select("*", hour)
    # An hour holds at most 60 minutes times the type values: one file each.
    sums.repartition("hour_id").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("hour_id").parquet(own)
    hours = [r.hour_id for r in spark.read.schema(_SUMS).parquet(own).select("hour_id").distinct().collect()]
    if not hours:  # no record with an event time
        return
    (spark.read.schema(_SUMS).parquet(sums_path).where(F.col("hour_id").isin(hours))
     .groupBy("hour_id", "window_start", "window_end", "txn_type")
     .agg(F.sum("txn_count").alias("txn_count"), F.sum("total_amount").alias("total_amount"), F.sum("fraud_count").alias("fraud_count"))
     .repartition("hour_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour_id").parquet(metrics_path))


# DuckDB SQL stating the table after every record of a view ``txn_topic`` has
# been merged: the per-minute metrics over all records, late ones included.
UPSERTED_METRICS_SQL = metrics.TRANSACTION_METRICS_SQL


def read_metrics(spark, metrics_path: str) -> DataFrame:
    """The metrics table; empty as long as no record with an event time has come."""
    return read_written(spark, metrics_path, _SUMS).select(*schemas.METRICS_FIELDS)


def start_upsert(records_stream: DataFrame, sums_path: str, metrics_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Run ``merge_batch`` for every micro-batch of the topic."""
    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, sums_path, metrics_path)

    writer = (records_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(each).trigger(**(trigger or {"availableNow": True})))
    return writer.start()
