"""Replay the export to the transactions topic in bounded runs, each going on where the last one stopped.

The export is read, checked and numbered once. Where a run stopped is kept in a small
table beside the checked lines, with one row per run. A run finds its last line from the
numbers of valid lines in each block of the export, so no task ranks more than one
block. It stores its records before it publishes them, and its position after that; a
run that fails in between is repeated with the same lines and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnguard import schemas
from txnguard.functions import timecols
from txnguard.operators import ingest
from txnguard.sinks.targets import TableTarget, TopicTarget, read_written
from txnguard.sources import export

_POSITIONS = "last_line long, messages long, run int"
_RECORDS = "row_number long, key string, value string, run int"


def prepare(raw: DataFrame, root: str, quarantine_table: TableTarget) -> None:
    """Check and number the lines of an export, into ``root``; refused lines go to the quarantine, once.

    Valid lines get their transaction ids here, so a repeated run publishes the same ones.
    """
    spark = raw.sparkSession
    export.with_validation(export.number_rows(raw)).write.parquet(f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    quarantine_table.append(checked.where("reason is not null").select(*schemas.EXPORT_FIELDS, "reason"))
    valid = checked.where("reason is null").select("row_number", *export.typed_fields(), *export.POSITION)
    (ingest.with_event_time(ingest.with_transaction_id(valid)).select("row_number", *schemas.TRANSACTION_FIELDS)
     .write.parquet(f"{root}/lines"))


def _last_line(waiting: DataFrame, messages: int, block_lines: int) -> int | None:
    """The number of the ``messages``-th line of ``waiting``, or of its last one if there are fewer."""
    block = timecols.floor_div(F.col("row_number"), block_lines)
    counted = waiting.groupBy(block.alias("block")).agg(F.count(F.lit(1)).alias("lines"), F.max("row_number").alias("last"))
    if messages <= 0:
        return counted.agg(F.max("last")).first()[0]
    # One row per block.
    before = F.sum("lines").over(Window.orderBy("block")) - F.col("lines")
    reached = counted.withColumn("before", before).where(F.col("before") < messages).orderBy(F.col("block").desc()).first()
    if reached is None or reached.before + reached.lines <= messages:
        return reached and reached.last
    lines = waiting.where((F.col("row_number") >= reached.block * block_lines) & (F.col("row_number") <= reached.last))
    return lines.orderBy("row_number").offset(messages - reached.before - 1).select("row_number").first()[0]


def publish_next(spark: SparkSession, root: str, transactions_topic: TopicTarget, messages: int = 0,
                 block_lines: int = 1_000_000) -> int:
    """Publish the next ``messages`` valid lines of a prepared export, or all that are left if that is 0 or less.

    Returns how many were published; 0 means that none was left.
    """
    positions = read_written(spark, f"{root}/positions", _POSITIONS)
    done = positions.agg(F.coalesce(F.max("last_line"), F.lit(0)).alias("line"), F.coalesce(F.max("run"), F.lit(0)).alias("run")).first()
    waiting = spark.read.parquet(f"{root}/lines").where(F.col("row_number") > done.line)
    last, run = _last_line(waiting, messages, block_lines), done.run + 1
    if last is None:
        return 0
    lines = waiting.where(F.col("row_number") <= last)
    path = f"{root}/records/run={run}"
    ingest.replay_records(lines, extra=("row_number",)).write.mode("overwrite").parquet(path)
    records = spark.read.parquet(path)
    ordered = ingest.publish_order(records)
    transactions_topic.publish_run(ordered.select(F.col("key").cast("binary"), F.col("value").cast("binary")), str(run))
    position = records.agg(F.max("row_number").alias("last_line"), F.count(F.lit(1)).alias("messages"))
    position.write.mode("overwrite").parquet(f"{root}/positions/run={run}")
    return spark.read.parquet(f"{root}/positions/run={run}").first().messages


def published(spark: SparkSession, root: str) -> DataFrame:
    """What has been published so far: ``row_number`` of the export line, ``run``, ``key`` and ``value``."""
    return read_written(spark, f"{root}/records", _RECORDS).select("row_number", "run", "key", "value")
