"""Where results go: tables and topics.

A ``TableTarget`` is a Parquet folder or a JDBC table; a ``TopicTarget`` is a
Kafka topic or, where no broker is at hand, a Parquet folder of records in
the topic's shape (key, value). Connection settings are arguments; there are
no default credentials.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass
class TableTarget:
    path: str | None = None            # Parquet folder
    jdbc_url: str | None = None        # or a JDBC table
    table: str | None = None
    properties: dict = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    def append(self, df: DataFrame) -> None:
        if self.jdbc_url:
            df.write.jdbc(self.jdbc_url, self.table, mode="append", properties=dict(self.properties))
            return
        writer = df.write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path)

    def write_run(self, df: DataFrame, run_id: str | None) -> None:
        """Write the output of one job run.

        With a run id, a Parquet table gets one folder per run, replaced when
        the run is repeated after a failure, so a retried backfill lands once.
        Without one, or for JDBC, rows are appended.
        """
        if run_id is None or self.jdbc_url:
            self.append(df)
            return
        # The whole folder of the run is replaced, whatever partitions it has.
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/run_id={run_id}")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch.

        A Parquet table gets one folder per batch id, overwritten when the
        batch is replayed after a failure, so each batch lands exactly once.
        A JDBC table is appended to, at least once.
        """
        if self.jdbc_url:
            self.append(df)
            return
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        if self.jdbc_url:
            return spark.read.jdbc(self.jdbc_url, self.table, properties=dict(self.properties))
        return spark.read.parquet(self.path)


# Producer settings of the transactions feed: acknowledgement by all
# in-sync replicas, three retries 100 ms apart, batches of up to 32 KiB
# lingering 5 ms, Snappy compression.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.retry.backoff.ms": "100",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "32768",
    "kafka.compression.type": "snappy",
}


@dataclass
class TopicTarget:
    topic: str
    bootstrap_servers: str | None = None   # Kafka brokers
    path: str | None = None                # or a folder of records
    options: dict = field(default_factory=dict)

    def publish(self, records: DataFrame) -> None:
        """Write (key, value) records; Kafka writes are at-least-once."""
        if self.bootstrap_servers:
            writer = (records.select("key", "value").write.format("kafka")
                      .option("kafka.bootstrap.servers", self.bootstrap_servers)
                      .option("topic", self.topic))
            for key, value in {**PRODUCER_OPTIONS, **self.options}.items():
                writer = writer.option(key, value)
            writer.save()
            return
        records.select("key", "value").write.mode("append").parquet(self.path)

    def publish_run(self, records: DataFrame, run_id: str | None) -> None:
        """Publish the output of one job run: a repeated run replaces its own record folder. Kafka gets it again."""
        if run_id is None or self.bootstrap_servers:
            self.publish(records)
            return
        (records.select("key", "value").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{self.path}/run_id={run_id}"))

    def publish_batch(self, records: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch: a record folder per batch id (replays overwrite it), or Kafka."""
        if self.bootstrap_servers:
            self.publish(records)
            return
        records.select("key", "value").write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).select("key", "value")
