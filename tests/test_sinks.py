"""Sink wiring: Kafka writer options and per-batch folders.

No broker is reachable here, so the Kafka writer is replaced by a recorder
that captures the format, options and save call.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from txnguard.sinks import targets
from txnguard.sinks.targets import TableTarget, TopicTarget


class _Recorder:
    def __init__(self):
        self.fmt, self.options, self.saved = None, {}, False

    def format(self, fmt):
        self.fmt = fmt
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def save(self):
        self.saved = True


class _Records:
    """Stands in for a DataFrame of (key, value) records."""

    def __init__(self, recorder):
        self.write = recorder

    def select(self, *cols):
        return self


def test_kafka_publish_sets_producer_options():
    recorder = _Recorder()
    TopicTarget(topic="transactions", bootstrap_servers="broker:9092").publish(_Records(recorder))
    assert recorder.fmt == "kafka" and recorder.saved
    assert recorder.options["kafka.bootstrap.servers"] == "broker:9092"
    assert recorder.options["topic"] == "transactions"
    for key, value in targets.PRODUCER_OPTIONS.items():
        assert recorder.options[key] == value
    assert recorder.options["kafka.acks"] == "all" and recorder.options["kafka.compression.type"] == "snappy"


def test_kafka_options_can_be_overridden():
    recorder = _Recorder()
    TopicTarget(topic="t", bootstrap_servers="b:1", options={"kafka.linger.ms": "20"}).publish(_Records(recorder))
    assert recorder.options["kafka.linger.ms"] == "20"


def test_batch_folders_are_replaced_on_replay(spark, scratch):
    table = TableTarget(path=f"{scratch}/t")
    df = spark.range(3).withColumn("v", F.lit("a"))
    table.write_batch(df, 0)
    table.write_batch(df, 0)
    table.write_batch(df.limit(1), 1)
    assert table.read(spark).count() == 4


def test_file_topic_batches_are_replaced_on_replay(spark, scratch):
    topic = TopicTarget(topic="fraud-alerts", path=f"{scratch}/topic")
    recs = spark.createDataFrame([(None, b"{}")], "key binary, value binary")
    topic.publish_batch(recs, 3)
    topic.publish_batch(recs, 3)
    assert topic.read(spark).count() == 1


class _Reader(_Recorder):
    def load(self):
        self.saved = True
        return "records"


class _Session:
    def __init__(self):
        self.read, self.readStream = _Reader(), _Reader()


def test_kafka_readers_start_from_the_earliest_offset():
    from txnguard.sources import topic

    fake = _Session()
    assert topic.read_topic_kafka(fake, "broker:9092") == "records"
    assert fake.read.fmt == "kafka"
    assert fake.read.options["subscribe"] == "transactions"
    assert fake.read.options["startingOffsets"] == "earliest"
    assert fake.read.options["endingOffsets"] == "latest"
    assert topic.stream_topic_kafka(fake, "broker:9092", options={"maxOffsetsPerTrigger": "1000"}) == "records"
    assert fake.readStream.options["startingOffsets"] == "earliest"
    assert fake.readStream.options["maxOffsetsPerTrigger"] == "1000"
