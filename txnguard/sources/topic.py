"""The transactions topic: reading records and decoding their JSON values.

A record carries the paying account as its key and the transaction as a JSON
object in its value. The topic can be read from Kafka, or from a table of
records in the same shape (key, value, topic, partition, offset, timestamp,
timestampType), bounded or as a stream of files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard import schemas

TOPIC = "transactions"

# JSON reading: unknown text fails the job instead of turning into nulls, and
# only standard JSON is known; zone-less times are UTC.
DECODE_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The field that marks the end of a value while it is parsed.
_MARK = "_end_of_value"


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A bounded read of topic records stored as Parquet."""
    return spark.read.schema(schemas.TOPIC_RECORD).parquet(path)


def read_topic_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
                     options: dict | None = None) -> DataFrame:
    """A bounded read of the whole topic from Kafka, earliest to latest offsets."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def stream_topic_files(spark: SparkSession, folder: str, pattern: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records as a stream of Parquet files arriving in ``folder``.

    ``pattern`` restricts the stream to names in ``folder`` matching a glob, for a
    folder that also holds other tables. Each match is a file or a folder of files.
    """
    reader = spark.readStream.schema(schemas.TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{pattern}" if pattern else folder)


def stream_json_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Transactions as a stream of JSON-lines files, one JSON value per line.

    The result has the topic's shape as far as files can give it: ``value``
    is the line, ``partition`` is 0, ``offset`` is null (lines carry no
    offset) and ``timestamp`` is the file's modification time.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder)
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(TOPIC).alias("topic"),
        F.lit(0).alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.col("_metadata.file_modification_time").alias("timestamp"),
        F.lit(0).alias("timestampType"))


def stream_topic_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
                       options: dict | None = None) -> DataFrame:
    """The topic as a stream from its earliest offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def decode_objects(records: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each record's value, one JSON object of ``schema``, beside the ``keep`` columns.

    A missing or null field gives null; a value that is not one such object, and nothing else,
    fails the job, whichever fields are used later.

    A JSON parser stops after the first complete value. So each value is parsed as the first of
    two elements of an array, and the second one must hold a random mark. A value that closes the
    array itself can't know the mark, so nothing can hide behind an object.

    The parsed struct is unpacked by a generator. A plain projection would let
    the optimizer copy the parse into every filter pushed below it, parsing
    each value twice; the generator keeps filters above it, so each value is
    parsed once per use.
    """
    mark = uuid.uuid4().hex
    element = T.StructType([*schema.fields, T.StructField(_MARK, T.StringType())])
    wrapped = F.concat(F.lit("["), F.col("value").cast("string"), F.lit(f',{{"{_MARK}":"{mark}"}}]'))
    parsed = F.from_json(wrapped, T.ArrayType(element), DECODE_OPTIONS)

    def only_object(elements: Column) -> Column:
        whole = (F.size(elements) == 2) & elements[0].isNotNull() & (elements[1][_MARK] == F.lit(mark))
        return F.when(whole, F.slice(elements, 1, 1)).otherwise(F.raise_error(F.lit("a record's value is not one JSON object")))

    decoded = records.select(*keep, F.inline(F.flatten(F.transform(F.array(parsed), only_object))))
    return decoded.select(*keep, *schema.fieldNames())


def decode_values(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
                  fields: list[str] | None = None) -> DataFrame:
    """Decode each record's JSON value into a typed transaction row.

    One row per record: the ``keep`` record columns, then the transaction
    fields (all, or only ``fields``), read as ``decode_objects`` does.
    """
    unknown = set(fields or []) - set(schemas.TRANSACTION_FIELDS)
    if unknown:
        raise ValueError(f"not transaction fields: {sorted(unknown)}")
    wanted = [f for f in schemas.TRANSACTION_FIELDS if fields is None or f in fields]
    return decode_objects(records, schemas.TRANSACTION, keep).select(*keep, *wanted)


# DuckDB SQL for the decoded records, as a subquery over a view ``txn_topic``;
# used to check ``decode_values`` and every query built on it.
DECODED_RECORDS_SQL = """
SELECT "partition", "offset", "timestamp"::TIMESTAMP AS "timestamp",
       json_extract_string(j, '$.transaction_id') AS transaction_id,
       CAST(json_extract(j, '$.step') AS INTEGER) AS step,
       json_extract_string(j, '$.type') AS "type",
       CAST(json_extract(j, '$.amount') AS DOUBLE) AS amount,
       json_extract_string(j, '$.nameOrig') AS nameOrig,
       CAST(json_extract(j, '$.oldbalanceOrg') AS DOUBLE) AS oldbalanceOrg,
       CAST(json_extract(j, '$.newbalanceOrig') AS DOUBLE) AS newbalanceOrig,
       json_extract_string(j, '$.nameDest') AS nameDest,
       CAST(json_extract(j, '$.oldbalanceDest') AS DOUBLE) AS oldbalanceDest,
       CAST(json_extract(j, '$.newbalanceDest') AS DOUBLE) AS newbalanceDest,
       CAST(json_extract(j, '$.isFraud') AS INTEGER) AS isFraud,
       CAST(json_extract(j, '$.isFlaggedFraud') AS INTEGER) AS isFlaggedFraud,
       CAST(json_extract_string(j, '$.event_time') AS TIMESTAMP) AS event_time
FROM (SELECT *, decode(value) AS j FROM txn_topic)
"""

DECODE_TRANSACTION_RECORDS_SQL = f"SELECT * FROM ({DECODED_RECORDS_SQL})"
