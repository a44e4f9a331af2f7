"""Fixed schemas of the feed, the alerts and the metrics.

Nothing is inferred: every reader and writer binds to these types.
"""

from pyspark.sql import types as T

# The eleven fields of an export line, in header order.
EXPORT_FIELDS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]

INT_FIELDS = ["step", "isFraud", "isFlaggedFraud"]
DOUBLE_FIELDS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
STRING_FIELDS = ["type", "nameOrig", "nameDest"]

# Numeric fields in the order validation reports the first failure.
VALIDATION_ORDER = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
    "newbalanceDest", "isFraud", "isFlaggedFraud",
]


def _field_type(name: str) -> T.DataType:
    if name in INT_FIELDS:
        return T.IntegerType()
    if name in DOUBLE_FIELDS:
        return T.DoubleType()
    return T.StringType()


EXPORT_RAW = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_FIELDS])
EXPORT_TYPED = T.StructType([T.StructField(c, _field_type(c)) for c in EXPORT_FIELDS])

# A transaction as it travels on the topic: id, the eleven fields, event time.
TRANSACTION = T.StructType(
    [T.StructField("transaction_id", T.StringType())]
    + list(EXPORT_TYPED.fields)
    + [T.StructField("event_time", T.TimestampType())]
)
TRANSACTION_FIELDS = [f.name for f in TRANSACTION.fields]

# A record of the transactions topic, as a Kafka reader returns it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# An alert in flight: unrounded doubles.
ALERT = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_orig", T.StringType()),
    T.StructField("account_dest", T.StringType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("rule_triggered", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("detected_at", T.TimestampType()),
])
ALERT_FIELDS = [f.name for f in ALERT.fields]

# Limits of the stored alert table: string lengths in characters and
# decimal types of the two numbers.
ALERT_STRING_LIMITS = {
    "transaction_id": 64,
    "account_orig": 32,
    "account_dest": 32,
    "txn_type": 16,
    "rule_triggered": 64,
}
STORED_AMOUNT = T.DecimalType(15, 2)
STORED_RISK = T.DecimalType(5, 2)

STORED_ALERT = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_orig", T.StringType()),
    T.StructField("account_dest", T.StringType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("amount", STORED_AMOUNT),
    T.StructField("rule_triggered", T.StringType()),
    T.StructField("risk_score", STORED_RISK),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("detected_at", T.TimestampType()),
])

METRICS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("txn_count", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("fraud_count", T.LongType()),
])
METRICS_FIELDS = [f.name for f in METRICS.fields]
STORED_TOTAL = T.DecimalType(18, 2)
METRICS_TYPE_LIMIT = 16
