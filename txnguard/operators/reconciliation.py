"""Compare the two places that alerts go to: the alert table and the fraud-alerts topic.

Each alert is written to both. After a failure one side may lack an alert or have it
twice. Since equal alerts are legitimate, it is their numbers that must agree.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard import schemas
from txnguard.operators.reports import INCIDENT_COLUMNS
from txnguard.sources import topic

# Wide enough for amounts that the alert table itself would refuse.
_NUMBER = T.DecimalType(25, 2)
_MESSAGE = T.StructType([T.StructField(f.name, _NUMBER if isinstance(f.dataType, T.DoubleType) else f.dataType)
                         for f in schemas.ALERT.fields])


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The alerts in the topic's ``messages``: numbers just as written, rounded half up to two places."""
    return topic.decode_objects(messages, _MESSAGE, keep)


def alert_differences(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Alerts that do not occur equally often in the table ``stored`` and in the topic's ``messages``.

    An alert is named by all its columns but id and detection time; null equals null. ``stored`` and
    ``published`` count its rows and messages. Amounts and scores of messages are read as decimal numbers, just as
    written, and rounded half up to two places. A message that is not one JSON object fails the job.
    Both sides are added up within each task first, and then in one aggregation, without a join.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    table = stored.select(*[F.col(c).cast(_MESSAGE[c].dataType).alias(c) for c in INCIDENT_COLUMNS],
                          one.alias("stored"), none.alias("published"))
    sent = decode_messages(messages).select(*INCIDENT_COLUMNS, none.alias("stored"), one.alias("published"))
    return (table.unionByName(sent).groupBy(*INCIDENT_COLUMNS)
            .agg(F.sum("stored").alias("stored"), F.sum("published").alias("published"))
            .where("stored != published"))


def lost_alerts(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """The alerts in the topic's ``messages`` of which the table ``stored`` has no row, with their detection time.

    Alerts are compared as in ``alert_differences``. Equal lost alerts all come back, since overlapping windows
    raise identical ones; surplus messages of an alert that has a row don't, since they may be redeliveries.
    """
    sent = decode_messages(messages)
    had = stored.select(*[F.col(c).cast(_MESSAGE[c].dataType).alias(f"had_{c}") for c in INCIDENT_COLUMNS])
    same = reduce(and_, (sent[c].eqNullSafe(had[f"had_{c}"]) for c in INCIDENT_COLUMNS))
    return sent.join(had, same, "left_anti")


# DuckDB SQL for the alerts in a view ``alert_topic``, numbers as in the comparison.
MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp"::TIMESTAMP AS "timestamp",
       j->>'transaction_id' AS transaction_id, j->>'account_orig' AS account_orig, j->>'account_dest' AS account_dest,
       j->>'txn_type' AS txn_type, CAST(round(CAST(j->>'amount' AS DECIMAL(38, 14)), 2) AS DECIMAL(25, 2)) AS amount,
       j->>'rule_triggered' AS rule_triggered,
       CAST(round(CAST(j->>'risk_score' AS DECIMAL(38, 14)), 2) AS DECIMAL(25, 2)) AS risk_score,
       CAST(j->>'event_time' AS TIMESTAMP) AS event_time, CAST(j->>'detected_at' AS TIMESTAMP) AS detected_at
FROM (SELECT *, CAST(decode(value) AS JSON) AS j FROM alert_topic)
"""

# DuckDB SQL stating the differences over views ``fraud_alerts`` and ``alert_topic``.
ALERT_DIFFERENCES_SQL = f"""
WITH both_sides AS (
  SELECT transaction_id, account_orig, account_dest, txn_type, CAST(amount AS DECIMAL(25, 2)) AS amount, rule_triggered,
         CAST(risk_score AS DECIMAL(25, 2)) AS risk_score, event_time::TIMESTAMP AS event_time, 1 AS s, 0 AS p
  FROM fraud_alerts
  UNION ALL
  SELECT {', '.join(INCIDENT_COLUMNS)}, 0, 1
  FROM ({MESSAGES_SQL}))
SELECT {', '.join(INCIDENT_COLUMNS)}, CAST(sum(s) AS BIGINT) AS stored, CAST(sum(p) AS BIGINT) AS published
FROM both_sides GROUP BY ALL HAVING sum(s) != sum(p)
"""
