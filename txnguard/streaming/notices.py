"""One notice per account and burst of alerts, from the live fraud-alerts topic.

Overlapping windows repeat an alert many times. A reviewer gets the first one; the
account's further alerts are held back until the longest rule window has passed.

The table of notices is the job's only memory: a batch looks up the notices that
can still hold one of its messages back. Each batch has its own folder, which is
replaced if the batch is repeated after a stop, so no notice is lost or sent twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnguard.operators.reconciliation import MESSAGES_SQL, decode_messages
from txnguard.sinks.targets import TableTarget, read_written

NOTICE = ("partition int, offset long, timestamp timestamp, account_orig string, transaction_id string, "
          "rule_triggered string, amount decimal(25,2), risk_score decimal(25,2)")
_COLUMNS = ["partition", "offset", "timestamp", "account_orig", "transaction_id", "rule_triggered", "amount", "risk_score"]


def _first_of_bursts(wait: int):
    """A function that keeps, of messages sorted by account and time, those that come ``wait`` after the last kept one."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        account, free_from = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            accounts = batch.column("account").to_numpy(zero_copy_only=False)
            micros = batch.column("micros").to_numpy()
            sent = batch.column("sent").to_numpy(zero_copy_only=False)
            kept = np.zeros(len(micros), dtype=bool)
            starts = [0, *(np.flatnonzero(accounts[1:] != accounts[:-1]) + 1), len(micros)]
            for start, end in zip(starts, starts[1:]):
                if accounts[start] != account:
                    account, free_from = accounts[start], micros[start]
                # Notices of earlier batches stand among the messages and make them wait, whatever came before.
                stops = [*(np.flatnonzero(sent[start:end]) + start), end]
                for stop in stops:
                    at = start + np.searchsorted(micros[start:stop], free_from)
                    while at < stop:
                        kept[at] = True
                        free_from = micros[at] + wait
                        at += np.searchsorted(micros[at:stop], free_from)
                    if stop < end:
                        free_from, start = micros[stop] + wait, stop + 1
            yield batch.filter(pa.array(kept)).select(_COLUMNS)
    return keep


def new_notices(messages: DataFrame, notices: DataFrame, wait_seconds: int = 600) -> DataFrame:
    """The messages that give a notice, given the ``notices`` sent before.

    Messages of one account (null is one of its own) are taken by timestamp, partition and offset. One gives a notice
    unless it comes less than ``wait_seconds`` after the account's last notice; held-back ones don't prolong the wait.
    Tasks read their messages sorted, one block at a time, and remember one time, so a busy account needs no memory.
    """
    wait = wait_seconds * 1_000_000
    alerts = decode_messages(messages, keep=("partition", "offset", "timestamp")).select(*_COLUMNS, F.lit(False).alias("sent"))
    start = messages.agg(F.min("timestamp")).first()[0]
    if start is None:
        return alerts.drop("sent")
    holding = notices.where(F.unix_micros("timestamp") > F.unix_micros(F.lit(start)) - wait).select(*_COLUMNS, F.lit(True).alias("sent"))
    keyed = alerts.unionByName(holding).select(
        "*", F.coalesce(F.concat(F.lit("="), "account_orig"), F.lit("")).alias("account"), F.unix_micros("timestamp").alias("micros"))
    return (keyed.repartition("account").sortWithinPartitions("account", "timestamp", "partition", "offset")
            .mapInArrow(_first_of_bursts(wait), NOTICE))


def start_notices(messages_stream: DataFrame, table: TableTarget, checkpoint: str, trigger: dict | None = None,
                  wait_seconds: int = 600) -> StreamingQuery:
    """Append the notices of each micro-batch of the fraud-alerts topic to the Parquet table ``table``.

    The table doesn't depend on how the topic is cut into batches, as long as no batch holds a message older than one of
    an earlier batch. That is so for a topic of one partition, whose messages are stamped in the order of writing.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        earlier = read_written(batch.sparkSession, table.path, f"{NOTICE}, batch_id long").where(F.col("batch_id") < batch_id)
        table.write_batch(new_notices(batch, earlier.drop("batch_id"), wait_seconds), batch_id)

    return (messages_stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(each).trigger(**(trigger or {"availableNow": True})).start())


# DuckDB SQL stating the notices over a view ``alert_topic``: from each notice on to the next one.
ALERT_NOTICES_SQL = f"""
WITH RECURSIVE m AS MATERIALIZED (
  SELECT {{'t': "timestamp", 'p': "partition", 'o': "offset"}} AS place, coalesce('=' || account_orig, '') AS account, *
  FROM ({MESSAGES_SQL})),
n(account, place) AS (
  SELECT account, min(place) FROM m GROUP BY account
  UNION ALL
  SELECT m.account, min(m.place) FROM n JOIN m ON m.account = n.account AND m.place.t >= n.place.t + INTERVAL 10 MINUTE GROUP BY m.account)
SELECT "partition", "offset", "timestamp", account_orig, transaction_id, rule_triggered, amount, risk_score
FROM m JOIN n USING (account, place)
"""
