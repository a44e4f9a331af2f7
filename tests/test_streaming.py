"""Streaming jobs: stream equals batch, late data, restarts and the metrics upsert.

Topic records are written as one Parquet file per micro-batch; a closing row
(a PAYMENT of 0 from an unused account an hour after the rest) moves the
watermark past every window. Transactions are made up for the test, apart
from those read from the test tables.
"""

from __future__ import annotations

import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import txn
from txnguard import schemas
from txnguard.plans import queries
from txnguard.sources import topic
from txnguard.streaming import upsert

CLOSING = txn("close", "UNUSED", "PAYMENT", 0.0, 7200)
_ARROW = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                    ("partition", pa.int32()), ("offset", pa.int64()),
                    ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def _bag(df, cols=("rule_triggered", "transaction_id", "account_orig")):
    return Counter(tuple(r[c] for c in cols) for r in df.collect()) if df is not None else Counter()


def _upsert_run(spark, src, splits, scratch, name, repeat_last=False):
    parts = src.randomSplit(splits, seed=11) if len(splits) > 1 else [src]
    sums, table = f"{scratch}/{name}/sums", f"{scratch}/{name}/metrics"
    for part in parts:
        upsert.merge_batch(part, sums, table)
    if repeat_last:
        upsert.merge_batch(parts[-1], sums, table)
    return upsert.read_metrics(spark, table)


def test_upsert_without_event_times_gives_an_empty_table(spark, data_dir, scratch):
    src = topic.read_topic_table(spark, f"{data_dir}/sf0.001/txn_topic.parquet")
    assert upsert.read_metrics(spark, f"{scratch}/metrics").count() == 0
    upsert.merge_batch(src.limit(0), f"{scratch}/sums", f"{scratch}/metrics")
    found = upsert.read_metrics(spark, f"{scratch}/metrics")
    assert found.count() == 0 and found.columns == schemas.METRICS_FIELDS


def _close(a, b):
    def key(row):
        return tuple(round(v, 4) if isinstance(v, float) else v for v in row)
    return Counter(key(r) for r in a.elements()) == Counter(key(r) for r in b.elements())
