"""Analytics checked against brute force, exact laws and held-out accuracy."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from txnguard.operators import delivery, model, rings
from txnguard.sources import topic


@pytest.fixture(scope="module")
def decoded(spark, data_dir):
    return topic.decode_values(topic.read_topic_table(spark, f"{data_dir}/odd/txn_topic.parquet")).cache()


def _union_find_rings(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_rings_match_union_find(spark):
    # A chain, a star, a self-link and a separate pair, made up for the test.
    chain = [(f"K{i:02d}", f"K{i + 1:02d}") for i in range(20)]
    star = [("S0", f"S{i}") for i in range(1, 6)] + [("S3", "S0")]
    other = [("Q1", "Q1"), ("Q2", "Q3"), ("Q3", "Q2")]
    links = chain + star + other
    rows = [(a, b) for a, b in links]
    df = spark.createDataFrame(rows, "account_orig string, account_dest string").withColumn("x", F.lit(1))
    got = {r.account: r for r in rings.alert_account_rings(df).collect()}
    expect = _union_find_rings(links)
    assert {a: r.ring for a, r in got.items()} == expect
    sizes = defaultdict(int)
    for a, ring in expect.items():
        sizes[ring] += 1
    pairs = defaultdict(set)
    for a, b in links:
        pairs[expect[a]].add((min(a, b), max(a, b)))
    for a, r in got.items():
        assert r.ring_size == sizes[r.ring] and r.links == len(pairs[r.ring])


def test_rings_on_stored_alerts(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/fraud_alerts.parquet")
    got = {r.account: r.ring for r in rings.alert_account_rings(stored).collect()}
    links = [(r.account_orig, r.account_dest) for r in stored.where(F.col("account_dest") != "").collect()]
    assert got == _union_find_rings(links)


def test_late_records_match_scan(spark, decoded):
    got = {(r.partition, r.offset): r.lag_ms for r in delivery.late_records(decoded, chunk=1000).collect()}
    expect = {}
    rows = sorted(decoded.select("partition", "offset", "event_time").collect())
    best = {}
    for r in rows:
        m = best.get(r.partition)
        if r.event_time is not None and m is not None and (m - r.event_time).total_seconds() > 5:
            expect[(r.partition, r.offset)] = int((m - r.event_time).total_seconds() * 1000)
        if r.event_time is not None and (m is None or r.event_time > m):
            best[r.partition] = r.event_time
    assert got == expect and all(v > 5000 for v in got.values())


def test_deduplicate_law(decoded):
    kept = delivery.deduplicate(decoded)
    distinct_ids = decoded.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct().count()
    null_ids = decoded.where(F.col("transaction_id").isNull()).count()
    assert kept.count() == distinct_ids + null_ids


def test_model_beats_chance_on_held_out_rows(decoded):
    fitted, auc = model.train(decoded)
    assert auc > 0.7
    scored = model.score(fitted, decoded)
    assert scored.count() == decoded.count()
    assert scored.where((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0


def test_delay_sweep_agrees_with_late_records(decoded):
    sweep = {r.delay_seconds: r for r in delivery.watermark_delay_sweep(decoded, chunk=1000).collect()}
    assert sweep[5].late_records == delivery.late_records(decoded, delay_seconds=5).count()
    late = [sweep[d].late_records for d in sorted(sweep)]
    assert late == sorted(late, reverse=True)
    assert sweep[5].records == decoded.where(F.col("event_time").isNotNull()).count()


def test_repeated_deliveries_first_copy_and_value_check(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 4, 1, 1)
    # Made-up records: id "x" sent three times with one differing value, id "y" twice identically.
    rows = [(b'{"transaction_id": "x", "amount": 1.0}', 1, 5, t0),
            (b'{"transaction_id": "x", "amount": 1.0}', 0, 9, t0),
            (b'{"transaction_id": "x", "amount": 2.0}', 0, 3, t0 + dt.timedelta(seconds=1)),
            (b'{"transaction_id": "y"}', 2, 1, t0), (b'{"transaction_id": "y"}', 2, 2, t0),
            (b'{"transaction_id": "z"}', 2, 3, t0), (b'{"amount": 3.0}', 2, 4, t0), (b'{"amount": 3.0}', 2, 5, t0)]
    recs = spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp")
    decoded = topic.decode_values(recs, keep=("partition", "offset", "timestamp", "value"))
    got = {r.transaction_id: tuple(r)[1:] for r in delivery.repeated_deliveries(decoded).collect()}
    assert got == {"x": (3, 0, 9, False), "y": (2, 2, 1, True)}
    kept = delivery.deduplicate(topic.decode_values(recs))
    assert sorted((r.transaction_id, r.partition, r.offset) for r in kept.collect()
                  if r.transaction_id) == [("x", 0, 9), ("y", 2, 1), ("z", 2, 3)]
    assert kept.where(F.col("transaction_id").isNull()).count() == 2


def test_ring_names_compare_exactly(spark):
    # Made-up accounts differing only in case form separate rings.
    df = spark.createDataFrame([("C1", "m1"), ("c1", "M1"), ("M1", "C2")], "account_orig string, account_dest string")
    got = {r.account: (r.ring, r.ring_size, r.links) for r in rings.alert_account_rings(df).collect()}
    assert got == {"C1": ("C1", 2, 1), "m1": ("C1", 2, 1),
                   "C2": ("C2", 3, 2), "M1": ("C2", 3, 2), "c1": ("C2", 3, 2)}
