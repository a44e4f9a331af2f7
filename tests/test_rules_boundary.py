"""The four rules on hand-made rows at their boundaries.

Times are seconds after 2026-04-01 00:00:00 UTC; the 47 rows give 36 alerts.
All accounts, ids and amounts are made up for the test.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import txn, txns_df
from txnguard.operators import rules

HIGH = [
    txn("h1", "H1", "TRANSFER", 200000.00),
    txn("h2", "H2", "TRANSFER", 200000.01),
    txn("h3", "H3", "CASH_OUT", 900000.0),
    txn("h4", "H4", "PAYMENT", 900000.0),
    txn("h5", "H5", "transfer", 900000.0),
    txn("h6", "H6", "TRANSFER", None),
]


def _burst(account, times):
    return [txn(f"{account}-{i}", account, "PAYMENT", 10.0, t) for i, t in enumerate(times)]


RAPID = (_burst("A1", [0, 0, 0, 0]) + _burst("A2", [0, 0, 0]) + _burst("A3", [0, 20, 40, 59.999])
         + _burst("A4", [0, 20, 40, 60]) + _burst("A5", [5, 25, 45, 64]) + _burst("A6", [0] * 6))

DRAIN = [
    txn("d1", "D1", "TRANSFER", 801.0, 0, 1000.0),
    txn("d2", "D2", "TRANSFER", 800.0, 0, 1000.0),
    txn("d3", "D3", "CASH_OUT", 500.0, 0, 0.0),
    txn("d4", "D4", "PAYMENT", 999.0, 0, 1000.0),
    txn("d5z", "D5", "TRANSFER", 500.0, 0, 1000.0),
    txn("d5a", "D5", "CASH_OUT", 350.0, 120, 500.0),
    txn("d6a", "D6", "TRANSFER", 90.0, 0, 100.0),
    txn("d6b", "D6", "TRANSFER", 10.0, 60, 10000.0),
]

PATTERN = [
    txn("p0", "P1", "TRANSFER", 1000.0, 0, dest="MULE"),
    txn("p1", "MULE", "CASH_OUT", 900.0, 0),
    txn("p2", "MULE", "CASH_OUT", 5000.0, 300),
    txn("p3", "MULE", "CASH_OUT", 1000.0, 300.001),
    txn("p4", "MULE", "CASH_OUT", 899.99, 100),
    txn("p5", "MULE", "CASH_OUT", 1000.0, -1),
    txn("p6", "P1", "CASH_OUT", 1000.0, 10),
    txn("p7", "MULE", "PAYMENT", 1.0, 200),
]

ALL_ROWS = HIGH + RAPID + DRAIN + PATTERN


@pytest.fixture(scope="module")
def boundary(spark):
    return txns_df(spark, ALL_ROWS)


def _rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_row_count():
    assert len(ALL_ROWS) == 47


def test_high_amount(boundary):
    got = _rows(rules.high_amount(boundary), "transaction_id", "risk_score", "txn_type")
    assert got == Counter({("h2", 100.0, "TRANSFER"): 1, ("h3", 100.0, "CASH_OUT"): 1})


def test_high_amount_score_below_cap(spark):
    df = txns_df(spark, [txn("x", "X", "TRANSFER", 150000.0)])
    got = rules.high_amount(df, threshold=100000.0).collect()
    assert [r.risk_score for r in got] == [75.0]


def test_rapid_fire(boundary):
    got = _rows(rules.rapid_fire(boundary), "account_orig", "transaction_id", "amount", "risk_score")
    assert got == Counter({("A1", "A1-3", 40.0, 80.0): 6, ("A3", "A3-3", 40.0, 80.0): 1,
                           ("A6", "A6-5", 60.0, 100.0): 6})


def test_rapid_fire_shape(boundary):
    row = rules.rapid_fire(boundary).where(F.col("account_orig") == "A3").first()
    assert row.account_dest == "" and row.txn_type == "MULTI" and row.rule_triggered == "RAPID_FIRE"


def test_drain_account(boundary):
    got = _rows(rules.drain_account(boundary), "account_orig", "transaction_id", "amount")
    assert got == Counter({("D1", "d1", 801.0): 10, ("D5", "d5z", 850.0): 8, ("D6", "d6a", 90.0): 1})


def test_drain_account_streaming_form_agrees(boundary):
    batch = _rows(rules.drain_account(boundary), "account_orig", "transaction_id", "amount", "event_time")
    masked = _rows(rules.drain_account(boundary, streaming=True), "account_orig", "transaction_id", "amount",
                   "event_time")
    assert batch == masked


def test_rapid_fire_streaming_form_agrees(boundary):
    batch = _rows(rules.rapid_fire(boundary), "account_orig", "transaction_id", "amount", "event_time")
    windowed = _rows(rules.rapid_fire(boundary, streaming=True), "account_orig", "transaction_id", "amount",
                     "event_time")
    assert batch == windowed


def test_sliding_panes_need_whole_slides(boundary):
    assert rules.sliding_panes(boundary, "25 seconds", "10 seconds", [], []) is None
    uneven = _rows(rules.rapid_fire(boundary, size="25 seconds", slide="10 seconds"), "account_orig")
    assert uneven[("A1",)] == 3


def test_transfer_cashout(boundary):
    got = _rows(rules.transfer_cashout(boundary), "transaction_id", "account_orig", "account_dest", "amount")
    assert got == Counter({("p1", "P1", "MULE", 1900.0): 1, ("p2", "P1", "MULE", 6000.0): 1})


def test_transfer_cashout_across_bucket_edge(spark):
    # The transfer sits just before a 5-minute bucket edge, the cash-out just after.
    rows = [txn("t", "S", "TRANSFER", 100.0, 299.5, dest="R"), txn("c", "R", "CASH_OUT", 100.0, 300.5),
            txn("c2", "R", "CASH_OUT", 100.0, 599.5), txn("c3", "R", "CASH_OUT", 100.0, 599.6)]
    got = sorted(r.transaction_id for r in rules.transfer_cashout(txns_df(spark, rows)).collect())
    assert got == ["c", "c2"]


def test_self_transfer_qualifies(spark):
    rows = [txn("t", "S", "TRANSFER", 100.0, 0, dest="S"), txn("c", "S", "CASH_OUT", 95.0, 10)]
    assert rules.transfer_cashout(txns_df(spark, rows)).count() == 1


def test_union_counts(boundary):
    alerts = rules.all_alerts(boundary)
    assert alerts.count() == 36
    by_rule = _rows(alerts, "rule_triggered")
    assert by_rule == Counter({("HIGH_AMOUNT",): 2, ("RAPID_FIRE",): 13, ("DRAIN_ACCOUNT",): 19,
                               ("TYPE_PATTERN",): 2})


def test_null_account_is_own_group(spark):
    rows = [txn(f"n{i}", None, "PAYMENT", None, 0) for i in range(4)]
    got = rules.rapid_fire(txns_df(spark, rows)).collect()
    assert len(got) == 6 and all(r.account_orig is None and r.amount is None for r in got)


def test_null_event_time_in_no_window(spark):
    rows = [txn(f"e{i}", "E", "PAYMENT", 1.0, None) for i in range(5)]
    df = txns_df(spark, rows)
    assert rules.rapid_fire(df).count() == 0
    assert rules.high_amount(txns_df(spark, [txn("e", "E", "CASH_OUT", 300000.0, None)])).count() == 1


def test_result_ignores_partitioning(boundary):
    a = _rows(rules.all_alerts(boundary), "transaction_id", "rule_triggered", "amount")
    b = _rows(rules.all_alerts(boundary.repartition(7)), "transaction_id", "rule_triggered", "amount")
    assert a == b


def test_exact_bucket_arithmetic(spark):
    from txnguard.functions import timecols

    df = spark.createDataFrame([(-1,), (0,), (9,), (10,), (-10,), (-11,), (17_750_000_000_000_009,)], "x long")
    got = [r[0] for r in df.select(timecols.floor_div(F.col("x"), 10)).collect()]
    assert got == [-1, 0, 0, 1, -1, -2, 1_775_000_000_000_000]


def test_windows_across_stretches_of_time(spark):
    """Windows may begin in one stretch of an account's panes and end in the next."""
    rows = [txn(f"t{i}", account, "CASH_OUT", 10.0 + i, 38400 * n + step, balance=40.0)
            for i, (account, n, step) in enumerate((a, n, s) for a in ("A", None) for n in (-1, 0, 1, 2)
                                                   for s in (-599, -61, -50, -20, -1, 0, 9, 31, 3839, 3840, 3841, 3850))]
    table = txns_df(spark, rows)
    for rule in (rules.rapid_fire, rules.drain_account):
        panes, plain = (_bag(rule(table, streaming=streaming).drop("detected_at")) for streaming in (False, True))
        assert panes == plain and panes


def _bag(alerts):
    return Counter(map(tuple, alerts.collect()))
