"""Reports on the stored alerts: empty tables, colour bands, rounding and ties.

Stored alerts and transactions here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from txnguard.functions import bands
from txnguard.operators import reports

STORED = ("id bigint, transaction_id string, account_orig string, account_dest string, txn_type string, "
          "amount decimal(15,2), rule_triggered string, risk_score decimal(5,2), event_time timestamp, "
          "detected_at timestamp, details string")


def _stored(spark, rows):
    return spark.createDataFrame(rows, STORED)


def _alert(i, account, rule, amount, risk, minute=0, dest=""):
    t = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minute)
    return (i, f"t{i}", account, dest, "MULTI", Decimal(amount), rule, Decimal(risk), t,
            t + dt.timedelta(seconds=5), None)


def test_empty_table(spark):
    empty = _stored(spark, [])
    assert reports.total_alerts(empty).collect()[0].total_alerts == 0
    assert reports.rule_alert_count(empty, "HIGH_AMOUNT").collect()[0].alerts == 0
    assert reports.total_alert_amount(empty).collect()[0].total_amount is None
    for fn in (reports.alerts_by_rule, reports.avg_risk_by_rule, reports.alerts_over_time,
               reports.top_alert_accounts, reports.recent_alerts, reports.rule_overlap_accounts):
        assert fn(empty).count() == 0
    assert reports.total_alerts_severity(empty).first().severity == "green"


@pytest.mark.parametrize("count,band", [(999, "green"), (1000, "yellow"), (9999, "yellow"), (10000, "red")])
def test_total_bands(spark, count, band):
    df = spark.createDataFrame([(count,)], "n long")
    assert df.select(bands.band(F.col("n"), bands.TOTAL_ALERT_BANDS, bands.TOTAL_ALERT_BASE)).first()[0] == band


@pytest.mark.parametrize("risk,band", [("49.9", "green"), ("50.0", "orange"), ("79.9", "orange"), ("80.0", "red")])
def test_risk_bands(spark, risk, band):
    df = spark.createDataFrame([(Decimal(risk),)], "r decimal(5,1)")
    assert df.select(bands.band(F.col("r"), bands.RISK_BANDS, bands.RISK_BASE)).first()[0] == band


def test_avg_risk_rounds_half_up_and_orders(spark):
    rows = [_alert(1, "A", "X", "1", "80.00"), _alert(2, "A", "X", "1", "80.10"),
            _alert(3, "B", "Y", "1", "80.05"), _alert(4, "C", "W", "1", "80.05")]
    got = [(r.rule, r.avg_risk) for r in reports.avg_risk_by_rule(_stored(spark, rows)).collect()]
    assert got == [("W", Decimal("80.1")), ("X", Decimal("80.1")), ("Y", Decimal("80.1"))]


def test_top_accounts_ties_go_to_smaller_account(spark):
    rows = [_alert(i, f"C{i:02d}", "R", "1.25", "80") for i in range(25)]
    got = [r.account for r in reports.top_alert_accounts(_stored(spark, rows)).collect()]
    assert got == [f"C{i:02d}" for i in range(20)]


def test_top_accounts_per_rule_ranks(spark):
    rows = ([_alert(i, "A", "R1", "1", "80") for i in range(3)] + [_alert(10 + i, "B", "R1", "2", "80") for i in range(3)]
            + [_alert(20, "C", "R1", "1", "80"), _alert(21, "A", "R2", "5", "80")])
    got = [(r.rule, r.rank, r.account, r.alerts) for r in
           reports.top_accounts_per_rule(_stored(spark, rows), k=2).orderBy("rule", "rank").collect()]
    assert got == [("R1", 1, "A", 3), ("R1", 2, "B", 3), ("R2", 1, "A", 1)]


def test_rule_overlap_lists_pairs_without_shared_accounts(spark):
    rows = [_alert(1, "A", "R1", "1", "80"), _alert(2, "A", "R2", "1", "80"), _alert(3, "B", "R3", "1", "80")]
    got = sorted(tuple(r) for r in reports.rule_overlap_accounts(_stored(spark, rows)).collect())
    assert got == [("R1", "R2", 1), ("R1", "R3", 0), ("R2", "R3", 0)]
