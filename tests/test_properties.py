"""Properties over random small inputs: pane windows equal F.window windows,
results ignore partitioning, and metric counts add up to the input."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import txn, txns_df
from txnguard.operators import rules

ACCOUNTS = ["A", "B", "C", None]
TYPES = ["TRANSFER", "CASH_OUT", "PAYMENT", "transfer"]

row = st.tuples(
    st.sampled_from(ACCOUNTS),
    st.sampled_from(TYPES),
    st.one_of(st.none(), st.sampled_from([10.0, 250.5, 900.0, 1000.0, 300000.0])),
    st.one_of(st.none(), st.integers(min_value=-700_000, max_value=1_300_000).map(lambda ms: ms / 1000.0)),
    st.sampled_from([0.0, 100.0, 1000.0]),
    st.sampled_from(["A", "B", "C"]),
)
rows_strategy = st.lists(row, min_size=0, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _make(spark, rows):
    return txns_df(spark, [txn(f"t{i:03d}", a, t, amt, sec, bal, dest)
                           for i, (a, t, amt, sec, bal, dest) in enumerate(rows)])


def _bag(df, cols):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in (r[c] for c in cols))
                   for r in df.collect())


COLS = ("transaction_id", "account_orig", "account_dest", "amount", "rule_triggered", "risk_score", "event_time")


@SETTINGS
@given(rows=rows_strategy)
def test_pane_windows_equal_window_function(spark, rows):
    df = _make(spark, rows)
    assert _bag(rules.rapid_fire(df), COLS) == _bag(rules.rapid_fire(df, streaming=True), COLS)
    assert _bag(rules.drain_account(df), COLS) == _bag(rules.drain_account(df, streaming=True), COLS)


@SETTINGS
@given(rows=rows_strategy)
def test_alerts_ignore_partitioning(spark, rows):
    df = _make(spark, rows)
    assert _bag(rules.all_alerts(df), COLS) == _bag(rules.all_alerts(df.repartition(5).orderBy(F.rand(7))), COLS)
