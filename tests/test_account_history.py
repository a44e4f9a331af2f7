"""Statements, training figures, trails of stolen money and alert notices on hand-worked cases.

All transactions are made up for the tests; alert messages come from the test tables.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import at, txn, txns_df
from txnguard.operators import history, statements, trails
from txnguard.sources import topic
from txnguard.streaming import notices


def _records(spark, rows):
    """Transactions in the order written: offsets count up from 0."""
    numbered = [(0, i, at(i), *row) for i, row in enumerate(rows)]
    typed = txns_df(spark, rows).schema
    record = "partition int, offset long, timestamp timestamp, "
    return spark.createDataFrame(numbered, record + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in typed))


def _plain_trails(transfers):
    """Earliest arrival and fewest hops by trying every trail, one more transfer at a time."""
    arrivals = {(payee, when): 1 for payer, payee, when, stolen in transfers if stolen}
    news = set(arrivals)
    while news:
        found = {(payee, when) for account, since in news for payer, payee, when, _ in transfers
                 if payer == account and when >= since and (payee, when) not in arrivals}
        step = max(arrivals.values()) + 1
        arrivals |= dict.fromkeys(found, step)
        news = found
    accounts = {a for a, _ in arrivals}
    return {a: (min(w for b, w in arrivals if b == a), min(h for (b, _), h in arrivals.items() if b == a)) for a in accounts}


TRANSFERS = [
    ("A", "B", 10, 1), ("B", "C", 5, 0), ("B", "D", 10, 0), ("D", "B", 20, 0), ("D", "E", 30, 0), ("E", "F", 29, 0),
    ("E", "F", 31, 0), ("A", "F", 500, 1), ("F", "G", 40, 0), ("G", "G", 41, 0), ("X", "Y", 50, 0), (None, "H", 60, 0),
    ("G", None, 70, 0), ("B", "C", 800, 0), ("F", "C", 600, 0)]


def test_trails_take_earliest_arrival_and_fewest_transfers(spark):
    rows = [txn(f"t{i}", payer, "TRANSFER", 1.0, when, dest=payee, is_fraud=stolen)
            for i, (payer, payee, when, stolen) in enumerate(TRANSFERS)]
    rows += [txn("c1", "F", "CASH_OUT", 7.0, 30), txn("c2", "F", "CASH_OUT", 5.0, 31), txn("c3", "F", "CASH_OUT", None, 90),
             txn("c4", "F", "cash_out", 9.0, 90), txn("c5", "X", "CASH_OUT", 9.0, 90), txn("c6", "F", "CASH_OUT", 9.0, None),
             txn("p", "B", "PAYMENT", 9.0, 90, dest="Z", is_fraud=1)]
    got = {r.account: (r.reached_at, r.hops, r.cashed_out) for r in trails.stolen_money(_records(spark, rows)).collect()}
    expected = _plain_trails([t for t in TRANSFERS if t[1] is not None])
    assert {a: (when, hops) for a, (when, hops, _) in got.items()} == {a: (at(when), hops) for a, (when, hops) in expected.items()}
    assert got["F"] == (at(31), 1, 5.0) and got["B"][2] == 0.0 and "Y" not in got


def test_no_stolen_transfer_gives_no_trail(spark):
    assert trails.stolen_money(_records(spark, [txn("a", "A", "TRANSFER", 1.0, 5, dest="B")])).count() == 0
    assert trails.stolen_money(_records(spark, [])).count() == 0


def test_training_figures_know_only_earlier_transactions(spark):
    rows = [txn("a", "A", "PAYMENT", 10.0, 0, dest="S"), txn("b", "A", "PAYMENT", 20.0, 600, dest="S"),
            txn("c", "A", "PAYMENT", 40.0, 600, dest="T"), txn("d", "A", "PAYMENT", None, 1200.5, dest="T"),
            txn("e", "B", "PAYMENT", 5.0, 1300, dest="T"), txn("f", None, "PAYMENT", 1.0, 1400, dest="T"),
            txn("g", None, "PAYMENT", 2.0, 1500, dest="T"), txn("h", "C", "PAYMENT", 2.0, 1500, dest="T"),
            txn("i", "A", "PAYMENT", 2.0, None, dest="T")]
    columns = ["payer_txns", "payer_mean", "idle_ms", "recent_txns", "recent_amount", "payee_payers", "new_payee"]
    got = {r.offset: tuple(r[c] for c in columns) for r in history.training_table(_records(spark, rows)).collect()}
    assert got == {
        0: (0, None, None, 0, 0.0, 0, True),
        1: (1, 10.0, 600_000, 1, 10.0, 1, False),           # exactly ten minutes ago is recent
        2: (1, 10.0, 600_000, 1, 10.0, 0, True),            # its twin of the same instant is not known
        3: (3, 70.0 / 3, 600_500, 0, 0.0, 1, False),
        4: (0, None, None, 0, 0.0, 1, True),
        5: (0, None, None, 0, 0.0, 2, True),
        6: (1, 1.0, 100_000, 1, 1.0, 2, False),             # a missing payer is one account, but no payer of T
        7: (0, None, None, 0, 0.0, 2, True)}


@pytest.mark.parametrize("range_hours", [1, 1000])
def test_statement_numbers_and_breaks_cross_ranges(spark, range_hours):
    def row(tid, seconds, payer, opening, closing, payee, payee_opening, payee_closing):
        return (tid, 1, "TRANSFER", 1.0, payer, opening, closing, payee, payee_opening, payee_closing, 0, 0, at(seconds))

    rows = [row("late", 9000, "A", 90.0, 80.0, "B", 0.0, 10.0), row("first", 0, "A", 100.0, 95.0, None, 1.0, 2.0),
            row("self", 10, "A", 95.0, 94.0, "A", 94.0, None), row("next", 4000, "B", 3.0, 2.0, "A", 95.0, 96.0)]
    got = statements.account_statements(_records(spark, rows), range_hours).orderBy("account", "entry").collect()
    assert [(r.account, r.entry, r.role, r.offset, r.balance_break) for r in got] == [
        ("A", 1, "payer", 1, None), ("A", 2, "payer", 2, 0.0), ("A", 3, "payee", 2, 0.0), ("A", 4, "payee", 3, None),
        ("A", 5, "payer", 0, -6.0), ("B", 1, "payer", 3, None), ("B", 2, "payee", 0, -2.0)]
