"""Jobs that go on from an earlier run: alerts kept up to date, and the replay in parts. Also cases and window verdicts.

All transactions and alerts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import at, txn, txns_df
from txnguard import cli, schemas
from txnguard.operators import  rules, windows
from txnguard.plans import incremental, replay
from txnguard.sinks.targets import TableTarget, TopicTarget
from txnguard.sources import export, topic


PARTS = [
    [txn("a", "D", "CASH_OUT", 900.0, 3590, balance=1000.0), txn("b", "E", "CASH_OUT", 900.0, 30, balance=1000.0),
     txn("t", "F", "TRANSFER", 500.0, 3500, dest="G"), txn("h", "H", "TRANSFER", 300000.0, None)],
    # A larger balance takes D's alerts of the windows that hold both; G's cash-out completes a pair over the full hour.
    [txn("c", "D", "CASH_OUT", 1.0, 3610, balance=5000.0), txn("g", "G", "CASH_OUT", 480.0, 3700)],
    [txn(f"r{i}", None, "PAYMENT", 1.0, 3600 + i) for i in range(3)],
    [txn("r9", None, "PAYMENT", 1.0, 3603), txn("x", "F", "TRANSFER", 250000.0, 60, dest="G"), txn("b", "E", "CASH_OUT", 900.0, 30, balance=1000.0)],
]


def test_alerting_windows_match_the_rules(spark):
    rng = random.Random(8)
    rows = [txn(f"t{i}", rng.choice(["A", "B", None]), rng.choice(["CASH_OUT", "PAYMENT", "TRANSFER"]), rng.choice([None, 50.0, 400.0]),
                rng.uniform(0, 3000), balance=rng.choice([0.0, 900.0])) for i in range(300)]
    table = txns_df(spark, rows)
    seen = windows.rule_windows(table)
    alerts = seen.where("alerted").select(*windows.window_alerts(seen)).drop("detected_at")
    plain = rules.all_alerts(table, [rules.RAPID_FIRE, rules.DRAIN_ACCOUNT]).drop("detected_at")
    assert Counter(map(tuple, alerts.collect())) == Counter(map(tuple, plain.collect()))
    assert seen.where("alerted is null").count() == 0


@pytest.mark.parametrize("value", [b'{"step":1},{}] junk', b'{"step":1}]', b'{"step":1},{"step":2}', b'{"step":1},{"_end_of_value":"x"}]', b"{} {}"])
def test_nothing_hides_behind_an_object(spark, value):
    table = spark.createDataFrame([(bytearray(value),)], "value binary")
    with pytest.raises(Exception):
        topic.decode_values(table, keep=()).collect()


def _export(spark, scratch, n):
    def line(i):
        amount = "n/a" if i % 7 == 3 else f"{i}.0"
        return ("1", "PAYMENT", amount, f"C{i % 4}", "0.0", "0.0", "M1", "0.0", "0.0", "0", "0")
    spark.createDataFrame([line(i) for i in range(n)], schemas.EXPORT_RAW).coalesce(1).write.parquet(f"{scratch}/export")
    return export.read_export_table(spark, f"{scratch}/export")


@pytest.mark.parametrize("messages", [0, 1000, 11, 30])
def test_replay_in_parts_loses_and_repeats_nothing(spark, scratch, messages):
    raw = _export(spark, scratch, 80)
    target = TopicTarget(topic="transactions", path=f"{scratch}/topic")
    replay.prepare(raw, f"{scratch}/state", TableTarget(path=f"{scratch}/quarantine"))
    counts = []
    while n := replay.publish_next(spark, f"{scratch}/state", target, messages, block_lines=9):
        counts.append(n)
    valid = [i + 1 for i in range(80) if i % 7 != 3]
    got = replay.published(spark, f"{scratch}/state").orderBy("row_number").collect()
    assert [r.row_number for r in got] == valid
    assert [r.run for r in got] == [k // messages + 1 if messages else 1 for k in range(len(valid))]
    assert sum(counts) == len(valid) and len(counts) == max(r.run for r in got)
    sent = Counter((bytes(r.key).decode(), bytes(r.value).decode()) for r in target.read(spark).collect())
    assert sent == Counter((r.key, r.value) for r in got) and max(sent.values()) == 1
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 80 - len(valid)


def test_replay_in_parts_from_the_command_line(spark, scratch):
    _export(spark, scratch, 30)
    for messages, total in (("4", 4), ("9", 13), ("0", 26), ("0", 26)):
        cli.main(["replay", "--export", f"{scratch}/export", "--out", f"{scratch}/out", "--state", f"{scratch}/state", "--messages", messages])
        assert replay.published(spark, f"{scratch}/state").count() == total


def test_alerts_and_metrics_go_to_the_database_named(spark, data_dir, scratch, monkeypatch):
    sent = []  # a stand-in for the database: Spark's writer is not called
    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.jdbc",
                        lambda self, url, table, mode, properties: sent.append((url, table, mode, properties)))
    monkeypatch.setenv("JDBC_USER", "made-up-user")
    monkeypatch.delenv("JDBC_PASSWORD", raising=False)
    cli.main(["detect-batch", "--topic-table", f"{data_dir}/sf0.001/txn_topic.parquet", "--out", scratch,
              "--jdbc-url", "jdbc:none:db", "--jdbc-driver", "none.Driver"])
    login = {"user": "made-up-user", "driver": "none.Driver"}
    assert sent == [("jdbc:none:db", table, "append", login) for table in ("fraud_alerts", "txn_metrics")]


def test_repeated_run_is_published_once(spark, scratch):
    target = TopicTarget(topic="fraud-alerts", path=f"{scratch}/topic")
    rows = spark.createDataFrame([(None, b"1"), (None, b"2")], "key binary, value binary")
    for run in ("a", "b", "a"):
        target.publish_run(rows, run)
    assert target.read(spark).count() == 4


def test_windows_that_change_no_alert_are_left_out(spark):
    """Most windows hold new records only and don't alert. They would outnumber the records."""
    def landed(*rows):
        place = {"partition": F.lit(0), "offset": F.monotonically_increasing_id(), "hour": F.lit(0), "run": F.lit("0")}
        return txns_df(spark, list(rows)).withColumns(place)

    new = landed(txn("t1", "A", "PAYMENT", 1.0, 100), txn("t2", "B", "PAYMENT", 1.0, 100))
    verdicts = incremental._verdicts(new, landed(txn("t0", "A", "PAYMENT", 1.0, 95))).collect()
    assert {v.source.split(":")[-1] for v in verdicts} == {"A"}
    assert len(verdicts) == 5 and not any(v.alerted for v in verdicts)
