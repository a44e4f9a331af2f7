"""Each query checked against DuckDB SQL that states its result, on two table sets."""

from __future__ import annotations

import pytest

from tests import oracle
from txnguard.operators import ( reconciliation
                                )
from txnguard.plans import batch, restore
from txnguard.plans import queries as q
from txnguard.sinks.targets import TableTarget
from txnguard.sources import export, topic

ORDERED = {q.avg_risk_by_rule, q.alerts_over_time, q.top_alert_accounts, q.recent_alerts, q.rule_risk_severity}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_export_backfill_matches_sql(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    ok, msg = oracle.compare(q.detect_fraud_csv(spark, folder), folder, batch.DETECT_FRAUD_CSV_SQL,
                             ignore=("detected_at", "transaction_id"))
    assert ok, msg


def test_restored_alerts_keep_their_detection_time(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ok, msg = oracle.compare(q.restore_lost_alerts(spark, folder), folder, restore.RESTORED_ALERTS_SQL, ignore=())
    assert ok, msg


def test_second_restore_adds_nothing(spark, data_dir, scratch):
    table, rejects = (TableTarget(path=f"{scratch}/{name}") for name in ("alerts", "rejects"))
    stored = spark.read.parquet(f"{data_dir}/sf0.001/fraud_alerts.parquet").drop("id", "details")
    messages = topic.read_topic_table(spark, f"{data_dir}/sf0.001/alert_topic.parquet")
    table.append(stored)
    counts = []
    for run in range(2):
        restore.restore_alerts(messages, table, rejects, f"{scratch}/staging-{run}", run_id="night")
        counts.append((table.read(spark).count(), rejects.read(spark).count()))
    lost = reconciliation.lost_alerts(stored, messages).count()
    assert counts[0] == counts[1] and lost > 0 and sum(counts[0]) == stored.count() + lost
