"""Bounded jobs: backfills from the topic or the export, with their sinks.

A job first writes its typed input once to a staging folder under the shared
checkpoint folder: the JSON of every record is parsed once, not once per
rule, and each rule then reads only the Parquet columns it needs. Alerts
are likewise computed once, written, and fanned out from that written copy,
so every sink sees the same detection times and a lost executor replays
only a small written table, never the rules from the raw input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.operators import ingest, metrics, records, rules, storage
from txnguard.sinks.targets import TableTarget, TopicTarget
from txnguard.sources import export, topic


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (a fresh folder) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# The transaction fields the rules and the metrics read; the staging copy
# of the decoded topic holds only these.
RULE_INPUT = ["transaction_id", "type", "amount", "nameOrig", "oldbalanceOrg", "nameDest", "isFraud", "event_time"]


@dataclass
class DetectionTargets:
    alerts: TableTarget            # stored alert table (fraud_alerts)
    alert_rejects: TableTarget     # alerts the stored schema refuses, with reason
    alert_topic: TopicTarget       # fraud-alerts topic, unrounded JSON
    metrics: TableTarget           # stored per-minute metrics (txn_metrics)
    metrics_rejects: TableTarget   # metrics rows the stored schema refuses
    staging: str                   # fresh folder for the job's written intermediates
    run_id: str | None = None      # with a run id, a repeated run replaces its own output


def detect_from_topic(records_df: DataFrame, targets: DetectionTargets) -> DataFrame:
    """Run the four rules and the metrics over bounded topic records and fill all sinks.

    Returns the written in-flight alerts (unrounded, with detection times).
    """
    decoded = materialize(topic.decode_values(records_df).select(*RULE_INPUT), f"{targets.staging}/transactions")
    alerts = materialize(rules.all_alerts(decoded), f"{targets.staging}/alerts")
    checked = storage.with_refusal(alerts)
    targets.alerts.write_run(storage.stored_form(checked), targets.run_id)
    targets.alert_rejects.write_run(storage.refused(checked), targets.run_id)
    targets.alert_topic.publish_run(records.encode_alerts(alerts), targets.run_id)
    stored_metrics, refused_metrics = metrics.conform_metrics(metrics.transaction_metrics(decoded))
    targets.metrics.write_run(stored_metrics, targets.run_id)
    targets.metrics_rejects.write_run(refused_metrics, targets.run_id)
    return alerts


def store_metrics(records_df: DataFrame, table: TableTarget, rejects: TableTarget) -> None:
    """Per-minute metrics of bounded topic records, appended in stored form."""
    stored, refused = metrics.conform_metrics(metrics.transaction_metrics(topic.decode_values(records_df)))
    table.append(stored)
    rejects.append(refused)


def detect_from_export(raw: DataFrame, alerts_table: TableTarget, quarantine_table: TableTarget,
                       staging: str, run_key: str | None = None, run_id: str | None = None) -> DataFrame:
    """Backfill alerts straight from export rows, without the topic.

    The export is parsed and checked once, into ``staging``; invalid rows go
    to the quarantine; valid rows get ids (fixed for the run,
    so every rule sees the same ids) and event times; the four rules run once
    and their alerts are stored (with ``run_id``, a repeated run replaces its
    own output). Returns the in-flight alerts.
    """
    valid, rejected = export.split_checked(materialize(export.with_validation(raw), f"{staging}/checked"))
    quarantine_table.write_run(rejected, run_id)
    txns = materialize(ingest.to_transactions(valid, run_key), f"{staging}/transactions")
    alerts = materialize(rules.all_alerts(txns), f"{staging}/alerts")
    alerts_table.write_run(storage.conform_alerts(alerts), run_id)
    return alerts


def _publish(recs: DataFrame, target: TopicTarget, partitions: int | None) -> None:
    ordered = ingest.publish_order(recs, partitions)
    target.publish(ordered.select(ordered["key"].cast("binary").alias("key"),
                                  ordered["value"].cast("binary").alias("value")))


def replay_export(raw: DataFrame, transactions_topic: TopicTarget, quarantine_table: TableTarget,
                  staging: str, run_key: str | None = None, partitions: int | None = None,
                  slice_hours: int | None = None, run_id: str | None = None, account_records: int = 1_000_000) -> DataFrame:
    """Turn export rows into keyed JSON records and publish them to the topic.

    The export is parsed and checked once, into ``staging``; invalid rows go
    to the quarantine. The records are written once to ``staging`` and
    published from that copy, so ids and values are the same
    in the topic and in the returned records. Records of one account are
    published in event-time order: each account's records go through one task,
    sorted by time. If an account has more than ``account_records``, history is
    published one event-time slice after another, so that its task handles a slice,
    not its whole history, while order across slices is kept by running them in
    turn. ``slice_hours`` sets the length of a slice. Returns the records with their typed fields.
    """
    valid, rejected = export.split_checked(materialize(export.with_validation(raw), f"{staging}/checked"))
    quarantine_table.write_run(rejected, run_id)
    txns = ingest.to_transactions(valid, run_key)
    recs = materialize(ingest.replay_records(txns), f"{staging}/records")
    slice_hours = slice_hours or ingest.slice_length(recs, account_records)
    if not slice_hours:
        _publish(recs, transactions_topic, partitions)
        return recs
    _publish(recs.where(F.col("event_time").isNull()), transactions_topic, partitions)
    for start, end in ingest.time_slices(recs, slice_hours):
        _publish(ingest.in_slice(recs, start, end), transactions_topic, partitions)
    return recs


# DuckDB SQL of the export backfill's alerts over a view ``txn_csv``. Ids are
# fresh in every run, so the SQL leaves transaction_id null; every other
# column but detected_at is fixed.
DETECT_FRAUD_CSV_SQL = rules.rules_sql(
    f"SELECT CAST(NULL AS VARCHAR) AS transaction_id, * FROM ({export.EVENT_TIME_FROM_STEP_SQL})")["ALL"]
