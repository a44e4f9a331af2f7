"""The query set: every job and report as a function of (spark, folder).

``folder`` holds the input tables as Parquet: ``txn_topic`` (records of the
transactions topic), ``txn_csv`` (rows of the CSV export, split into string
fields), ``fraud_alerts`` (the stored alert history) and ``alert_topic``
(records of the fraud-alerts topic). Each function
returns a DataFrame; jobs with sinks write them to a fresh folder under the
shared checkpoint folder and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnguard import schemas, session
from txnguard.operators import (blocking, delivery, history, ingest, model, reconciliation,
                                reports, rings, rules, statements, trails, windows)
from txnguard.plans import batch, incremental, replay, restore
from txnguard.sinks.targets import TableTarget, TopicTarget
from txnguard.sources import export, topic
from txnguard.streaming import notices, upsert


def _topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return topic.read_topic_table(spark, f"{folder}/txn_topic.parquet")


def _decoded(spark: SparkSession, folder: str, fields: list[str] | None = None) -> DataFrame:
    session.configure(spark)
    return topic.decode_values(_topic_records(spark, folder), fields=fields)


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded topic, written once for queries that use it several times."""
    return batch.materialize(_decoded(spark, folder, batch.RULE_INPUT), session.scratch_path(spark, "transactions"))


def _distinct(spark: SparkSession, folder: str, fields: list[str]) -> DataFrame:
    """Each transaction of the topic once, written for queries that use them several times."""
    return batch.materialize(delivery.deduplicate(_decoded(spark, folder, fields)), session.scratch_path(spark, "transactions"))


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return rules.all_alerts(_typed(spark, folder))


def _export_rows(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return export.read_export_table(spark, f"{folder}/txn_csv.parquet")


def _stored_alerts(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return spark.read.parquet(f"{folder}/fraud_alerts.parquet")


# Topic decoding and the rules -------------------------------------------------

def decode_transaction_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record decoded into a typed transaction row."""
    return _decoded(spark, folder)


def high_amount_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """HIGH_AMOUNT alerts: outflows strictly above 200,000."""
    return rules.high_amount(_decoded(spark, folder, rules.RULE_INPUTS[rules.HIGH_AMOUNT]))


def rapid_fire_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """RAPID_FIRE alerts: more than three transactions of an account in a sliding one-minute window."""
    return rules.rapid_fire(_decoded(spark, folder, rules.RULE_INPUTS[rules.RAPID_FIRE]))


def drain_account_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """DRAIN_ACCOUNT alerts: outflows in a sliding ten-minute window above 80% of the largest opening balance."""
    return rules.drain_account(_decoded(spark, folder, rules.RULE_INPUTS[rules.DRAIN_ACCOUNT]))


def transfer_cashout_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """TYPE_PATTERN alerts: a transfer whose recipient cashes out at least 90% of it within five minutes."""
    return rules.transfer_cashout(_decoded(spark, folder, rules.RULE_INPUTS[rules.TYPE_PATTERN]))


def all_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The bag union of the four rules' alerts, as the detector emits them."""
    return _alerts(spark, folder)


# Jobs with sinks ----------------------------------------------------------------

def _detection_targets(spark: SparkSession, name: str) -> batch.DetectionTargets:
    root = session.scratch_path(spark, name)
    return batch.DetectionTargets(
        alerts=TableTarget(path=f"{root}/fraud_alerts"),
        alert_rejects=TableTarget(path=f"{root}/fraud_alert_rejects"),
        alert_topic=TopicTarget(topic="fraud-alerts", path=f"{root}/fraud-alerts"),
        metrics=TableTarget(path=f"{root}/txn_metrics"),
        metrics_rejects=TableTarget(path=f"{root}/txn_metric_rejects"),
        staging=f"{root}/staging")


def detect_fraud_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill over the whole topic; returns the stored alert rows."""
    targets = _detection_targets(spark, "detect-batch")
    batch.detect_from_topic(_topic_records(spark, folder), targets)
    return targets.alerts.read(spark)


def store_transaction_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute metrics of the whole topic in stored form; returns the stored rows."""
    session.configure(spark)
    root = session.scratch_path(spark, "store-metrics")
    table = TableTarget(path=f"{root}/txn_metrics")
    batch.store_metrics(_topic_records(spark, folder), table, TableTarget(path=f"{root}/rejects"))
    return table.read(spark)


def detect_fraud_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts straight from the export; returns the in-flight alerts."""
    raw = _export_rows(spark, folder)
    root = session.scratch_path(spark, "detect-csv")
    return batch.detect_from_export(raw, TableTarget(path=f"{root}/fraud_alerts"),
                                    TableTarget(path=f"{root}/quarantine"), f"{root}/staging")


def replay_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows as topic records, published to a record folder; returns the records."""
    raw = _export_rows(spark, folder)
    root = session.scratch_path(spark, "replay-csv")
    return batch.replay_export(raw, TopicTarget(topic="transactions", path=f"{root}/transactions"),
                               TableTarget(path=f"{root}/quarantine"), f"{root}/staging")


def resumable_replay(spark: SparkSession, folder: str, messages: int | None = None) -> DataFrame:
    """The export published in runs of ``messages`` valid lines each, a quarter of all lines by default.

    Returns every published line with the run that published it.
    """
    raw = _export_rows(spark, folder)
    root = session.scratch_path(spark, "resumable-replay")
    target = TopicTarget(topic="transactions", path=f"{root}/transactions")
    replay.prepare(raw, root, TableTarget(path=f"{root}/quarantine"))
    most = -(-raw.count() // 4) if messages is None else messages
    while replay.publish_next(spark, root, target, most):
        pass
    return replay.published(spark, root)


# Export ingest --------------------------------------------------------------------

def validate_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows whose numeric fields are valid, with the eleven fields typed.

    Invalid rows go to a quarantine table on the way.
    """
    raw = _export_rows(spark, folder)
    TableTarget(path=f"{session.scratch_path(spark, 'quarantine')}/quarantine").append(export.quarantine(raw))
    return export.validate(raw)


def quarantine_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows that fail validation, as text, with the first failing field.

    The rows are written to a quarantine table, and read back.
    """
    table = TableTarget(path=f"{session.scratch_path(spark, 'quarantine')}/quarantine")
    table.append(export.quarantine(_export_rows(spark, folder)))
    return table.read(spark)


def assign_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Valid export rows, each with its own UUID, fixed for the run."""
    valid = export.validate(_export_rows(spark, folder), keep_position=True)
    return ingest.with_transaction_id(valid).select("transaction_id", *schemas.EXPORT_FIELDS)


def event_time_from_step(spark: SparkSession, folder: str) -> DataFrame:
    """Valid export rows with event time = simulation start plus step hours."""
    return ingest.with_event_time(export.validate(_export_rows(spark, folder)))


def first_transactions(spark: SparkSession, folder: str, n: int = 0) -> DataFrame:
    """The first N export rows in file order (all rows by default), numbered from 1."""
    return export.first_rows(_export_rows(spark, folder), n)


def rule_window_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every window of the two sliding-window rules, with its bounds, figures and verdict."""
    fields = sorted({*rules.RULE_INPUTS[rules.RAPID_FIRE], *rules.RULE_INPUTS[rules.DRAIN_ACCOUNT]})
    typed = batch.materialize(_decoded(spark, folder, fields), session.scratch_path(spark, "transactions"))
    return windows.rule_windows(typed)


# Delivery checks on the topic --------------------------------------------------------

def watermark_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records more than 5 seconds behind the largest earlier event time of their partition."""
    return delivery.late_records(_decoded(spark, folder, ["transaction_id", "event_time"]))


def watermark_delay_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """For candidate watermark delays, the records of the topic that would arrive too late."""
    return delivery.watermark_delay_sweep(_decoded(spark, folder, ["transaction_id", "event_time"]))


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids the topic carries more than once, with the first copy and whether all copies are identical."""
    session.configure(spark)
    recs = _topic_records(spark, folder)
    return delivery.repeated_deliveries(topic.decode_values(recs, keep=("partition", "offset", "timestamp", "value")))


def deduplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded topic records with one copy per transaction id (the earliest written).

    The deduplicated transactions are written to a table, and read back.
    """
    table = TableTarget(path=f"{session.scratch_path(spark, 'deduplicated')}/transactions")
    table.append(delivery.deduplicate(_decoded(spark, folder)))
    return table.read(spark)


# Analytics over the topic ------------------------------------------------------------------


def account_block_simulation(spark: SparkSession, folder: str) -> DataFrame:
    """Per type: the frauds and the honest transactions that blocking accounts at their first alert would stop."""
    typed = _typed(spark, folder)
    return blocking.block_simulation(delivery.deduplicate(typed), rules.all_alerts(typed))


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's money movements in order, as payer and payee, with breaks in its recorded balance."""
    return statements.account_statements(_distinct(spark, folder, statements.STATEMENT_INPUT))


def fraud_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction beside what its payer and payee had done before it, written to a training table and read back."""
    table = TableTarget(path=f"{session.scratch_path(spark, 'training')}/fraud_training")
    table.append(history.training_table(_distinct(spark, folder, history.HISTORY_INPUT)))
    return table.read(spark)


def trace_stolen_money(spark: SparkSession, folder: str) -> DataFrame:
    """Every account that the money of transfers labelled as fraud may have reached, since when, and its cash-outs."""
    return trails.stolen_money(_distinct(spark, folder, trails.TRAIL_INPUT))


def fraud_label_model(spark: SparkSession, folder: str) -> DataFrame:
    """A logistic-regression fraud score for every topic record, trained on the label.

    Training reads the records several times (class weights, the type index,
    the fit, the held-out check, the scoring), so they are decoded once into
    the shared folder and every pass reads that copy.
    """
    decoded = batch.materialize(_decoded(spark, folder), session.scratch_path(spark, "model-input"))
    fitted, _ = model.train(decoded)
    return model.score(fitted, decoded)


# Reports over the stored alerts ----------------------------------------------------------------

def total_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of stored alerts."""
    return reports.total_alerts(_stored_alerts(spark, folder))


def alerts_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alerts per rule."""
    return reports.alerts_by_rule(_stored_alerts(spark, folder))


def avg_risk_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Mean risk per rule to one decimal, highest first."""
    return reports.avg_risk_by_rule(_stored_alerts(spark, folder))


def total_alert_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sum of stored alert amounts."""
    return reports.total_alert_amount(_stored_alerts(spark, folder))


def high_amount_alert_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of stored HIGH_AMOUNT alerts."""
    return reports.rule_alert_count(_stored_alerts(spark, folder), rules.HIGH_AMOUNT)


def drain_account_alert_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of stored DRAIN_ACCOUNT alerts."""
    return reports.rule_alert_count(_stored_alerts(spark, folder), rules.DRAIN_ACCOUNT)


def alerts_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alerts per minute of detection and rule, oldest first."""
    return reports.alerts_over_time(_stored_alerts(spark, folder))


def top_alert_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 paying accounts with most stored alerts, with amount and highest risk."""
    return reports.top_alert_accounts(_stored_alerts(spark, folder))


def recent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most recently detected stored alerts."""
    return reports.recent_alerts(_stored_alerts(spark, folder))


def total_alerts_severity(spark: SparkSession, folder: str) -> DataFrame:
    """The alert total with its colour band."""
    return reports.total_alerts_severity(_stored_alerts(spark, folder))


def rule_risk_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean risk per rule with its colour band."""
    return reports.rule_risk_severity(_stored_alerts(spark, folder))


def account_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per paying account: alerts by rule, amount, highest risk and time span."""
    return reports.account_alert_summary(_stored_alerts(spark, folder))


def distinct_alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alerts collapsed into distinct incidents, with their copies."""
    return reports.distinct_alert_incidents(_stored_alerts(spark, folder))


def detection_delay_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: delay from event to detection in milliseconds."""
    return reports.detection_delay_by_rule(_stored_alerts(spark, folder))


def top_accounts_per_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule, the ten accounts with most stored alerts of that rule."""
    return reports.top_accounts_per_rule(_stored_alerts(spark, folder))


def rule_overlap_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of rules, the accounts both have alerted on."""
    return reports.rule_overlap_accounts(_stored_alerts(spark, folder))


def alert_sink_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts that the alert table and the fraud-alerts topic do not hold equally often."""
    stored = _stored_alerts(spark, folder)
    return reconciliation.alert_differences(stored, topic.read_topic_table(spark, f"{folder}/alert_topic.parquet"))


def restore_lost_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert table refilled with the published alerts that it lacks; refused ones go to a reject table.

    The job works on a copy of the stored alerts.
    """
    root = session.scratch_path(spark, "restore")
    table = TableTarget(path=f"{root}/fraud_alerts")
    table.append(_stored_alerts(spark, folder).select(*schemas.STORED_ALERT.fieldNames()))
    restore.restore_alerts(topic.read_topic_table(spark, f"{folder}/alert_topic.parquet"), table,
                           TableTarget(path=f"{root}/fraud_alert_rejects"), f"{root}/staging")
    return table.read(spark)


def alert_account_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts linked through alerts grouped into connected rings."""
    return rings.alert_account_rings(_stored_alerts(spark, folder))


# Streaming jobs, run over the topic table as a stream of files until it is consumed ------------

def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return topic.stream_topic_files(spark, folder, pattern="txn_topic*.parquet")


