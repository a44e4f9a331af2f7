"""Refill the alert table from the fraud-alerts topic after an outage of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnguard.operators import reconciliation, storage
from txnguard.operators.reconciliation import MESSAGES_SQL
from txnguard.operators.reports import INCIDENT_COLUMNS
from txnguard.plans.batch import materialize
from txnguard.schemas import ALERT_FIELDS
from txnguard.sinks.targets import TableTarget


def restore_alerts(messages: DataFrame, table: TableTarget, rejects: TableTarget, staging: str,
                   run_id: str | None = None) -> None:
    """Append to ``table`` every published alert that it lacks.

    Lost alerts that the table refuses go to ``rejects``, each with its reason. They are found once, written to
    ``staging`` (a fresh folder), and then appended in one write, so a run repeated after a failure adds only what
    is still missing. With ``run_id`` a repeated run also replaces its own rejects.
    """
    lost = reconciliation.lost_alerts(table.read(messages.sparkSession), messages)
    checked = materialize(storage.with_refusal(lost), staging)
    rejects.write_run(storage.refused(checked), run_id)
    table.append(storage.stored_form(checked))


# DuckDB SQL stating the restored table over views ``fraud_alerts`` and ``alert_topic``.
_REFUSED = " OR ".join([*(f"{c} IS NULL" for c in ALERT_FIELDS), "length(transaction_id) > 64", "length(account_orig) > 32",
                        "length(account_dest) > 32", "length(txn_type) > 16", "length(rule_triggered) > 64",
                        "abs(amount) >= 1e13", "abs(risk_score) >= 1000"])
RESTORED_ALERTS_SQL = f"""
WITH m AS ({MESSAGES_SQL})
SELECT {', '.join(INCIDENT_COLUMNS)}, detected_at::TIMESTAMP AS detected_at FROM fraud_alerts
UNION ALL
SELECT {', '.join(INCIDENT_COLUMNS)}, detected_at FROM m
WHERE NOT coalesce({_REFUSED}, FALSE) AND NOT EXISTS (
  SELECT 1 FROM fraud_alerts s WHERE {' AND '.join(f's.{c} = m.{c}' for c in INCIDENT_COLUMNS)})
"""
