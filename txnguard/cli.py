"""Command line: run the jobs and reports against tables or Kafka.

    python -m txnguard.cli detect-batch --topic-table T --out DIR
    python -m txnguard.cli detect-stream --kafka HOST:PORT --out DIR [--once]
    python -m txnguard.cli replay --export DIR_OR_FILE --out DIR [--kafka HOST:PORT] [--slice-hours N]
    python -m txnguard.cli replay --export DIR_OR_FILE --out DIR --state DIR --messages N
    python -m txnguard.cli report NAME --folder DIR [--show N]

Outputs go to Parquet folders under ``--out``; with ``--kafka``, topics are
read from or written to the brokers instead. The Spark session comes from
``spark-submit`` or the environment; it must name a shared
``spark.checkpoint.dir`` on a cluster. With ``--state``, a replay publishes the next
``--messages`` lines of the export and remembers there where it stopped.

Alerts and metrics go to database tables instead if ``--jdbc-url`` is given. The user and
password are read from the environment variables JDBC_USER and JDBC_PASSWORD.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from txnguard import session
from txnguard.plans import batch, queries, replay
from txnguard.sinks.targets import TableTarget, TopicTarget, read_written
from txnguard.sources import export, topic
from txnguard.streaming import jobs


def _table(args, name: str) -> TableTarget:
    """The stored table ``name``: in the database, if one is given, or else a Parquet folder."""
    if not args.jdbc_url:
        return TableTarget(path=f"{args.out}/{name}")
    login = {"user": os.environ.get("JDBC_USER"), "password": os.environ.get("JDBC_PASSWORD"), "driver": args.jdbc_driver}
    return TableTarget(jdbc_url=args.jdbc_url, table=name, properties={k: v for k, v in login.items() if v})


def _detection_targets(spark: SparkSession, args) -> batch.DetectionTargets:
    out, kafka = args.out, args.kafka
    return batch.DetectionTargets(
        alerts=_table(args, "fraud_alerts"),
        alert_rejects=TableTarget(path=f"{out}/fraud_alert_rejects"),
        alert_topic=TopicTarget(topic="fraud-alerts", bootstrap_servers=kafka, path=f"{out}/fraud-alerts"),
        metrics=_table(args, "txn_metrics"),
        metrics_rejects=TableTarget(path=f"{out}/txn_metric_rejects"),
        staging=session.scratch_path(spark, "detect-batch"))


def _detect_batch(spark: SparkSession, args) -> None:
    records = (topic.read_topic_kafka(spark, args.kafka) if args.kafka
               else topic.read_topic_table(spark, args.topic_table))
    batch.detect_from_topic(records, _detection_targets(spark, args))


def _detect_stream(spark: SparkSession, args) -> None:
    records = (topic.stream_topic_kafka(spark, args.kafka) if args.kafka
               else topic.stream_topic_files(spark, args.topic_folder))
    targets = jobs.StreamTargets(
        alerts=_table(args, "fraud_alerts"),
        rejects=TableTarget(path=f"{args.out}/fraud_alert_rejects"),
        alert_topic=TopicTarget(topic="fraud-alerts", bootstrap_servers=args.kafka, path=f"{args.out}/fraud-alerts"),
        metrics=_table(args, "txn_metrics"),
        metrics_rejects=TableTarget(path=f"{args.out}/txn_metric_rejects"),
        checkpoint=f"{args.out}/_checkpoint")
    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    running = jobs.start_detection(records, targets, trigger)
    if args.once:
        jobs.run_to_end(running)
    else:
        spark.streams.awaitAnyTermination()


def _replay(spark: SparkSession, args) -> None:
    is_csv = args.export.endswith(".csv") or args.csv
    raw = export.read_export_csv(spark, args.export) if is_csv else export.read_export_table(spark, args.export)
    target = TopicTarget(topic="transactions", bootstrap_servers=args.kafka, path=f"{args.out}/transactions")
    quarantine = TableTarget(path=f"{args.out}/quarantine")
    if args.state:
        if read_written(spark, f"{args.state}/lines", "row_number long").isEmpty():
            replay.prepare(raw, args.state, quarantine)
        print(replay.publish_next(spark, args.state, target, args.messages), "messages published")
        return
    batch.replay_export(raw, target, quarantine,
                        session.scratch_path(spark, "replay"), slice_hours=args.slice_hours)


def _report(spark: SparkSession, args) -> None:
    fn = getattr(queries, args.name, None)
    if fn is None or args.name.startswith("_"):
        raise SystemExit(f"unknown report {args.name}")
    result = fn(spark, args.folder)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


def _database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", help="store alerts and metrics in the tables fraud_alerts and txn_metrics of this database")
    parser.add_argument("--jdbc-driver", help="class of the database's JDBC driver")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="txnguard")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("detect-batch", help="backfill alerts and metrics from the whole topic")
    p.add_argument("--topic-table", help="Parquet table of topic records")
    p.add_argument("--kafka", help="bootstrap servers; read the topic from Kafka")
    p.add_argument("--out", required=True)
    _database_options(p)
    p.set_defaults(run=_detect_batch)

    p = sub.add_parser("detect-stream", help="run the streaming detector")
    p.add_argument("--topic-folder", help="folder receiving Parquet files of topic records")
    p.add_argument("--kafka", help="bootstrap servers; read the topic from Kafka")
    p.add_argument("--out", required=True)
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p.add_argument("--interval", default="10 seconds")
    _database_options(p)
    p.set_defaults(run=_detect_stream)

    p = sub.add_parser("replay", help="publish the export to the transactions topic")
    p.add_argument("--export", required=True, help="CSV file or folder, or Parquet table of export rows")
    p.add_argument("--csv", action="store_true", help="read --export as CSV")
    p.add_argument("--kafka", help="bootstrap servers; publish to Kafka")
    p.add_argument("--out", required=True)
    p.add_argument("--slice-hours", type=int, default=None)
    p.add_argument("--state", help="folder that remembers where a replay in parts stopped; one for each export")
    p.add_argument("--messages", type=int, default=0, help="with --state: publish this many lines, then stop (0: all that are left)")
    p.set_defaults(run=_replay)

    p = sub.add_parser("report", help="run one query of the query set over a table folder")
    p.add_argument("name")
    p.add_argument("--folder", required=True, help="folder with txn_topic, txn_csv and fraud_alerts tables")
    p.add_argument("--show", type=int, default=50)
    p.add_argument("--write", help="write the result as Parquet here instead of printing it")
    p.set_defaults(run=_report)

    args = parser.parse_args(argv)
    spark = session.configure(SparkSession.builder.appName(f"txnguard-{args.command}").getOrCreate())
    args.run(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
