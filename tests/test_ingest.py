"""Export ingest: header binding, validation, ids, event times, file order, records."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from txnguard import schemas
from txnguard.operators import ingest
from txnguard.sources import export, topic

HEADER = schemas.EXPORT_FIELDS


def _write_csv(folder, name, header, rows):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        out = csv.writer(fh)
        out.writerow(header)
        for r in rows:
            out.writerow(["" if v is None else v for v in r])
    return path


# A made-up export line; tests below corrupt its fields on purpose.
GOOD = ["1", "TRANSFER", "250000.5", "C1", "300000.0", "49999.5", "C2", "0.0", "250000.5", "1", "0"]


def test_csv_binds_by_header_name(spark, scratch):
    order = list(reversed(HEADER))
    row = [GOOD[HEADER.index(c)] for c in order]
    _write_csv(scratch, "a.csv", order, [row])
    got = export.validate(export.read_export_csv(spark, scratch)).collect()
    assert len(got) == 1 and got[0].amount == 250000.5 and got[0].nameOrig == "C1" and got[0].step == 1


def test_files_with_different_column_orders_are_refused(spark, scratch):
    fields = schemas.EXPORT_FIELDS
    for name, order in (("a.csv", fields), ("b.csv", fields[::-1])):
        with open(f"{scratch}/{name}", "w") as file:
            file.write(",".join(order) + "\n" + ",".join("1" for _ in order) + "\n")
    with pytest.raises(Exception, match="header"):
        export.read_export_csv(spark, scratch).collect()


def test_missing_export_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        export.read_export_csv(spark, os.path.join(scratch, "absent.csv")).count()


@pytest.mark.parametrize("bad,reason", [
    ("n/a", "bad amount"), ("1,250.00", "bad amount"), ("12.5.1", "bad amount"), ("-", "bad amount"),
    ("NaN", "bad amount"), ("€300.00", "bad amount"), ("1e400", "bad amount"), (None, "missing amount"),
    ("Infinity", "bad amount"),
])
def test_bad_amount_is_quarantined(spark, scratch, bad, reason):
    row = list(GOOD)
    row[HEADER.index("amount")] = bad
    _write_csv(scratch, "a.csv", HEADER, [row])
    raw = export.read_export_csv(spark, scratch)
    assert export.validate(raw).count() == 0
    assert [r.reason for r in export.quarantine(raw).collect()] == [reason]


def test_spaces_and_signs_are_accepted(spark, scratch):
    row = list(GOOD)
    row[HEADER.index("amount")] = " 1.5e3 "
    row[HEADER.index("step")] = " +7"
    row[HEADER.index("oldbalanceDest")] = "-2"
    _write_csv(scratch, "a.csv", HEADER, [row])
    got = export.validate(export.read_export_csv(spark, scratch)).first()
    assert (got.amount, got.step, got.oldbalanceDest) == (1500.0, 7, -2.0)


def test_first_failing_field_wins(spark, scratch):
    row = list(GOOD)
    row[HEADER.index("step")] = "x"
    row[HEADER.index("amount")] = "y"
    row[HEADER.index("isFraud")] = "99999999999"
    _write_csv(scratch, "a.csv", HEADER, [row])
    assert export.quarantine(export.read_export_csv(spark, scratch)).first().reason == "bad step"


def test_int_overflow_is_bad(spark, scratch):
    row = list(GOOD)
    row[HEADER.index("isFraud")] = "2147483648"
    _write_csv(scratch, "a.csv", HEADER, [row])
    assert export.quarantine(export.read_export_csv(spark, scratch)).first().reason == "bad isFraud"


def test_event_time_from_step(spark):
    df = spark.createDataFrame([(1,), (24,), (0,), (-2,), (None,)], "step int")
    got = [r.event_time for r in ingest.with_event_time(df).collect()]
    assert got == [dt.datetime(2026, 4, 1, 1), dt.datetime(2026, 4, 2, 0), dt.datetime(2026, 4, 1, 0),
                   dt.datetime(2026, 3, 31, 22), None]


def test_ids_unique_and_stable(spark, data_dir):
    raw = export.read_export_table(spark, f"{data_dir}/sf0.001/txn_csv.parquet")
    with_ids = ingest.with_transaction_id(export.validate(raw, keep_position=True), run_key="k")
    first = {(r._file, r._row): r.transaction_id for r in with_ids.collect()}
    again = {(r._file, r._row): r.transaction_id for r in with_ids.repartition(5).collect()}
    assert first == again
    assert len(set(first.values())) == len(first)
    pattern = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"
    assert with_ids.where(~F.col("transaction_id").rlike(pattern)).count() == 0


def test_repeated_rows_get_different_ids(spark, scratch):
    _write_csv(scratch, "a.csv", HEADER, [GOOD, GOOD, GOOD])
    raw = export.read_export_csv(spark, scratch)
    ids_ = [r.transaction_id for r in ingest.with_transaction_id(export.validate(raw, keep_position=True)).collect()]
    assert len(set(ids_)) == 3


def test_first_rows_follow_file_order(spark, scratch):
    # Two files; names decide their order, then rows within a file.
    _write_csv(scratch, "b.csv", HEADER, [[str(i)] + GOOD[1:] for i in range(10, 13)])
    _write_csv(scratch, "a.csv", HEADER, [[str(i)] + GOOD[1:] for i in range(0, 4)])
    raw = export.read_export_csv(spark, scratch)
    got = [(r.row_number, r.step) for r in export.first_rows(raw, 5).orderBy("row_number").collect()]
    assert got == [(1, "0"), (2, "1"), (3, "2"), (4, "3"), (5, "10")]
    assert export.first_rows(raw, 0).count() == 7
    assert export.first_rows(raw, 100).count() == 7
    first_two = export.first_rows(raw, 2)
    assert [r.step for r in first_two.orderBy("row_number").collect()] == ["0", "1"]
    from tests.test_plans import physical_plan

    scans = [part for part in physical_plan(first_two).split("FileScan")[1:] if "DataFilters: [" in part]
    assert any("a.csv" in part for part in scans) and not any("b.csv" in part for part in scans)


def test_first_rows_of_parquet_table(spark, data_dir):
    raw = export.read_export_table(spark, f"{data_dir}/sf0.001/txn_csv.parquet")
    got = [tuple(r) for r in export.first_rows(raw, 3).orderBy("row_number").collect()]
    direct = spark.read.parquet(f"{data_dir}/sf0.001/txn_csv.parquet").limit(3).collect()
    assert [g[0] for g in got] == [1, 2, 3]
    assert [g[1:] for g in got] == [tuple(r) for r in direct]


WHOLE = '{"transaction_id": "a", "step": 1}'


# Deliberately corrupted values, made up for the test.
@pytest.mark.parametrize("value", [
    "not json", "", "  ", "null", "3", "[]", WHOLE + " x", WHOLE + WHOLE, WHOLE + "," + WHOLE, WHOLE + "]",
    "{'step': 1}", '{"amount": NaN}', '{"step": "oops"}'])
def test_value_that_is_not_one_transaction_fails_decoding(spark, value):
    records = spark.createDataFrame([(bytearray(value.encode()),)], "value binary")
    with pytest.raises(Exception):
        topic.decode_values(records, keep=(), fields=["transaction_id"]).collect()


def test_value_with_spaces_around_is_decoded(spark):
    records = spark.createDataFrame([(bytearray(f" {WHOLE} ".encode()),)], "value binary")
    assert [tuple(r) for r in topic.decode_values(records, keep=(), fields=["transaction_id", "step"]).collect()] == [("a", 1)]


def test_decoding_reads_zone_less_times_as_utc(spark):
    df = spark.createDataFrame([(b'{"event_time": "2026-04-01T05:23:17.250"}',),
                                (b'{"event_time": "2026-04-01T05:00:00", "amount": null}',)], "value binary")
    got = [r.event_time for r in topic.decode_values(df, keep=()).collect()]
    assert got == [dt.datetime(2026, 4, 1, 5, 23, 17, 250000), dt.datetime(2026, 4, 1, 5)]


@pytest.mark.parametrize("records", [10, 1_000_000])
def test_each_account_is_published_in_order_of_time(spark, data_dir, scratch, records):
    from txnguard.plans import batch
    from txnguard.sinks.targets import TableTarget, TopicTarget

    raw = export.read_export_table(spark, f"{data_dir}/sf0.001/txn_csv.parquet")
    batch.replay_export(raw, TopicTarget(topic="transactions", path=f"{scratch}/topic"), TableTarget(path=f"{scratch}/q"),
                        f"{scratch}/staging", account_records=records)
    written = spark.read.parquet(f"{scratch}/topic").select(
        F.col("key").cast("string").alias("key"), F.get_json_object(F.col("value").cast("string"), "$.event_time").alias("time"),
        "_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    slices, last = set(), {}
    for r in sorted(written.collect(), key=lambda r: (r.file_modification_time, r.file_path, r.row_index)):
        assert last.get(r.key, "") <= (r.time or ""), r.key
        last[r.key] = r.time or ""
        slices.add(r.file_modification_time)
    assert len(last) > 50 and (records > 10 or len(slices) > 5)


def test_sliced_replay_publishes_every_record(spark, data_dir, scratch):
    from txnguard.plans import batch
    from txnguard.sinks.targets import TableTarget, TopicTarget

    raw = export.read_export_table(spark, f"{data_dir}/sf0.001/txn_csv.parquet")
    target = TopicTarget(topic="transactions", path=f"{scratch}/topic")
    recs = batch.replay_export(raw, target, TableTarget(path=f"{scratch}/q"), f"{scratch}/staging",
                               run_key="k", slice_hours=24)
    published = target.read(spark)
    assert published.count() == recs.count()
    decoded = topic.decode_values(published.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
                                  .withColumn("timestamp", F.current_timestamp()), keep=())
    assert sorted(map(str, decoded.collect())) == sorted(map(str, recs.drop("key", "value").collect()))


def test_line_with_extra_field_is_quarantined(spark, scratch):
    # A made-up line whose amount carries an unquoted thousands separator.
    path = os.path.join(scratch, "a.csv")
    with open(path, "w") as fh:
        fh.write(",".join(HEADER) + "\n")
        fh.write("1,TRANSFER,1,250.00,C1,300000.0,49999.5,C2,0.0,250000.5,1,0\n")
        fh.write(",".join(GOOD) + "\n")
    raw = export.read_export_csv(spark, scratch)
    assert export.validate(raw).count() == 1
    assert [r.reason for r in export.quarantine(raw).collect()] == ["bad oldbalanceOrg"]


def test_command_line_report(spark, data_dir, scratch, capsys):
    from txnguard import cli

    cli.main(["report", "alerts_by_rule", "--folder", f"{data_dir}/sf0.001", "--write", f"{scratch}/r"])
    assert spark.read.parquet(f"{scratch}/r").count() == 4
    cli.main(["detect-batch", "--topic-table", f"{data_dir}/sf0.001/txn_topic.parquet", "--out", f"{scratch}/o"])
    assert spark.read.parquet(f"{scratch}/o/fraud_alerts").count() > 0


def test_repeated_backfill_run_lands_once(spark, data_dir, scratch):
    from txnguard.plans import batch
    from txnguard.sinks.targets import TableTarget, TopicTarget

    def targets(staging):
        return batch.DetectionTargets(
            alerts=TableTarget(path=f"{scratch}/alerts"), alert_rejects=TableTarget(path=f"{scratch}/rejects"),
            alert_topic=TopicTarget(topic="fraud-alerts", path=f"{scratch}/topic-{staging}"),
            metrics=TableTarget(path=f"{scratch}/metrics"), metrics_rejects=TableTarget(path=f"{scratch}/mrejects"),
            staging=f"{scratch}/{staging}", run_id="2026-04-01")

    records_df = topic.read_topic_table(spark, f"{data_dir}/sf0.001/txn_topic.parquet")
    first = batch.detect_from_topic(records_df, targets("s1")).count()
    batch.detect_from_topic(records_df, targets("s2"))
    stored = spark.read.parquet(f"{scratch}/alerts")
    rejected = spark.read.parquet(f"{scratch}/rejects") if os.path.exists(f"{scratch}/rejects") else None
    assert stored.count() + (rejected.count() if rejected is not None else 0) == first
