"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from txnguard.plans import queries as q


def physical_plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


_plan = physical_plan


@pytest.fixture()
def no_static_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_reports_read_only_needed_columns(spark, data_dir):
    plan = _plan(q.alerts_by_rule(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<rule_triggered:string>" in plan


def test_each_rule_parses_json_once(spark, data_dir):
    plan = _plan(q.high_amount_alerts(spark, f"{data_dir}/sf0.001"))
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("query", [q.all_alerts])
def test_queries_with_several_rules_read_a_decoded_copy(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    assert "from_json" not in plan and "txn_topic" not in plan


def test_top_k_per_rule_limits_before_shuffle(spark, data_dir):
    plan = _plan(q.top_accounts_per_rule(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_interval_join_keys_on_recipient_and_bucket(spark, data_dir, no_static_broadcast):
    plan = _plan(q.transfer_cashout_alerts(spark, f"{data_dir}/sf0.001"))
    assert "SortMergeJoin [t_nameDest" in plan and "_b" in plan.split("SortMergeJoin")[1].split("\n")[0]


def test_file_offsets_are_broadcast(spark, data_dir, no_static_broadcast):
    plan = _plan(q.first_transactions(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("query", [q.rapid_fire_alerts, q.rule_window_replay])
def test_sliding_windows_are_made_after_the_last_shuffle(spark, data_dir, query):
    """Each record is in many windows, so shuffling or sorting windows costs a multiple of the input."""
    *branches, _ = _plan(query(spark, f"{data_dir}/sf0.001")).split("explode(sequence(")
    assert branches
    for branch in branches:
        assert "Exchange" not in branch.split("Scan parquet")[-1]
