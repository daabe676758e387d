"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from types import SimpleNamespace

import pytest

from switchcast.operators import merge
from switchcast.queries.catalog import QUERIES
from switchcast.sources.scratch import get_scratch_root
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_intraday_rollup_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("intraday_rollup")
    pushed_filters, read_schema = (
        re.search(f"{name}: .*", plan)[0] for name in ("PushedFilters", "ReadSchema")
    )
    assert "EqualTo(isocode,210)" in pushed_filters
    assert "LessThanOrEqual(tanggal,2024-01-30T14:30)" in pushed_filters
    assert not re.search("trx_id|terminal_id|received_at", read_schema)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("classify_transactions", 0),
        ("normalize_values", 0),
        ("import_reject_report", 0),
        ("decode_packed_fields", 0),
        ("outcome_rates", 1),
        ("coverage_check", 1),
        ("monitoring_coverage", 1),
        ("approx_amount_percentiles", 1),
        ("approx_affected_terminals", 2),
        ("multi_width_rollup", 2),
        ("top_failure_codes", 2),
        ("day_so_far_comparison", 2),
        ("silent_periods", 2),
        ("system_failure_episodes", 2),
        ("summary_audit", 2),
        ("weekly_profile", 2),
        ("baseline_outliers", 2),
        ("clipped_baseline", 2),
        ("trend_fit", 2),
    ],
)
def test_reports_avoid_python_udfs_and_have_expected_shuffle_count(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_json_path_profile_parses_messages_once(plan_of):
    plan = plan_of("json_path_profile")
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize("name", ["forecast_by_config", "training_series"])
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, awkward_dir, monkeypatch, name
):
    with_broadcasts = collect_rows(QUERIES[name](spark, awkward_dir))
    monkeypatch.setattr(merge, "BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same_rows(
            QUERIES[name](spark, awkward_dir), with_broadcasts, tolerance=0
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
