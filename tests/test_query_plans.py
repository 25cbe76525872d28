"""Test that physical plans use the scan, join and shuffle strategies needed for large inputs."""

import re

import pytest

from shiprisk.operators import analyst_reports
from shiprisk.operators.enrichment import enrich_labelled
from shiprisk.plans import (
    analyst,
    causes,
    evaluation,
    features,
    ingestion,
    network,
    suppliers,
    warehouse,
)
from shiprisk.sources.tables import read_freight_tables
from tests.support import NO_BROADCAST_OR_COALESCE_CONF, rows, session_settings

SINGLE_SCAN_QUERIES = [
    warehouse.delay_summary,
    warehouse.worst_suppliers,
    warehouse.root_causes,
    warehouse.monthly_rolling_delay,
    analyst.factor_lift,
    analyst.supplier_risk,
    suppliers.supplier_scorecard,
    analyst.monthly_trend,
    causes.mode_factor_lift,
    causes.delay_cube,
    causes.approx_active_suppliers,
    network.approx_route_percentiles,
    ingestion.outcome_consistency,
    features.derived_features,
    evaluation.roc_auc,
    evaluation.classification_report,
    evaluation.threshold_sweep,
    evaluation.risk_level_migration,
]


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(query):
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", SINGLE_SCAN_QUERIES, ids=lambda query: query.__name__)
def test_fact_table_is_scanned_once_without_python_udfs_or_cross_joins(plan_of, query):
    plan = plan_of(query)
    assert (
        len(re.findall(r"Location: .*/(?:shipments|past_forecasts)\.parquet", plan))
        == 1
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_report_scan_prunes_unused_columns(plan_of):
    assert "struct<supplier_id:bigint,delay_days:int,is_delayed:int>" in plan_of(
        warehouse.worst_suppliers
    )


def test_salting_preserves_column_pruning(spark, plan_of):
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        plan = plan_of(analyst.monthly_trend)
    assert "_salt" in plan
    assert (
        "struct<order_date:date,supplier_id:bigint,route_id:bigint,is_delayed:int>"
        in plan
    )


def test_small_dimensions_use_broadcast_join(plan_of):
    plan = plan_of(analyst.enrich_shipments)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [warehouse.worst_suppliers, causes.delay_cube],
    ids=lambda query: query.__name__,
)
def test_shipments_are_aggregated_before_joining_large_dimensions(
    spark, plan_of, query
):
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        plan = plan_of(query)
    shuffled_columns = re.findall(r"\) Exchange\nInput .*", plan)
    assert "SortMergeJoin" in plan
    assert shuffled_columns and not any(
        "is_delayed" in columns for columns in shuffled_columns
    )


def test_filters_are_pushed_down_to_scan(plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan_of(evaluation.caught_delays)
    )
    assert "EqualTo(is_delayed,1)" in pushed_filters
    assert "GreaterThan(score,0.5)" in pushed_filters


def test_per_category_supplier_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(suppliers.worst_suppliers_per_category)
    )


def test_label_filter_is_pushed_down_through_salted_joins(spark, plan_of):
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        plan = plan_of(
            lambda spark, data_dir: enrich_labelled(
                read_freight_tables(spark, data_dir)
            )
        )
    assert "_salt" in plan
    assert re.search(r"PushedFilters: .*In\(is_delayed, \[0,1\]\)", plan)


def test_score_bucketing_adds_no_extra_shuffle(plan_of):
    shuffles = re.findall(r"\) Exchange\nInput .*", plan_of(evaluation.roc_auc))
    assert sum("score#" in columns for columns in shuffles) == 2
    assert "rangepartitioning" not in plan_of(evaluation.roc_auc) + plan_of(
        evaluation.roc_curve
    )


def test_rollup_reports_read_only_aggregates_and_match_direct_reports(
    spark, awkward_data
):
    tables = read_freight_tables(spark, awkward_data)
    rollups = analyst_reports.Rollups.of(tables)
    for name in (
        "mode_delay_rates",
        "factor_lift",
        "top_delayed_suppliers",
        "supplier_risk",
        "monthly_trend",
    ):
        build_report = getattr(analyst_reports, name)
        assert all("-totals-" in path for path in build_report(rollups).inputFiles())
        assert rows(build_report(rollups)) == rows(build_report(tables))
    rollup_df = analyst_reports.load_summary(rollups)
    direct_df = analyst_reports.load_summary(tables)
    assert (rollup_df.dtypes, rows(rollup_df)) == (direct_df.dtypes, rows(direct_df))
