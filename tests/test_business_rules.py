"""Test that the cost per day, risk thresholds and flag thresholds propagate to every report in a run."""

import pytest

from shiprisk import cli
from shiprisk.plans import evaluation, publishing, warehouse
from shiprisk.rules import BusinessRules
from tests.support import rows


@pytest.mark.parametrize(
    "wrong",
    [{"medium_risk": 0.6}, {"medium_risk": 0}, {"high_risk": 1}, {"high_rate_pct": 25}],
)
def test_rejects_non_ascending_thresholds(wrong):
    with pytest.raises(ValueError, match="must ascend"):
        BusinessRules(**wrong)


def test_cli_overrides_cost_per_day(spark, small_data, tmp_path):
    cli.main(
        [
            "estimated_savings",
            small_data,
            "--cost-per-day",
            "80",
            "--save",
            str(tmp_path / "dear"),
        ]
    )
    default_savings = rows(
        evaluation.estimated_savings(spark, small_data), "model", "savings"
    )
    high_cost_savings = dict(
        rows(spark.read.parquet(str(tmp_path / "dear")), "model", "savings")
    )
    assert all(
        savings > 0 and 5 * high_cost_savings[model] == 8 * savings
        for model, savings in default_savings
    )


def test_warehouse_job_applies_business_rules(spark, small_data, tmp_path):
    warehouse.sql_report_job(
        spark, small_data, str(tmp_path), rules=BusinessRules(1, 0.3, 0.6, 100, 101)
    )
    assert set(
        rows(spark.read.parquet(str(tmp_path / "worst_suppliers")), "risk_flag")
    ) == {("🟢 LOW RISK",)}
    reports = warehouse.category_financial_impact(
        spark, small_data
    ), spark.read.parquet(f"{tmp_path}/category_*")
    default_cost, custom_cost = (
        report.groupBy().sum("est_holding_cost").first()[0] for report in reports
    )
    assert default_cost == 50 * custom_cost > 0


def test_rerun_overwrites_only_specified_scenarios(spark, small_data, tmp_path):
    command = [
        "scenario_report_job",
        small_data,
        "--output-dir",
        str(tmp_path),
        "--show",
        "0",
    ]
    cli.main([*command, "--scenario", "lean=10", "--scenario", "dear=90,0.1,0.2,5,10"])
    cli.main([*command, "--scenario", "lean=20"])
    assert sorted(rows(spark.read.parquet(f"{tmp_path}/*/settings"))) == [
        (20, 0.3, 0.6, 25, 40),
        (90, 0.1, 0.2, 5, 10),
    ]
    with pytest.raises(ValueError, match="scenario"):
        publishing.scenario_report_job(
            spark, small_data, str(tmp_path), {"../elsewhere": BusinessRules()}
        )
