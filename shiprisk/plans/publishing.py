"""Jobs that publish the CSV exports and the cost and risk reports for business rule scenarios."""

import dataclasses
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.concurrency import run_concurrently
from shiprisk.functions.bands import RISK_FLAGS, RISK_LEVELS, SEVERITIES
from shiprisk.functions.outcomes import coalesce_zero
from shiprisk.operators import analyst_reports, decisions, risk, warehouse_reports
from shiprisk.operators.reshape import explode_records
from shiprisk.plans import analyst, evaluation, warehouse
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.sources.csv_exports import (
    MONTHLY_TREND_CSV,
    RISK_SCORES_CSV,
    SUPPLIER_RISK_CSV,
    read_export,
)
from shiprisk.sources.scratch import resolve_output_dir
from shiprisk.sources.tables import (
    create_local_df,
    read_freight_tables,
    read_table,
    write_tables,
)

SCENARIOS = MappingProxyType(
    {"default": DEFAULT_RULES, "strict": BusinessRules(80, 0.2, 0.5, 20, 35)}
)

_SETTINGS_SCHEMA = "cost_per_day bigint, medium_risk double, high_risk double, medium_rate_pct double, high_rate_pct double"


def publish_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the three CSV exports under their fixed file names, then read them back and summarise them.

    Returns each export's header, its row count, and the number of labelled shipments it covers.
    """
    output_dir = resolve_output_dir(spark, output_dir, "publish_exports")
    run_concurrently(
        spark,
        lambda: analyst.write_supplier_risk(spark, data_dir, output_dir),
        lambda: analyst.write_monthly_trend(spark, data_dir, output_dir),
        lambda: evaluation.write_risk_scores(spark, data_dir, output_dir, rules),
    )

    def summarise_export(file_name: str, labelled_count: Column) -> DataFrame:
        records = read_export(spark, output_dir, file_name)
        metadata_cols = F.lit(file_name).alias("file_name"), F.lit(
            ",".join(records.columns)
        ).alias("header")
        return records.agg(
            *metadata_cols,
            F.count("*").alias("row_count"),
            coalesce_zero(labelled_count).alias("labelled"),
        )

    return (
        summarise_export(SUPPLIER_RISK_CSV, F.sum(F.col("total").cast("long")))
        .union(
            summarise_export(MONTHLY_TREND_CSV, F.sum(F.col("shipments").cast("long")))
        )
        .union(summarise_export(RISK_SCORES_CSV, F.count("is_delayed")))
    )


PUBLISHED_EXPORTS_SQL = " UNION ALL ".join(
    f"""SELECT '{file_name}' AS file_name, (SELECT string_agg(column_name, ',') FROM (DESCRIBE {sql})) AS header,
        count(*) AS row_count, coalesce({labelled_count}, 0)::BIGINT AS labelled FROM ({sql})"""
    for file_name, labelled_count, sql in [
        (SUPPLIER_RISK_CSV, "sum(total)", analyst.SUPPLIER_RISK_SQL),
        (MONTHLY_TREND_CSV, "sum(shipments)", analyst.MONTHLY_TREND_SQL),
        (RISK_SCORES_CSV, "count(is_delayed)", evaluation.SHIPMENT_RISK_SCORES_SQL),
    ]
)


def scenario_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Mapping[str, BusinessRules] = SCENARIOS,
) -> DataFrame:
    """Run the cost and risk reports for each named set of business rules, and return their key metrics by scenario.

    Each scenario overwrites its five reports and ``settings`` in ``output_dir/NAME``; other scenarios are unaffected.
    """
    if not scenarios or not all(
        re.fullmatch(r"[^\W_][\w.-]*", name) for name in scenarios
    ):
        raise ValueError(
            "Give at least one scenario, and name each with letters, digits, '_', '.' and '-'."
        )
    output_dir = resolve_output_dir(spark, output_dir, "scenario_report_job")
    tables = read_freight_tables(spark, data_dir)
    forecasts = read_table(spark, data_dir, "past_forecasts")
    best_forecasts = risk.best_model_forecasts(forecasts)
    metrics = []
    for name, rules in scenarios.items():
        reports = {
            "holding_cost": warehouse_reports.category_financial_impact(
                tables.shipments, rules.cost_per_day
            ),
            "savings": decisions.estimated_savings(forecasts, rules.cost_per_day),
            "risk_level": risk.shipment_risk_scores(best_forecasts, rules),
            "supplier_flag": warehouse_reports.flagged_suppliers(
                tables.shipments, tables.suppliers, rules
            ),
            "mode_severity": analyst_reports.mode_delay_rates(tables, rules),
            "settings": create_local_df(
                spark, [dataclasses.astuple(rules)], _SETTINGS_SCHEMA
            ),
        }
        saved_reports = write_tables(spark, reports, f"{output_dir}/{name}")
        sections = {
            "holding_cost": saved_reports["holding_cost"].select(
                "product_category", "est_holding_cost"
            ),
            "savings": saved_reports["savings"].select("model", "savings"),
            "risk_level": _count_bands(
                saved_reports["risk_level"], "risk_level", RISK_LEVELS
            ),
            "supplier_flag": _count_bands(
                saved_reports["supplier_flag"], "risk_flag", RISK_FLAGS
            ),
            "mode_severity": _count_bands(
                saved_reports["mode_severity"], "severity", SEVERITIES
            ),
        }
        metrics += [
            df.select(F.lit(name), F.lit(section), "*")
            for section, df in sections.items()
        ]
    return reduce(DataFrame.union, metrics).toDF("scenario", "section", "item", "value")


def _count_bands(report: DataFrame, column: str, bands: Sequence[str]) -> DataFrame:
    counts = report.agg(
        *(F.count_if(F.col(column) == band).alias(band) for band in bands)
    )
    return counts.select(
        explode_records({"item": band, "value": F.col(band)} for band in bands)
    )


def _build_band_counts_sql(
    section: str,
    bands: Sequence[str],
    expr: str,
    thresholds: Sequence[float],
    source: str,
) -> str:
    band_index_expr = " + ".join(
        f"coalesce({expr} > {threshold}, false)::INT" for threshold in thresholds
    )
    return " UNION ALL ".join(
        f"SELECT '{section}', '{band}', count(*) FILTER ({band_index_expr} = {index}) FROM {source}"
        for index, band in enumerate(bands)
    )


def _build_scenario_sql(
    name: str,
    cost_per_day: int,
    risk_thresholds: Sequence[float],
    rate_thresholds: Sequence[float],
) -> str:
    scores_sql = f"({evaluation.SHIPMENT_RISK_SCORES_SQL}) WHERE risk_level IS NOT NULL"
    suppliers_sql = f"({warehouse.FLAGGED_SUPPLIERS_SQL})"
    modes_sql = f"({analyst.MODE_DELAY_RATES_SQL})"
    return f"""SELECT '{name}' AS scenario, * FROM (
        SELECT 'holding_cost' AS section, product_category AS item, est_holding_cost // 50 * {cost_per_day} AS value
        FROM ({warehouse.CATEGORY_FINANCIAL_IMPACT_SQL})
        UNION ALL SELECT 'savings', model, savings // 50 * {cost_per_day} FROM ({evaluation.ESTIMATED_SAVINGS_SQL})
        UNION ALL {_build_band_counts_sql("risk_level", RISK_LEVELS, "delay_probability", risk_thresholds, scores_sql)}
        UNION ALL {_build_band_counts_sql("supplier_flag", RISK_FLAGS, "100 * delayed / total_shipments", rate_thresholds, suppliers_sql)}
        UNION ALL {_build_band_counts_sql("mode_severity", SEVERITIES, "delay_rate_pct", rate_thresholds, modes_sql)})"""


SCENARIO_FIGURES_SQL = " UNION ALL ".join(
    [
        _build_scenario_sql("default", 50, (0.3, 0.6), (25, 40)),
        _build_scenario_sql("strict", 80, (0.2, 0.5), (20, 35)),
    ]
)
