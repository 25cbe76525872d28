"""Analyst delay reports over shipments with a known supplier and route.

These follow dataframe conventions, which intentionally differ from the warehouse's: rates use labelled rows only,
null keys are excluded, empty sums are 0, descending sorts put nulls last, and rounding is half-even.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.concurrency import run_concurrently
from shiprisk.functions.bands import severity
from shiprisk.functions.dates import month_label, month_start
from shiprisk.functions.outcomes import coalesce_zero
from shiprisk.functions.rounding import round_half_even
from shiprisk.operators.enrichment import enriched_totals
from shiprisk.operators.joins import lookup_join
from shiprisk.operators.reshape import explode_records
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.schemas import RISK_FACTORS
from shiprisk.sources.scratch import stage
from shiprisk.sources.tables import FreightTables

_COARSE_KEYS = ("transport_mode", "month", *RISK_FACTORS)
_PROFILE = ["supplier_id", "country", "tier", "reliability_score"]


def _label_totals() -> dict[str, Column]:
    return {"shipments": F.count("is_delayed"), "delayed": F.sum("is_delayed")}


def _summed_label_totals() -> list[Column]:
    return [coalesce_zero(F.sum(name)).alias(name) for name in ("shipments", "delayed")]


def _delay_rate() -> Column:
    return F.try_divide("delayed", "shipments")


def _to_percent(rate: Column) -> Column:
    return round_half_even(rate * 100, 1)


def _aggregate_totals(
    source: "Source", *by: str, with_value: bool = False
) -> DataFrame:
    """Aggregate label totals, and optionally ``total_order_value``, by any of mode, ``month`` and the risk factors."""
    totals = _label_totals() | (
        {"total_order_value": F.sum("order_value")} if with_value else {}
    )
    if isinstance(source, Rollups):
        sums = (
            coalesce_zero(F.sum(name))
            .cast(source.coarse.schema[name].dataType)
            .alias(name)
            for name in totals
        )
        return source.coarse.groupBy(*by).agg(*sums)
    return enriched_totals(
        source, by, totals, **({"month": month_start()} if "month" in by else {})
    )


def _totals_by_supplier(source: "Source") -> DataFrame:
    """Aggregate label totals by supplier id and profile attributes.

    Shipments are pre-aggregated before the supplier join. The second aggregation only matters for unvalidated feeds,
    which may contain duplicate suppliers.
    """
    if isinstance(source, Rollups):
        return source.by_supplier
    return (
        lookup_join(source.shipments, source.routes.select("route_id"), "route_id")
        .groupBy("supplier_id")
        .agg(*(total.alias(name) for name, total in _label_totals().items()))
        .join(source.suppliers.select(*_PROFILE), "supplier_id")
        .groupBy(*_PROFILE)
        .agg(*_summed_label_totals())
    )


@dataclass(frozen=True)
class Rollups:
    """Two small staged aggregates shared by all reports in this module, so a job joins the shipments only twice.

    Mode, month and risk factors have low cardinality. Suppliers have high cardinality, so they are aggregated
    separately to keep the rollups small.
    """

    tables: FreightTables
    coarse: DataFrame
    by_supplier: DataFrame

    @classmethod
    def of(cls, tables: FreightTables) -> "Rollups":
        """Compute and stage both aggregates concurrently."""
        coarse, by_supplier = run_concurrently(
            tables.spark,
            lambda: stage(
                _aggregate_totals(tables, *_COARSE_KEYS, with_value=True),
                "coarse-totals",
            ),
            lambda: stage(_totals_by_supplier(tables), "supplier-totals"),
        )
        return cls(tables, coarse, by_supplier)


Source = FreightTables | Rollups


def load_summary(source: Source) -> DataFrame:
    """Return a one-row load summary: pre-join row counts per table, and the post-join delay rate and order value."""
    tables = source.tables if isinstance(source, Rollups) else source
    row_counts = [
        table.agg(F.count("*")).scalar().alias(name)
        for name, table in tables._asdict().items()
    ]
    totals = _aggregate_totals(source, with_value=True)
    return totals.select(_delay_rate().alias("delay_rate"), "total_order_value").select(
        *row_counts, "*"
    )


def mode_delay_rates(source: Source, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Return the delay rate and severity per transport mode. The percentage is derived from the rounded rate."""
    return (
        _aggregate_totals(source, "transport_mode")
        .filter(F.col("transport_mode").isNotNull())
        .select(
            "transport_mode",
            round_half_even(_delay_rate(), 3).alias("delay_rate"),
            "shipments",
        )
        .withColumn("delay_rate_pct", _to_percent(F.col("delay_rate")))
        .withColumn("severity", severity(F.col("delay_rate_pct"), *rules.flag_limits))
        .orderBy("transport_mode")
    )


def mode_severity(source: Source, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Return each transport mode's severity band for the dashboard, sorted by ascending delay rate."""
    return (
        mode_delay_rates(source, rules)
        .select("transport_mode", "delay_rate_pct", "severity")
        .orderBy(F.asc_nulls_last("delay_rate_pct"), "transport_mode")
    )


def factor_lift(source: Source) -> DataFrame:
    """Compute the delay percentage with (1) and without (0) each risk factor, and the difference, in a single scan."""

    def delay_pct(factor: str, flag: int) -> Column:
        delayed, shipments = (
            F.sum(F.when(F.col(factor) == flag, F.col(name)))
            for name in ("delayed", "shipments")
        )
        return (F.try_divide(delayed, shipments) * 100).alias(f"{factor}_{flag}")

    wide = _aggregate_totals(source, *RISK_FACTORS).agg(
        *(delay_pct(factor, flag) for factor in RISK_FACTORS for flag in (0, 1))
    )
    per_factor = (
        {"factor": f, "with_pct": F.col(f"{f}_1"), "without_pct": F.col(f"{f}_0")}
        for f in RISK_FACTORS
    )
    return wide.select(explode_records(per_factor)).withColumn(
        "delta_pp", F.col("with_pct") - F.col("without_pct")
    )


def _totals_with_complete_profile(source: Source) -> DataFrame:
    return _totals_by_supplier(source).dropna(subset=_PROFILE)


def supplier_risk(source: Source) -> DataFrame:
    """Return delay rates for suppliers with a country, tier and reliability score, in :func:`supplier_risk_order`."""
    return (
        _totals_with_complete_profile(source)
        .withColumn("delay_rate_pct", _to_percent(_delay_rate()))
        .withColumnRenamed("shipments", "total")
        .orderBy(*supplier_risk_order())
    )


def supplier_risk_order() -> list[Column]:
    """Return the sort keys: delay rate descending with nulls last, then supplier id ascending."""
    return [F.desc_nulls_last("delay_rate_pct"), F.asc("supplier_id")]


def top_delayed_suppliers(source: Source, k: int = 5) -> DataFrame:
    """Return the top ``k`` suppliers by unrounded delay rate. The output ``delay_rate`` is a percentage."""
    return (
        _totals_with_complete_profile(source)
        .orderBy(_delay_rate().desc_nulls_last(), "supplier_id")
        .limit(k)
        .select(
            "supplier_id",
            "country",
            "tier",
            F.col("reliability_score").alias("reliability"),
            _to_percent(_delay_rate()).alias("delay_rate"),
            "shipments",
        )
    )


def monthly_label_totals(source: Source) -> DataFrame:
    """Return the label count (``shipments``) and label sum (``delayed``) per month (``order_date``, as ``yyyy-MM``).

    Both measures are additive across batches. Shipments with a null order date are excluded.
    """
    totals = _aggregate_totals(source, "month").filter(F.col("month").isNotNull())
    return totals.select(
        month_label("month").alias("order_date"), "shipments", "delayed"
    )


def with_delay_rates(totals: DataFrame) -> DataFrame:
    """Add the unrounded ``delay_rate`` and the rounded ``delay_rate_pct`` to :func:`monthly_label_totals`."""
    return totals.withColumns(
        {"delay_rate": _delay_rate(), "delay_rate_pct": _to_percent(_delay_rate())}
    )


def monthly_trend(source: Source) -> DataFrame:
    """Return the delay rate for each month that has shipments, in chronological order."""
    return (
        with_delay_rates(monthly_label_totals(source))
        .drop("delayed")
        .orderBy("order_date")
    )


def delay_rate_overview(source: Source) -> DataFrame:
    """Return the delay rate overall and by mode, month, supplier and risk factor, in long format."""
    sections = [
        {"section": "overall", "item": "all"},
        {"section": "mode", "item": F.col("transport_mode")},
        {"section": "month", "item": month_label("month")},
        *(
            {"section": "with_factor", "item": F.when(F.col(factor) == 1, factor)}
            for factor in RISK_FACTORS
        ),
        *(
            {"section": "without_factor", "item": F.when(F.col(factor) == 0, factor)}
            for factor in RISK_FACTORS
        ),
    ]
    by_section = (
        _aggregate_totals(source, *_COARSE_KEYS)
        .select(explode_records(sections), "shipments", "delayed")
        .filter(F.col("item").isNotNull())
        .groupBy("section", "item")
        .agg(*_summed_label_totals())
    )
    by_supplier = (
        _totals_by_supplier(source)
        .groupBy(
            F.lit("supplier").alias("section"),
            F.col("supplier_id").cast("string").alias("item"),
        )
        .agg(*_summed_label_totals())
    )
    return by_section.union(by_supplier).select(
        "section", "item", "shipments", _delay_rate().alias("delay_rate")
    )
