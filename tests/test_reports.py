"""Test reports against hand-computed results, mainly where warehouse and analyst conventions differ."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from shiprisk.operators import analyst_reports, warehouse_reports
from shiprisk.operators.enrichment import enrich_shipments, prediction_input
from shiprisk.operators.quality import check_constraints
from shiprisk.operators.suppliers import (
    supplier_monthly_watch,
    supplier_scorecard,
    supplier_track_record,
)
from shiprisk.sources.tables import FreightTables
from tests.support import rows, table


@pytest.fixture(scope="module")
def dimensions(spark):
    attributes = {
        "country": "Norland",
        "tier": "Tier1",
        "reliability_score": Decimal("0.80"),
    }
    suppliers = table(
        spark,
        "suppliers",
        [{"supplier_id": supplier_id, **attributes} for supplier_id in range(1, 8)],
    )
    return suppliers, table(
        spark, "routes", [{"route_id": 1, "transport_mode": "Sea", "avg_days": 5}]
    )


def make_shipments(num_delayed, total, **overrides):
    return [
        {
            "supplier_id": 1,
            "route_id": 1,
            "is_delayed": int(n < num_delayed),
            **overrides,
        }
        for n in range(total)
    ]


def test_only_warehouse_report_counts_null_labels_and_modes(spark, dimensions):
    records = (
        make_shipments(1, 2, transport_mode="Air")
        + make_shipments(0, 1, transport_mode="Air", is_delayed=None)
        + make_shipments(1, 1)
    )
    shipments = table(spark, "shipments", records)
    warehouse_rows = rows(
        warehouse_reports.delay_by_mode(shipments),
        "transport_mode",
        "total",
        "delay_rate_pct",
    )
    assert warehouse_rows == [(None, 1, 100.0), ("Air", 3, 33.3)]
    analyst_rows = rows(
        analyst_reports.mode_delay_rates(FreightTables(shipments, *dimensions))
    )
    assert analyst_rows == [("Air", 0.5, 2, 50.0, "high")]


def test_delayed_shipment_metrics_are_null_without_delays(spark):
    shipments = table(
        spark,
        "shipments",
        make_shipments(0, 3, delay_days=0, order_value=Decimal(9), weather_risk=1),
    )
    assert rows(warehouse_reports.delay_summary(shipments)) == [
        (3, 0, 0.0, 0.0, None, None)
    ]
    assert rows(warehouse_reports.root_causes(shipments))[-2:] == [
        ("Supplier Issue", 0, 0, None),
        ("Weather Risk", 0, 3, 0.0),
    ]


def test_unmatched_route_drops_shipment_only_when_joining_routes(spark, dimensions):
    suppliers, routes = dimensions
    shipments = table(spark, "shipments", make_shipments(1, 1, route_id=404))
    assert warehouse_reports.worst_suppliers(shipments, suppliers).count() == 1
    assert warehouse_reports.route_performance(shipments, routes).isEmpty()
    assert analyst_reports.supplier_risk(
        FreightTables(shipments, suppliers, routes)
    ).isEmpty()


def test_constraint_violations_are_counted_per_rule(spark, dimensions):
    records = make_shipments(0, 3, shipment_id=1, route_id=404) + make_shipments(
        0, 2, transport_mode="🧊" * 10
    )
    records += make_shipments(
        0, 1, shipment_id=2, supplier_id=None, transport_mode="Sea" + " " * 8
    )
    report = rows(check_constraints(table(spark, "shipments", records), *dimensions))
    assert len(report) == 17
    assert {row[1:] for row in report if row[3]} == {
        ("null_key", "shipment_id", 2),
        ("duplicate_key", "shipment_id", 2),
        ("orphan", "route_id", 3),
        ("too_long", "transport_mode", 1),
    }


def test_enrichment_uses_shipment_mode_and_prediction_input_uses_route_mode(
    spark, dimensions
):
    shipments = table(spark, "shipments", make_shipments(0, 1, transport_mode="Air"))
    assert rows(
        enrich_shipments(FreightTables(shipments, *dimensions)), "transport_mode"
    ) == [("Air",)]
    assert rows(
        prediction_input(FreightTables(shipments, *dimensions)), "transport_mode"
    ) == [("Sea",)]


def test_top_delayed_suppliers_breaks_ties_by_lowest_id(spark, dimensions):
    shipments = table(
        spark,
        "shipments",
        [row for n in range(7, 0, -1) for row in make_shipments(1, 1, supplier_id=n)],
    )
    top_suppliers = rows(
        analyst_reports.top_delayed_suppliers(FreightTables(shipments, *dimensions)),
        "supplier_id",
    )
    assert top_suppliers == [(1,), (2,), (3,), (4,), (5,)]


@pytest.mark.parametrize(
    ("months", "expected"),
    [
        ({1: (1, 1), 2: (0, 3), 6: (1, 2)}, [100.0, 50.0, 50.0]),
        # 1/3 + 1/3 + 13/48 is exactly 15/16, so the mean is 31.25 although no term has a finite decimal form.
        ({1: (1, 3), 2: (1, 3), 3: (13, 48)}, [33.3, 33.3, 31.3]),
    ],
)
def test_rolling_rate_is_exact_mean_over_row_based_window(spark, months, expected):
    records = [
        row
        for month, counts in months.items()
        for row in make_shipments(*counts, order_date=date(2024, month, 9))
    ]
    report_df = warehouse_reports.monthly_rolling_delay(
        table(spark, "shipments", records)
    )
    assert [rate for (rate,) in rows(report_df, "rolling_3m_delay_rate")] == expected


def test_scorecard_computes_median_delay_and_top_factor(spark, dimensions):
    records = [
        row
        for days in (1, 1, 4, 9, None)
        for row in make_shipments(1, 1, delay_days=days, demand_spike=1)
    ]
    records += make_shipments(5, 5, port_congestion=1) + make_shipments(
        0, 9, delay_days=50, weather_risk=1
    )
    scorecard_df = supplier_scorecard(
        table(spark, "shipments", records), dimensions[0]
    ).orderBy("supplier_id")
    scorecard_rows = rows(
        scorecard_df, "total_shipments", "median_delay_days", "top_factor"
    )
    assert scorecard_rows[:2] == [(19, 2.5, "port_congestion"), (0, None, None)]


def test_monthly_watch_uses_calendar_window_and_compares_to_previous_row(spark):
    months = {1: (0, 4), 3: (3, 4), 4: (0, 4), 11: (1, 2)}
    records = [
        row
        for month, counts in months.items()
        for row in make_shipments(*counts, order_date=date(2024, month, 1))
    ]
    watchlist_df = supplier_monthly_watch(table(spark, "shipments", records)).orderBy(
        "month"
    )
    assert rows(watchlist_df, "pooled_3m_rate_pct", "worsened") == [
        (0, False),
        (37.5, True),
        (37.5, False),
        (50, True),
    ]


def test_track_record_includes_arrivals_1_to_90_days_before_order(spark):
    order_date = date(2025, 6, 1)
    history = [
        make_shipments(
            int(days_before == 90), 1, shipment_id=days_before, actual_days=10
        )[0]
        | {"order_date": order_date - timedelta(days_before + 10)}
        for days_before in (0, 1, 90, 90, 91)
    ]
    planned_df = table(
        spark,
        "planned_shipments",
        [{"shipment_id": 1, "supplier_id": 1, "order_date": order_date}] * 2,
    )
    assert rows(
        supplier_track_record(planned_df, table(spark, "shipments", history))
    ) == [(1, 1, order_date, 2, 1, 0.5)]
