"""The sketch-based reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from shiprisk.operators import sketches
from shiprisk.plans import causes, network
from tests.support import assert_same_rows, rows, run_sql

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["sample_data", "awkward_data", "empty_data"]
)


def assert_quantiles(estimates, sorted_values):
    count = len(sorted_values)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 1 + count / 2000
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


@parametrize_datasets
def test_route_percentiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, groups = run_sql(
        data_dir,
        """SELECT route_id, measure, list(value ORDER BY value)
        FROM shipments, LATERAL (VALUES ('actual_days', actual_days::DOUBLE),
            ('late_order_value', if(is_delayed = 1, order_value::DOUBLE, NULL))) m(measure, value)
        WHERE route_id IS NOT NULL AND value IS NOT NULL GROUP BY ALL""",
    )
    values_by_key = {(route, measure): values for route, measure, values in groups}
    report = rows(network.approx_route_percentiles(spark, data_dir))
    assert sorted(row[:3] for row in report) == sorted(
        (*key, len(values)) for key, values in values_by_key.items()
    )
    for route, measure, _, *estimates in report:
        assert_quantiles(estimates, values_by_key[route, measure])


def test_route_percentiles_stay_accurate_beyond_sketch_capacity(spark):
    count = 300_007
    shipments = spark.range(count).selectExpr(
        "1 AS route_id",
        f"id * 7919 % {count} AS actual_days",
        "0 AS is_delayed",
        "0 AS order_value",
    )
    (row,) = rows(sketches.approx_route_percentiles(shipments))
    assert_quantiles(row[3:], range(count))


@parametrize_datasets
def test_active_supplier_counts_are_exact_within_sketch_capacity(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    _, expected = run_sql(
        data_dir,
        """SELECT strftime(order_date, '%Y-%m') AS month, transport_mode, count(*), count(DISTINCT supplier_id),
            count(DISTINCT supplier_id) FILTER (is_delayed = 1)
        FROM shipments WHERE order_date IS NOT NULL AND transport_mode IS NOT NULL AND supplier_id IS NOT NULL
        GROUP BY GROUPING SETS ((month, transport_mode), (month))""",
    )
    assert_same_rows(rows(causes.approx_active_suppliers(spark, data_dir)), expected)


def test_high_cardinality_supplier_estimates_ignore_row_order_and_duplicates(spark):
    shipments = spark.range(200_000).select(
        F.col("id").alias("supplier_id"),
        F.lit(date(2025, 1, 1)).alias("order_date"),
        F.when(F.col("id") % 2 == 0, "Air").otherwise("Sea").alias("transport_mode"),
        (F.col("id") % 4 == 0).cast("int").alias("is_delayed"),
    )
    duplicated_df = shipments.union(
        shipments.filter("supplier_id % 3 = 0")
    ).repartition(5)
    counts, counts_with_duplicates = (
        rows(
            sketches.approx_active_suppliers(df).orderBy("transport_mode"),
            "active_suppliers",
            "late_suppliers",
        )
        for df in (shipments, duplicated_df)
    )
    assert counts == counts_with_duplicates
    assert counts == [
        pytest.approx(exact, rel=0.05)
        for exact in [(200_000, 50_000), (100_000, 50_000), (100_000, 0)]
    ]


def test_detects_hotspot_at_threshold_in_long_tailed_data(spark):
    row_id = F.col("id")
    supplier = (
        F.when(row_id % 1000 == 1, -1)
        .when(row_id % 2500 == 2, -2)
        .when(row_id % 4 == 0, -3)
        .otherwise(row_id)
    )
    shipments = spark.range(100_000).selectExpr(
        "id", "5 AS route_id", "1 AS is_delayed"
    )
    shipments = shipments.withColumn("supplier_id", supplier)
    assert sorted(rows(sketches.approx_delay_hotspots(shipments))) == [
        (-3, 5, 25_000, 100_000),
        (-1, 5, 100, 100_000),
    ]
