"""Test the shortest-path and ridge regression algorithms against reference implementations."""

import random
from itertools import product

import numpy as np
import pytest

from shiprisk.operators import effects, network
from shiprisk.plans import suppliers
from shiprisk.sources.filesystem import glob
from shiprisk.sources.scratch import get_scratch_root
from shiprisk.sql_fragments import ENRICHED_SQL
from tests.support import assert_matches_sql, rows, run_sql, table


def reference_shortest_paths(legs):
    shortest = {}
    for origin, dest, days in legs:
        shortest[origin, dest] = min(shortest.get((origin, dest), (days, 1)), (days, 1))
    cities = {city for pair in shortest for city in pair}
    for via, origin, dest in product(cities, repeat=3):
        if (origin, via) in shortest and (via, dest) in shortest:
            cost = tuple(
                a + b
                for a, b in zip(shortest[origin, via], shortest[via, dest], strict=True)
            )
            shortest[origin, dest] = min(shortest.get((origin, dest), cost), cost)
    return {pair: cost for pair, cost in shortest.items() if pair[0] != pair[1]}


def generate_random_legs():
    rng = random.Random(5)
    return [
        (f"city {rng.randrange(18)}", f"city {rng.randrange(18)}", rng.randrange(1, 5))
        for _ in range(45)
    ]


LONG_CYCLE_LEGS = [(f"city {n}", f"city {(n + 1) % 40}", 1) for n in range(40)]


@pytest.mark.parametrize(
    ("legs", "doubling_limit"),
    [
        (LONG_CYCLE_LEGS, 100_000),
        (generate_random_legs(), 0),
        (generate_random_legs(), 130),
    ],
)
def test_fastest_connections_are_independent_of_doubling_limit(
    spark, legs, doubling_limit
):
    records = [
        {"route_id": n, "origin_city": a, "dest_city": b, "avg_days": d}
        for n, (a, b, d) in enumerate(legs)
    ]
    result_df = network.find_fastest_connections(
        table(spark, "shipments", []), table(spark, "routes", records), doubling_limit
    )
    assert {row[:2]: row[2:4] for row in rows(result_df)} == reference_shortest_paths(
        legs
    )


def reference_ridge_rates(shipments):
    """Solve the ridge normal equations directly for (supplier, route, label) tuples."""
    keys = sorted(
        {("supplier", s) for s, _, _ in shipments}
        | {("route", r) for _, r, _ in shipments}
    )
    design = np.array(
        [
            [key in (("supplier", s), ("route", r)) for key in keys]
            for s, r, _ in shipments
        ],
        float,
    )
    labels = np.array([label for _, _, label in shipments], float)
    coefficients = np.linalg.solve(
        design.T @ design + 20 * np.eye(len(keys)), design.T @ (labels - labels.mean())
    )
    return dict(zip(keys, labels.mean() + coefficients, strict=True))


def collect_adjusted_rates(df):
    return {
        (kind, entity_id): rate
        for kind, entity_id, rate in rows(df, "kind", "id", "adjusted_rate")
    }


@pytest.mark.parametrize("folder", ["small_data", "awkward_data"])
def test_adjusted_rates_match_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    shipments_sql = f"SELECT supplier_id, route_id, is_delayed FROM (SELECT DISTINCT * FROM ({ENRICHED_SQL}))"
    _, shipments = run_sql(data_dir, f"{shipments_sql} WHERE is_delayed IN (0, 1)")
    assert collect_adjusted_rates(
        suppliers.adjusted_delay_rates(spark, data_dir)
    ) == pytest.approx(reference_ridge_rates(shipments), abs=1e-5)


@pytest.fixture(scope="module")
def confounded():
    """Return shipments with confounded supplier and route effects: each supplier almost always uses its own route."""
    rng = random.Random(2)
    pairs = [(n, n) for n in range(4) for _ in range(3000)] + [
        (n, n + 1) for n in range(3) for _ in range(4)
    ]
    return [
        (supplier, route, int(rng.random() < 0.1 + 0.2 * supplier))
        for supplier, route in pairs
    ]


def make_shipments_df(spark, records):
    columns = ("shipment_id", "supplier_id", "route_id", "is_delayed")
    return table(
        spark,
        "shipments",
        [dict(zip(columns, (n, *row), strict=True)) for n, row in enumerate(records)],
    )


def test_adjusted_rates_converge_quickly_when_effects_are_confounded(spark, confounded):
    rates_df = effects.adjusted_delay_rates(
        make_shipments_df(spark, confounded), max_iterations=8
    )
    assert collect_adjusted_rates(rates_df) == pytest.approx(
        reference_ridge_rates(confounded), abs=1e-5
    )


def test_iterations_keep_only_final_results_in_scratch_space(spark, confounded):
    def count_staged_dirs(prefix):
        return len(glob(spark, f"{get_scratch_root(spark)}/{prefix}-*"))

    before = count_staged_dirs("route-effects"), count_staged_dirs("chains")
    effects.adjusted_delay_rates(make_shipments_df(spark, confounded))
    routes = [
        {"route_id": n, "origin_city": a, "dest_city": b, "avg_days": d}
        for n, (a, b, d) in enumerate(LONG_CYCLE_LEGS)
    ]
    network.find_fastest_connections(
        table(spark, "shipments", []), table(spark, "routes", routes)
    )
    assert (
        count_staged_dirs("route-effects") - before[0],
        count_staged_dirs("chains") - before[1],
    ) == (1, 2)


def test_adjusted_rates_include_raw_counts_and_rates(spark, awkward_data):
    expected_sql = f"""SELECT kind, id, count(*) AS shipments, avg(is_delayed) AS delay_rate
        FROM (SELECT DISTINCT * FROM ({ENRICHED_SQL}) WHERE is_delayed IN (0, 1)),
            LATERAL (VALUES ('supplier', supplier_id), ('route', route_id)) sides(kind, id) GROUP BY ALL"""
    assert_matches_sql(
        suppliers.adjusted_delay_rates(spark, awkward_data).drop("adjusted_rate"),
        awkward_data,
        expected_sql,
    )


def test_adjusted_rates_raise_when_not_converged(spark, confounded):
    with pytest.raises(RuntimeError, match="did not converge"):
        effects.adjusted_delay_rates(
            make_shipments_df(spark, confounded), max_iterations=1
        )


def test_adjusted_rates_are_empty_for_empty_input(spark, empty_data):
    assert suppliers.adjusted_delay_rates(spark, empty_data).isEmpty()
