"""Test calibration, risk explanations, expected costs and the walk-forward backtest against their definitions."""

from itertools import groupby, permutations
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from shiprisk.ml.predictor import Predictor
from shiprisk.plans import evaluation, modelling, ratings, scoring
from shiprisk.plans.features import enrich_bookings
from shiprisk.schemas import RISK_FACTORS
from shiprisk.sources.tables import create_local_df, read_table
from shiprisk.sql_fragments import ENRICHED_SQL, VALID_FORECASTS_SQL, DELAYED_COUNT_SQL
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    SMALL_ENSEMBLES,
    assert_matches_sql,
    assert_same_rows,
    compute_pairwise_auc,
    rows,
    session_settings,
)


def reference_isotonic_rates(counts):
    """Fit isotonic delay rates to (total, delayed) counts using the pool adjacent violators algorithm."""
    pools = []
    for total, delayed in counts:
        pools.append((1, total, delayed))
        while (
            len(pools) > 1 and pools[-2][2] * pools[-1][1] > pools[-1][2] * pools[-2][1]
        ):
            pools[-2:] = [tuple(map(sum, zip(*pools[-2:], strict=True)))]
    return [
        delayed / total
        for num_points, total, delayed in pools
        for _ in range(num_points)
    ]


@pytest.mark.parametrize("folder", ["sample_data", "awkward_data", "empty_data"])
def test_calibration_matches_exact_isotonic_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        calibrated_df = evaluation.calibrate_scores(spark, data_dir)
    counts_sql = f"SELECT model, score, count(*) AS shipments, {DELAYED_COUNT_SQL} AS delayed FROM ({VALID_FORECASTS_SQL}) GROUP BY ALL"
    assert_matches_sql(
        calibrated_df.drop("calibrated_probability"), data_dir, counts_sql
    )
    for _, group in groupby(sorted(rows(calibrated_df)), key=lambda row: row[0]):
        points = list(group)
        assert [point[4] for point in points] == pytest.approx(
            reference_isotonic_rates(point[2:4] for point in points), abs=1e-12
        )


def test_factor_effects_match_shapley_values(spark, awkward_data, tmp_path):
    explanations_df = scoring.explain_booking_risk(
        spark, awkward_data, str(tmp_path), SMALL_ENSEMBLES
    )
    bookings = (
        enrich_bookings(spark, awkward_data).distinct().withColumn("absent", F.lit(""))
    )
    active_factors = {
        booking: [factor for factor in RISK_FACTORS if booking[factor] == 1]
        for booking in bookings.collect()
    }
    counterfactuals = {
        tuple(
            (
                booking.asDict()
                | dict.fromkeys(order[num_active:], 0)
                | {"absent": str(sorted(order[num_active:]))}
            ).values()
        )
        for booking, factors in active_factors.items()
        for order in permutations(factors)
        for num_active in range(len(factors) + 1)
    }
    scored_df = Predictor.load(spark, str(tmp_path)).score(
        create_local_df(spark, counterfactuals, bookings.schema)
    )
    scores = {
        row[:2]: row[2]
        for row in rows(scored_df, "shipment_id", "absent", "delay_probability")
    }

    def build_expected_row(shipment_id, factors):
        def score_without(excluded_factors):
            return scores[shipment_id, str(sorted(excluded_factors))]

        def compute_shapley_value(factor):
            suffixes = [order[order.index(factor) :] for order in permutations(factors)]
            return fmean(
                score_without(suffix[1:]) - score_without(suffix) for suffix in suffixes
            )

        effects = [
            compute_shapley_value(factor) if factor in factors else 0.0
            for factor in RISK_FACTORS
        ]
        return (
            shipment_id,
            len(factors),
            score_without([]),
            score_without(factors),
            *effects,
        )

    assert max(map(len, active_factors.values())) >= 3
    assert_same_rows(
        rows(explanations_df),
        [
            build_expected_row(booking.shipment_id, factors)
            for booking, factors in active_factors.items()
        ],
    )


def test_holding_cost_forecast_identifies_long_delays(spark, sample_data, tmp_path):
    costs = scoring.forecast_holding_cost(
        spark, sample_data, str(tmp_path), SMALL_ENSEMBLES
    ).collect()
    assert all(0 <= 50 * row.predicted_days == row.expected_cost for row in costs)
    train, test = (
        [row for row in costs if row.split == s and row.late_days is not None]
        for s in ("train", "test")
    )
    assert fmean(row.predicted_days for row in train) == pytest.approx(
        fmean(row.late_days for row in train), rel=0.05
    )
    top_quintile = sorted(test, key=lambda row: -row.predicted_days)[: len(test) // 5]
    assert sum(row.late_days for row in top_quintile) >= 0.5 * sum(
        row.late_days for row in test
    )

    errors = spark.read.parquet(str(tmp_path / "test_errors")).first()
    assert errors.model_mae == pytest.approx(
        fmean(abs(row.predicted_days - row.late_days) for row in test)
    )
    assert errors.model_mae < errors.baseline_mae
    planned_rows = [tuple(row) for row in costs if row.source == "planned"]
    assert len(planned_rows) == enrich_bookings(spark, sample_data).distinct().count()
    assert_same_rows(
        rows(spark.read.parquet(str(tmp_path / "booking_costs"))), planned_rows
    )


def test_backtest_trains_each_quarter_on_prior_arrivals(spark, small_data, tmp_path):
    scores_df = modelling.walk_forward_backtest(
        spark, small_data, str(tmp_path), SMALL_ENSEMBLES
    )
    expected_sql = f"""
        WITH used AS (SELECT DISTINCT *, date_trunc('quarter', order_date)::DATE AS quarter_start FROM ({ENRICHED_SQL})
                      WHERE is_delayed IN (0, 1) AND order_date IS NOT NULL),
        known AS (SELECT q.quarter_start, count(*) AS train_rows
                  FROM (SELECT DISTINCT quarter_start FROM used) q, used u
                  WHERE actual_days BETWEEN 0 AND q.quarter_start - order_date - 1
                  GROUP BY 1 HAVING count(DISTINCT is_delayed) = 2)
        SELECT shipment_id, quarter_start, train_rows, rating_then, is_delayed
        FROM used JOIN known USING (quarter_start) JOIN ({ratings.RATINGS_AT_ORDER_SQL}) USING (shipment_id)"""
    assert_matches_sql(scores_df.drop("delay_probability"), small_data, expected_sql)
    assert (
        compute_pairwise_auc(
            rows(
                scores_df.filter("train_rows >= 1000"),
                "delay_probability",
                "is_delayed",
            )
        )
        >= 0.76
    )

    quarters = sorted(
        rows(
            spark.read.parquet(str(tmp_path / "quarters")),
            "quarter_start",
            "skipped",
            "auc",
        )
    )
    last_quarter = rows(
        scores_df.filter(F.col("quarter_start") == quarters[-1][0]),
        "delay_probability",
        "is_delayed",
    )
    assert (quarters[0][1:], quarters[-1][1:]) == (
        (True, None),
        (False, pytest.approx(compute_pairwise_auc(last_quarter))),
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.explain_booking_risk,
        scoring.forecast_holding_cost,
        modelling.walk_forward_backtest,
    ],
)
def test_empty_history_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()
