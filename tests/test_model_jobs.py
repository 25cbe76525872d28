"""Test the training, scoring and publishing jobs using small ensembles. Accuracy is covered by the model tests."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from shiprisk.ml.features import FEATURES
from shiprisk.ml.predictor import Predictor
from shiprisk.ml.settings import LOGISTIC_REGRESSION, MODELS, TREE_MODELS
from shiprisk.plans import modelling, scoring
from shiprisk.plans.features import enrich_bookings
from shiprisk.rules import BusinessRules
from shiprisk.sources.csv_exports import (
    MONTHLY_TREND_CSV,
    RISK_SCORES_CSV,
    SUPPLIER_RISK_CSV,
)
from shiprisk.sources.tables import create_local_df, read_freight_tables, read_table
from shiprisk.sql_fragments import ENRICHED_SQL, parsed_lines_sql
from tests.support import (
    SMALL_ENSEMBLES,
    assert_matches_sql,
    assert_same_rows,
    compute_pairwise_auc,
    rows,
    run_sql,
)


def test_saved_predictor_scores_match_fitted_predictor(spark, sample_data, tmp_path):
    predictor = Predictor.fit(read_freight_tables(spark, sample_data), SMALL_ENSEMBLES)
    assert not Predictor.is_stored(spark, str(tmp_path / "model"))
    predictor.save(str(tmp_path / "model"))
    with pytest.raises(FileExistsError):
        predictor.save(str(tmp_path / "model"))
    predictions_df = scoring.predict_delays(spark, sample_data, str(tmp_path))
    expected_df = predictor.score(enrich_bookings(spark, sample_data).distinct())
    assert_same_rows(
        rows(spark.read.parquet(str(tmp_path / "predictions"))),
        rows(expected_df, *predictions_df.columns),
    )

    factor_count = F.expr(
        "size(filter(array(weather_risk, port_congestion, supplier_issue, demand_spike), f -> f = 1))"
    )
    mean_scores = dict(
        rows(
            expected_df.groupBy(F.least(factor_count, F.lit(2))).avg(
                "delay_probability"
            )
        )
    )
    assert mean_scores[2] - mean_scores[0] >= 0.2


def test_rerouting_matches_brute_force_search(spark, awkward_data, tmp_path):
    rerouted_df = scoring.reroute_planned_shipments(
        spark, awkward_data, str(tmp_path), SMALL_ENSEMBLES
    )
    bookings = (
        enrich_bookings(spark, awkward_data)
        .distinct()
        .withColumn("option", F.col("route_id"))
    )
    routes = {
        route.route_id: route
        for route in read_table(spark, awkward_data, "routes").collect()
    }
    route_features = ("distance_km", "transport_mode", "avg_days")
    candidates = []
    for booking in bookings.collect():
        lane = routes[booking.route_id][1:3]
        alternatives = [
            r
            for r in routes.values()
            if r[1:3] == lane and None not in lane and r.route_id != booking.route_id
        ]
        overrides = [
            {"option": r.route_id, **{c: r[c] for c in route_features}}
            for r in alternatives
        ]
        candidates += [
            (booking.asDict() | override).values() for override in [{}, *overrides]
        ]
    scored_rows = (
        Predictor.load(spark, str(tmp_path))
        .score(create_local_df(spark, candidates, bookings.schema))
        .collect()
    )

    expected = []
    for booked in (row for row in scored_rows if row.option == row.route_id):
        options = [row for row in scored_rows if row.shipment_id == booked.shipment_id]
        best = min(
            options,
            key=lambda row: (
                row.delay_probability,
                row.option != row.route_id,
                row.option,
            ),
        )
        recommendation = booked.delay_probability, best.option, best.delay_probability
        expected.append(
            (booked.shipment_id, booked.route_id, len(options) - 1, *recommendation)
        )
    assert any(row[1] != row[4] for row in expected)
    assert_same_rows(rows(rerouted_df), expected)


@pytest.mark.parametrize(
    ("query", "count"),
    [
        (modelling.feature_importances, 38),
        (modelling.top_predictors, 10),
        (modelling.importance_highlights, 10),
    ],
)
def test_importance_reports_include_only_tree_models(spark, awkward_data, query, count):
    report = rows(query(spark, awkward_data, SMALL_ENSEMBLES), "model", "feature")
    assert len(set(report)) == count
    assert {model for model, _ in report} <= set(TREE_MODELS)


def expected_top_features(model):
    top_features = sorted(
        model.importances().items(), key=lambda item: (-item[1], item[0])
    )[:10]
    return [
        (
            model.name,
            feature,
            value,
            bool(value > np.mean([v for _, v in top_features])),
        )
        for feature, value in top_features
    ]


def test_dashboard_panels_share_one_training_run(spark, small_data, tmp_path):
    points = rows(
        modelling.dashboard_datasets(spark, small_data, str(tmp_path), SMALL_ENSEMBLES)
    )
    metrics = modelling.compare_models(spark, small_data, SMALL_ENSEMBLES).collect()
    assert_same_rows(rows(spark.read.parquet(str(tmp_path / "dashboard/*"))), points)
    assert len(list((tmp_path / "dashboard").iterdir())) == 6
    assert sum(y for panel, *_, y in points if panel == 5) == metrics[0].test_rows
    assert [sum(point[0] == panel for point in points) for panel in (2, 5, 6)] == [
        8,
        4,
        60,
    ]
    for model_metrics in metrics:
        fpr, tpr = np.array(
            sorted(
                point[3:] for point in points if point[:2] == (3, model_metrics.model)
            )
        ).T
        assert np.trapezoid(tpr, fpr) == pytest.approx(model_metrics.auc)


def first_valid_rows_sql(archive, table_name, key):
    return f"""SELECT DISTINCT ON ({key}) * EXCLUDE (line_id, good) FROM ({parsed_lines_sql(archive, table_name)})
        WHERE good AND {key} IS NOT NULL ORDER BY line_id"""


def test_prediction_job_writes_all_outputs_when_logistic_model_is_selected(
    spark, sample_data, tmp_path
):
    stump_settings = replace(SMALL_ENSEMBLES, forest_depth=1, boosting_depth=1)
    rules = BusinessRules(cost_per_day=80, high_risk=0.5)
    result_df = modelling.delay_prediction_job(
        spark, sample_data, str(tmp_path), stump_settings, rules=rules
    )
    expected_sql = f"""
        WITH shipments AS ({first_valid_rows_sql("shipment_csv", "shipments", "shipment_id")}),
        suppliers AS ({first_valid_rows_sql("supplier_csv", "suppliers", "supplier_id")}),
        routes AS ({first_valid_rows_sql("route_csv", "routes", "route_id")})
        SELECT {", ".join(result_df.columns[:6])} FROM ({ENRICHED_SQL}) WHERE is_delayed IN (0, 1)"""
    assert_matches_sql(
        result_df.select(result_df.columns[:6]), sample_data, expected_sql
    )
    assert set(rows(result_df, "split", "model", F.col("risk_level").isNull())) == {
        ("train", LOGISTIC_REGRESSION, True),
        ("test", LOGISTIC_REGRESSION, False),
    }

    scores_df = result_df.filter("split = 'test'").drop("split", "model")
    exported_df = spark.read.csv(
        str(tmp_path / RISK_SCORES_CSV),
        scores_df.schema,
        header=True,
        enforceSchema=False,
    )
    assert_same_rows(rows(exported_df), rows(scores_df))
    assert (
        compute_pairwise_auc(rows(scores_df, "delay_probability", "is_delayed")) >= 0.78
    )
    assert all(
        (tmp_path / name).is_file() for name in (SUPPLIER_RISK_CSV, MONTHLY_TREND_CSV)
    )

    assert all(
        (level == "High") == (p > 0.5)
        for p, level in rows(scores_df, "delay_probability", "risk_level")
    )
    true_positive_ids = {
        n
        for (n,) in rows(
            scores_df.filter("is_delayed = 1 AND delay_probability > 0.5"),
            "shipment_id",
        )
    }
    _, delays = run_sql(
        sample_data,
        expected_sql.replace(
            ", ".join(result_df.columns[:6]), "shipment_id, delay_days"
        ),
    )
    for name in ("estimated_savings", "executive_summary"):
        savings = spark.read.parquet(str(tmp_path / "reports" / name)).first().savings
        assert savings == 80 * sum(
            days or 0
            for shipment_id, days in delays
            if shipment_id in true_positive_ids
        )

    output_paths = [
        *(tmp_path / "reports").iterdir(),
        *(tmp_path / "dashboard").iterdir(),
    ]
    assert len(output_paths) == 11 + 6
    assert {
        path.name for path in output_paths if spark.read.parquet(str(path)).isEmpty()
    } == {"top_predictors"}
    comparison_df = spark.read.parquet(
        str(tmp_path / "reports/model_comparison")
    ).filter("cv_auc > 0.5")
    assert {model for (model,) in rows(comparison_df, "model")} == set(MODELS)
