"""Test model evaluation on forecast logs that are small enough to check by hand or by brute force."""

import math
import random

import numpy as np
import pytest

from shiprisk.operators import ranking
from shiprisk.sources.tables import create_local_df, read_table
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    compute_pairwise_auc,
    rows,
    session_settings,
    table,
)


def make_forecasts_df(spark, **models):
    records = [
        {
            "shipment_id": shipment_id,
            "model": model,
            "score": score,
            "is_delayed": label,
            "delay_days": 2,
        }
        for model, scores_and_labels in models.items()
        for shipment_id, (score, label) in enumerate(scores_and_labels)
    ]
    return table(spark, "past_forecasts", records)


def generate_noisy_scores(count, transform=lambda score: score):
    rng = random.Random(3)
    return [
        (transform(score), int(rng.random() < score))
        for score in (rng.random() for _ in range(count))
    ]


def test_tied_scores_count_half_and_model_ties_break_by_name(spark):
    tied_scores = [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)]
    auc_df = ranking.roc_auc(
        make_forecasts_df(spark, b=tied_scores, a=[(0.4, 1)], c=tied_scores)
    ).orderBy("model")
    assert rows(auc_df) == [
        ("a", 1, 0, None, False),
        ("b", 2, 2, 0.875, True),
        ("c", 2, 2, 0.875, False),
    ]


def test_select_best_model_supports_custom_tie_breaker(spark):
    auc_rows = [("z", 1, 0.9), ("a", 2, 0.9), ("m", 0, None)]
    metrics = create_local_df(spark, auc_rows, "model string, place int, auc double")
    assert ranking.select_best_model(metrics, tie_break="place").first().model == "z"


def test_auc_and_roc_curve_match_pairwise_auc(spark):
    models = {
        "fine": generate_noisy_scores(400),
        "coarse": generate_noisy_scores(400, lambda score: round(score, 1)),
    }
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        auc_by_model = dict(
            rows(
                ranking.area_under_roc(make_forecasts_df(spark, **models)),
                "model",
                "auc",
            )
        )
        roc_points = rows(
            ranking.roc_curve(make_forecasts_df(spark, **models)), "model", "fpr", "tpr"
        )
    for model, scores_and_labels in models.items():
        fpr, tpr = np.array(
            sorted(point[1:] for point in roc_points if point[0] == model)
        ).T
        assert auc_by_model[model] == pytest.approx(
            compute_pairwise_auc(scores_and_labels), abs=1e-12
        )
        assert np.trapezoid(tpr, fpr) == pytest.approx(
            compute_pairwise_auc(scores_and_labels), abs=1e-12
        )


def test_roc_curve_drops_only_points_between_equal_steps(spark):
    curve = ranking.roc_curve(
        make_forecasts_df(spark, m=[(0.9, 1), (0.8, 1), (0.7, 1), (0.2, 0), (0.1, 0)])
    )
    points = rows(
        curve.orderBy("false_positives", "true_positives"),
        "threshold",
        "false_positives",
        "true_positives",
    )
    assert points == [(None, 0, 0), (0.9, 0, 1), (0.7, 0, 3), (0.1, 2, 3)]


def test_approx_auc_is_within_error_bound_across_score_distributions(spark):
    models = {
        "spread": generate_noisy_scores(500),
        "few": generate_noisy_scores(500, lambda score: round(score, 1)),
        "crowded": generate_noisy_scores(500, lambda score: 0.5 + score * 1e-9),
        "inverted": generate_noisy_scores(500, lambda score: (1 - score) ** 40),
    }
    estimates = dict(
        rows(
            ranking.approx_roc_auc(
                make_forecasts_df(spark, **models, blind=[(0.2, 0)])
            ),
            "model",
            "auc",
        )
    )
    assert estimates.pop("blind") is None
    assert estimates == pytest.approx(
        {
            model: compute_pairwise_auc(scores_and_labels)
            for model, scores_and_labels in models.items()
        },
        rel=0.005,
    )


def test_approx_auc_is_close_to_exact_auc_on_sample_data(spark, sample_data):
    forecasts = read_table(spark, sample_data, "past_forecasts")
    exact, estimated = (
        sorted(rows(compute_auc(forecasts)))
        for compute_auc in (ranking.area_under_roc, ranking.approx_roc_auc)
    )
    assert estimated == [(*row[:3], pytest.approx(row[3], rel=0.005)) for row in exact]


def test_duplicate_rows_are_split_across_deciles(spark):
    record = {"shipment_id": 1, "model": "m", "score": 0.9, "is_delayed": 1}
    forecasts = table(
        spark,
        "past_forecasts",
        [record] * 5 + [{**record, "shipment_id": 2, "is_delayed": 0}] * 15,
    )
    deciles = rows(
        ranking.score_deciles(forecasts).orderBy("decile"),
        "shipments",
        "delayed",
        "captured_share",
    )
    assert deciles == [(2, 2, 0.4), (2, 2, 0.8), (2, 1, 1.0), *[(2, 0, 1.0)] * 7]
