"""Test the classifiers at their default settings: agreement with an exact solver and empty input handling."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from shiprisk.ml.features import FEATURES, feature_values
from shiprisk.ml.training import fit_gradient_boosting
from shiprisk.plans import modelling
from shiprisk.plans.analyst import factor_lift
from shiprisk.plans.features import FEATURE_MATRIX_SQL
from tests.support import rows, run_sql


def build_design_matrix(features, reference):
    is_constant = reference.min(axis=0) == reference.max(axis=0)
    return np.c_[
        (features - reference.mean(axis=0))
        / np.where(is_constant, 1, reference.std(axis=0)),
        np.ones(len(features)),
    ]


def fit_reference_logistic(design, labels):
    """Minimize class-balanced, L2-penalized log loss by Newton's method. The last column is the unpenalized intercept."""
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (weights * (p - labels)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (design.T * weights * p * (1 - p)) @ design + penalty, gradient
        )
    return coefficients


def to_numpy_arrays(examples_df, *extra_columns):
    data = np.array(
        rows(
            examples_df,
            *feature_values().values(),
            "is_delayed",
            F.coalesce("fold", F.lit(-1)),
            *extra_columns,
        )
    )
    num_features = len(FEATURES)
    return (
        data[:, :num_features],
        data[:, num_features].astype(int),
        *data[:, num_features + 1 :].T,
    )


@pytest.mark.parametrize("folder", ["sample_data", "awkward_data"])
def test_odds_ratios_match_reference_solver(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    matrix = np.array(run_sql(data_dir, FEATURE_MATRIX_SQL)[1])
    features = matrix[:, 1:-1]
    labels = matrix[:, -1].astype(int)
    expected = dict(
        zip(
            [*FEATURES, "intercept"],
            np.exp(
                fit_reference_logistic(build_design_matrix(features, features), labels)
            ),
        )
    )
    assert dict(rows(modelling.logistic_odds_ratios(spark, data_dir))) == pytest.approx(
        expected, rel=0.002
    )


def test_empty_training_data_returns_no_rows_or_raises(spark, empty_data):
    assert modelling.logistic_odds_ratios(spark, empty_data).isEmpty()
    assert modelling.out_of_time_scores(spark, empty_data).isEmpty()
    with pytest.raises(ValueError, match="no labelled shipments"):
        modelling.fit_random_forest(spark, empty_data)
