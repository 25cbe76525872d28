"""Tests and helpers for tree training on binned blocks: bootstrap sampling and comparison with MLlib."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shiprisk.ml import forest
from shiprisk.ml.features import FEATURES, feature_vector
from shiprisk.ml.training import fit_gradient_boosting
from tests.support import rows


def max_probability_diff(model, mllib_model, examples):
    predictions = mllib_model.transform(
        model.predict(examples).select("delay_probability", feature_vector())
    )
    return predictions.agg(
        F.max(F.abs(F.col("delay_probability") - vector_to_array("probability")[1]))
    ).first()[0]


def test_bootstrap_samples_are_poisson_and_independent():
    hashes = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    samples = np.array(
        [
            forest.compute_bootstrap_counts(hashes, seed, tree)
            for seed in (42, -1)
            for tree in range(10)
        ]
    )
    for counts in samples:
        assert np.bincount(counts)[:4] / len(counts) == pytest.approx(
            np.array([1, 1, 1 / 2, 1 / 6]) / np.e, abs=0.005
        )
    assert np.abs(np.corrcoef(samples) - np.eye(len(samples))).max() < 0.015
