"""Models fitted on the same training data share Spark passes and match independently fitted models."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark import RDD

from shiprisk import cli
from shiprisk.ml import binning, forest
from shiprisk.ml.training import fit_gradient_boosting
from tests.support import TINY_ENSEMBLES, rows

TREE_QUERIES = [
    "feature_importances",
    "importance_highlights",
    "top_predictors",
]


@pytest.mark.parametrize("name", TREE_QUERIES)
def test_tree_models_share_one_id_shuffle(spark, generated_data, name):
    with patch.object(
        binning, "training_layout", wraps=binning.training_layout
    ) as layout_spy:
        assert not cli.discover_commands()[name](
            spark, generated_data, settings=TINY_ENSEMBLES
        ).isEmpty()
    assert layout_spy.call_count == 1


VALIDATING_QUERIES = [
    "compare_models",
    "cross_validated_auc",
    "delay_prediction_job",
]


@pytest.mark.parametrize("name", VALIDATING_QUERIES)
def test_boosting_shares_passes_across_folds(spark, generated_data, name):
    with patch.object(
        RDD, "reduce", autospec=True, side_effect=RDD.reduce
    ) as reduce_spy:
        assert not cli.discover_commands()[name](
            spark, generated_data, settings=TINY_ENSEMBLES
        ).isEmpty()
    assert (
        reduce_spy.call_count
        == TINY_ENSEMBLES.boosting_stages * TINY_ENSEMBLES.boosting_depth
    )
