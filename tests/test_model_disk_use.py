"""Test that tree-training queries use less disk space per shipment than an uncompressed feature vector."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark import RDD

from shiprisk import cli
from shiprisk.ml.features import FEATURES
from shiprisk.sources.scratch import get_scratch_root
from tests.generated_data import NUM_SHIPMENTS
from tests.support import SMALL_ENSEMBLES

QUERIES = [
    "explain_booking_risk",
    "importance_highlights",
    "out_of_time_scores",
    "predict_delays",
    "reroute_planned_shipments",
    "stream_high_risk_alerts",
    "dashboard_datasets",
    "compare_models",
    "cross_validated_auc",
    "executive_summary",
    "feature_importances",
    "top_predictors",
    "delay_prediction_job",
    "walk_forward_backtest",
]


@pytest.mark.parametrize("name", QUERIES)
def test_scratch_space_per_shipment_is_bounded(spark, generated_data, name):
    def unpersist_spy(rdd, original_unpersist=RDD.unpersist):
        spark._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        storage_info = spark._jsc.sc().getRDDStorageInfo()
        cached_sizes.extend(
            info.memSize() + info.diskSize()
            for info in storage_info
            if info.id() == rdd.id()
        )
        return original_unpersist(rdd)

    cached_sizes = []
    root = Path(urlparse(get_scratch_root(spark)).path)
    existing_paths = set(root.rglob("*"))
    with patch.object(RDD, "unpersist", unpersist_spy):
        result_df = cli.discover_commands()[name](
            spark, generated_data, settings=SMALL_ENSEMBLES
        )
    bytes_written = sum(
        path.stat().st_size
        for path in set(root.rglob("*")) - existing_paths
        if path.is_file()
    )
    assert not result_df.isEmpty()
    assert bytes_written / NUM_SHIPMENTS < 8 * len(FEATURES)
    assert 0 < max(cached_sizes, default=0) / NUM_SHIPMENTS < 50
