"""Test that model queries store intermediate data compactly and delete it once it is no longer needed."""

import pickle
from collections import Counter
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import RDD

from shiprisk.ml import training
from shiprisk.ml.encoding import Codebook
from shiprisk.ml.features import labelled_examples
from shiprisk.operators import enrichment
from shiprisk.plans import modelling
from shiprisk.sources.scratch import get_scratch_root
from shiprisk.sources.tables import read_freight_tables
from shiprisk.streaming import alerts
from tests.generated_data import NUM_SHIPMENTS
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    TINY_ENSEMBLES,
    rows,
    session_settings,
)


@pytest.fixture
def tables(spark, generated_data):
    return read_freight_tables(spark, generated_data)


@pytest.fixture
def new_folders(spark):
    """Return a function listing the name prefixes of scratch directories created during the test that still exist."""
    root = Path(urlparse(get_scratch_root(spark)).path)
    existing_paths = set(root.iterdir())
    return lambda: {
        path.name.rsplit("-", 1)[0]
        for path in set(root.iterdir()) - existing_paths
        if path.is_dir()
    }


def test_shipments_join_large_supplier_table_in_batches(spark, tables, monkeypatch):
    def stage_spy(*args, original_stage=training.stage, **kwargs):
        staged_df = original_stage(*args, **kwargs)
        row_counts.append(staged_df.count())
        return staged_df

    row_counts = []
    tables = tables._replace(
        shipments=tables.shipments.union(tables.shipments.filter("shipment_id < 100"))
    )
    codebook = Codebook.learn(tables)
    monkeypatch.setattr(enrichment, "_SLICE_BYTES", 1, raising=False)
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF), patch.object(
        training, "stage", stage_spy
    ):
        examples_df = training.prepare_examples(tables, codebook)
    assert max(row_counts) < NUM_SHIPMENTS / 3
    expected_df = labelled_examples(tables, codebook)
    assert Counter(rows(examples_df, *expected_df.columns)) == Counter(
        rows(expected_df)
    )


def test_examples_are_stored_compressed_without_derived_features(tables):
    examples_df = training.prepare_examples(tables, Codebook.learn(tables))
    derived_columns = {
        "value_per_kg",
        "days_buffer",
        "month",
        "quarter",
        "day_of_week",
        "is_peak_season",
    }
    metadata = max(
        (pq.read_metadata(urlparse(path).path) for path in examples_df.inputFiles()),
        key=lambda f: f.num_rows,
    )
    assert set(examples_df.columns) - set(metadata.schema.names) == derived_columns
    assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_top_predictors_limits_shuffle_size_and_cleans_up_scratch(
    spark, generated_data, new_folders
):
    def partition_by_spy(
        rdd, num_partitions, *args, original_partition_by=RDD.partitionBy
    ):
        if not args:
            shuffle_bytes_per_row.append(
                len(pickle.dumps(rdd.collect())) / (0.8 * NUM_SHIPMENTS)
            )
        return original_partition_by(rdd, num_partitions, *args)

    shuffle_bytes_per_row = []
    with patch.object(RDD, "partitionBy", partition_by_spy):
        assert (
            modelling.top_predictors(spark, generated_data, TINY_ENSEMBLES).count()
            == 10
        )
    boosting_bytes_per_row, forest_bytes_per_row = sorted(shuffle_bytes_per_row)
    assert boosting_bytes_per_row < 10
    assert forest_bytes_per_row < 18
    assert new_folders() == set()


def test_alert_stream_cleans_up_training_examples(spark, generated_data, new_folders):
    assert (
        alerts.stream_high_risk_alerts(
            spark, generated_data, settings=TINY_ENSEMBLES
        ).count()
        == 50
    )
    assert new_folders() == {"stream_high_risk_alerts"}


def test_dashboard_is_written_without_examples_or_row_checkpoints_on_disk(
    spark, generated_data, new_folders
):
    def write_tables_spy(*args, original_write_tables=modelling.write_tables):
        dirs_during_write.update(new_folders())
        return original_write_tables(*args)

    dirs_during_write = set()
    with patch.object(modelling, "write_tables", write_tables_spy):
        points_df = modelling.dashboard_datasets(
            spark, generated_data, settings=TINY_ENSEMBLES
        )
    assert dirs_during_write == {"forecasts", "score-ranges", "unordered"}
    assert new_folders() == {"dashboard_datasets"}
    assert (
        sum(y for (y,) in rows(points_df.filter("panel = 5"), "y")) == NUM_SHIPMENTS / 5
    )
