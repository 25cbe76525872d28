"""Test that model queries shuffle IDs instead of full shipment rows wherever the result is the same."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from shiprisk import cli
from shiprisk.operators import repeats
from shiprisk.operators.enrichment import enrich_shipments
from shiprisk.sources.tables import read_freight_tables
from tests.support import TINY_ENSEMBLES, rows


@pytest.mark.parametrize(
    ("doubled", "limit"),
    [(None, 1000), (None, 2), ("suppliers", 1000), ("routes", 1000)],
)
def test_deduplication_matches_distinct(spark, generated_data, doubled, limit):
    tables = read_freight_tables(spark, generated_data)
    base_df, duplicates_df = (
        tables.shipments.filter(F.col("shipment_id").between(*bounds))
        for bounds in [(0, 200), (5, 20)]
    )
    null_key_df = duplicates_df.withColumn("shipment_id", F.lit(None).cast("long"))
    conflicting_df = duplicates_df.withColumn("shipment_id", F.col("shipment_id") + 100)
    tables = tables._replace(
        shipments=base_df.union(duplicates_df)
        .union(null_key_df)
        .union(null_key_df)
        .union(conflicting_df)
    )
    if doubled:
        tables = tables._replace(
            **{doubled: getattr(tables, doubled).union(getattr(tables, doubled))}
        )
    with patch.object(repeats, "_FEW_IDS", limit):
        result_df = repeats.derive_deduplicated(tables, enrich_shipments)
    assert Counter(rows(result_df)) == Counter(
        rows(enrich_shipments(tables).distinct())
    )


QUERIES = [
    "explain_booking_risk",
    "predict_delays",
    "reroute_planned_shipments",
    "out_of_time_scores",
    "stream_high_risk_alerts",
]


@pytest.mark.parametrize("name", QUERIES)
def test_deduplication_does_not_shuffle_unique_shipments(spark, generated_data, name):
    dataframe_cls = type(spark.range(0))
    input_counts = []

    def distinct_spy(df, original_distinct=dataframe_cls.distinct):
        if "weight_kg" in df.columns:
            input_counts.append(df.count())
        return original_distinct(df)

    with patch.object(dataframe_cls, "distinct", distinct_spy):
        assert not cli.discover_commands()[name](
            spark, generated_data, settings=TINY_ENSEMBLES
        ).isEmpty()
    assert set(input_counts) == {0}


LOGISTIC_QUERIES = [
    "executive_summary",
    "dashboard_datasets",
]


@pytest.mark.parametrize("name", LOGISTIC_QUERIES)
def test_logistic_fit_reads_examples_without_shuffle(spark, generated_data, name):
    def fit_spy(estimator, train_df, original_fit=LogisticRegression.fit):
        plans.append(train_df._jdf.queryExecution().executedPlan().toString())
        return original_fit(estimator, train_df)

    plans = []
    with patch.object(LogisticRegression, "fit", fit_spy):
        assert not cli.discover_commands()[name](
            spark, generated_data, settings=TINY_ENSEMBLES
        ).isEmpty()
    assert ["Exchange" in plan for plan in plans] == [False]
