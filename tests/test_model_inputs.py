"""Test categorical encoding, stratified splitting, feature scaling and class weights."""

from collections import Counter
from math import sqrt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiprisk.ml.encoding import Codebook
from shiprisk.ml.features import FEATURES
from shiprisk.ml.scaling import Scaler
from shiprisk.ml.settings import ModelSettings
from shiprisk.ml.splitting import class_weights, compute_test_counts, stratified_split
from shiprisk.operators.enrichment import enrich_shipments
from shiprisk.plans import features
from shiprisk.sources.tables import FreightTables, read_table
from tests.support import NO_BROADCAST_OR_COALESCE_CONF, rows, session_settings, table


def labelled(spark, on_time, late):
    return spark.range(on_time + late).selectExpr(
        "id * 3 AS shipment_id", f"int(id < {late}) AS is_delayed"
    )


def make_tables_with_modes(spark, modes):
    join_keys = {"supplier_id": 1, "route_id": 1}
    shipments = table(
        spark, "shipments", [{**join_keys, "transport_mode": mode} for mode in modes]
    )
    return FreightTables(
        shipments,
        table(spark, "suppliers", [join_keys]),
        table(spark, "routes", [join_keys]),
    )


@pytest.mark.parametrize(
    "local_limit", [1000, 2], ids=["numbered locally", "ranked by Spark"]
)
def test_encoding_uses_code_point_order_and_reserves_unknown_code(spark, local_limit):
    codebook = Codebook.learn(
        make_tables_with_modes(spark, ["Sea", "🧊", "air", "～", "Sea", "", None]),
        local_limit,
    )
    expected = {"": 0, "Sea": 1, "air": 2, "～": 3, "🧊": 4, "Drone": 5, None: 5}
    encoded_df = codebook.apply(
        enrich_shipments(make_tables_with_modes(spark, expected))
    )
    assert dict(rows(encoded_df, "transport_mode", "transport_enc")) == expected
    assert set(rows(encoded_df, "tier_enc")) == {(0,)}


def test_encodes_high_cardinality_column_without_broadcast(spark):
    modes = [f"mode {i:04}" for i in range(2500)]
    tables = make_tables_with_modes(spark, modes[::-1])
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        encoded_rows = rows(
            Codebook.learn(tables).apply(enrich_shipments(tables)),
            "transport_enc",
            "transport_mode",
        )
    assert sorted(encoded_rows) == list(enumerate(modes))


@settings(database=None)
@given(st.integers(0, 10**13), st.integers(0, 10**13), st.integers(0, 100))
def test_holdout_counts_are_proportional_and_sum_to_target(on_time, late, percent):
    total = on_time + late
    test_counts = compute_test_counts(on_time, late, percent)
    assert 0 <= 100 * sum(test_counts) - total * percent < 100
    for test_count, class_size in zip(test_counts, (on_time, late), strict=True):
        assert 0 <= test_count <= class_size
        assert 2 * abs(test_count * total - sum(test_counts) * class_size) <= total


def test_holdout_remainder_tie_goes_to_on_time_class():
    assert compute_test_counts(7, 7, 20) == (2, 1)


@pytest.mark.parametrize(
    ("on_time", "late", "test_rows"),
    [(1043, 957, (209, 191)), (7, 3, (1, 1)), (0, 4, (0, 1)), (1, 0, (1, 0))],
)
def test_split_has_exact_sizes(spark, on_time, late, test_rows):
    split_counts = Counter(
        rows(
            stratified_split(labelled(spark, on_time, late)),
            "is_delayed",
            "split",
            "fold",
        )
    )
    for label, class_size in enumerate((on_time, late)):
        fold_sizes = [split_counts[label, "train", fold] for fold in range(5)]
        assert (
            split_counts[label, "test", None]
            == test_rows[label]
            == class_size - sum(fold_sizes)
        )
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_split_depends_on_seed_but_not_partitioning(spark):
    shipments = labelled(spark, 700, 300)
    baseline = sorted(rows(stratified_split(shipments)))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sorted(
                rows(
                    stratified_split(
                        shipments.repartition(5).sortWithinPartitions("is_delayed")
                    )
                )
            )
            == baseline
        )
    assert sorted(rows(stratified_split(shipments, ModelSettings(seed=1)))) != baseline


def test_split_is_balanced_across_months_and_suppliers(spark, sample_data):
    shipments = read_table(spark, sample_data, "shipments").distinct()
    split_df = features.stratified_split(spark, sample_data).join(
        shipments, "shipment_id"
    )
    for group_key in (F.trunc("order_date", "month"), F.col("supplier_id")):
        for _, size, test_count in rows(
            split_df.groupBy(group_key).agg(
                F.count("*"), F.count_if(F.col("split") == "test")
            )
        ):
            assert abs(test_count - size / 5) <= 3 + 2 * sqrt(size)


def test_class_weights_match_training_split(spark, awkward_data, empty_data):
    train_counts_df = (
        features.stratified_split(spark, awkward_data)
        .filter("split = 'train'")
        .groupBy("is_delayed")
        .count()
    )
    assert sorted(rows(train_counts_df)) == rows(
        features.class_weights(spark, awkward_data), "is_delayed", "train_rows"
    )
    assert rows(class_weights(labelled(spark, 4, 1))) == [(0, 3, 2 / 3), (1, 1, 2.0)]
    assert features.stratified_split(spark, empty_data).isEmpty()


def test_scaler_uses_population_stddev_and_maps_constants_to_zero(spark):
    constant_df = spark.range(1, 4).withColumns({name: F.lit(0.1) for name in FEATURES})
    train_df = constant_df.withColumn("distance_km", F.col("id"))
    distances, months = zip(
        *rows(
            train_df.select(*Scaler.fit(train_df).scaled_values()),
            "distance_km",
            "month",
        )
    )
    assert distances == pytest.approx((-sqrt(1.5), 0, sqrt(1.5)))
    assert months == (0, 0, 0)
