"""Hot keys are distributed across tasks without changing any result."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shiprisk.operators.enrichment import prediction_input
from shiprisk.operators.joins import lookup_join
from shiprisk.operators.ordering import SLICE_COLUMN, with_slice_number, running_totals
from shiprisk.sources.tables import FreightTables, create_local_df
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_same_rows,
    rows,
    session_settings,
    table,
)


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield


def max_partition_share(df, partition_col):
    sizes = [size for _, size in rows(df.groupBy(partition_col).count())]
    return max(sizes) / sum(sizes)


def make_skewed_facts(spark):
    """Build a fact table where half the rows have key 7, a tenth have a null key, and the rest span many keys."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 7).when(row_id % 5 > 0, row_id % 199)
    return spark.range(0, 4000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    facts = make_skewed_facts(spark)
    lookup = create_local_df(
        spark,
        [(key, f"name {key}") for key in [*range(150), 7, None]],
        "key bigint, name string",
    )
    expected = facts.join(lookup, "key", how)
    assert_same_rows(
        rows(lookup_join(facts, lookup, "key", how), *expected.columns), rows(expected)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    facts = make_skewed_facts(spark)
    lookup = spark.range(200).select(F.col("id").alias("key"))
    partition_id = F.spark_partition_id().alias("task")
    assert (
        max_partition_share(facts.join(lookup, "key").select(partition_id), "task")
        > 0.5
    )
    assert (
        max_partition_share(
            lookup_join(facts, lookup, "key").select(partition_id), "task"
        )
        < 0.33
    )


def test_sort_distributes_duplicate_shipments_across_partitions(spark):
    ids = [*range(600), *[300] * 1400]
    shipments = table(
        spark,
        "shipments",
        [{"shipment_id": n, "supplier_id": 1, "route_id": 1} for n in ids],
    )
    dimensions = table(spark, "suppliers", [{"supplier_id": 1}]), table(
        spark, "routes", [{"route_id": 1}]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        result = prediction_input(FreightTables(shipments.repartition(16), *dimensions))
        sorted_ids, partition_ids = zip(
            *rows(result, "shipment_id", F.spark_partition_id()), strict=True
        )
    assert list(sorted_ids) == sorted(ids)
    assert max(map(partition_ids.count, set(partition_ids))) < len(ids) / 3


def test_slices_are_balanced_for_skewed_values(spark):
    skewed = spark.range(5000).select(
        F.when(F.col("id") > 100, 1 - 1e-12 * F.col("id")).otherwise(0.0).alias("score")
    )
    assert max_partition_share(with_slice_number(skewed, ["score"]), SLICE_COLUMN) < 0.2


def test_running_totals_accumulate_across_slices(spark):
    groups = {
        "large": [(n * 37) % 11 - 3 for n in range(500)],
        "single": [5],
        "small": [2, 0, 9],
    }
    records = [
        (name, position, value)
        for name, values in groups.items()
        for position, value in enumerate(values)
    ]
    df = create_local_df(spark, records[::-1], "name string, place int, value bigint")
    expected = [
        (name, position, value, total - value, sum(values), next_value)
        for name, values in groups.items()
        for position, (value, total, next_value) in enumerate(
            zip(values, accumulate(values), [*values[1:], None])
        )
    ]
    assert_same_rows(
        rows(running_totals(df, ["place"], ["value"], by=["name"])), expected
    )
