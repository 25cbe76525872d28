"""Test that results are unchanged when part of the shuffle output is lost and recomputed.

Any plan that salts by input partition or partitions by sampled ranges risks nondeterministic recomputation.
"""

import pytest

from shiprisk.operators import enrichment, ranking, suppliers
from shiprisk.sources.tables import read_freight_tables, read_table
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_same_rows,
    session_settings,
)


def simulate_executor_loss(spark):
    """Unregister half the map outputs of recent shuffles to mimic executor loss, and return the number lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    next_shuffle_id = spark._jsc.sc().newShuffleId()
    num_lost = 0
    for shuffle_id in range(max(0, next_shuffle_id - 20), next_shuffle_id):
        num_outputs = tracker.getNumAvailableOutputs(shuffle_id)
        for map_index in range(0, num_outputs, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
        num_lost += num_outputs - tracker.getNumAvailableOutputs(shuffle_id)
    return num_lost


@pytest.mark.parametrize(
    "query",
    [
        lambda tables, forecasts: enrichment.prediction_input(tables),
        lambda tables, forecasts: suppliers.holding_cost_pareto(tables.shipments),
        lambda tables, forecasts: ranking.area_under_roc(forecasts),
        lambda tables, forecasts: ranking.score_deciles(forecasts),
    ],
    ids=["salted join and sort", "global rank", "area under the curve", "deciles"],
)
def test_recomputing_lost_shuffle_output_gives_same_result(spark, small_data, query):
    shipments = read_table(spark, small_data, "shipments").repartition(6, "shipment_id")
    forecasts = read_table(spark, small_data, "past_forecasts").repartition(
        6, "shipment_id"
    )
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        result_df = query(read_freight_tables(spark, small_data, shipments), forecasts)
        expected = result_df.collect()
        assert simulate_executor_loss(spark) > 0
        assert_same_rows(result_df.collect(), expected)
