"""Deterministic partitioning and ordering of training rows."""

import math

from pyspark.sql import DataFrame

# Merging one task's histograms or gradients costs about as much as a pass over this many rows.
_MERGE_COST_ROWS = 2_000
_MAX_PARTITION_ROWS = 500_000


def training_layout(rows: DataFrame, count: int) -> DataFrame:
    """Hash-partition ``rows`` by id and sort each partition. The partition count depends only on the row ``count``.

    MLlib samples per partition. This layout makes a seeded fit depend only on its training rows and settings, not on
    file layout, duplicates, held-out rows or cluster size. More tasks speed up a pass but slow down the merge, so the
    partition count is the power of two nearest the square root that balances both costs, or higher if memory requires.
    """
    optimal_partitions = 2 ** round(math.log2(max(count / _MERGE_COST_ROWS, 1)) / 2)
    num_partitions = max(optimal_partitions, math.ceil(count / _MAX_PARTITION_ROWS))
    return rows.repartition(num_partitions, "shipment_id").sortWithinPartitions(
        "shipment_id"
    )
