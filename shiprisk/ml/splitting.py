"""An exact, deterministic stratified split into training folds and a test set, and balanced class weights.

Each shipment id maps one-to-one to a seeded 64-bit hash (the ``draw`` column). Within each label, the lowest hashes
form the test set and the rest are divided into contiguous folds. A few hash cutoffs therefore define the split,
regardless of row order or file layout. Only the hash buckets (the ``slice`` column) that contain a cutoff are sorted.
"""

from bisect import bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.outcomes import is_labelled, is_late
from shiprisk.ml.settings import DEFAULT_SETTINGS, ModelSettings
from shiprisk.operators.forecasts import outcome_counts
from shiprisk.session import get_shuffle_partitions
from shiprisk.sources.tables import create_local_df

TRAIN, TEST = "train", "test"

# Use at most 2 ** 16 hash buckets per label to bound the number of counts collected to the driver.
_MAX_SLICE_BITS = 16


def shipment_labels(enriched_df: DataFrame) -> DataFrame:
    """Return the distinct (id, label) pairs of labelled shipments. The split depends only on these columns."""
    return (
        enriched_df.filter(is_labelled()).select("shipment_id", "is_delayed").distinct()
    )


def compute_test_counts(
    on_time_count: int, late_count: int, test_percent: int
) -> tuple[int, int]:
    """Return the number of on-time and late test rows.

    The test set is ``test_percent`` of all rows, rounded up. Each label gets its proportional share, rounded down. Any
    remaining row is taken from the label with the larger remainder, or from the on-time label on a tie.
    """
    total = on_time_count + late_count
    if total == 0:
        return 0, 0
    test_count = (total * test_percent + 99) // 100
    late_test_count, remainder = divmod(test_count * late_count, total)
    if 2 * remainder > total:
        late_test_count += 1
    return test_count - late_test_count, late_test_count


def balanced_class_weight(class_count: int, total_count: int) -> float:
    """Return the per-row weight for a class so that both classes have equal total weight."""
    return total_count / (2 * class_count)


def class_weights(
    labelled_df: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the row count and weight of each label in the training set, without computing the split itself."""
    late_count, on_time_count = labelled_df.agg(*outcome_counts()).first()
    test_counts = compute_test_counts(on_time_count, late_count, settings.test_percent)
    train_counts = [on_time_count - test_counts[0], late_count - test_counts[1]]
    weights = [
        (label, n, balanced_class_weight(n, sum(train_counts)))
        for label, n in enumerate(train_counts)
        if n
    ]
    return create_local_df(
        labelled_df.sparkSession,
        weights,
        "is_delayed int, train_rows bigint, weight double",
    )


def stratified_split(
    labelled_df: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``split`` and, for training rows, ``fold``. Requires a unique ``shipment_id`` and a label of 0 or 1.

    Within a label, fold sizes differ by at most one. The input is scanned twice to find the cutoffs, so checkpoint it
    first if it is expensive to compute.
    """
    id_hash = F.xxhash64(F.lit(settings.seed), "shipment_id")
    on_time_fold, late_fold = (
        sum(((id_hash >= cutoff).cast("int") for cutoff in cutoffs), F.lit(-1))
        for cutoffs in _fold_cutoffs(labelled_df, id_hash, settings)
    )
    fold = F.nullif(F.when(is_late(), late_fold).otherwise(on_time_fold), F.lit(-1))
    split = F.when(F.col("fold").isNull(), TEST).otherwise(TRAIN)
    return labelled_df.withColumn("fold", fold).select(
        *labelled_df.columns, split.alias("split"), "fold"
    )


def _fold_cutoffs(
    df: DataFrame, id_hash: Column, settings: ModelSettings
) -> list[list[int]]:
    """Return the hash at which each fold starts, for labels 0 and 1."""
    bucket_bits = min(
        (16 * get_shuffle_partitions(df.sparkSession)).bit_length(), _MAX_SLICE_BITS
    )
    hashes_df = df.select(
        "is_delayed",
        F.shiftright(id_hash, 64 - bucket_bits).alias("slice"),
        id_hash.alias("draw"),
    )

    bucket_counts = sorted(hashes_df.groupBy("is_delayed", "slice").count().collect())
    buckets = [
        [
            (bucket, size)
            for row_label, bucket, size in bucket_counts
            if row_label == label
        ]
        for label in (0, 1)
    ]
    totals = [sum(size for _, size in label_buckets) for label_buckets in buckets]
    locations = [
        [
            (label, *_locate_rank(rank, buckets[label]))
            for rank in _fold_starts(totals[label], test_count, settings.folds)
        ]
        for label, test_count in enumerate(
            compute_test_counts(*totals, settings.test_percent)
        )
    ]
    hash_by_location = _collect_draws_at(hashes_df, locations[0] + locations[1])
    return [
        [hash_by_location[location] for location in label_locations]
        for label_locations in locations
    ]


def _fold_starts(total: int, test_count: int, num_folds: int) -> list[int]:
    """Return the zero-based start rank of each fold for one label. An empty fold shares the next fold's start."""
    return (
        [
            test_count + fold * (total - test_count) // num_folds
            for fold in range(num_folds)
        ]
        if total > test_count
        else []
    )


def _locate_rank(rank: int, buckets: Sequence[tuple[int, int]]) -> tuple[int, int]:
    """Return the bucket containing ``rank`` and the position within it, given sorted (bucket, size) pairs."""
    offsets = list(accumulate((size for _, size in buckets), initial=0))
    index = bisect_right(offsets, rank) - 1
    return buckets[index][0], rank - offsets[index]


def _collect_draws_at(
    df: DataFrame, locations: Sequence[tuple[int, int, int]]
) -> dict[tuple[int, int, int], int]:
    """Collect the hash at each (label, bucket, position)."""
    label = F.col("is_delayed")
    bucket = F.col("slice")
    position = F.col("position")
    is_requested = reduce(
        or_,
        ((label == a) & (bucket == b) & (position == c) for a, b, c in locations),
        F.lit(False),
    )
    matched_df = (
        df.filter(bucket.isin([bucket_id for _, bucket_id, _ in locations]))
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy(label, bucket).orderBy("draw")) - 1,
        )
        .filter(is_requested)
    )
    return {
        (row.is_delayed, row.slice, row.position): row.draw
        for row in matched_df.collect()
    }
