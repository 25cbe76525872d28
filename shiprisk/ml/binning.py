"""Binned training data for tree models: one byte per feature, cached in blocks for vectorized processing."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from shiprisk.ml.features import FEATURES, feature_values
from shiprisk.ml.layout import training_layout
from shiprisk.schemas import build_schema
from shiprisk.workers import distribute_package

# Each feature is split into 32 quantile bins. A larger sample than expected can add a bin or two at the upper end.
_QUANTILES = 32
BINS = _QUANTILES + 2

# Blocks are already compact, so cache them deserialized to avoid deserializing them on every pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# Bin edges are estimated from about this many rows, as in MLlib. All rows are still binned and used for training.
_QUANTILE_ROWS = 10_000

# A block of this many rows stays in the CPU cache while all trees process it.
_BLOCK_ROWS = 40_000
_MAX_TASK_ROWS = 10_000_000

# Compress batches before the shuffle. Bin indices use few of their bits, which the shuffle codec barely exploits.
_CODEC = "zstd"
_PACKED = build_schema(
    turn=LongType(),
    subset=LongType(),
    size=LongType(),
    bins=BinaryType(),
    labels=BinaryType(),
    hashes=BinaryType(),
)

# A batch of rows: bin indices (one array per feature), labels, and seeded hashes of the row ids.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BinnedRows:
    """The ``count`` training rows for one fit. A value's bin is the number of its feature's ``edges`` below it."""

    spark: SparkSession
    blocks: RDD
    edges: list[np.ndarray]
    count: int


@dataclass(frozen=True)
class Subset:
    """A training subset, defined by a filter ``condition``, with its row ``count`` and bin ``edges``."""

    condition: Column
    count: int
    edges: list[np.ndarray]


def to_bins(features: Sequence[pa.Array], edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin indices for a batch of rows, as one array per feature."""
    return np.array(
        [
            splits.searchsorted(col.to_numpy())
            for col, splits in zip(features, edges, strict=True)
        ],
        "uint8",
    )


def bin_rows(
    rows: DataFrame,
    label: Column,
    count: int,
    seed: int,
    min_task_rows: int,
    edges: list[np.ndarray] | None = None,
) -> BinnedRows:
    """Bin the ``count`` rows and repartition them evenly into one task per core, if each gets ``min_task_rows``.

    The input is read three times and must keep the same row order on task retries, so pass a staged DataFrame.
    """
    full_dataset = Subset(
        F.lit(True), count, edges or compute_bin_edges(rows, count, seed)
    )
    _, (binned,) = bin_subsets(rows, label, [full_dataset], seed, min_task_rows)
    return binned


def bin_subsets(
    rows: DataFrame,
    label: Column,
    subsets: Sequence[Subset],
    seed: int | None,
    min_task_rows: int,
) -> tuple[RDD, list[BinnedRows]]:
    """Bin several subsets in one scan, as in :func:`bin_rows`. Each subset is spread across all partitions.

    Returns all blocks, keyed by subset index, and a filtered view for each subset. Pass ``seed=None`` if the fit does
    no sampling. The hashes are then 0 and compress to almost nothing in the shuffle.
    """
    spark = rows.sparkSession
    edges = [subset.edges for subset in subsets]
    distribute_package(spark)
    count = sum(subset.count for subset in subsets)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(count / min_task_rows)
    )
    num_tasks *= math.ceil(count / num_tasks / _MAX_TASK_ROWS)

    def bin_and_serialize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition_key, batch in enumerate(batches, TaskContext.get().partitionId()):
            for subset_id, subset_edges in enumerate(edges):
                *features, labels, hashes = batch.filter(
                    batch.column(subset_id)
                ).columns[len(edges) :]
                if len(labels):
                    arrays = (
                        to_bins(features, subset_edges),
                        labels.to_numpy(),
                        hashes.to_numpy(),
                    )
                    compressed = [
                        [pa.compress(array.tobytes(), _CODEC, asbytes=True)]
                        for array in arrays
                    ]
                    yield pa.record_batch(
                        [[partition_key], [subset_id], [len(labels)], *compressed],
                        _PACKED.names,
                    )

    def select_subset(subset_id: int) -> BinnedRows:
        subset_blocks = blocks.filter(lambda pair: pair[0] == subset_id).values()
        return BinnedRows(
            spark, subset_blocks, edges[subset_id], subsets[subset_id].count
        )

    row_hash = (
        F.lit(0).cast("long")
        if seed is None
        else F.xxhash64(F.lit("bootstrap"), F.lit(seed), "shipment_id")
    )
    subset_flags = [
        subset.condition.alias(f"in_{subset_id}")
        for subset_id, subset in enumerate(subsets)
    ]
    value_cols = [
        *feature_values().values(),
        label.cast("double").alias("label"),
        row_hash.alias("hash"),
    ]
    packed = rows.select(*subset_flags, *value_cols).mapInArrow(
        bin_and_serialize, _PACKED
    )
    blocks = (
        packed.rdd.keyBy(lambda row: row.turn)
        .partitionBy(num_tasks)
        .values()
        .map(_deserialize_block)
        .mapPartitions(_merge_blocks)
    )
    return blocks, [select_subset(subset_id) for subset_id in range(len(subsets))]


@contextmanager
def cached(blocks: RDD) -> Iterator[RDD]:
    """Persist the blocks during a fit, then unpersist them and clean up their shuffle files."""
    try:
        yield blocks.persist(BLOCK_STORAGE)
    finally:
        blocks.unpersist().cleanShuffleDependencies()


def _deserialize_block(row: Row) -> tuple[int, Block]:
    def decompress_array(
        data: bytes, dtype: type, values_per_row: int = 1
    ) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(
                data, row.size * values_per_row * np.dtype(dtype).itemsize, _CODEC
            ),
            dtype,
        )

    bins = decompress_array(row.bins, np.uint8, len(FEATURES)).reshape(-1, row.size)
    return row.subset, (
        bins,
        decompress_array(row.labels, np.float64),
        decompress_array(row.hashes, np.uint64),
    )


def _merge_blocks(batches: Iterable[tuple[int, Block]]) -> Iterator[tuple[int, Block]]:
    def concat_blocks(parts: list[Block]) -> Block:
        return tuple(
            np.concatenate(arrays, axis=-1) for arrays in zip(*parts, strict=True)
        )

    buffers = defaultdict(list)
    for subset_id, batch in batches:
        buffers[subset_id].append(batch)
        if sum(len(part[-1]) for part in buffers[subset_id]) >= _BLOCK_ROWS:
            yield subset_id, concat_blocks(buffers.pop(subset_id))
    for subset_id, parts in buffers.items():
        yield subset_id, concat_blocks(parts)


def compute_bin_edges(rows: DataFrame, count: int, seed: int) -> list[np.ndarray]:
    """Compute each feature's candidate splits. The JVM sampler selects the same rows as MLlib for a given seed."""
    spark, ids = rows.sparkSession, None
    if count > _QUANTILE_ROWS:
        ids = training_layout(rows.select("shipment_id"), count)._jdf
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_ids = ids.javaRDD().sample(False, _QUANTILE_ROWS / count, sample_seed)
        sampled_ids = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_ids, ids.schema()), spark
        )
        rows = rows.join(F.broadcast(sampled_ids), "shipment_id", "left_semi")
    sample = rows.select(*feature_values().values()).toArrow()
    if ids is not None:
        ids.rdd().cleanShuffleDependencies(False)
    return [
        _quantile_edges(column.to_numpy(), min(count, _QUANTILE_ROWS))
        for column in sample.columns
    ]


def _quantile_edges(sample: np.ndarray, expected_size: int) -> np.ndarray:
    """Return midpoints between values that give roughly equal-frequency bins. Zero-pad a short sample, as in MLlib."""
    nonzero = sample[sample != 0]
    values, counts = np.unique(
        np.pad(nonzero, (0, max(expected_size - len(nonzero), 0))), return_counts=True
    )
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _QUANTILES:
        return midpoints
    edges = []
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, before, after in zip(
        midpoints, cumulative_counts[:-1], cumulative_counts[1:], strict=True
    ):
        target = (len(edges) + 1) * expected_size / _QUANTILES
        if abs(before - target) < abs(after - target):
            edges.append(midpoint)
    return np.array(edges[: BINS - 1])
