"""Random forests whose memory and disk use per row does not depend on the number of trees.

MLlib stores a bootstrap count and a node id for every row and tree, which costs kilobytes per shipment. Here both are
computed on demand. Each level is one Spark aggregation over all rows: tasks build partial histograms, which are
shuffled by tree id, summed and used to select splits. Only the trees are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.ml.binning import BINS, BinnedRows, Block, bin_rows, cached
from shiprisk.ml.ensembles import as_mllib_model
from shiprisk.ml.features import FEATURES
from shiprisk.ml.settings import ModelSettings
from shiprisk.ml.trees import Tree, round_for_exact_sum

# Histogram memory budget per task and pass. Levels that exceed it are processed in batches of trees.
_HISTOGRAM_BYTES = 40 << 20

# Below this row count, a task spends more time shuffling its histograms than computing them.
_MIN_TASK_ROWS = 40_000

# Inverse CDF lookup table for Poisson(1), mapping 16 random bits to a row's bootstrap count.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


def fit_classification_forest(
    train_df: DataFrame,
    num_rows: int,
    edges: list[np.ndarray],
    class_weights: Sequence[float],
    settings: ModelSettings,
    parallel_fits: int = 1,
) -> RandomForestClassificationModel:
    """Fit an ``is_delayed`` classifier on all ``num_rows`` staged rows, sampling sqrt(n) of the n features per split.

    When ``parallel_fits`` forests train concurrently they share the cores, so each uses fewer, larger tasks. Every task
    emits a full set of histograms, so this reduces the shuffle size without affecting the fitted trees.
    """
    binned = bin_rows(
        train_df,
        F.col("is_delayed"),
        num_rows,
        settings.seed,
        _MIN_TASK_ROWS * parallel_fits,
        edges,
    )
    trees = _grow_trees(
        binned,
        settings,
        math.ceil(math.sqrt(len(FEATURES))),
        1,
        class_weights=class_weights,
    )
    params = _to_mllib_params(settings) | {"featureSubsetStrategy": "sqrt"}
    return as_mllib_model(
        RandomForestClassificationModel,
        binned,
        trees,
        params,
        class_weights=class_weights,
    )


def fit_regression_forest(
    train_df: DataFrame,
    num_rows: int,
    label: Column,
    max_abs_label: float,
    min_rows: int,
    settings: ModelSettings,
) -> RandomForestRegressionModel:
    """Fit a regressor for ``label`` on all ``num_rows`` staged rows, sampling a third of the features per split.

    Label magnitudes must not exceed ``max_abs_label``. Each leaf has at least ``min_rows`` rows of its tree's sample.
    """
    binned = bin_rows(train_df, label, num_rows, settings.seed, _MIN_TASK_ROWS)
    trees = _grow_trees(
        binned, settings, math.ceil(len(FEATURES) / 3), max_abs_label, min_rows=min_rows
    )
    params = _to_mllib_params(settings) | {
        "featureSubsetStrategy": "onethird",
        "minInstancesPerNode": min_rows,
    }
    return as_mllib_model(RandomForestRegressionModel, binned, trees, params)


def compute_bootstrap_counts(hashes: np.ndarray, seed: int, tree_id: int) -> np.ndarray:
    """Derive each row's count in a tree's bootstrap sample from the row hash, independently of partitioning."""
    (multiplier,) = (
        np.random.SeedSequence([seed % 2**64, tree_id]).generate_state(1, np.uint64) | 1
    )
    return _POISSON_LOOKUP.take((hashes * multiplier >> 48).view(np.int64))


def _to_mllib_params(settings: ModelSettings) -> dict[str, object]:
    return {
        "numTrees": settings.forest_trees,
        "maxDepth": settings.forest_depth,
        "seed": settings.seed,
    }


def _grow_trees(
    binned: BinnedRows,
    settings: ModelSettings,
    max_features: int,
    max_abs_label: float,
    **split_kwargs,
) -> list[Tree]:
    trees = dict.fromkeys(range(settings.forest_trees), Tree.root())
    rng = np.random.default_rng(settings.seed % 2**64)
    largest_sum = binned.count * max_abs_label * int(_POISSON_LOOKUP.max())

    def add_level(blocks: RDD, batch: Mapping[int, Tree]) -> dict[int, Tree]:
        orders = {
            tree_id: rng.random((tree.open_nodes, len(FEATURES))).argsort()
            for tree_id, tree in batch.items()
        }
        feature_subsets = {
            tree_id: order[:, :max_features].astype(np.uint8)
            for tree_id, order in orders.items()
        }
        histogram_fn = partial(
            _compute_histograms,
            trees=batch,
            tried=feature_subsets,
            seed=settings.seed,
            largest_sum=largest_sum,
        )
        histograms = blocks.mapPartitions(histogram_fn).reduceByKey(
            np.add, min(blocks.getNumPartitions(), len(batch))
        )
        updated_trees = histograms.map(
            lambda kv: (
                kv[0],
                batch[kv[0]].split(kv[1], feature_subsets[kv[0]], **split_kwargs),
            )
        ).collectAsMap()
        histograms.cleanShuffleDependencies()
        return updated_trees

    with cached(binned.blocks) as blocks:
        for _ in range(settings.forest_depth):
            active_trees = [
                (tree_id, tree) for tree_id, tree in trees.items() if tree.open_nodes
            ]
            max_open_nodes = max(
                (tree.open_nodes for _, tree in active_trees), default=1
            )
            batch_size = max(
                _HISTOGRAM_BYTES
                // (max_open_nodes * max_features * BINS * np.dtype(complex).itemsize),
                1,
            )
            for start in range(0, len(active_trees), batch_size):
                trees |= add_level(
                    blocks, dict(active_trees[start : start + batch_size])
                )
    return list(trees.values())


def _compute_histograms(
    blocks: Iterable[Block],
    trees: Mapping[int, Tree],
    tried: Mapping[int, np.ndarray],
    seed: int,
    largest_sum: float,
) -> Iterator[tuple[int, np.ndarray]]:
    """Aggregate each tree's sample by open node, candidate feature and bin. Closed nodes map to discarded slot 0."""
    features = {
        tree_id: np.pad(subsets.T, [(0, 0), (1, 0)]).astype(np.intp)
        for tree_id, subsets in tried.items()
    }
    totals = {
        tree_id: np.zeros((*subsets.shape, BINS), complex)
        for tree_id, subsets in features.items()
    }
    for bins, labels, hashes in blocks:
        row_stats = 1 + 1j * round_for_exact_sum(labels, largest_sum)
        for tree_id, tree in trees.items():
            bootstrap_counts = compute_bootstrap_counts(hashes, seed, tree_id)
            row_indices = np.flatnonzero(bootstrap_counts > 0)
            slots = np.maximum(
                tree.leaves(bins, row_indices) - (tree.first_open - 1), 0
            )
            sample_stats = row_stats.take(row_indices) * bootstrap_counts.take(
                row_indices
            )
            slot_offsets = slots * BINS
            for histogram, offsets in zip(
                totals[tree_id], features[tree_id] * len(labels), strict=True
            ):
                np.add.at(
                    histogram.ravel(),
                    slot_offsets + bins.take(offsets.take(slots) + row_indices),
                    sample_stats,
                )
    for tree_id in trees:
        yield tree_id, totals.pop(tree_id)[:, 1:].swapaxes(0, 1)
