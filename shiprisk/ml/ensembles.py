"""Convert fitted trees to MLlib models for persistence and inspection, and score them in vectorized batches."""

import json
import math
import time
import uuid
from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shiprisk.ml.binning import BINS, BinnedRows, to_bins
from shiprisk.ml.features import FEATURES, feature_values
from shiprisk.ml.trees import Tree, apply_class_weights
from shiprisk.sources.scratch import scratch_scope, allocate_working_dir
from shiprisk.sources.tables import create_local_df
from shiprisk.workers import distribute_package

# Cached trees and per-feature split thresholds for each ensemble in use.
_tree_cache: WeakKeyDictionary[Model, tuple[list[Tree], list[np.ndarray]]] = (
    WeakKeyDictionary()
)


def sum_of_trees(spark: SparkSession, ensemble: Model) -> Column:
    """Return the weighted sum, across trees, of the mean label in each row's leaf. Requires the feature columns.

    MLlib's ``transform`` traverses every tree row by row, which for a forest takes longer than training.
    """
    if ensemble not in _tree_cache:
        with scratch_scope(spark):
            path = allocate_working_dir(spark, "ensemble")
            ensemble.write().session(spark).save(path)
            _tree_cache[ensemble] = _read_trees(spark, path)
    (trees, edges), weights = _tree_cache[ensemble], ensemble.treeWeights
    distribute_package(spark)

    @F.arrow_udf("double")
    def score_batch(*features: pa.Array) -> pa.Array:
        bins = to_bins(features, edges)
        scores = (
            (tree.means * weight).take(tree.leaves(bins))
            for tree, weight in zip(trees, weights, strict=True)
        )
        return pa.array(sum(scores))

    return score_batch(*feature_values().values())


def as_mllib_model(
    model_cls: type[Model],
    binned: BinnedRows,
    trees: Sequence[Tree],
    params: Mapping[str, object],
    tree_weights: Sequence[float] | None = None,
    class_weights: Sequence[float] | None = None,
) -> Model:
    """Convert the trees to a ``model_cls`` ensemble by writing them in MLlib's persistence format and loading it.

    The trees are treated as classification trees if ``class_weights`` is given, and as regression trees otherwise.
    """
    spark = binned.spark
    sizes = {"numFeatures": len(binned.edges), "numClasses": 2, "numTrees": len(trees)}

    def build_metadata(class_name: str, param_map: Mapping[str, object]) -> str:
        header = {
            "class": class_name,
            "uid": uuid.uuid4().hex,
            "timestamp": int(time.time() * 1000),
        }
        param_map = {"impurity": "gini" if class_weights else "variance", **param_map}
        return json.dumps(
            {
                **header,
                "sparkVersion": spark.version,
                "paramMap": param_map,
                "defaultParamMap": {},
                **sizes,
            }
        )

    is_split = F.col("leftChild") >= 0
    split = F.struct(
        F.when(is_split, F.col("feature")).otherwise(-1).alias("featureIndex"),
        F.array_compact(F.array(F.when(is_split, F.col("threshold")))).alias(
            "leftCategoriesOrThreshold"
        ),
        F.lit(-1).alias("numCategories"),
    ).alias("split")
    weight, total = F.col("weight"), F.col("total")
    if class_weights:
        tree_class = (
            "org.apache.spark.ml.classification.DecisionTreeClassificationModel"
        )
        impurity = 2 * total * (weight - total) / weight**2
        statistics = F.array(weight - total, total)
    else:
        # Scores and feature importances don't use node variance, so sums of squares are not tracked.
        tree_class, impurity = (
            "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
            F.lit(math.nan),
        )
        statistics = F.array(weight, total, impurity)
    impurity_cols = F.when(weight > 0, impurity).otherwise(0.0).alias(
        "impurity"
    ), statistics.alias("impurityStats")
    node = F.struct(
        "id",
        "prediction",
        *impurity_cols,
        "rawCount",
        "gain",
        "leftChild",
        "rightChild",
        split,
    )

    nodes = pa.concat_tables(
        _build_node_table(i, tree, binned.edges, class_weights)
        for i, tree in enumerate(trees)
    )
    trees_metadata = [
        (i, build_metadata(tree_class, {}), w)
        for i, w in enumerate(tree_weights or [1.0] * len(trees))
    ]
    metadata = build_metadata(
        f"{model_cls.__module__.replace('pyspark', 'org.apache.spark')}.{model_cls.__name__}",
        params,
    )
    with scratch_scope(spark):
        path = allocate_working_dir(spark, "ensemble")
        spark.createDataFrame(nodes).select(
            "treeID", node.alias("nodeData")
        ).write.parquet(f"{path}/data")
        trees_metadata = create_local_df(
            spark, trees_metadata, "treeID int, metadata string, weights double"
        )
        trees_metadata.write.parquet(f"{path}/treesMetadata")
        create_local_df(spark, [(metadata,)], "value string").write.text(
            f"{path}/metadata"
        )
        model = model_cls.read().session(spark).load(path)
        _tree_cache[model] = _read_trees(spark, path)
    return model


def _build_node_table(
    tree_id: int,
    tree: Tree,
    edges: list[np.ndarray],
    class_weights: Sequence[float] | None,
) -> pa.Table:
    """Return one row per node. As in MLlib, sibling leaves with the same prediction are merged into their parent."""
    totals = apply_class_weights(tree.totals, class_weights)
    means = totals.imag / np.where(totals.real > 0, totals.real, 1)
    predictions = (means > 0.5).astype(float) if class_weights else means
    is_split = tree.gain > 0
    keep_mask = np.ones(len(means), bool)
    for node in np.flatnonzero(is_split)[::-1]:
        left, right = tree.left[node], tree.left[node] + 1
        if (
            not (is_split[left] or is_split[right])
            and predictions[left] == predictions[right]
        ):
            predictions[node] = predictions[left]
            is_split[node] = keep_mask[left] = keep_mask[right] = False
    ids = keep_mask.cumsum(dtype=np.int32) - 1
    splits = zip(is_split, tree.feature, tree.cut, strict=True)
    columns = {
        "treeID": np.full_like(ids, tree_id),
        "id": ids,
        "prediction": predictions,
        "weight": totals.real,
        "total": totals.imag,
        "rawCount": tree.totals.real.astype(np.int64),
        "gain": np.where(is_split, tree.gain * (2 if class_weights else 1), -1),
        "leftChild": np.where(is_split, ids[tree.left], -1),
        "rightChild": np.where(is_split, ids[tree.left] + 1, -1),
        "feature": tree.feature.astype(np.int32),
        "threshold": [
            edges[feature][split_bin] if has_split else 0.0
            for has_split, feature, split_bin in splits
        ],
    }
    return pa.table(columns).filter(keep_mask)


def _read_trees(spark: SparkSession, path: str) -> tuple[list[Tree], list[np.ndarray]]:
    counts = F.col("impurityStats")
    late_rate = F.zeroifnull(F.try_divide(counts[1], counts[0] + counts[1]))
    mean = (
        F.when(F.size(counts) == 2, late_rate)
        .otherwise(F.col("prediction"))
        .alias("mean_label")
    )
    threshold = F.get("split.leftCategoriesOrThreshold", 0).alias("threshold")
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = nodes_df.select(
        "treeID",
        "id",
        "leftChild",
        "rightChild",
        "gain",
        "split.featureIndex",
        threshold,
        mean,
    )
    nodes = nodes.toArrow().to_pandas().sort_values("id").assign(cut=BINS)
    edges = []
    for feature in range(len(FEATURES)):
        feature_mask = nodes.featureIndex == feature
        thresholds, nodes.loc[feature_mask, "cut"] = np.unique(
            nodes.threshold[feature_mask], return_inverse=True
        )
        edges.append(thresholds)
    return [
        _to_level_order_tree(tree_nodes) for _, tree_nodes in nodes.groupby("treeID")
    ], edges


def _to_level_order_tree(nodes: pd.DataFrame) -> Tree:
    """Build a tree from its persisted nodes, renumbering them in level order. The input must be sorted by id."""
    children, order, depths, left = (
        nodes[["leftChild", "rightChild"]].to_numpy().tolist(),
        [0],
        [0],
        [],
    )
    while (node := len(left)) < len(order):
        child_ids = [child for child in children[order[node]] if child >= 0]
        left.append(len(order) if child_ids else node)
        order += child_ids
        depths += [depths[node] + 1] * len(child_ids)
    feature, split_bin, gain, mean = (
        nodes[name].to_numpy()[order]
        for name in ("featureIndex", "cut", "gain", "mean_label")
    )
    splits = (
        feature.clip(0).astype(np.intp),
        split_bin.astype(np.uint8),
        np.array(left),
        gain,
    )
    return Tree(*splits, totals=1 + 1j * mean, first_open=len(order), depth=depths[-1])
