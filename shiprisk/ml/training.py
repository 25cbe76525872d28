"""Prepare training data and fit the random forest, gradient boosting and logistic regression classifiers."""

import threading
from collections import Counter
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.concurrency import map_concurrently
from shiprisk.ml.binning import Subset, compute_bin_edges
from shiprisk.ml.boosting import boosted_trees
from shiprisk.ml.encoding import Codebook
from shiprisk.ml.features import FEATURES, as_examples, encode_shipments, feature_vector
from shiprisk.ml.forest import fit_classification_forest
from shiprisk.ml.layout import training_layout
from shiprisk.ml.models import BoostedModel, DelayModel, LogisticModel, TreeModel
from shiprisk.ml.scaling import Scaler
from shiprisk.ml.settings import (
    DEFAULT_SETTINGS,
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    ModelSettings,
)
from shiprisk.ml.splitting import balanced_class_weight
from shiprisk.operators.enrichment import split_for_join
from shiprisk.operators.repeats import derive_deduplicated
from shiprisk.schemas import SHIPMENT_DETAIL_COLUMNS
from shiprisk.session import default_settings
from shiprisk.sources.scratch import scratch_scope, stage
from shiprisk.sources.tables import FreightTables

# Delete shuffle files as soon as the examples are written instead of waiting for garbage collection. Cap the records
# per file so that later passes can use every core, regardless of input partitioning.
_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.files.maxRecordsPerFile": "125000",
}


def prepare_examples(tables: FreightTables, codebook: Codebook) -> DataFrame:
    """Return deduplicated labelled shipments with their features and the detail columns for reports and backtests.

    The result is staged, so recovering from executor loss re-reads a partition instead of recomputing the joins.
    Derived features are computed on read rather than stored.
    """
    detail_columns = [
        *SHIPMENT_DETAIL_COLUMNS,
        "order_date",
        "actual_days",
        "delay_days",
    ]

    def encode_and_stage(batch: FreightTables) -> DataFrame:
        with scratch_scope(tables.spark) as scope, default_settings(
            tables.spark, _STAGING_SETTINGS
        ):
            encoded = derive_deduplicated(
                batch, lambda subset: encode_shipments(subset, codebook, detail_columns)
            )
            return scope.keep(stage(encoded, "examples", compact=True))

    return as_examples(
        reduce(DataFrame.union, map(encode_and_stage, split_for_join(tables))),
        detail_columns,
    )


class TrainingSet:
    """Training rows from :func:`prepare_examples`, split into folds by an optional ``fold`` column."""

    def __init__(self, examples: DataFrame):
        self.rows = (
            examples
            if "fold" in examples.columns
            else examples.withColumn("fold", F.lit(0))
        )
        fold_label_counts = self.rows.groupBy("fold", "is_delayed").count().collect()
        self.counts = Counter(
            {(fold, label): count for fold, label, count in fold_label_counts}
        )
        self._scaler: Scaler | None = None
        self._scaler_lock = threading.Lock()
        self._edges: dict[tuple[int | None, int], list[np.ndarray]] = {}
        self._edge_locks: dict[int | None, threading.Lock] = {}

    @property
    def scaler(self) -> Scaler:
        """The feature scaler, fitted on all folds on first access."""
        with self._scaler_lock:
            if self._scaler is None:
                self._scaler = Scaler.fit(self.rows)
        return self._scaler

    def label_counts(self, without_fold: int | None = None) -> tuple[int, int]:
        """Return the on-time and late row counts, excluding ``without_fold``."""
        counts = [
            (label, n)
            for (fold, label), n in self.counts.items()
            if fold != without_fold
        ]
        return sum(n for label, n in counts if label == 0), sum(
            n for label, n in counts if label == 1
        )

    def has_both_labels(self) -> bool:
        """Return whether both classes are present."""
        return all(self.label_counts())

    def fitted_rows(self, without_fold: int | None) -> tuple[DataFrame, int]:
        """Return the rows outside ``without_fold`` and their count. Raise ``ValueError`` if there are none."""
        count = sum(self.label_counts(without_fold))
        if not count:
            raise ValueError(
                "There are no labelled shipments with a known supplier and route to train on."
            )
        return (
            self.rows
            if without_fold is None
            else self.rows.filter(F.col("fold") != without_fold)
        ), count

    def edges(self, without_fold: int | None, seed: int) -> list[np.ndarray]:
        """Return a training split's bin edges, cached across tree models because computing them shuffles all ids."""
        with self._edge_locks.setdefault(without_fold, threading.Lock()):
            if (without_fold, seed) not in self._edges:
                self._edges[without_fold, seed] = compute_bin_edges(
                    *self.fitted_rows(without_fold), seed
                )
        return self._edges[without_fold, seed]

    def subset(self, without_fold: int | None, seed: int) -> Subset:
        """Return a training split as a filter on ``rows``, with its row count and bin edges."""
        condition = (
            F.lit(True) if without_fold is None else F.col("fold") != without_fold
        )
        return Subset(
            condition,
            sum(self.label_counts(without_fold)),
            self.edges(without_fold, seed),
        )

    def class_weights(self, without_fold: int | None) -> list[float]:
        """Return the on-time and late class weights, balanced so that both classes have the same total weight."""
        counts = self.label_counts(without_fold)
        return [
            balanced_class_weight(count, sum(counts)) if count else 0.0
            for count in counts
        ]

    def instances(
        self, without_fold: int | None, scaled: bool = False, ordered: bool = True
    ) -> DataFrame:
        """Return the MLlib input columns: ``features``, ``label`` and a class-balanced ``weight``.

        ``ordered`` requires a full shuffle and is only needed for models that sample rows.
        """
        train_df, count = self.fitted_rows(without_fold)
        weights = F.lit(self.class_weights(without_fold))
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        return (training_layout(train_df, count) if ordered else train_df).select(
            feature_vector(self.scaler.scaled_values() if scaled else None),
            F.col("is_delayed").cast("double").alias("label", metadata=label_metadata),
            F.get(weights, "is_delayed").alias("weight"),
        )


def fit_random_forest(
    training: TrainingSet,
    settings: ModelSettings = DEFAULT_SETTINGS,
    without_fold: int | None = None,
    side_by_side: int = 1,
) -> TreeModel:
    """Fit a class-balanced random forest on bootstrap samples, considering sqrt(n_features) features per split."""
    train_df, count = training.fitted_rows(without_fold)
    edges = training.edges(without_fold, settings.seed)
    weights = training.class_weights(without_fold)
    return TreeModel(
        RANDOM_FOREST,
        fit_classification_forest(
            train_df, count, edges, weights, settings, side_by_side
        ),
    )


def fit_gradient_boosting(
    training: TrainingSet,
    settings: ModelSettings = DEFAULT_SETTINGS,
    without_fold: int | None = None,
) -> BoostedModel:
    """Fit boosted trees with logistic loss. Rows are unweighted, so probabilities reflect the observed delay rate."""
    return fit_boosted_folds(training, settings, [without_fold])[without_fold]


def fit_boosted_folds(
    training: TrainingSet, settings: ModelSettings, without_folds: Sequence[int | None]
) -> dict[int | None, BoostedModel]:
    """Fit one :func:`fit_gradient_boosting` model per held-out fold, in the same number of passes as a single fit."""
    subsets = map_concurrently(
        training.rows.sparkSession,
        lambda fold: training.subset(fold, settings.seed),
        without_folds,
    )
    ensembles = boosted_trees(training.rows, list(subsets.values()), settings)
    return {
        fold: BoostedModel(GRADIENT_BOOSTING, ensemble)
        for fold, ensemble in zip(subsets, ensembles, strict=True)
    }


def fit_logistic_regression(
    training: TrainingSet,
    settings: ModelSettings = DEFAULT_SETTINGS,
    without_fold: int | None = None,
) -> LogisticModel:
    """Fit an L2-regularized logistic regression on standardized features.

    The objective is the class-balanced sum of log losses plus half the sum of squared coefficients.
    """
    instances = training.instances(without_fold, scaled=True, ordered=False)
    # MLlib divides the loss by the total weight, which equals the row count, so scale the penalty to match.
    model = LogisticRegression(
        regParam=1 / sum(training.label_counts(without_fold)),
        standardization=False,
        weightCol="weight",
        maxIter=settings.logistic_iterations,
        tol=1e-9,
    ).fit(instances)
    coefficients = dict(
        zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    )
    return LogisticModel(
        LOGISTIC_REGRESSION, training.scaler, coefficients, model.intercept
    )


_FITTERS = {
    RANDOM_FOREST: fit_random_forest,
    GRADIENT_BOOSTING: fit_gradient_boosting,
    LOGISTIC_REGRESSION: fit_logistic_regression,
}


def fit_model(
    name: str,
    training: TrainingSet,
    settings: ModelSettings = DEFAULT_SETTINGS,
    without_fold: int | None = None,
) -> DelayModel:
    """Fit the named classifier, optionally holding out one fold."""
    return _FITTERS[name](training, settings, without_fold)
