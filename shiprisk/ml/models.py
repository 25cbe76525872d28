"""Fitted classifiers for scoring shipments."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.outcomes import is_predicted_late
from shiprisk.ml.ensembles import sum_of_trees
from shiprisk.ml.features import FEATURES
from shiprisk.ml.scaling import Scaler

_importance_lock = threading.Lock()


@dataclass(frozen=True)
class DelayModel(ABC):
    """A fitted model of the probability that a shipment is late."""

    name: str

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``delay_probability`` and ``predicted_delay`` (0 or 1). Requires the feature columns."""
        prediction = is_predicted_late(F.col("delay_probability")).cast("int")
        return self._with_probability(df).withColumn("predicted_delay", prediction)

    def importances(self) -> dict[str, float]:
        """Return normalized impurity-based feature importances, or an empty dict for non-tree models."""
        return {}

    @abstractmethod
    def _with_probability(self, df: DataFrame) -> DataFrame:
        """Add ``delay_probability``."""


@dataclass(frozen=True)
class TreeModel(DelayModel):
    """An ensemble of trees."""

    ensemble: RandomForestClassificationModel | GBTClassificationModel

    def importances(self) -> dict[str, float]:
        return dict(
            zip(
                FEATURES,
                self.ensemble.featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def _with_probability(self, df: DataFrame) -> DataFrame:
        probability_sum = sum_of_trees(df.sparkSession, self.ensemble)
        return df.withColumn(
            "delay_probability", probability_sum / self.ensemble.getNumTrees
        )


@dataclass(frozen=True)
class BoostedModel(TreeModel):
    """Gradient-boosted trees. The first tree has weight 1 and the rest are weighted by the learning rate."""

    def importances(self) -> dict[str, float]:
        """Return feature importances with each tree's contribution scaled by its weight.

        MLlib's importances weight all trees equally. That understates the strongest features, which the first tree
        already captures, in favour of the noise fitted by later trees.
        """
        with _importance_lock:
            return dict(self._weighted_importances)

    @cached_property
    def _weighted_importances(self) -> dict[str, float]:
        """Compute the weighted importances. Cached across reports because each node takes several JVM calls to read."""
        totals = [0.0] * len(FEATURES)
        for tree, weight in zip(
            self.ensemble._java_obj.trees(), self.ensemble.treeWeights, strict=True
        ):
            for feature, decrease in _impurity_decreases(tree.rootNode()):
                totals[feature] += weight * decrease
        normalizer = sum(totals) or 1.0
        return {
            name: total / normalizer
            for name, total in zip(FEATURES, totals, strict=True)
        }

    def _with_probability(self, df: DataFrame) -> DataFrame:
        log_odds = 2 * sum_of_trees(df.sparkSession, self.ensemble)
        return df.withColumn("delay_probability", 1 / (1 + F.exp(-log_odds)))


def _impurity_decreases(node) -> Iterator[tuple[int, float]]:
    """Yield (feature index, impurity decrease) for each split in a JVM node's subtree. PySpark has no node wrapper."""
    if node.numDescendants():
        yield node.split().featureIndex(), node.gain() * node.impurityStats().count()
        yield from _impurity_decreases(node.leftChild())
        yield from _impurity_decreases(node.rightChild())


@dataclass(frozen=True)
class LogisticModel(DelayModel):
    """A logistic regression on standardized features, scored with a native column expression."""

    scaler: Scaler
    coefficients: Mapping[str, float]
    intercept: float

    def _with_probability(self, df: DataFrame) -> DataFrame:
        terms = zip(
            self.scaler.scaled_values(), self.coefficients.values(), strict=True
        )
        log_odds = sum(
            (value * coefficient for value, coefficient in terms), F.lit(self.intercept)
        )
        return df.withColumn("delay_probability", 1 / (1 + F.exp(-log_odds)))
