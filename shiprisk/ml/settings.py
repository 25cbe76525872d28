"""Candidate model names and training settings."""

from dataclasses import dataclass

# The three classifiers. Ties in score go to the one listed first.
RANDOM_FOREST = "Random Forest"
GRADIENT_BOOSTING = "Gradient Boosting"
LOGISTIC_REGRESSION = "Logistic Regression"
MODELS = (RANDOM_FOREST, GRADIENT_BOOSTING, LOGISTIC_REGRESSION)
TREE_MODELS = (RANDOM_FOREST, GRADIENT_BOOSTING)


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters and the evaluation protocol.

    ``parallel_fits`` sets the number of concurrent fits and the number of folds per boosting fit. Boosting runs many
    short sequential jobs that leave executors idle, so both save time. However, each model being trained caches its
    own binned copy of the training rows.
    """

    seed: int = 42
    test_percent: int = 20
    folds: int = 5
    forest_trees: int = 200
    forest_depth: int = 8
    boosting_stages: int = 150
    boosting_depth: int = 4
    learning_rate: float = 0.1
    logistic_iterations: int = 500
    parallel_fits: int = 8


DEFAULT_SETTINGS = ModelSettings()
