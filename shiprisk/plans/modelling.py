"""Train, compare and explain the delay classifiers, and publish the results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.concurrency import map_concurrently, run_concurrently
from shiprisk.ml import backtest, explanation, reporting
from shiprisk.ml.experiment import Comparison, Experiment
from shiprisk.ml.settings import (
    DEFAULT_SETTINGS,
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    TREE_MODELS,
    ModelSettings,
)
from shiprisk.ml.splitting import TEST, TRAIN
from shiprisk.operators import decisions, risk
from shiprisk.operators.analyst_reports import Rollups, Source
from shiprisk.operators.loading import first_row_per_key
from shiprisk.plans.analyst import publish_descriptive_reports
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.schemas import PRIMARY_KEYS, SHIPMENT_DETAIL_COLUMNS
from shiprisk.sources.csv_exports import RISK_SCORES_CSV, export_csv
from shiprisk.sources.csv_feeds import quarantine_invalid_lines, read_feed
from shiprisk.sources.csv_parsing import flag_missing_key
from shiprisk.sources.scratch import resolve_output_dir, scratch_scope, stage
from shiprisk.sources.tables import (
    FreightTables,
    read_freight_tables,
    read_table,
    write_tables,
)


def _create_experiment(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> Experiment:
    return Experiment(read_freight_tables(spark, data_dir), settings)


def fit_random_forest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the class-balanced random forest, and score the training and test sets."""
    return _create_experiment(spark, data_dir, settings).fit_and_score(RANDOM_FOREST)


def fit_gradient_boosting(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the gradient-boosted trees, and score the training and test sets."""
    return _create_experiment(spark, data_dir, settings).fit_and_score(
        GRADIENT_BOOSTING
    )


def fit_logistic_regression(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the class-balanced logistic baseline on standardized features, and score the training and test sets."""
    return _create_experiment(spark, data_dir, settings).fit_and_score(
        LOGISTIC_REGRESSION
    )


def compare_models(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the three classifiers' test and cross-validated AUC on the same split, selecting the best by test AUC."""
    return (
        _create_experiment(spark, data_dir, settings)
        .compare(cross_validate=True)
        .metrics
    )


def cross_validated_auc(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the per-fold AUC of the three classifiers to assess their stability."""
    return _create_experiment(spark, data_dir, settings).cross_validate()


def feature_importances(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the feature importances of both tree models."""
    models = map_concurrently(
        spark,
        _create_experiment(spark, data_dir, settings).fit,
        TREE_MODELS,
        settings.parallel_fits,
    )
    return explanation.feature_importances(spark, models.values())


def _get_best_tree_importances(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> DataFrame:
    with scratch_scope(spark):
        best_trial = (
            _create_experiment(spark, data_dir, settings).compare(TREE_MODELS).best
        )
    return explanation.feature_importances(spark, [best_trial.model])


def top_predictors(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the best tree model's top ten features, flagging those with especially high importance."""
    return explanation.top_predictors(
        _get_best_tree_importances(spark, data_dir, settings)
    )


def importance_highlights(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the dashboard panel of the best tree model's top ten features, in ascending order of importance."""
    return explanation.importance_highlights(
        _get_best_tree_importances(spark, data_dir, settings)
    )


def logistic_odds_ratios(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each feature's delay odds ratio per standard deviation, from a logistic regression on the full history."""
    return explanation.odds_ratios(read_freight_tables(spark, data_dir), settings)


def out_of_time_scores(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the random forest by training on earlier orders and scoring the latest three months."""
    return backtest.out_of_time_scores(
        read_freight_tables(spark, data_dir), settings=settings
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest quarterly retraining over the full history, using point-in-time outcomes and supplier ratings.

    Overwrites ``output_dir/scores`` and the quarterly report in ``output_dir/quarters``. Returns the scores.
    """
    output_dir = resolve_output_dir(spark, output_dir, "walk_forward_backtest")
    tables = read_freight_tables(spark, data_dir)
    ratings = read_table(spark, data_dir, "supplier_ratings")
    return write_tables(
        spark, backtest.walk_forward(tables, ratings, settings)._asdict(), output_dir
    )["scores"]


def executive_summary(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a one-row summary of the best model, its top predictor, detected delays, savings and congestion impact."""
    tables = read_freight_tables(spark, data_dir)
    return reporting.executive_summary(
        tables, Experiment(tables, settings).compare(), rules
    )


def dashboard_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the six tables in ``output_dir/dashboard`` from one training run, and return their union."""
    output_dir = resolve_output_dir(spark, output_dir, "dashboard_datasets")
    tables = read_freight_tables(spark, data_dir)
    with scratch_scope(spark):
        # Release the staged examples to free scratch space for the ROC curves, which need only the forecasts.
        with scratch_scope(spark) as training_scope:
            comparison = Experiment(tables, settings).compare()
            for trial in comparison.trials.values():
                training_scope.keep(trial.forecasts)
        panels = _publish_dashboard(tables, comparison, output_dir, rules)
    return reduce(DataFrame.union, panels.values())


def _publish_dashboard(
    tables: Source, comparison: Comparison, output_dir: str, rules: BusinessRules
) -> dict[str, DataFrame]:
    panels = reporting.dashboard_panels(tables, comparison, rules)
    return write_tables(
        comparison.metrics.sparkSession, panels, f"{output_dir}/dashboard"
    )


def _publish_model_reports(
    tables: Source, comparison: Comparison, output_dir: str, rules: BusinessRules
) -> None:
    spark = comparison.metrics.sparkSession
    best_trial = comparison.best
    reports = {
        "model_comparison": comparison.metrics,
        "classification_report": decisions.classification_report(comparison.forecasts),
        "top_predictors": explanation.top_predictors(
            explanation.feature_importances(spark, [best_trial.model])
        ),
        "risk_distribution": risk.risk_distribution(best_trial.forecasts, rules),
        "estimated_savings": decisions.estimated_savings(
            best_trial.forecasts, rules.cost_per_day
        ),
        "executive_summary": reporting.executive_summary(tables, comparison, rules),
    }
    write_tables(spark, reports, f"{output_dir}/reports")


def _read_deduplicated_feeds(
    spark: SparkSession, data_dir: str, output_dir: str
) -> FreightTables:
    """Read and deduplicate the three feeds, keeping the first valid line per primary key."""

    def read_deduplicated(table: str) -> DataFrame:
        lines = flag_missing_key(read_feed(spark, data_dir, table), PRIMARY_KEYS[table])
        quarantine_invalid_lines(lines, output_dir, table)
        return stage(first_row_per_key(lines, table), table)

    return FreightTables(
        **map_concurrently(spark, read_deduplicated, FreightTables._fields)
    )


def delay_prediction_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
    single_file: bool = True,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the end-to-end pipeline: ingest the three CSV feeds, build reports, compare models and export risk scores.

    Every run overwrites these in ``output_dir``: ``quarantine`` (malformed and null-key lines), ``reports``
    (descriptive and model reports), ``dashboard`` (six panels), and the three CSV exports. Returns each labelled
    shipment with its split; test rows include the best model's score.
    """
    output_dir = resolve_output_dir(spark, output_dir, "delay_prediction_job")
    tables = _read_deduplicated_feeds(spark, data_dir, output_dir)
    experiment = Experiment(tables, settings)
    rollups = Rollups.of(tables)
    comparison, _ = run_concurrently(
        spark,
        lambda: experiment.compare(cross_validate=True),
        lambda: publish_descriptive_reports(rollups, output_dir, single_file, rules),
    )
    scores = risk.shipment_risk_scores(comparison.best.forecasts, rules)
    run_concurrently(
        spark,
        lambda: _publish_model_reports(rollups, comparison, output_dir, rules),
        lambda: _publish_dashboard(rollups, comparison, output_dir, rules),
        lambda: export_csv(scores, output_dir, RISK_SCORES_CSV),
    )

    detail_cols = [*SHIPMENT_DETAIL_COLUMNS, "is_delayed", "split"]
    return (
        experiment.examples.filter(F.col("split") == TRAIN)
        .select(*detail_cols)
        .unionByName(scores.withColumn("split", F.lit(TEST)), allowMissingColumns=True)
        .select(
            *detail_cols,
            F.lit(comparison.winner).alias("model"),
            "delay_probability",
            "risk_level",
        )
    )
