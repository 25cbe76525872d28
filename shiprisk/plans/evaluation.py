"""Evaluate the models in the forecast log, ``past_forecasts``, and export the best model's shipment risk scores."""

from pyspark.sql import DataFrame, SparkSession

from shiprisk.ml import calibration
from shiprisk.operators import decisions, ranking, risk
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.sources.csv_exports import RISK_SCORES_CSV, export_csv
from shiprisk.sources.scratch import resolve_output_dir
from shiprisk.sources.tables import read_table
from shiprisk.sql_fragments import (
    VALID_FORECASTS_SQL,
    DELAYED_COUNT_SQL,
    ORDER_MONTH_SQL,
    RISK_LEVEL_SQL,
    grouped_auc_sql,
    round_half_even_sql,
)


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_forecasts")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and flag the best model."""
    return ranking.roc_auc(_read_forecasts(spark, data_dir))


ROC_AUC_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY auc DESC NULLS LAST, model) = 1 AS is_best FROM ({grouped_auc_sql("model")})"""


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the single model with the highest AUC."""
    return ranking.select_best_model(
        ranking.area_under_roc(_read_forecasts(spark, data_dir))
    )


BEST_MODEL_SQL = f"SELECT * EXCLUDE (is_best) FROM ({ROC_AUC_SQL}) WHERE is_best"


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.5% without sorting the scores."""
    return ranking.approx_roc_auc(_read_forecasts(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each model's exact ROC curve."""
    return ranking.roc_curve(_read_forecasts(spark, data_dir))


ROC_CURVE_SQL = f"""
    WITH points AS (
        SELECT model, score AS threshold, (sum(sum(1 - is_delayed)) OVER above)::BIGINT AS fp,
            (sum(sum(is_delayed)) OVER above)::BIGINT AS tp
        FROM ({VALID_FORECASTS_SQL}) GROUP BY model, score WINDOW above AS (PARTITION BY model ORDER BY score DESC)),
    kept AS (
        SELECT * FROM points WINDOW curve AS (PARTITION BY model ORDER BY threshold DESC)
        QUALIFY coalesce(lag(fp) OVER curve + lead(fp) OVER curve <> 2 * fp
            OR lag(tp) OVER curve + lead(tp) OVER curve <> 2 * tp, true)
        UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM points)
    SELECT model, threshold, fp AS false_positives, tp AS true_positives,
        fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS fpr,
        tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS tpr
    FROM kept"""


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's monthly AUC and bias, to show when it needs retraining."""
    return ranking.monthly_model_quality(_read_forecasts(spark, data_dir))


MONTHLY_MODEL_QUALITY_SQL = f"""
    WITH dated AS (SELECT *, {ORDER_MONTH_SQL} AS month FROM ({VALID_FORECASTS_SQL}) WHERE order_date IS NOT NULL)
    SELECT model, month, count(*) AS shipments, avg(is_delayed) AS delay_rate, avg(score) AS avg_prob,
        any_value(auc) AS auc, avg((score > 0.5)::INT) FILTER (is_delayed = 1) AS recall
    FROM dated JOIN ({grouped_auc_sql("model, month", "FROM dated")}) USING (model, month) GROUP BY ALL"""


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual delay rates per score decile, with cumulative gain from the riskiest decile down."""
    return ranking.score_deciles(_read_forecasts(spark, data_dir))


SCORE_DECILES_SQL = f"""
    WITH placed AS (
        SELECT *, (1 + 10 * (row_number() OVER (PARTITION BY model ORDER BY score DESC, shipment_id) - 1)
            // count(*) OVER (PARTITION BY model))::INT AS decile
        FROM ({VALID_FORECASTS_SQL}))
    SELECT model, decile, count(*) AS shipments, {DELAYED_COUNT_SQL} AS delayed, min(score) AS min_score,
        avg(score) AS avg_prob, avg(is_delayed) AS delay_rate,
        sum(sum(is_delayed)) OVER (PARTITION BY model ORDER BY decile)
            / nullif(sum(sum(is_delayed)) OVER (PARTITION BY model), 0) AS captured_share
    FROM placed GROUP BY model, decile"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores to delay probabilities so that risk levels are comparable across models."""
    return calibration.calibrate_scores(_read_forecasts(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return decisions.confusion_matrix(_read_forecasts(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
    SELECT model, if(cell >= 2, 'Delayed', 'On-Time') AS actual, if(cell % 2 = 1, 'Delayed', 'On-Time') AS predicted,
        count(*) FILTER (cell = 2 * is_delayed + (score > 0.5)::INT) AS shipments
    FROM (SELECT *, unnest(range(4)) AS cell FROM ({VALID_FORECASTS_SQL})) GROUP BY model, cell"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-class precision, recall and F1, with accuracy and macro and weighted averages."""
    return decisions.classification_report(_read_forecasts(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""
    WITH classes AS (
        SELECT model, if(class = 1, 'Delayed', 'On-Time') AS label,
            coalesce(avg((is_delayed = class)::INT) FILTER (called = class), 0) AS "precision",
            coalesce(avg((called = class)::INT) FILTER (is_delayed = class), 0) AS recall,
            coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
            count(*) FILTER (is_delayed = class) AS support
        FROM (SELECT *, (score > 0.5)::INT AS called, unnest([0, 1]) AS class FROM ({VALID_FORECASTS_SQL})) GROUP BY model, class)
    FROM classes
    UNION ALL SELECT model, 'accuracy', NULL, NULL, avg(((score > 0.5)::INT = is_delayed)::INT), count(*)
        FROM ({VALID_FORECASTS_SQL}) GROUP BY model
    UNION ALL SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
        FROM classes GROUP BY model
    UNION ALL SELECT model, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
        weighted_avg(f1, support), sum(support)::BIGINT FROM classes GROUP BY model"""


def caught_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's true positives: shipments correctly predicted to be delayed."""
    return decisions.caught_delays(_read_forecasts(spark, data_dir))


def missed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's false negatives: delayed shipments predicted to be on time."""
    return decisions.missed_delays(_read_forecasts(spark, data_dir))


_LATE_FORECASTS_SQL = f"""
    SELECT model, shipment_id, order_date, supplier_id, transport_mode, order_value, delay_days,
        score AS delay_probability
    FROM ({VALID_FORECASTS_SQL}) WHERE is_delayed = 1"""
CAUGHT_DELAYS_SQL = f"{_LATE_FORECASTS_SQL} AND score > 0.5"
MISSED_DELAYS_SQL = f"{_LATE_FORECASTS_SQL} AND score <= 0.5"


def estimated_savings(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the holding cost each model would save by detecting delays early."""
    return decisions.estimated_savings(
        _read_forecasts(spark, data_dir), rules.cost_per_day
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return true positives, false negatives, false positives and savings per alert threshold, for threshold tuning."""
    return decisions.threshold_sweep(
        _read_forecasts(spark, data_dir), rules.cost_per_day
    )


THRESHOLD_SWEEP_SQL = f"""
    WITH tried AS (SELECT *, unnest(range(101))::INT AS threshold_pct FROM ({VALID_FORECASTS_SQL}))
    SELECT model, threshold_pct, count(*) FILTER (is_delayed = 1 AND alert) AS caught_early,
        count(*) FILTER (is_delayed = 1 AND NOT alert) AS missed_delays,
        count(*) FILTER (is_delayed = 0 AND alert) AS false_alarms,
        coalesce(50 * sum(delay_days) FILTER (is_delayed = 1 AND alert), 0)::BIGINT AS savings
    FROM (SELECT *, score > threshold_pct / 100 AS alert FROM tried) GROUP BY ALL"""

ESTIMATED_SAVINGS_SQL = f"""
    SELECT model, caught_early, missed_delays, savings FROM ({THRESHOLD_SWEEP_SQL}) WHERE threshold_pct = 50"""


def risk_distribution(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the shipment count and actual delay rate per model and risk level."""
    return risk.risk_distribution(_read_forecasts(spark, data_dir), rules)


RISK_DISTRIBUTION_SQL = f"""
    SELECT model, ['Low', 'Medium', 'High'][place] AS risk_level, count(*) FILTER (inside) AS shipments,
        {round_half_even_sql("avg(score) FILTER (inside)", 3)} AS avg_prob,
        {round_half_even_sql("sum(is_delayed) FILTER (inside) / shipments", 3)} AS actual_delay
    FROM (SELECT *, {RISK_LEVEL_SQL} = ['Low', 'Medium', 'High'][place] AS inside
          FROM (SELECT *, unnest([1, 2, 3]) AS place FROM ({VALID_FORECASTS_SQL})))
    GROUP BY model, place ORDER BY model, place"""


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each model's scores, separately for delayed and on-time shipments."""
    return risk.probability_histogram(_read_forecasts(spark, data_dir))


PROBABILITY_HISTOGRAM_SQL = f"""
    WITH scores AS (SELECT model, if(is_delayed = 1, 'Delayed', 'On-Time') AS actual, score FROM ({VALID_FORECASTS_SQL})),
    ranges AS (
        SELECT model, actual, if(min(score) = max(score), 0.5, 0) AS margin, min(score) - margin AS low,
            max(score) + margin AS high, (high - low) / 30 AS width, unnest(range(30))::INT AS bin
        FROM scores GROUP BY model, actual),
    bins AS (SELECT *, low + bin * width AS lo, if(bin = 29, high, low + (bin + 1) * width) AS hi FROM ranges)
    SELECT model, actual, bin, lo, hi, count(*) FILTER (score >= lo AND (score < hi OR bin = 29)) AS shipments,
        shipments / (count(*) * any_value(width)) AS density
    FROM bins JOIN scores USING (model, actual) GROUP BY 1, 2, 3, 4, 5"""


def risk_level_migration(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Show how shipments would move between risk levels if one model replaced another."""
    return risk.risk_level_migration(_read_forecasts(spark, data_dir), rules)


RISK_LEVEL_MIGRATION_SQL = f"""
    WITH levels AS (SELECT DISTINCT *, {RISK_LEVEL_SQL} AS level FROM past_forecasts WHERE level IS NOT NULL)
    SELECT a.model AS model_a, b.model AS model_b, a.level AS level_a, b.level AS level_b, count(*) AS shipments,
        count(*) FILTER (a.is_delayed = 1) AS delayed
    FROM levels a JOIN levels b ON a.shipment_id = b.shipment_id AND a.model < b.model GROUP BY ALL"""


def forecast_risk_levels(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the risk level per model and shipment."""
    return risk.forecast_risk_levels(_read_forecasts(spark, data_dir), rules)


FORECAST_RISK_LEVELS_SQL = f"""
    SELECT model, shipment_id, score AS delay_probability, {RISK_LEVEL_SQL} AS risk_level FROM past_forecasts"""


def shipment_risk_scores(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the delay probability and risk level of each shipment scored by the best model."""
    return risk.shipment_risk_scores(
        risk.best_model_forecasts(_read_forecasts(spark, data_dir)), rules
    )


def write_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Export the best model's risk scores as CSV files and return them."""
    scores = shipment_risk_scores(spark, data_dir, rules)
    export_csv(
        scores,
        resolve_output_dir(spark, output_dir, "write_risk_scores"),
        RISK_SCORES_CSV,
    )
    return scores


SHIPMENT_RISK_SCORES_SQL = f"""
    SELECT shipment_id, supplier_id, transport_mode, order_value, expected_days, is_delayed,
        score AS delay_probability, {RISK_LEVEL_SQL} AS risk_level
    FROM past_forecasts
    WHERE model = coalesce(
        (SELECT model FROM ({BEST_MODEL_SQL}) WHERE auc IS NOT NULL), (SELECT min(model) FROM past_forecasts))"""
