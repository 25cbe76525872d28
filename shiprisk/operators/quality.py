"""Data quality checks for declared constraints, which Parquet does not enforce, and for inconsistent outcomes."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.outcomes import is_late, coalesce_zero
from shiprisk.operators.reshape import explode_records
from shiprisk.schemas import PRIMARY_KEYS, RISK_FACTORS, MAX_STRING_LENGTHS


def too_long(table_name: str) -> dict[str, Column]:
    """Map each string column of the table to a predicate that is true when its value exceeds the maximum length."""
    return {
        column: F.length(column) > limit
        for column, limit in MAX_STRING_LENGTHS[table_name].items()
    }


def check_constraints(
    shipments: DataFrame, suppliers: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count violations of each primary key, foreign key and string length constraint. Passing rules report 0."""
    reports = [
        _count_table_violations("shipments", shipments),
        _count_table_violations("suppliers", suppliers),
        _count_table_violations("routes", routes),
        _count_orphans(shipments, suppliers, "supplier_id"),
        _count_orphans(shipments, routes, "route_id"),
    ]
    return reduce(DataFrame.union, reports)


def _count_table_violations(table_name: str, df: DataFrame) -> DataFrame:
    key = PRIMARY_KEYS[table_name]
    row_rules = {
        ("null_key", key): F.count_if(F.col(key).isNull()),
        **{
            ("too_long", column): F.count_if(is_violated)
            for column, is_violated in too_long(table_name).items()
        },
    }
    # Aggregate separately from the rules above, so that the only large shuffle contains just the keys.
    uniqueness_rules = {("duplicate_key", key): F.count(key) - F.count_distinct(key)}
    return _aggregate_violations(table_name, df, row_rules).union(
        _aggregate_violations(table_name, df, uniqueness_rules)
    )


def _count_orphans(shipments: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    orphan_counts = (
        shipments.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .join(dimension, key, "left_anti")
    )
    return _aggregate_violations(
        "shipments", orphan_counts, {("orphan", key): coalesce_zero(F.sum("count"))}
    )


def _aggregate_violations(
    table_name: str, df: DataFrame, count_exprs: dict[tuple[str, str], Column]
) -> DataFrame:
    """Return one violation count per (rule, column) from a single aggregation of ``df``."""
    totals = df.agg(
        *(
            count.alias(f"{rule}_{column}")
            for (rule, column), count in count_exprs.items()
        )
    )
    return totals.select(
        explode_records(
            {
                "table_name": table_name,
                "rule": rule,
                "column_name": column,
                "violations": F.col(f"{rule}_{column}"),
            }
            for rule, column in count_exprs
        )
    )


def check_outcome_consistency(shipments: DataFrame) -> DataFrame:
    """Return one row per shipment and violated consistency rule.

    ``bad_flag``: the label or a risk factor is neither 0, 1 nor null. ``label_vs_delay``: the label disagrees with
    ``delay_days``. ``delay_vs_days``: ``delay_days`` differs from ``max(actual_days - expected_days, 0)``. Only the
    violating rows are shuffled for deduplication.
    """
    delay = F.col("delay_days")
    overrun = F.col("actual_days").cast("bigint") - F.col("expected_days")
    flags = ("is_delayed", *RISK_FACTORS)
    rules = {
        "bad_flag": (F.least(*flags) < 0) | (F.greatest(*flags) > 1),
        "label_vs_delay": (is_late() & (delay <= 0))
        | ((F.col("is_delayed") == 0) & (delay > 0)),
        "delay_vs_days": delay != F.when(overrun < 0, 0).otherwise(overrun),
    }
    violated_rules = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    return (
        shipments.filter(reduce(lambda a, b: a | b, rules.values()))
        .withColumn("rule", F.explode(violated_rules))
        .select(
            "shipment_id",
            "rule",
            "supplier_id",
            "expected_days",
            "actual_days",
            "delay_days",
            "is_delayed",
        )
        .distinct()
    )
