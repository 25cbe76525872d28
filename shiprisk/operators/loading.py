"""Enforce the declared constraints on parsed feed lines, as a database would at load time.

Each check only sets ``defect`` where it is still null, so a line is rejected for the first rule that it violates.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.operators.joins import lookup_join
from shiprisk.operators.quality import too_long
from shiprisk.operators.reshape import explode_records
from shiprisk.schemas import PRIMARY_KEYS, TABLE_SCHEMAS
from shiprisk.sources.csv_parsing import MALFORMED, NULL_KEY, filter_valid_lines

TOO_LONG = "too_long"
ORPHAN = "orphan"
DUPLICATE_KEY = "duplicate_key"
LOADED = "loaded"
LOAD_OUTCOMES = (MALFORMED, NULL_KEY, TOO_LONG, ORPHAN, DUPLICATE_KEY, LOADED)


def _reject(lines: DataFrame, condition: Column, defect: str) -> DataFrame:
    return lines.withColumn("defect", F.coalesce("defect", F.when(condition, defect)))


def reject_long_text(lines: DataFrame, table: str) -> DataFrame:
    """Reject lines with a string value that exceeds its column's maximum length."""
    return _reject(lines, reduce(or_, too_long(table).values()), TOO_LONG)


def reject_orphans(lines: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Reject lines whose non-null foreign key is missing from ``parent``. ``key`` must be unique in ``parent``."""
    joined = lookup_join(
        lines, parent.select(key, F.lit(True).alias("_known")), key, "left"
    )
    return _reject(
        joined, F.col(key).isNotNull() & F.col("_known").isNull(), ORPHAN
    ).drop("_known")


def repeated_keys(lines: DataFrame, key: str) -> DataFrame:
    """Return the duplicate keys among valid lines, each with ``first_line_id``. Usually a small part of the feed."""
    key_stats = (
        filter_valid_lines(lines)
        .groupBy(key)
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("lines"))
    )
    return key_stats.filter(F.col("lines") > 1).drop("lines")


def reject_duplicates(
    lines: DataFrame, duplicate_keys: DataFrame, key: str
) -> DataFrame:
    """Reject all but the first valid line for each key returned by :func:`repeated_keys`."""
    joined = lookup_join(lines, duplicate_keys, key, "left")
    return _reject(
        joined, F.col("line_id") > F.col("first_line_id"), DUPLICATE_KEY
    ).drop("first_line_id")


def count_outcomes(loaded: DataFrame, rejected: DataFrame, table: str) -> DataFrame:
    """Count the table's loaded and quarantined lines per load outcome, including outcomes with a count of zero."""
    outcomes = loaded.select(F.lit(LOADED).alias("outcome")).union(
        rejected.select("defect")
    )
    totals = outcomes.agg(
        *(F.count_if(F.col("outcome") == name).alias(name) for name in LOAD_OUTCOMES)
    )
    counts = (
        {"table_name": table, "outcome": name, "line_count": F.col(name)}
        for name in LOAD_OUTCOMES
    )
    return totals.select(explode_records(counts))


def first_row_per_key(lines: DataFrame, table: str) -> DataFrame:
    """Return the table's rows deduplicated by primary key, keeping the earliest valid line."""
    return _deduplicate_by_key(lines, table, F.col("line_id"))


def last_row_per_key(lines: DataFrame, table: str) -> DataFrame:
    """Return the table's rows deduplicated by primary key, keeping the latest valid line."""
    return _deduplicate_by_key(lines, table, -F.col("line_id"))


def _deduplicate_by_key(lines: DataFrame, table: str, sort_key: Column) -> DataFrame:
    """Keep the valid row with the lowest ``sort_key`` for each primary key.

    Uses an aggregate instead of a window, because partial aggregation reduces hot keys before the shuffle.
    """
    selected_row = F.min_by(F.struct(*TABLE_SCHEMAS[table].names), sort_key)
    return (
        filter_valid_lines(lines)
        .groupBy(PRIMARY_KEYS[table])
        .agg(selected_row.alias("row"))
        .select("row.*")
    )
