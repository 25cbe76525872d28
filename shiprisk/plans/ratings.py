"""Supplier rating history (SCD Type 2) and point-in-time rating lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.operators import ratings
from shiprisk.sources.scratch import resolve_output_dir, stage
from shiprisk.sources.tables import read_table, read_tables, write_table
from shiprisk.stores.versioned import SEGMENT_ROWS, RangePartitionedTable

_DAILY_RATINGS_SQL = """
    SELECT DISTINCT ON (supplier_id, valid_from) * FROM supplier_ratings
    WHERE supplier_id IS NOT NULL AND valid_from IS NOT NULL ORDER BY rating_id DESC"""


def supplier_rating_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Merge the rating log into ``output_dir/rating_history``, and return the validity periods of each score.

    Ratings that do not start a period are kept with a null ``version``, because a late-arriving rating may cause them
    to start one. Loads are therefore idempotent and independent of batching and order. Only suppliers in the batch are
    recomputed. Ratings with a null supplier or date are written to ``output_dir/quarantine``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "supplier_rating_history")
    rating_log = read_table(spark, data_dir, "supplier_ratings")
    write_table(
        rating_log.filter(~ratings.is_usable_rating()),
        f"{output_dir}/quarantine",
        "supplier_ratings",
    )

    incoming = stage(ratings.daily_ratings(rating_log), "daily-ratings")
    schema = ratings.with_periods(incoming).schema
    history = RangePartitionedTable(
        spark, f"{output_dir}/rating_history", schema, ratings.RATING_KEYS, segment_rows
    )
    existing = history.read_around(incoming).join(
        incoming.select("supplier_id").distinct(), "supplier_id", "left_semi"
    )
    recomputed = ratings.with_periods(
        ratings.daily_ratings(existing.select(*incoming.columns).union(incoming))
    )
    changed = stage(recomputed.subtract(existing), "changed-ratings")
    if not changed.isEmpty():
        history.upsert(changed)
    periods = history.read().filter(F.col("version").isNotNull())
    return periods.select(
        "supplier_id", "version", "valid_from", "valid_to", "reliability_score"
    )


RATING_PERIODS_SQL = f"""
    WITH starts AS (
        SELECT * FROM ({_DAILY_RATINGS_SQL}) WINDOW history AS (PARTITION BY supplier_id ORDER BY valid_from)
        QUALIFY row_number() OVER history = 1 OR reliability_score IS DISTINCT FROM lag(reliability_score) OVER history)
    SELECT supplier_id, (row_number() OVER history)::INT AS version, valid_from,
        lead(valid_from) OVER history AS valid_to, reliability_score
    FROM starts WINDOW history AS (PARTITION BY supplier_id ORDER BY valid_from)"""


def ratings_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment with its supplier's rating as of the order date and the current rating."""
    return ratings.ratings_at_order(
        *read_tables(spark, data_dir, "shipments", "suppliers", "supplier_ratings")
    )


RATINGS_AT_ORDER_SQL = f"""
    SELECT DISTINCT shipment_id, s.supplier_id, order_date, rating_id, valid_from, r.reliability_score AS rating_then,
        u.reliability_score AS rating_today
    FROM shipments s
    ASOF LEFT JOIN ({_DAILY_RATINGS_SQL}) r ON s.supplier_id = r.supplier_id AND order_date >= valid_from
    LEFT JOIN suppliers u ON u.supplier_id = s.supplier_id"""
