"""Incrementally update delay rates from the shipment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from shiprisk.functions.bands import supplier_risk_flag
from shiprisk.functions.outcomes import late_count
from shiprisk.functions.rounding import percent_half_up
from shiprisk.operators.analyst_reports import monthly_label_totals, with_delay_rates
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.schemas import build_schema
from shiprisk.sources.scratch import resolve_output_dir
from shiprisk.sources.tables import read_freight_tables, read_table
from shiprisk.sql_fragments import DELAYED_COUNT_SQL, ratio_half_up_sql, risk_flag
from shiprisk.stores.totals import add_to_totals
from shiprisk.stores.versioned import (
    SEGMENT_ROWS,
    RangePartitionedTable,
    VersionedTable,
)
from shiprisk.streaming.runner import (
    AVAILABLE_NOW,
    Pacing,
    run_stream,
    run_deduplicated_stream,
    read_table_stream,
)

_TREND_SCHEMA = build_schema(
    order_date=StringType(),
    shipments=LongType(),
    delayed=LongType(),
    delay_rate=DoubleType(),
    delay_rate_pct=DoubleType(),
)

_SUPPLIER_FLAGS_SCHEMA = build_schema(
    supplier_id=LongType(),
    supplier_name=StringType(),
    total_shipments=LongType(),
    delayed=LongType(),
    delay_rate_pct=DoubleType(),
    risk_flag=StringType(),
)


def get_trend_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the :func:`stream_monthly_trend` output table, which can be read while the stream runs."""
    return VersionedTable(
        spark, f"{output_dir}/monthly_trend", _TREND_SCHEMA, ["order_date"]
    )


def stream_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update and return the monthly delay trend. Late-arriving rows always count in their order month."""
    output_dir = resolve_output_dir(spark, output_dir, "stream_monthly_trend")
    trend_table = get_trend_table(spark, output_dir)

    def process_batch(shipments: DataFrame, batch_id: int) -> None:
        increments = monthly_label_totals(
            read_freight_tables(spark, data_dir, shipments)
        )
        add_to_totals(trend_table, increments, batch_id, with_delay_rates)

    required_columns = ("supplier_id", "route_id", "order_date", "is_delayed")
    run_stream(
        read_table_stream(spark, data_dir, "shipments", pacing).select(
            *required_columns
        ),
        process_batch,
        output_dir,
        pacing,
    )
    return trend_table.read().drop("delayed").orderBy("order_date")


def get_supplier_flags_table(
    spark: SparkSession, output_dir: str, segment_rows: int = SEGMENT_ROWS
) -> VersionedTable:
    """Return the :func:`stream_supplier_flags` output table, which can be read while the stream runs."""
    return RangePartitionedTable(
        spark,
        f"{output_dir}/supplier_flags",
        _SUPPLIER_FLAGS_SCHEMA,
        ["supplier_id"],
        segment_rows,
    )


def stream_supplier_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    segment_rows: int = SEGMENT_ROWS,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update and return each known supplier's delay rate and risk flag. Shipments are deduplicated.

    Existing flags are not recomputed when ``rules`` change; use a new ``output_dir`` in that case.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream_supplier_flags")
    flags_table = get_supplier_flags_table(spark, output_dir, segment_rows)

    def enrich_totals(totals: DataFrame) -> DataFrame:
        delayed = F.col("delayed")
        total = F.col("total_shipments")
        flag = supplier_risk_flag(100 * delayed / total, *rules.flag_limits)
        return totals.join(
            read_table(spark, data_dir, "suppliers"), "supplier_id"
        ).withColumns(
            {"delay_rate_pct": percent_half_up(delayed, total), "risk_flag": flag}
        )

    def process_batch(shipments: DataFrame, batch_id: int) -> None:
        agg_exprs = F.count("*").alias("total_shipments"), late_count().alias("delayed")
        add_to_totals(
            flags_table,
            shipments.groupBy("supplier_id").agg(*agg_exprs),
            batch_id,
            enrich_totals,
        )

    stream = read_table_stream(spark, data_dir, "shipments", pacing).select(
        "shipment_id", "supplier_id", "is_delayed"
    )
    run_deduplicated_stream(stream, process_batch, output_dir, pacing)
    return flags_table.read()


SUPPLIER_FLAGS_SQL = f"""
    SELECT supplier_id, supplier_name, count(*) AS total_shipments, {DELAYED_COUNT_SQL} AS delayed,
        {ratio_half_up_sql("100 * delayed", "total_shipments")} AS delay_rate_pct,
        {risk_flag("delayed", "total_shipments")} AS risk_flag
    FROM (SELECT DISTINCT * FROM shipments) JOIN suppliers USING (supplier_id) GROUP BY 1, 2"""
