"""Streaming aggregations over the shipment change feed: value-at-risk totals and windowed delay counts per route."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from shiprisk.functions.outcomes import is_labelled, late_count
from shiprisk.operators.changes import (
    CANCEL,
    exposure_by_mode,
    filter_active_shipments,
    negate_totals,
)
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.schemas import MONEY_TOTAL_TYPE, build_schema
from shiprisk.sources.scratch import resolve_output_dir
from shiprisk.sources.tables import read_table
from shiprisk.sql_fragments import DELAYED_COUNT_SQL, APPLY_SHIPMENT_UPDATES_SQL
from shiprisk.stores.batches import BatchTable
from shiprisk.stores.shipments import ShipmentStore
from shiprisk.stores.totals import add_to_totals
from shiprisk.stores.versioned import SEGMENT_ROWS, VersionedTable
from shiprisk.streaming.runner import (
    AVAILABLE_NOW,
    Pacing,
    run_stream,
    run_deduplicated_stream,
    read_table_stream,
)

# Duration and slide interval of the delay report windows, which are aligned to midnight UTC.
WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

# Allowed lateness: reports that arrive later than this are too stale for detecting a disruption.
MAX_REPORT_LAG = timedelta(hours=48)

_EXPOSURE_COLUMNS = (
    "shipment_id",
    "transport_mode",
    "order_value",
    "delay_days",
    "is_delayed",
)

_EXPOSURE_SCHEMA = build_schema(
    transport_mode=StringType(),
    total=LongType(),
    delayed=LongType(),
    value_at_risk=MONEY_TOTAL_TYPE,
    holding_cost=LongType(),
)

_ROUTE_WINDOWS_SCHEMA = build_schema(
    route_id=LongType(),
    window_start=TimestampType(),
    reports=LongType(),
    delay_reports=LongType(),
)


def get_value_at_risk_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the :func:`stream_value_at_risk` output table. Modes with no remaining shipments keep a row of zeros."""
    return VersionedTable(
        spark, f"{output_dir}/value_at_risk", _EXPOSURE_SCHEMA, ["transport_mode"]
    )


def stream_value_at_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    segment_rows: int = SEGMENT_ROWS,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update and return delay counts, value at risk and holding cost per transport mode.

    The first run bootstraps from the shipment export. A narrow state table tracks each shipment's latest contribution,
    so corrections and cancellations retract the old values from the totals, and stale changes are ignored.
    Existing costs are not recomputed when ``rules`` change; use a new ``output_dir`` in that case.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream_value_at_risk")
    store = ShipmentStore(
        spark, f"{output_dir}/shipments", _EXPOSURE_COLUMNS, segment_rows
    )
    totals_table = get_value_at_risk_table(spark, output_dir)
    compute_exposure = partial(exposure_by_mode, cost_per_day=rules.cost_per_day)
    store.initialise(lambda: read_table(spark, data_dir, "shipments"))
    add_to_totals(totals_table, compute_exposure(store.shipments()), version=0)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        states = store.pending(updates)
        if states is None:
            return
        retractions = negate_totals(
            compute_exposure(store.replaced_by(states)), totals_table.keys
        )
        # Commit the totals first: once the store is updated, a replay can no longer compute the retractions.
        add_to_totals(
            totals_table,
            compute_exposure(filter_active_shipments(states)).union(retractions),
            version=batch_id + 1,
        )
        store.apply(states)

    feed = read_table_stream(spark, data_dir, "shipment_updates", pacing)
    run_stream(
        feed.select("update_id", "change_type", "changed_at", *_EXPOSURE_COLUMNS),
        process_batch,
        output_dir,
        pacing,
    )
    return totals_table.read().filter(F.col("total") > 0)


VALUE_AT_RISK_SQL = f"""
    SELECT transport_mode, count(*) AS total, {DELAYED_COUNT_SQL} AS delayed,
        coalesce(sum(order_value) FILTER (is_delayed = 1), 0)::DECIMAL(22, 2) AS value_at_risk,
        coalesce(50 * sum(delay_days) FILTER (is_delayed = 1), 0)::BIGINT AS holding_cost
    FROM ({APPLY_SHIPMENT_UPDATES_SQL}) GROUP BY ALL"""


def get_route_windows_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the :func:`stream_route_delay_windows` output table, partitioned by week to avoid rewriting old data."""
    week = F.floor(F.unix_seconds("window_start") / timedelta(weeks=1).total_seconds())
    return VersionedTable(
        spark,
        f"{output_dir}/route_windows",
        _ROUTE_WINDOWS_SCHEMA,
        ["route_id", "window_start"],
        week,
    )


def stream_route_delay_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Count outcome reports and delay reports per route over sliding 24-hour windows, and return the counts.

    Updates are deduplicated. Those received more than 48 hours after the change go to ``output_dir/too_late``.
    Lateness is computed from each update's ``changed_at`` and ``received_at`` rather than from a watermark, which would
    make the counts depend on arrival order.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream_route_delay_windows")
    reports = (
        read_table_stream(spark, data_dir, "shipment_updates", pacing)
        .filter(
            (F.col("change_type") != CANCEL)
            & F.col("route_id").isNotNull()
            & is_labelled()
        )
        .select(
            "update_id",
            "shipment_id",
            "route_id",
            "changed_at",
            "received_at",
            "is_delayed",
        )
    )
    windows_table = get_route_windows_table(spark, output_dir)
    late_reports_table = BatchTable(spark, f"{output_dir}/too_late", reports.schema)
    lag_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    exceeds_max_lag = lag_micros > MAX_REPORT_LAG // timedelta(microseconds=1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_reports_table.append(batch_df.filter(exceeds_max_lag), batch_id)
        counts = (
            batch_df.filter(~exceeds_max_lag)
            .withColumn("window", F.window("changed_at", WINDOW_LENGTH, WINDOW_SLIDE))
            .groupBy("route_id", F.col("window.start").alias("window_start"))
            .agg(F.count("*").alias("reports"), late_count().alias("delay_reports"))
        )
        add_to_totals(windows_table, counts, batch_id)

    run_deduplicated_stream(reports, process_batch, output_dir, pacing)
    return windows_table.read()


ROUTE_DELAY_WINDOWS_SQL = f"""
    SELECT route_id, make_timestamp(21600000000 * (floor(epoch(changed_at) / 21600)::BIGINT - back)) AS window_start,
        count(*) AS reports, {DELAYED_COUNT_SQL} AS delay_reports
    FROM (SELECT DISTINCT *, unnest(range(4)) AS back FROM shipment_updates)
    WHERE change_type <> 'cancel' AND route_id IS NOT NULL AND is_delayed IN (0, 1)
        AND epoch_us(received_at) - epoch_us(changed_at) <= 48 * 3600 * 1000000::BIGINT
    GROUP BY ALL"""
