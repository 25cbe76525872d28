"""Exact ranks and running totals over groups that are too large for one task.

A window over a whole group sorts the group in a single task. Here the rows are range-partitioned into slices. Each
slice is summed independently, and only the slice totals, one row per slice, are accumulated across the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiprisk.functions.search import search_sorted
from shiprisk.session import get_shuffle_partitions
from shiprisk.sources.scratch import stage

SLICE_COLUMN = "_slice"
_SAMPLES_PER_SLICE = 100

SortKeys = Sequence[Column | str]


def slice_number(df: DataFrame, order_by: SortKeys) -> Column:
    """Return a slice index that range-partitions ``df`` by ``order_by`` into roughly equal, ascending slices.

    The boundaries are sampled once, at call time, so they adapt to clustered values. A row's slice then depends only on
    its own values, so the assignment needs no shuffle and is deterministic when a task is recomputed.
    """
    sort_key = F.struct(
        *(F.col(column) if isinstance(column, str) else column for column in order_by)
    )
    num_slices = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SLICE * num_slices / max(df.count(), 1))
    sampled_keys = df.select(sort_key.alias("key")).sample(fraction, seed=0)
    sorted_sample = sampled_keys.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    stride = F.ceil(F.size("keys") / num_slices)
    (bounds_json,) = sorted_sample.select(
        F.to_json(F.filter("keys", lambda _, index: index % stride == 0))
    ).first()
    return search_sorted(
        sort_key,
        F.from_json(F.lit(bounds_json), sorted_sample.schema["keys"].dataType),
        num_slices,
    )


def with_slice_number(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Add the :func:`slice_number` column. This scans ``df`` twice, so checkpoint it first if it is expensive."""
    return df.withColumn(SLICE_COLUMN, slice_number(df, order_by))


def sum_before(column: str, window: WindowSpec) -> Column:
    """Sum a non-null column over the rows that precede the current one in ``window``, giving 0 for the first row."""
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)


def running_totals(
    df: DataFrame, order_by: SortKeys, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute running totals within each ``by`` group, sorted ascending by ``order_by``.

    For each measure ``m`` this adds ``m_before`` (sum over the preceding rows), ``m_total`` (sum over the group) and
    ``m_next`` (value in the next row). Unused columns are pruned from the plan. ``order_by`` must have no ties, and
    neither measures nor ``by`` columns may be null.
    """
    sliced = with_slice_number(stage(df, "unordered", compact=True), [*by, *order_by])
    slice_keys = [*by, SLICE_COLUMN]
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    group_window = Window.partitionBy(*by)
    cross_slice_window = group_window.orderBy(SLICE_COLUMN)
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)

    agg_exprs, offset_exprs, output_exprs = [], [], []
    for m in measures:
        agg_exprs += [
            F.sum(m).alias(f"_{m}_sum"),
            F.min_by(m, sort_key).alias(f"_{m}_first"),
        ]
        offset_exprs += [
            sum_before(f"_{m}_sum", cross_slice_window).alias(f"_{m}_offset"),
            F.sum(f"_{m}_sum").over(group_window).alias(f"{m}_total"),
            F.lead(f"_{m}_first").over(cross_slice_window).alias(f"_{m}_after_slice"),
        ]
        output_exprs += [
            (F.col(f"_{m}_offset") + sum_before(m, slice_window)).alias(f"{m}_before"),
            F.col(f"{m}_total"),
            F.coalesce(F.lead(m).over(slice_window), f"_{m}_after_slice").alias(
                f"{m}_next"
            ),
        ]

    slice_offsets = (
        sliced.groupBy(*slice_keys).agg(*agg_exprs).select(*slice_keys, *offset_exprs)
    )
    return sliced.join(slice_offsets, slice_keys).select(*df.columns, *output_exprs)
