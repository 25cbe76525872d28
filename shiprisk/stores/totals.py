"""Persistent aggregates, incrementally updated exactly once per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.stores.versioned import VersionedTable


def add_to_totals(
    table: VersionedTable,
    increments: DataFrame,
    version: int,
    add_derived_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Add ``increments`` (key columns plus additive measures) to the totals and commit the result as ``version``.

    ``add_derived_columns`` computes the table's remaining columns from the sums. Already committed versions are
    skipped, so replaying a micro-batch is idempotent.
    """
    if table.latest_version() >= version:
        return
    sums = [
        F.sum(name).alias(name) for name in increments.columns if name not in table.keys
    ]
    totals = (
        table.read_around(increments)
        .select(*increments.columns)
        .union(increments)
        .groupBy(*table.keys)
        .agg(*sums)
    )
    table.write(add_derived_columns(totals), version)
