"""Unpivot aggregated columns into rows, and fill in the keys missing from an aggregation."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column for ``select`` that yields one row per record. Values are columns or literals.

    This unpivots several aggregates in a single scan, whereas a union would scan once per output row.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def fill_missing_keys(
    df: DataFrame, by: Sequence[str], key: str, domain: Column
) -> DataFrame:
    """Return one row per ``by`` group and element of the ``domain`` array, with nulls where ``df`` has no such ``key``.

    ``df`` must have at most one row per group and key, so group size is bounded by the number of distinct keys.
    """
    value_columns = [name for name in df.columns if name not in (*by, key)]
    map_entry = F.when(F.col(key).isNotNull(), F.struct(key, F.struct(*value_columns)))
    return (
        df.groupBy(*by)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("_cells"))
        .withColumn(key, F.explode(domain))
        .withColumn("_cell", F.try_element_at("_cells", F.col(key)))
        .select(*by, key, "_cell.*")
    )
