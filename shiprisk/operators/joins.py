"""Skew-aware joins between a fact table and a lookup table of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.outcomes import coalesce_zero
from shiprisk.session import get_shuffle_partitions
from shiprisk.sources.tables import can_broadcast, create_local_df

# Join keys are counted per hash bucket to bound the data collected and broadcast when planning the salting.
_NUM_KEY_BUCKETS = 1 << 16


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``facts.join(lookup, keys, how)``, handling skew in ``facts``. Supports inner, left, semi and anti joins.

    Spark broadcasts a lookup table within the broadcast threshold, so the facts are not shuffled. Otherwise, one scan
    of the join key columns detects hot keys. Their fact rows are salted across tasks in proportion to their row count,
    and only the corresponding lookup rows are replicated for each salt value.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if can_broadcast(lookup):
        return facts.join(lookup, keys, how)

    hot_buckets = _find_hot_buckets(facts, keys)
    # A row stays in its input partition when a lost task is recomputed, so the salt is stable across retries.
    salted_facts = _with_salt(
        facts, keys, hot_buckets, F.spark_partition_id() % F.col("_copies")
    )
    replicated_lookup = _with_salt(
        lookup, keys, hot_buckets, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def aggregate_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    by: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute ``facts.join(lookup, key).groupBy(by).agg(totals)``, where ``totals`` are counts or sums of fact columns.

    If the lookup table is too large to broadcast, the facts are pre-aggregated before the join. Only the partial
    aggregates are shuffled, which reduces a hot key to a few rows. In both cases, a total over no values is 0.
    """
    fact_group_columns = [name for name in by if name in facts.columns and name != key]
    lookup = lookup.select(key, *(name for name in by if name not in facts.columns))
    if not can_broadcast(lookup):
        facts = facts.groupBy(key, *fact_group_columns).agg(
            *(expr.alias(name) for name, expr in totals.items())
        )
        totals = {
            name: F.sum(name).cast(facts.schema[name].dataType) for name in totals
        }
    return (
        facts.join(lookup, key)
        .groupBy(*by)
        .agg(*(coalesce_zero(expr).alias(name) for name, expr in totals.items()))
    )


def _bucket(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_KEY_BUCKETS))


def _find_hot_buckets(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the key buckets larger than half an average shuffle partition, with the number of salts each needs."""
    spark = facts.sparkSession
    bucket_sizes = dict(facts.groupBy(_bucket(keys)).count().collect())
    threshold = sum(bucket_sizes.values()) / get_shuffle_partitions(spark) / 2
    hot_buckets = [
        (bucket, math.ceil(size / threshold))
        for bucket, size in bucket_sizes.items()
        if size > threshold
    ]
    return create_local_df(spark, hot_buckets, "_bucket bigint, _copies int")


def _with_salt(
    df: DataFrame, keys: list[str], hot_buckets: DataFrame, salt: Column
) -> DataFrame:
    return (
        df.withColumn("_bucket", _bucket(keys))
        .join(F.broadcast(hot_buckets), "_bucket", "left")
        .withColumn("_copies", F.coalesce("_copies", F.lit(1)))
        .select(*df.columns, salt.alias("_salt"))
    )
