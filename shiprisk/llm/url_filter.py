"""Match URLs against nested allow and block rules, using a sort-merge range join that broadcasts neither side.

Reversing the labels of ``www.example.net`` gives the join key ``net.example.www.``. The keys of a host and all its
subdomains then share a prefix, so they form an interval in sort order, and any two rules' intervals are either nested
or disjoint. URLs are range-partitioned by key, each rule is replicated to the ranges that its interval overlaps, and a
single pass over each sorted range tracks the active rules on a stack.
"""

import math
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.execution import prepare_workers
from shiprisk.llm.expressions import coalesce_empty
from shiprisk.session import get_shuffle_partitions
from shiprisk.sources.tables import create_local_df

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a key gives an exclusive upper bound for keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_SAMPLES_PER_RANGE = 50


@dataclass
class _HostRules:
    """The rule verdicts, by path prefix, for a host whose interval contains the current key of the scan."""

    key: bytes
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting_rules(self, path: str) -> Iterator[tuple[str, str]]:
        prefixes = (path[:length] for length in self.path_lengths)
        return (
            (self.host + prefix, self.verdicts[prefix])
            for prefix in prefixes
            if prefix in self.verdicts
        )


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for :func:`apply_url_rules` from a small set of (host, path, verdict) tuples."""
    return create_local_df(spark, rules, "host string, path string, verdict string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` per row of ``pages`` (``page_id``, ``url``).

    The host follows the first ``://`` and is lowercased (ASCII only); the path ends before ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``.

    A row of ``rules`` (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest match by combined host and path length applies, with ties broken by the longer host. If
    no rule matches, ``rule`` is null and the verdict is ``default``. Rules without a host or a verdict are ignored, and
    a rule without a path matches every path. Block takes precedence if a rule is listed as both allow and block.

    Duplicate pages and pages with a null id are all evaluated, and empty input gives empty output. Other columns are
    dropped. Skewed hosts are salted across several ranges; a task holds only the rules of one host and its parent
    domains at a time.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    urls = pages.select(
        F.col("page_id").cast("long"),
        _ascii_lower(
            F.regexp_extract(coalesce_empty("url"), _HOST_AND_PATH_PATTERN, 1)
        ).alias("host"),
        F.regexp_extract(coalesce_empty("url"), _HOST_AND_PATH_PATTERN, 2).alias(
            "path"
        ),
    ).withColumns({"key": _host_key("host"), "salt": F.xxhash64("page_id", "path")})
    rules = (
        rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            coalesce_empty("path").alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", _host_key("host"))
    )
    bounds = _sample_range_bounds(urls, 4 * get_shuffle_partitions(spark))

    @F.arrow_udf("int")
    def assign_range(keys: pa.Array, salts: pa.Array) -> pa.Array:
        salted_keys = zip(keys.to_pylist(), salts.to_pylist(), strict=True)
        return pa.array(
            [bisect_right(bounds, salted_key) for salted_key in salted_keys], pa.int32()
        )

    @F.arrow_udf("array<int>")
    def find_overlapping_ranges(keys: pa.Array) -> pa.Array:
        spans = (
            (
                bisect_left(bounds, (key,)),
                bisect_left(bounds, (key + _UPPER_BOUND_SENTINEL,)),
            )
            for key in keys.to_pylist()
        )
        return pa.array(
            [list(range(first, last + 1)) for first, last in spans],
            pa.list_(pa.int32()),
        )

    return (
        urls.withColumn("range", assign_range("key", "salt"))
        .drop("salt")
        .unionByName(
            rules.withColumn("range", F.explode(find_overlapping_ranges("key"))),
            allowMissingColumns=True,
        )
        .repartition("range")
        .sortWithinPartitions("key", F.col("verdict").isNull())
        .mapInArrow(
            lambda batches: _match_sorted_urls(batches, default),
            "page_id bigint, host string, path string, rule string, verdict string",
        )
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host_col: str) -> Column:
    return F.concat(
        F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit(".")
    ).cast("binary")


def _sample_range_bounds(urls: DataFrame, num_ranges: int) -> list[tuple[bytes, int]]:
    """Sample (key, salt) bounds for roughly equal URL ranges. They affect only load balancing, not the verdicts."""
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    stride = max(1, math.ceil(urls.count() / sample_size))
    sample = urls.select("key", "salt").sample(1 / stride, seed=0).collect()
    salted_keys = sorted((bytes(key), salt) for key, salt in sample)
    step = max(1, math.ceil(len(salted_keys) / num_ranges))
    return salted_keys[step::step]


def _match_sorted_urls(
    batches: Iterator[pa.RecordBatch], default: str
) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in one pass. Rows must be sorted by key, with each key's rules before its URLs."""
    stack: list[_HostRules] = []
    for batch in batches:
        best_matches = []
        rows = zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict")),
            strict=True
        )
        for key, host, path, verdict in rows:
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (
                    rule
                    for host_rules in reversed(stack)
                    for rule in host_rules.fitting_rules(path)
                )
                best_matches.append(
                    max(matches, key=lambda rule: len(rule[0]), default=(None, default))
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key, host))
            stack[-1].add(path, verdict)
        yield (
            batch.filter(batch["verdict"].is_null())
            .select(["page_id", "host", "path"])
            .append_column(
                "rule", pa.array([rule for rule, _ in best_matches], pa.string())
            )
            .append_column(
                "verdict",
                pa.array([verdict for _, verdict in best_matches], pa.string()),
            )
        )
