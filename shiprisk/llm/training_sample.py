"""Bounded sampling of labelled documents for classifier training."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.execution import materialize
from shiprisk.llm.expressions import coalesce_empty
from shiprisk.sources.tables import create_local_df


@dataclass(frozen=True)
class SampleLimits:
    """The maximum document count and total text size, in UTF-8 bytes, of a training sample."""

    rows: int = 12_000
    text_bytes: int = 32 << 20


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], limits: SampleLimits
) -> DataFrame:
    """Return a deterministic sample within ``limits``, with ``doc_id``, ``text`` and the 0/1 ``label_cols``.

    Labels are selected in order of their hashed id, skipping texts that exceed the remaining byte budget. A label row
    is valid only if its id is non-null and all its labels are 0 or 1. Conflicting labels resolve to 1, and duplicate
    rows are dropped. The corpus is scanned once and not shuffled.
    """
    valid_labels = _filter_valid_labels(labels, label_cols)
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(*(F.max(name).cast("int").alias(name) for name in label_cols))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limits.rows)
    )
    texts = docs.select("doc_id", coalesce_empty("text").alias("text"))
    sample = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id").distinct(), "labelled-sample"
    )

    sizes = (
        sample.groupBy(F.xxhash64("doc_id"), "doc_id")
        .agg(F.sum(F.octet_length("text")))
        .collect()
    )
    selected_ids = []
    remaining_bytes = limits.text_bytes
    for _, doc_id, size in sorted(sizes):
        if size <= remaining_bytes:
            selected_ids.append([doc_id])
            remaining_bytes -= size
    return sample.join(
        F.broadcast(create_local_df(docs.sparkSession, selected_ids, "doc_id bigint")),
        "doc_id",
    )


def sample_distinct_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    limits: SampleLimits,
    digest: Column,
) -> DataFrame:
    """Return a :func:`labelled_sample` deduplicated by ``digest``, with a hash of the text as ``doc_id``.

    Deduplication runs first, so duplicates do not count towards ``limits``. Conflicting labels resolve to 1. This costs
    one extra scan of the corpus, of which only the ids and digests are shuffled.
    """
    texts = docs.select("doc_id", coalesce_empty("text").alias("text"))
    text_id = F.xxhash64("text")
    merged_labels = (
        texts.select(
            "doc_id",
            F.struct(digest.alias("digest"), text_id.alias("id")).alias("text"),
        )
        .join(
            _filter_valid_labels(labels, label_cols).select("doc_id", *label_cols),
            "doc_id",
        )
        .groupBy(F.col("text.digest").alias("text"))
        .agg(
            F.min("text.id").alias("doc_id"),
            *(F.max(name).alias(name) for name in label_cols),
        )
    )
    return labelled_sample(
        texts.withColumn("doc_id", text_id), merged_labels, label_cols, limits
    )


def _filter_valid_labels(labels: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    return labels.filter(
        F.forall(F.array(*label_cols), lambda label: label.isin(0, 1))
        & F.col("doc_id").isNotNull()
    )
