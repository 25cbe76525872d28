"""Exact token counts without shuffling texts, using a two-tier lookup of each pre-token's token count.

The first tier is a broadcast hash table of frequent pre-tokens, so workers need not encode them. Misses fall back to
the per-worker cache and then the tokenizer. All counts come from the tokenizer, so the table's contents affect only
performance.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.arrays import as_bytes, iter_chunks, lengths_to_offsets, make_text_udf
from shiprisk.llm.execution import materialize, prepare_workers
from shiprisk.llm.expressions import coalesce_empty
from shiprisk.llm.token_cache import (
    CACHE_MISS,
    MAX_KEY_BYTES,
    PreTokenTable,
    build_table_keys,
)
from shiprisk.llm.vocabularies import TOKENIZER_CHUNK_BYTES, load_vocabulary
from shiprisk.sources.scratch import scratch_scope


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, table_entries: int = 1 << 17
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, using a ``.model`` or ``.json`` tokenizer with no special tokens added.

    The broadcast table takes 64 bytes for each of the ``table_entries`` most frequent pre-tokens in the corpus.
    Null or empty text has zero bytes and tokens, and long texts are not truncated. Rows are counted independently,
    including duplicates and rows with a null id, and empty input gives empty output. Other columns are preserved
    unless they share a name with an output column.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(load_vocabulary(tokenizer_path))
    count_table = spark.sparkContext.broadcast(
        build_token_count_table(docs, vocabulary, table_entries)
    )

    def count_text_tokens(texts: pa.Array) -> pa.Array:
        pre_tokens, bounds = vocabulary.value.split(texts)
        token_counts = count_table.value.get(build_table_keys(pre_tokens))
        miss_indices = np.flatnonzero(token_counts == CACHE_MISS)
        misses = pre_tokens.take(miss_indices).dictionary_encode()
        token_counts[miss_indices] = (
            vocabulary.value.encode_distinct(misses.dictionary)
            .value_lengths()
            .take(misses.indices)
        )
        return pa.array(np.diff(lengths_to_offsets(token_counts)[bounds]))

    token_count_udf = make_text_udf(
        spark, count_text_tokens, "bigint", TOKENIZER_CHUNK_BYTES
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(coalesce_empty("text")).cast("long"),
            "n_tokens": token_count_udf("text"),
        }
    )


def build_token_count_table(
    docs: DataFrame, vocabulary: Broadcast, max_entries: int
) -> PreTokenTable:
    """Build a token count lookup table for the most frequent pre-tokens, breaking ties by ascending byte order."""
    spark = docs.sparkSession

    def get_encoded_lengths(pre_tokens: pa.Array) -> pa.Array:
        return vocabulary.value.encode_distinct(pre_tokens).value_lengths()

    with scratch_scope(spark):
        frequencies = materialize(
            _count_pre_tokens(docs, vocabulary), "pre-token-totals"
        )
        encoded_length = make_text_udf(spark, get_encoded_lengths, "int")(
            "pre_token"
        ).alias("length")
        top_pre_tokens = (
            _select_most_frequent(frequencies, max_entries)
            .select("pre_token", encoded_length)
            .toArrow()
        )
    table = PreTokenTable(2 * len(top_pre_tokens) + 1)
    if len(top_pre_tokens):
        table.put(
            build_table_keys(as_bytes(top_pre_tokens["pre_token"].combine_chunks())),
            top_pre_tokens["length"].to_numpy(),
        )
    return table


def _count_pre_tokens(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Count the occurrences of each pre-token that is short enough to be a lookup key."""
    prepare_workers(docs.sparkSession)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (texts,) in iter_chunks(
                batch["text"], chunk_bytes=4 * TOKENIZER_CHUNK_BYTES
            ):
                pre_tokens, _ = vocabulary.value.split(texts)
                short_pre_tokens = pre_tokens.filter(
                    pc.less_equal(pc.binary_length(pre_tokens), MAX_KEY_BYTES)
                )
                yield pa.record_batch(
                    short_pre_tokens.value_counts().flatten(),
                    names=["pre_token", "total"],
                )

    partial_counts = docs.select("text").mapInArrow(
        compute_partial_counts, "pre_token binary, total bigint"
    )
    return partial_counts.groupBy("pre_token").agg(F.sum("total").alias("total"))


def _select_most_frequent(frequencies: DataFrame, max_entries: int) -> DataFrame:
    """Return the top ``max_entries`` rows by ``total``, finding the cutoff from a histogram to avoid a full sort."""
    cutoff, remaining = 0, max_entries
    for frequency, num_pre_tokens in sorted(
        frequencies.groupBy("total").count().collect(), reverse=True
    ):
        cutoff = frequency
        remaining = remaining - num_pre_tokens
        if remaining <= 0:
            break
    return (
        frequencies.filter(F.col("total") >= cutoff)
        .orderBy(F.desc("total"), "pre_token")
        .limit(max_entries)
    )
