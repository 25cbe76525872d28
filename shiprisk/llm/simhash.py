"""Near-duplicate detection by SimHash fingerprints, with candidates from Golay-code fuzzy hashing.

Fingerprints are deduplicated and bucketed by fuzzy key. Candidate pairs in each bucket are verified by Hamming distance
and grouped into connected components. There are no false negatives; see :mod:`shiprisk.llm.golay`.
"""

from collections.abc import Iterator
from itertools import combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shiprisk.llm.arrays import (
    WordBatch,
    lengths_to_offsets,
    concat_ranges,
    make_text_udf,
)
from shiprisk.llm.components import UnionFind, connected_components
from shiprisk.llm.execution import broadcast_if_small, materialize, prepare_workers
from shiprisk.llm.golay import covering_layouts, build_fuzzy_keys
from shiprisk.operators.joins import lookup_join
from shiprisk.session import get_shuffle_partitions
from shiprisk.sources.scratch import release_staged

_SEED = 42
_VOTE_BATCH_SIZE = 65_535
# Bucket sizes are estimated by sampling. A bucket at the size limit contributes about this many fingerprints.
_SAMPLES_PER_BUCKET = 16
_KEYED_FINGERPRINT_SCHEMA = "key bigint, fingerprint bigint"


def find_near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a bigint) and ``component_id``, the smallest id in the connected component.

    Text is ASCII-lowercased and split into shingles of ``shingle_words`` words; a shorter text forms a single shingle.
    A fingerprint bit is set if it is set in the XXH64 of more than half of the shingles, so ties give 0, and null,
    empty or blank text has fingerprint 0. Documents are linked if their Hamming distance is at most ``max_distance``.

    Returns one row per input row, including duplicates, and drops other columns. Long texts are not truncated. Rows
    with a null id are linked as usual but never supply the ``component_id``. ``max_bucket`` affects only performance.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession, lambda texts: fingerprints(texts, shingle_words), "bigint"
    )
    doc_fingerprints = materialize(
        docs.select("doc_id", fingerprint_udf("text").alias("fingerprint")),
        "fingerprints",
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    roots = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, max_bucket)
    )

    linked = distinct_fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint"
    )
    component_ids = materialize(
        linked.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "component-names",
    )
    linked_components = lookup_join(
        roots.toDF("fingerprint", "root"), component_ids, "root"
    )
    component_lookup = distinct_fingerprints.join(
        linked_components, "fingerprint", "left"
    ).select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    component_lookup = materialize(component_lookup, "fingerprint-components")
    release_staged(distinct_fingerprints, roots, component_ids)
    return lookup_join(doc_fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each component from :func:`find_near_duplicate_components`.

    If that row is duplicated, one copy is kept. Rows with a null id have no join key, so they are all kept.
    """
    components = find_near_duplicate_components(
        docs, shingle_words, max_distance
    ).filter(F.col("doc_id").isNotNull())
    dedup_status = components.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("copies"),
    )
    duplicates = materialize(
        dedup_status.filter("NOT stays OR copies > 1"), "near-duplicates"
    )
    retained_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if not repeated_ids.isEmpty():
        deduplicated = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        retained_docs = retained_docs.unionByName(deduplicated)
    return retained_docs.to(docs.schema)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    words = WordBatch(
        pc.ascii_lower(texts.view(pa.large_string())).view(pa.large_binary())
    )
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    spans = map(
        slice,
        words.starts[first_words].tolist(),
        words.ends[
            first_words + np.repeat(shingle_lengths - 1, shingle_counts)
        ].tolist(),
    )
    shingles = map(words.data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(first_words)
    )

    votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, (first, end) in zip(
        votes, pairwise(lengths_to_offsets(shingle_counts).tolist()), strict=True
    ):
        for start in range(first, end, _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : min(start + _VOTE_BATCH_SIZE, end)].view(np.uint8)
            )
            text_votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return pa.array(np.packbits(2 * votes > shingle_counts[:, None]).view(np.int64))


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return edges ``a``, ``b`` that give the same components as all fingerprint pairs within ``max_distance``.

    Large near-duplicate clusters cause bucket skew, so buckets larger than about ``max_bucket`` are re-keyed with
    :func:`_build_fine_keys`, which is also exact. Tasks emit spanning forests rather than all matching pairs.
    """
    spark = distinct_fingerprints.sparkSession
    layouts = covering_layouts(max_distance)
    prepare_workers(spark)

    def explode_fuzzy_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, key_fingerprints = build_fuzzy_keys(
                batch["fingerprint"].to_numpy(), layouts
            )
            yield pa.record_batch({"key": keys, "fingerprint": key_fingerprints})

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _verify_candidate_pairs(batch["members"], max_distance) for batch in batches
        )

    distinct_fingerprints = distinct_fingerprints.select("fingerprint")
    stride = max(1, max_bucket // _SAMPLES_PER_BUCKET)
    sampled = distinct_fingerprints.filter(
        F.pmod(F.hash("fingerprint"), F.lit(stride)) == 0
    ).mapInArrow(explode_fuzzy_keys, _KEYED_FINGERPRINT_SCHEMA)
    sample_counts = sampled.groupBy("key").count()
    hot_keys = materialize(
        sample_counts.filter(F.col("count") * stride > max_bucket).select("key"),
        "crowded-buckets",
    )

    # Each fingerprint explodes into many rows, so repartition the narrow inputs across all tasks first.
    keyed = distinct_fingerprints.repartition(
        get_shuffle_partitions(spark), "fingerprint"
    ).mapInArrow(explode_fuzzy_keys, _KEYED_FINGERPRINT_SCHEMA)
    if not hot_keys.isEmpty():
        skewed_fingerprints = lookup_join(keyed, hot_keys, "key", "left_semi").select(
            "fingerprint"
        )
        skewed_fingerprints = skewed_fingerprints.repartition(
            get_shuffle_partitions(spark), "fingerprint"
        ).distinct()
        keyed = lookup_join(keyed, hot_keys, "key", "left_anti").unionByName(
            _build_fine_keys(skewed_fingerprints, max_distance)
        )
    buckets = (
        keyed.groupBy("key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    return buckets.select("members").mapInArrow(verify_batches, "a bigint, b bigint")


def _build_fine_keys(skewed_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build a bucket key for every way to mask ``max_distance`` of a fingerprint's 16 hexadecimal digits.

    A distance of 3 gives 560 keys, but each bucket holds at most 4,096 fingerprints, so the cost stays linear.
    """
    digit_masks = [
        np.uint64(0xF << shift).astype(np.int64) for shift in range(0, 64, 4)
    ]
    masks = [
        int(sum(combination)) for combination in combinations(digit_masks, max_distance)
    ]
    key = F.xxhash64("mask", F.col("fingerprint").bitwiseOR(F.col("mask")))
    exploded_masks = F.explode(F.from_json(F.lit(str(masks)), "array<bigint>"))
    return skewed_fingerprints.withColumn("mask", exploded_masks).select(
        key.alias("key"), "fingerprint"
    )


def _verify_candidate_pairs(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of same-bucket pairs within ``max_distance``, comparing at offsets 1, 2 and so on."""
    values = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    forest = UnionFind(values)
    bits = values.view(np.uint64)
    indices = np.arange(len(values))
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    for offset in count(1):
        in_bucket = indices + offset < bucket_ends
        indices = indices[in_bucket]
        bucket_ends = bucket_ends[in_bucket]
        if not len(indices):
            break
        match_indices = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        forest.link(match_indices, match_indices + offset)
    is_non_root = forest.nodes != forest.roots
    return pa.record_batch(
        {"a": forest.nodes[is_non_root], "b": forest.roots[is_non_root]}
    )
