"""Seed-and-extend substring deduplication: remove spans that also occur in an earlier document.

1. **Winnow.** In each window of ``min_words`` words, select the seed (a shorter word n-gram) with the smallest hash as
   the *anchor*. Identical windows have identical anchors, and adjacent windows usually share one.
2. **Join.** Pair each occurrence of an anchor with its first occurrence in the corpus, avoiding an all-pairs join.
   Contiguous pairs are merged into one alignment between two documents.
3. **Extend.** Compare each alignment byte by byte on both sides of its anchors. Each maximal match of at least
   ``min_words`` words is a repeated span.
4. **Resolve unmatched windows.** Two documents may share a window that only partly matches its anchor's first
   occurrence. Windows that fail to extend are therefore matched against each other, which makes the result exact.

Positions are byte offsets into the normalized (``spaced``) text, which has a single space around and between words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shiprisk.llm.arrays import (
    SPACE,
    WordBatch,
    as_bytes,
    iter_chunks,
    is_white_space,
    mix64,
    lengths_to_offsets,
    pack_strings,
    concat_ranges,
    make_text_udf,
    unpack_strings,
)
from shiprisk.llm.execution import (
    materialize,
    prepare_workers,
    unique_column_name,
    with_struct_fields,
)
from shiprisk.operators.joins import lookup_join
from shiprisk.sources.scratch import release_staged


def find_repeated_spans(
    docs: DataFrame, min_words: int = 13, seed_words: int = 7
) -> DataFrame:
    """Return the spans (``doc_id``, ``source_id``, ``start``, ``end``) that duplicate text in document ``source_id``.

    The spans cover exactly the windows of ``min_words`` words that also occur in a document with a smaller id; the
    source is the smallest such id. ``seed_words`` affects only performance: shorter seeds give fewer anchors but more
    spurious candidates. Repeats within a document or between duplicate rows are ignored, as are rows with a null id.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("A seed needs at least one word, and no more than a repeat.")
    prepare_workers(docs.sparkSession)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        "text", F.col("doc_id").cast("long")
    )

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_chunk, doc_ids in iter_chunks(*batch.columns):
                yield winnow(text_chunk, doc_ids, min_words, seed_words)

    alignments = _align_anchors(
        texts.mapInArrow(
            winnow_batches,
            "anchor bigint, doc_id bigint, at int, before int, after int",
        )
    )
    extensions = _extend_alignments(alignments, texts, min_words)
    unmatched_windows = extensions.filter(F.col("digest").isNotNull()).drop("source_id")
    sources = _find_source_docs(unmatched_windows, "digest")
    digest_matches = lookup_join(unmatched_windows, sources, "digest").filter(
        "source_id < doc_id"
    )
    spans = extensions.filter(F.col("digest").isNull()).unionByName(digest_matches)
    repeated_spans = materialize(
        _merge_overlaps(spans, "doc_id", "source_id"), "repeats"
    )
    release_staged(alignments, extensions, sources)
    return repeated_spans


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 13, seed_words: int = 7
) -> DataFrame:
    """Remove :func:`find_repeated_spans` matches from ``text``; add ``n_words`` (before removal) and ``n_removed``.

    Each word is removed with its trailing whitespace; other text is preserved. Repeats are detected on the original
    input only. Null, empty and short texts, and rows with a null id, are unchanged. Duplicate rows get the same result,
    long texts are not truncated, and empty input gives empty output. Columns named like an output are overwritten.
    """
    spans_column = unique_column_name(docs, "spans")
    repeated_spans = find_repeated_spans(docs, min_words, seed_words)
    spans_by_doc = repeated_spans.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias(spans_column)
    )
    remove_spans_udf = make_text_udf(
        docs.sparkSession,
        _remove_spans_batch,
        "rest binary, n_words bigint, n_removed bigint",
    )
    # As a plain column, the UDF would be re-evaluated by a filter on its counts, in a second Python worker per task.
    joined = with_struct_fields(
        docs.join(spans_by_doc, "doc_id", "left"),
        F.struct(remove_spans_udf("text", spans_column).alias(spans_column)),
    )
    result = F.col(spans_column)
    return joined.withColumns(
        {
            "text": F.coalesce(result["rest"].cast("string"), "text"),
            "n_words": result["n_words"],
            "n_removed": result["n_removed"],
        }
    ).drop(spans_column)


def winnow(
    texts: pa.Array, doc_ids: pa.Array, min_words: int, seed_words: int
) -> pa.RecordBatch:
    """Return each anchor's hash, document id and offset, and how many bytes its windows span before and after that."""
    words = WordBatch(texts)
    word_hashes = np.concatenate([words.hashes(), np.zeros(2 * min_words, np.uint64)])
    seed_hashes = np.zeros(len(words.starts) + min_words, np.uint64)
    for offset in range(seed_words):
        seed_hashes = (
            seed_hashes * 0x9E3779B97F4A7C15
            + word_hashes[offset : offset + len(seed_hashes)]
        )
    seed_hashes = mix64(seed_hashes)

    # Pack each seed's offset within the window into the low bits, so the minimum also encodes the argmin.
    seeds_per_window = min_words - seed_words + 1
    offset_mask = np.uint64((1 << seeds_per_window.bit_length()) - 1)
    masked_hashes = seed_hashes & ~offset_mask
    window_minima = masked_hashes[: len(words.starts)].copy()
    for offset in range(1, seeds_per_window):
        np.minimum(
            window_minima,
            masked_hashes[offset : offset + len(window_minima)] | offset,
            out=window_minima,
        )

    windows = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    window_anchors = windows + (window_minima[windows] & offset_mask).astype(np.int64)
    is_first = np.diff(window_anchors, prepend=-1) != 0
    is_last = np.diff(window_anchors, append=-1) != 0
    anchors = window_anchors[is_first]
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(anchors, words.bounds))
    )
    anchor_starts = words.starts[anchors]
    return pa.record_batch(
        {
            "anchor": seed_hashes[anchors].view(np.int64),
            "doc_id": doc_ids.take(text_indices),
            "at": (anchor_starts - words.offsets[text_indices]).astype(np.int32),
            "before": (anchor_starts - words.starts[windows[is_first]] + 1).astype(
                np.int32
            ),
            "after": (
                words.ends[windows[is_last] + min_words - 1] + 1 - anchor_starts
            ).astype(np.int32),
        }
    )


def _find_source_docs(
    occurrences: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return the smallest ``doc_id`` as ``source_id`` for each key that occurs in multiple documents."""
    id_ranges = occurrences.groupBy(key).agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"), *extra_aggs
    )
    return materialize(
        id_ranges.filter("source_id < last").drop("last"), "first-holders"
    )


def _align_anchors(anchors: DataFrame) -> DataFrame:
    """Return document spans whose anchors first occur in the same source, offset by ``shift`` bytes.

    The anchors are computed twice, which is cheaper than materializing them. Partial aggregation reduces a hot anchor
    to one row per task before the first shuffle. The second is a plain shuffle join, where AQE handles the skew.
    """
    first_occurrences = _find_source_docs(
        anchors, "anchor", F.min_by("at", "doc_id").alias("source_at")
    )
    seed_matches = anchors.join(first_occurrences, "anchor").select(
        "doc_id",
        "source_id",
        (F.col("source_at") - F.col("at")).alias("shift"),
        (F.col("at") - F.col("before")).alias("start"),
        (F.col("at") + F.col("after")).alias("end"),
    )
    non_self_matches = seed_matches.filter("source_id != doc_id OR shift != 0")
    alignments = materialize(
        _merge_overlaps(non_self_matches, "doc_id", "source_id", "shift"), "alignments"
    )
    release_staged(first_occurrences)
    return alignments


def _merge_overlaps(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge spans with the same keys that overlap by at least one word. A shared boundary space does not count."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.col("start") + 1 >= F.coalesce(previous_max_end, F.lit(0))
        )
        .withColumn("stretch", F.count_if("opens").over(window))
        .groupBy(*keys, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )


def _extend_alignments(
    alignments: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Return the matching spans within the alignments, plus unmatched windows with a ``digest`` of their words."""

    def normalize_whitespace(text_chunk: pa.Array) -> pa.Array:
        words = WordBatch(text_chunk)
        return pack_strings(words.data, words.offsets).cast(pa.binary())

    normalized = texts.select(
        "doc_id",
        make_text_udf(texts.sparkSession, normalize_whitespace, "binary")("text"),
    )
    # Force a sort-merge join: broadcasting the alignments would run both Python steps in one task, using two workers.
    # Executors keep idle workers alive and rotate through them, so later operators would hold tables and caches twice.
    normalized = normalized.toDF("text_id", "spaced").hint("merge")
    start = F.col("start")
    end = F.col("end")
    shift = F.col("shift")
    # Number of bytes by which the alignment extends before the start of its source.
    overhang = F.greatest(-(start + shift), F.lit(0))
    source_excerpt = F.substring(
        "spaced", start + shift + overhang + 1, end - start - overhang
    )

    # Pass only excerpts downstream. Both joins reuse the same shuffle of the texts.
    with_source = normalized.join(
        alignments, F.col("text_id") == F.col("source_id")
    ).select(
        "doc_id",
        "source_id",
        "start",
        "end",
        overhang.alias("overhang"),
        F.when(F.col("source_id") < F.col("doc_id"), source_excerpt)
        .otherwise(F.lit(b""))
        .alias("theirs"),
    )
    excerpts = normalized.join(with_source, F.col("text_id") == F.col("doc_id")).select(
        "doc_id",
        "source_id",
        "start",
        F.substring("spaced", start + 1, end - start).alias("own"),
        "theirs",
        "overhang",
    )

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in iter_chunks(batch["own"], batch):
                yield extend(chunk, min_words)

    schema = "doc_id bigint, source_id bigint, start int, end int, digest binary"
    return materialize(excerpts.mapInArrow(extend_batches, schema), "findings")


def extend(excerpts: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Compare each document excerpt (``own``), from byte ``overhang`` onward, with its source excerpt (``theirs``).

    Returns every match of at least ``min_words`` words, extended in both directions while whole words match. Windows
    not contained in a match are also returned, with a digest of their words.
    """
    (doc_bytes, offsets), (source_bytes, source_offsets) = (
        unpack_strings(as_bytes(excerpts[side])) for side in ("own", "theirs")
    )
    overhangs = excerpts["overhang"].to_numpy()
    overlap_lengths = np.minimum(
        np.diff(source_offsets), np.diff(offsets) - overhangs
    ).clip(0)
    overlap_indices = concat_ranges(offsets[:-1] + overhangs, overlap_lengths)
    is_mismatch = np.ones(len(doc_bytes), bool)
    is_mismatch[overlap_indices] = (
        doc_bytes[overlap_indices]
        != source_bytes[concat_ranges(source_offsets[:-1], overlap_lengths)]
    )

    mismatches = np.flatnonzero(is_mismatch)
    space_offsets = np.flatnonzero(doc_bytes == SPACE)
    space_bounds = np.searchsorted(space_offsets, offsets)
    window_counts = (np.diff(space_bounds) - min_words).clip(0)
    windows = concat_ranges(space_bounds[:-1], window_counts)
    row_indices = np.repeat(np.arange(len(excerpts)), window_counts)
    starts = space_offsets[windows]
    ends = space_offsets[windows + min_words] + 1
    match_mask = np.searchsorted(mismatches, starts) == np.searchsorted(
        mismatches, ends
    )

    extends_previous = (
        match_mask & np.roll(match_mask, 1) & (np.diff(row_indices, prepend=-1) == 0)
    )
    is_first = ~extends_previous
    is_last = ~np.roll(extends_previous, -1)
    row_indices = row_indices[is_first]
    starts = starts[is_first]
    ends = ends[is_last]
    match_mask = match_mask[is_first]
    data = doc_bytes.tobytes()
    doc_shifts = excerpts["start"].to_numpy()[row_indices] - offsets[row_indices]
    spans = zip(starts.tolist(), ends.tolist(), match_mask.tolist(), strict=True)
    digests = [
        None if is_match else xxh3_128_digest(data[start:end])
        for start, end, is_match in spans
    ]
    return pa.record_batch(
        {
            "doc_id": excerpts["doc_id"].take(row_indices),
            "source_id": excerpts["source_id"].take(row_indices),
            "start": (starts + doc_shifts).astype(np.int32),
            "end": (ends + doc_shifts).astype(np.int32),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    retained_texts = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for i, spans in enumerate(span_lists.to_pylist()):
        if spans:
            retained_texts[i], removed_counts[i] = _remove_spans(
                texts[i].as_py(), spans
            )
    columns = [
        pa.array(retained_texts, pa.binary()),
        WordBatch(texts).counts,
        removed_counts,
    ]
    return pa.StructArray.from_arrays(columns, ["rest", "n_words", "n_removed"])


def _remove_spans(text: bytes, spans: list[list[int]]) -> tuple[bytes, int]:
    """Return the text without the words in ``spans``, and the number of words removed."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(is_white_space(data), prepend=True, append=True))
        .reshape(-1, 2)
        .T
    )
    normalized_starts = lengths_to_offsets(ends - starts + 1)[:-1] + 1
    keep_word = np.ones(len(starts), bool)
    for first, end in np.searchsorted(normalized_starts, spans):
        keep_word[first:end] = False
    keep_byte = np.repeat(
        [True, *keep_word], np.diff(starts, prepend=0, append=len(data))
    )
    return data[keep_byte].tobytes(), len(keep_word) - keep_word.sum()
