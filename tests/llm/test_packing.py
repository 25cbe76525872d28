"""Test that sequence packing preserves every token, respects the context window and needs little padding."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from shiprisk.llm import queries
from shiprisk.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from shiprisk.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    make_edge_case_records,
    generate_text,
    read_texts_by_id,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def expected_pieces(tokenizer_path, records, window):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for doc_id, text in records:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(token_ids), window):
            chunk = token_ids[start : start + window]
            yield doc_id, start, len(chunk), len(token_ids), chunk.tobytes()


def sequence_lengths(placements):
    """Yield each sequence's length from (sequence_id, offset, length) tuples, asserting its chunks are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*chunks, strict=True)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        yield sum(lengths)


@pytest.mark.parametrize("window", [1, 7, 16, 100])
def test_segment_tree_selects_best_fit_bin(window):
    lengths = sorted(
        random.Random(window).choices(range(1, window + 1), k=400), reverse=True
    )
    free_space = []
    for length, (bin_index, offset) in zip(
        lengths, pack_best_fit(lengths, window), strict=True
    ):
        if all(space < length for space in free_space):
            free_space.append(window)
        assert (
            free_space[bin_index]
            == window - offset
            == min(space for space in free_space if space >= length)
        )
        free_space[bin_index] -= length


def test_packs_edge_case_rows_across_groups_without_losing_tokens(spark, path):
    records = make_edge_case_records(
        LONG_TEXT, *(generate_text(n, n) for n in range(150))
    )
    docs = add_conflicting_columns(
        documents(spark, records), "group", "start", "length", "sequence_id"
    )
    chunks = rows(pack_documents(docs, path, end_id=2, window=500, group_bytes=200_000))
    assert_same_rows(
        [chunk[:5] for chunk in chunks], list(expected_pieces(path, records, 500))
    )
    lengths = list(sequence_lengths((*chunk[5:], chunk[2]) for chunk in chunks))
    assert max(lengths) == 500
    assert sum(lengths) > 0.99 * 500 * len(lengths)


def test_tie_breaking_is_independent_of_input_order(spark, path):
    records = [(n, "a " * (n % 3)) for n in range(40)]
    forward_df, reversed_df = (
        pack_documents(documents(spark, ordering), path, 2, 8)
        for ordering in (records, records[::-1])
    )
    assert_same_rows(rows(forward_df), rows(reversed_df))


def test_sequences_are_padded_unless_length_is_power_of_two(spark, path):
    chunks = pack_documents(
        documents(spark, enumerate(["a " * 8, "b " * 7, "c"])),
        path,
        end_id=2,
        window=12,
    )
    sequences = sorted(rows(assemble_sequences(chunks, pad_id=9, window=12)))
    assert [
        (*row[1:4], np.frombuffer(row[4], "<u4").tolist()) for row in sequences
    ] == [
        (11, [0, 2], [0, 9], [320] * 8 + [2, 322, 2, 9]),
        (8, [1], [0], [321] * 7 + [2]),
    ]


def test_empty_input_returns_no_chunks(spark, path):
    assert rows(pack_documents(documents(spark, []), path, end_id=2)) == []


def test_packs_sample_corpus_with_little_padding(spark, small_data, path):
    chunks = rows(queries.packed_pieces(spark, small_data))
    expected = expected_pieces(path, read_texts_by_id(small_data).items(), 4096)
    assert_same_rows(
        [chunk[:5] for chunk in chunks],
        [(*row[:3], zlib.crc32(row[4]), row[3]) for row in expected],
    )
    lengths = list(sequence_lengths((*chunk[5:], chunk[2]) for chunk in chunks))
    assert max(lengths) == 4096
    assert len(lengths) <= sum(lengths) // 4096 + 2
