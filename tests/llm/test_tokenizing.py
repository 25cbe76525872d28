"""Test token counts and byte-level BPE against each vocabulary's reference tokenizer library."""

import base64
import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shiprisk.llm import queries
from shiprisk.llm.arrays import as_bytes
from shiprisk.llm.byte_bpe import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    RankVocabulary,
    decode_ids,
    encode_texts,
)
from shiprisk.llm.token_cache import (
    CACHE_MISS,
    PreTokenTable,
    TokenCache,
    build_table_keys,
)
from shiprisk.llm.token_counts import count_tokens, build_token_count_table
from shiprisk.llm.vocabularies import load_vocabulary, resolve_tokenizer_path
from shiprisk.sources.tables import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_records,
    get_physical_plan,
    read_texts_by_id,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows

RANKS = queries.BYTE_LEVEL_RANKS
PIECES = queries.COUNTING_TOKENIZER
TEXT_STRATEGY = st.text(
    st.sampled_from("  \n\r\t'▁stea.1")
    | st.characters(codec="utf-8", exclude_categories=["Cn"])
)


def load_reference_encoder(name):
    path = resolve_tokenizer_path(name)
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    if path.suffix == ".json":
        tokenizer = Tokenizer.from_file(str(path))
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def to_byte_strings(values):
    return as_bytes(pa.array(values, pa.binary()))


@pytest.mark.parametrize(
    "name",
    [PIECES, RANKS, "word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"],
)
def test_encoding_matches_reference_library(name):
    path = resolve_tokenizer_path(name)
    reference_encode = load_reference_encoder(name)
    vocabulary = (
        RankVocabulary(path) if path.suffix == ".tiktoken" else load_vocabulary(path)
    )

    def check(texts):
        assert vocabulary.encode(to_byte_strings(texts)).to_pylist() == [
            reference_encode(text or "") for text in texts
        ]

    check(EDGE_CASE_TEXTS)
    check([""])
    settings(max_examples=150, deadline=None, database=None, derandomize=True)(
        given(st.lists(TEXT_STRATEGY))(check)
    )()


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_merge_based_bpe_for_random_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        "".join(letters)
        for length in (2, 3, 4, 5)
        for letters in product("ab", repeat=length)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*map(chr, range(256)), *rng.sample(multibyte_tokens, 35)]
        )
    }
    byte_ranks = {token.encode("latin-1"): rank for token, rank in ranks.items()}
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=byte_ranks, special_tokens={}
    )
    encoder = BacktrackingEncoder(ranks)
    for _ in range(200):
        piece = "".join(rng.choices("ab", k=rng.randrange(40)))
        assert encoder.encode(piece) == reference_encoder.encode_ordinary(piece)


def test_pre_token_table_matches_exact_bytes_and_skips_long_keys():
    stored_keys = [
        b"",
        b"\x00",
        b"\x00\x00",
        b"a",
        b"x" * 23,
        b"x" * 22 + b"y",
        *(b"%d" % n for n in range(60)),
    ]
    table = PreTokenTable(90)
    table.put(
        build_table_keys(to_byte_strings([*stored_keys, b"x" * 24])),
        np.arange(len(stored_keys) + 1),
    )
    actual = table.get(
        build_table_keys(to_byte_strings([*stored_keys, b"x" * 24, b"a\x00", b"60"]))
    )
    assert actual.tolist() == [
        *range(len(stored_keys)),
        CACHE_MISS,
        CACHE_MISS,
        CACHE_MISS,
    ]


def test_cache_encodes_only_misses_and_stays_correct_on_overflow():
    cache_misses, cache = [], TokenCache(slots=16)

    def encoder(pre_tokens):
        cache_misses.extend(pre_tokens)
        return [list(pre_token) for pre_token in pre_tokens]

    for batch in (
        [b"ab", b"c"],
        [b"c", b"", b"ab"],
        [b"%d" % n for n in range(50)],
        [b"7", b"c"],
    ):
        assert cache.encode(to_byte_strings(batch), encoder).to_pylist() == [
            list(pre_token) for pre_token in batch
        ]
    assert (cache_misses.count(b"ab"), cache_misses.count(b"c")) == (1, 2)


def test_broadcast_table_contains_most_frequent_pre_tokens(spark):
    vocabulary = spark.sparkContext.broadcast(
        load_vocabulary(resolve_tokenizer_path(PIECES))
    )
    table = build_token_count_table(
        documents(spark, [(1, "the kelimo the kelimo rare the")]), vocabulary, 2
    )
    expected = [1, len(load_reference_encoder(PIECES)("kelimo")), CACHE_MISS]
    assert (
        table.get(
            build_table_keys(to_byte_strings([" the", " kelimo", " rare"]))
        ).tolist()
        == expected
    )


def test_broadcast_table_is_built_from_all_documents(spark):
    vocabulary = spark.sparkContext.broadcast(
        load_vocabulary(resolve_tokenizer_path(PIECES))
    )
    repeated_words = {n: f"kelimo{n}" for n in range(0, 20_000, 1000)}
    records = [
        (n, " ".join([repeated_words[n]] * 5) if n in repeated_words else f"once{n}")
        for n in range(20_000)
    ]
    table = build_token_count_table(documents(spark, records), vocabulary, 20)
    encode = load_reference_encoder(PIECES)
    actual = table.get(
        build_table_keys(
            to_byte_strings([f" {word}" for word in repeated_words.values()])
        )
    )
    assert actual.tolist() == [len(encode(word)) for word in repeated_words.values()]


def test_broadcast_table_ranks_by_global_not_per_partition_frequency(spark):
    vocabulary = spark.sparkContext.broadcast(
        load_vocabulary(resolve_tokenizer_path(PIECES))
    )
    docs = spark.range(4, numPartitions=4).selectExpr(
        "repeat('kelimo' || id || ' ', 3) || 'the the' AS text"
    )
    table = build_token_count_table(docs, vocabulary, 1)
    assert table.get(
        build_table_keys(to_byte_strings([" the", " kelimo0"]))
    ).tolist() == [1, CACHE_MISS]


@pytest.mark.parametrize(
    ("name", "table_entries"), [(PIECES, 0), (PIECES, 500), ("word_bpe_49k.json", 500)]
)
def test_edge_case_token_counts_are_independent_of_broadcast_table(
    spark, name, table_entries
):
    records = make_edge_case_records(LONG_TEXT)
    encode = load_reference_encoder(name)
    docs = add_conflicting_columns(documents(spark, records), "n_tokens", "length")
    counts_df = count_tokens(docs, resolve_tokenizer_path(name), table_entries)
    expected = [
        (n, len((text or "").encode()), len(encode(text or "")), "clash")
        for n, text in records
    ]
    assert_same_rows(
        rows(counts_df, "doc_id", "n_bytes", "n_tokens", "length"), expected
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_bpe_round_trips_edge_case_long_and_duplicate_rows(spark):
    records = make_edge_case_records(LONG_TEXT, "xq" * 40_000)
    encode = load_reference_encoder(RANKS)
    path = resolve_tokenizer_path(RANKS)
    docs = add_conflicting_columns(documents(spark, records), "token_ids", "decoded")
    expected = [(n, encode(text or ""), (text or "").encode()) for n, text in records]
    assert_same_rows(
        rows(
            decode_ids(encode_texts(docs, path), path), "doc_id", "token_ids", "decoded"
        ),
        expected,
    )


def test_out_of_vocabulary_ids_decode_to_null(spark):
    id_lists = [None, [], [64, None], [-1], [50_256], [64, 65]]
    decoded_df = decode_ids(
        create_local_df(spark, zip(id_lists), "token_ids array<int>"),
        resolve_tokenizer_path(RANKS),
    )
    assert [value for (value,) in rows(decoded_df.coalesce(1), "decoded")] == [
        None,
        b"",
        None,
        None,
        None,
        b"ab",
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    ranks_path = resolve_tokenizer_path(RANKS)
    assert (
        rows(count_tokens(empty_df, resolve_tokenizer_path(PIECES)))
        == rows(decode_ids(encode_texts(empty_df, ranks_path), ranks_path))
        == []
    )


def test_sample_corpus_reports_match_reference_encoders(spark, small_data):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = read_texts_by_id(small_data)
    encode_pieces = load_reference_encoder(PIECES)
    encode_bpe = load_reference_encoder(RANKS)
    expected_counts = [
        (
            n,
            len(text.encode()),
            len(encode_pieces(text)),
            len(encode_pieces(text)) > 4096,
        )
        for n, text in texts.items()
    ]
    expected_round_trips = [
        (
            n,
            len(encode_bpe(text)),
            sha256(",".join(map(str, encode_bpe(text)))),
            sha256(text),
        )
        for n, text in texts.items()
    ]
    assert_same_rows(rows(queries.token_counts(spark, small_data)), expected_counts)
    assert_same_rows(
        rows(queries.bpe_round_trip(spark, small_data)), expected_round_trips
    )
