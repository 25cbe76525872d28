"""Test that results are unchanged with the joins used when ids and locators are too large to broadcast."""

import pytest

import corpus_pipeline
from shiprisk.llm import queries
from tests.llm.corpus import documents, generate_text
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_same_rows,
    rows,
    session_settings,
)

ORIGINAL_DOCS = {n: generate_text(n, 1500 if n == 1 else 80) for n in range(20)}
# Simulate skew: over a third of all rows share the same text.
HOT_KEY_DUPLICATES = {n: ORIGINAL_DOCS[0] for n in range(100, 115)}


@pytest.mark.parametrize(
    ("apply", "added", "left_of_added"),
    [
        (corpus_pipeline.drop_copies, ORIGINAL_DOCS[2].replace(" ", "\n"), None),
        (corpus_pipeline.drop_near_copies, ORIGINAL_DOCS[1] + " postscript", None),
        (
            corpus_pipeline.cut_repeated_passages,
            f"{ORIGINAL_DOCS[2]} and its own end",
            "and its own end",
        ),
    ],
    ids=["exact copies", "near copies", "repeated passages"],
)
def test_deduplication_removes_hot_key_duplicates_and_keeps_originals(
    spark, small_data, apply, added, left_of_added
):
    docs = documents(spark, (ORIGINAL_DOCS | HOT_KEY_DUPLICATES | {200: added}).items())
    expected = ORIGINAL_DOCS | ({200: left_of_added} if left_of_added else {})
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert_same_rows(rows(apply(spark, docs, small_data)), list(expected.items()))


def test_quality_verdicts_are_independent_of_trusted_id_join_strategy(
    spark, small_data
):
    expected = rows(queries.quality_verdicts(spark, small_data))
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert_same_rows(rows(queries.quality_verdicts(spark, small_data)), expected)
