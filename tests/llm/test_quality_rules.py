"""Test text statistics against a pure Python reference, and the likelihood ratio on synthetic low-quality text."""

import math
import re
from collections import Counter

import pytest

from shiprisk.llm import queries
from shiprisk.llm.quality_rules import (
    QualityThresholds,
    RatioModel,
    fit_ratio_model,
    evaluate_quality,
)
from shiprisk.llm.tables import read_corpus_table
from tests.llm.corpus import (
    LONG_TEXT,
    assert_matches_corpus_sql,
    documents,
    make_edge_case_records,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows

NEUTRAL_MODEL = RatioModel((0.0,) * 8, order=2)
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_for_edge_case_rows(spark):
    records = make_edge_case_records(
        LONG_TEXT, "a a a a", "a b c x a b c", "ab c d a bc d", "x y z " * 20_000
    )
    docs = add_conflicting_columns(
        documents(spark, records), "N_WORDS", "kept", "words"
    )
    result = evaluate_quality(docs, NEUTRAL_MODEL)
    assert result.columns == [
        "doc_id",
        *STATISTIC_COLUMNS,
        "log_ratio",
        "base_failed",
        "kept",
    ]
    assert_same_rows(
        rows(result, "doc_id", *STATISTIC_COLUMNS),
        [(n, *expected_statistics(text or "")) for n, text in records],
    )


def test_thresholds_are_inclusive(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        unique_words + ["again"] * 50,
        unique_words + ["again"] * 51,
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = evaluate_quality(
        docs, NEUTRAL_MODEL, QualityThresholds(min_log_ratio=0.0)
    ).orderBy("doc_id")
    assert rows(result, "base_failed", "kept") == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]


def test_score_is_mean_smoothed_log_ratio(spark):
    raw_docs = documents(spark, [(1, "a a a"), (2, "b"), (3, None)])
    model = fit_ratio_model(raw_docs, raw_docs.where("doc_id = 1"), smoothing=1.0)
    log_ratio_a = math.log(4 / (3 * 5 / 6 + 1))
    log_ratio_a_a = math.log(3 / (2 * 5 / 6 + 1))
    log_ratio_b = math.log(1 / (5 / 6 + 1))
    scores = [
        score
        for (score,) in rows(
            evaluate_quality(raw_docs, model).orderBy("doc_id"), "log_ratio"
        )
    ]
    assert scores == pytest.approx(
        [(3 * log_ratio_a + 2 * log_ratio_a_a) / 5, log_ratio_b, 0], abs=1e-4
    )


def test_model_is_neutral_when_trusted_or_raw_corpus_is_empty(spark):
    docs = documents(spark, [(1, generate_text(1, 60))])
    empty_docs = documents(spark, [])
    assert (
        set(fit_ratio_model(docs, empty_docs).log_ratios)
        == set(fit_ratio_model(empty_docs, docs).log_ratios)
        == {0.0}
    )
    assert evaluate_quality(empty_docs, NEUTRAL_MODEL).isEmpty()


def test_keeps_only_high_quality_sample_documents_without_python_udfs(
    spark, sample_data
):
    result = queries.quality_verdicts(spark, sample_data)
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(result))
    assert_matches_corpus_sql(result, sample_data, queries.TEXT_STATISTICS_SQL)
    labelled = result.join(
        read_corpus_table(spark, sample_data, "labels"), "doc_id"
    ).where("NOT base_failed")
    assert set(rows(labelled, "quality", "kept")) == {(1, True), (0, False)}
