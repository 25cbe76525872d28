"""Test seed-and-extend substring deduplication against a brute-force sliding-window reference."""

import random
from unittest.mock import patch

import pytest

from shiprisk.llm import queries, substring_dedup
from shiprisk.llm.substring_dedup import find_repeated_spans, remove_repeated_spans
from tests.llm.corpus import (
    LONG_TEXT,
    assert_matches_corpus_sql,
    documents,
    make_edge_case_records,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_same_rows,
    rows,
    session_settings,
)


def expected_retained_words(records, window_size):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in records]
    windows = [
        [
            b" ".join(words[pos : pos + window_size])
            for pos in range(len(words) - window_size + 1)
        ]
        for _, words in tokenized
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(tokenized, windows, strict=True):
        min_doc_ids.update(
            {
                window: min(doc_id, min_doc_ids.get(window, doc_id))
                for window in doc_windows
                if doc_id is not None
            }
        )
    for (doc_id, words), doc_windows in zip(tokenized, windows, strict=True):
        starts = [
            pos
            for pos, window in enumerate(doc_windows)
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed = {pos + offset for pos in starts for offset in range(window_size)}
        yield doc_id, len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def assert_matches_reference(docs, records, min_words=13, seed_words=7):
    actual = rows(
        remove_repeated_spans(docs, min_words, seed_words),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert_same_rows(
        [(*row[:3], (row[3] or "").encode().split()) for row in actual],
        list(expected_retained_words(records, min_words)),
    )


@pytest.mark.parametrize(("min_words", "seed_words"), [(13, 7), (9, 2), (8, 8)])
def test_matches_reference_when_most_seeds_are_false_positives(
    spark, min_words, seed_words
):
    rng = random.Random(min_words)
    # The last two words collide under the fast hash, so only the extension step can distinguish them.
    words = ["a", "ab", "éé", "beginning-1-and-ending", "beginning-2-and-ending"]
    weights = [12, 8, 1, 1, 1]
    ids = rng.sample(range(-50, 500), 200)
    records = [
        (doc_id, " ".join(rng.choices(words, weights, k=rng.randrange(120))))
        for doc_id in ids
    ]
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert_matches_reference(
            documents(spark, records), records, min_words, seed_words
        )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    passage = generate_text("passage", 60)
    short_passage = generate_text("twelve", 12)
    overlapping_texts = [
        f"{generate_text(n, n % 20)} {passage}\n{generate_text(-n, n % 7)}"
        for n in range(1, 60)
    ]
    texts = [
        f"x {short_passage} y",
        f"v {short_passage} w",
        f"{generate_text(0, 30)} " * 3,
        LONG_TEXT,
        f"new {LONG_TEXT[5000:]}",
        *overlapping_texts,
    ]
    records = [
        *make_edge_case_records(*texts),
        (900, passage),
        (900, passage),
        (None, passage),
        *[(901, generate_text("twice", 40))] * 2,
    ]
    docs = add_conflicting_columns(
        documents(spark, records), "spans", "start", "n_words", "source_id"
    )
    assert_matches_reference(docs, records)


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    docs = documents(
        spark, [(1, "p a b c d e q"), (2, " Intro:\n\na  b\tc d e\nEnd.\n"), (3, None)]
    )
    assert rows(find_repeated_spans(docs, 3, 2)) == [
        (2, 1, len(" Intro:"), len(" Intro: a b c d e "))
    ]
    deduped_df = remove_repeated_spans(add_conflicting_columns(docs, "spans"), 3, 2)
    assert sorted(rows(deduped_df)) == [
        (1, "p a b c d e q", "clash", 7, 0),
        (2, " Intro:\n\nEnd.\n", "clash", 7, 5),
        (3, None, "clash", 0, 0),
    ]


def python_steps_per_task(plan, above=0):
    """Return the maximum number of Python operators chained without an exchange in a physical plan."""
    chain_length = (
        0 if "Exchange" in plan.nodeName() else above + ("Arrow" in plan.nodeName())
    )
    children = plan.children()
    return max(
        [
            chain_length,
            *(
                python_steps_per_task(children.apply(n), chain_length)
                for n in range(children.size())
            ),
        ]
    )


def test_uses_one_python_worker_per_task_with_few_alignments(spark):
    docs = documents(spark, [(n, generate_text(n % 199, 30)) for n in range(200)])
    high_broadcast_threshold = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}
    )
    with high_broadcast_threshold, patch.object(
        substring_dedup, "materialize", wraps=substring_dedup.materialize
    ) as materialize_spy:
        assert rows(find_repeated_spans(docs), "doc_id", "source_id") == [(199, 0)]
        plans = [
            call.args[0]._jdf.queryExecution().executedPlan().initialPlan()
            for call in materialize_spy.call_args_list
        ]
    assert max(map(python_steps_per_task, plans)) == 1


def test_uses_one_python_worker_per_task_when_output_is_filtered(spark):
    docs = documents(spark, [(1, "a b c"), (2, "a b c"), (3, "a b c d")])
    filtered_df = remove_repeated_spans(docs, 3, 2).filter("n_removed < n_words")
    assert (
        python_steps_per_task(
            filtered_df._jdf.queryExecution().executedPlan().initialPlan()
        )
        == 1
    )
    assert sorted(rows(filtered_df)) == [(1, "a b c", 3, 0), (3, "d", 4, 3)]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_spans(documents(spark, []))) == []


def test_sample_corpus_matches_sql(spark, sample_data):
    assert_matches_corpus_sql(
        queries.removed_passages(spark, sample_data),
        sample_data,
        queries.REMOVED_PASSAGES_SQL,
    )
