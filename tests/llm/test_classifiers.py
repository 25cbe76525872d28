"""Test the accuracy of the toxicity classifier chain and the quality classifier on held-out documents.

The toxic and low-quality texts are synthetic test data.
"""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiprisk.llm import queries, toxicity
from shiprisk.llm.quality_classifier import (
    ClassifierSettings,
    fit_classifier,
    score_quality,
)
from shiprisk.llm.tables import read_corpus_table
from shiprisk.llm.toxicity import (
    SEED_WORDS,
    ChainSettings,
    fit_classifier_chain,
    score_toxicity,
)
from shiprisk.llm.training_sample import SampleLimits, labelled_sample
from shiprisk.sources.tables import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    make_edge_case_records,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, compute_pairwise_auc, rows

INSULTS = ["Dimwit!", "nitwit,", "«numbskull»", "BLOCKHEAD"]
THREATS = ["clobber", "wallop.", "pummel"]
LOW_QUALITY_TRANSFORMS = [
    lambda words: " | ".join(words),
    lambda words: "$$ ".join(words).upper(),
    lambda words: " ".join(word for word in words[:4] for _ in range(20)),
]
FAST_SETTINGS = ClassifierSettings(bucket_bits=14, min_steps=600, shard_bytes=60_000)


def make_toxicity_text(doc_id):
    """Generate a text with insults for every fifth ID and threats for every seventh."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 60).split()
    for phrases, period in ((INSULTS, 5), (THREATS, 7)):
        for phrase in rng.sample(phrases, 2) if doc_id % period == 0 else []:
            words.insert(rng.randrange(60), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def chain(spark):
    label_rows = [
        (n, int(n % 5 == 0), int(n % 7 == 0), int(n % 5 == 0 or n % 7 == 0))
        for n in range(400)
    ]
    labels = create_local_df(
        spark, label_rows, "doc_id bigint, insult int, threat int, toxic int"
    )
    docs = documents(
        spark, [*((n, make_toxicity_text(n)) for n in range(399)), (399, None)]
    )
    return fit_classifier_chain(
        add_conflicting_columns(docs, "toxic", "fold"),
        labels,
        ["insult", "threat", "toxic"],
    )


def test_detects_each_toxicity_category_in_unseen_texts(spark, chain):
    scored = score_toxicity(
        documents(spark, [(n, make_toxicity_text(n)) for n in range(1000, 1200)]), chain
    )
    expected = [
        (n, n % 5 == 0, n % 7 == 0, n % 5 > 0 and n % 7 > 0) for n in range(1000, 1200)
    ]
    assert (
        rows(scored, "doc_id", F.col("p_insult") > 0.5, F.col("p_threat") > 0.5, "kept")
        == expected
    )


def test_chained_models_use_earlier_predictions_as_features(chain):
    assert [len(model.input_weights) for model in chain.values()] == [1, 2, 3]
    assert min(chain["toxic"].input_weights[1:]) > 1


def test_out_of_fold_predictions_do_not_leak_labels():
    doc_indices = np.arange(300, dtype=np.int32)
    occurrences = toxicity._Occurrences(doc_indices, doc_indices // 10)
    target = doc_indices < 30
    inputs = np.ones((300, 1))
    overfit_model = toxicity._fit_category_model(
        occurrences, inputs, target, np.ones(300, bool), ChainSettings()
    )
    assert overfit_model.probabilities(occurrences, inputs)[target].min() > 0.8
    assert (
        toxicity._predict_out_of_fold(
            occurrences, inputs, target, doc_indices // 10 % 5, ChainSettings()
        )[target].max()
        < 0.1
    )


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, chain):
    records = make_edge_case_records(LONG_TEXT, f"{LONG_TEXT} dimwit nitwit")
    scored = score_toxicity(
        add_conflicting_columns(documents(spark, records), "score", "p_toxic", "kept"),
        chain,
    )
    expected = [
        (doc_id, not (text or "").endswith("nitwit")) for doc_id, text in records
    ]
    assert_same_rows(rows(scored, "doc_id", "kept"), expected)
    assert rows(score_toxicity(documents(spark, []), chain)) == []


def test_missing_labels_give_zero_toxicity_and_neutral_quality(spark):
    docs = documents(spark, make_edge_case_records())
    labels = create_local_df(spark, [(1, None)], "doc_id bigint, toxic int")
    untrained_chain = fit_classifier_chain(docs, labels, seed_words=SEED_WORDS)
    assert set(rows(score_toxicity(docs, untrained_chain), "score", "kept")) == {
        (0, True)
    }
    assert set(
        rows(score_quality(docs, fit_classifier(docs, labels, "toxic")), "score")
    ) == {(0.5,)}


def test_held_out_toxicity_accuracy_on_large_corpus(spark, large_data):
    docs, labels = (
        read_corpus_table(spark, large_data, name) for name in ("documents", "labels")
    )
    fitted_chain = fit_classifier_chain(
        docs, labels.filter("doc_id % 4 > 0"), seed_words=SEED_WORDS
    )
    held_out = score_toxicity(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), fitted_chain
    )
    keep_rate_by_label = dict(
        rows(held_out.groupBy("toxic").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert keep_rate_by_label[0] > 0.99
    # 4% of these toxic texts contain no predictive terms, and many others contain only very rare ones.
    assert keep_rate_by_label[1] < 0.16


def test_held_out_toxicity_accuracy_with_heavily_duplicated_long_text(
    spark, large_data
):
    docs, labels = (
        read_corpus_table(spark, large_data, name) for name in ("documents", "labels")
    )
    labelled = docs.join(labels, "doc_id").select("doc_id", "text", "toxic")
    train_df = labelled.filter("doc_id % 4 > 0")
    longest_toxic_doc = (
        train_df.filter("toxic = 1").orderBy(F.length("text").desc(), "doc_id").first()
    )
    duplicates = spark.range(-(train_df.count() // 2), 0).select(
        "id", F.lit(longest_toxic_doc.text), F.lit(1)
    )
    skewed_df = train_df.union(duplicates)
    fitted_chain = fit_classifier_chain(
        skewed_df, skewed_df.drop("text"), seed_words=SEED_WORDS
    )
    held_out = score_toxicity(labelled.filter("doc_id % 4 = 0"), fitted_chain)
    keep_rate_by_label = dict(
        rows(held_out.groupBy("toxic").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert keep_rate_by_label[0] > 0.99
    assert keep_rate_by_label[1] < 0.16


def test_retains_rare_term_among_many_stronger_predictors():
    doc_indices = np.concatenate([np.repeat(np.arange(40), 3000), np.arange(40, 60)])
    terms = np.concatenate([np.tile(np.arange(3000), 40), np.full(20, 3000)]).astype(
        np.int32
    )
    occurrences = toxicity._Occurrences(doc_indices, terms)
    target = np.arange(400) < 60
    inputs = np.ones((400, 1))
    model = toxicity._fit_category_model(
        occurrences, inputs, target, np.ones(400, bool), ChainSettings()
    )
    assert np.array_equal(model.probabilities(occurrences, inputs) > 0.5, target)


@pytest.mark.parametrize(
    "bound", [SampleLimits(), SampleLimits(rows=101), SampleLimits(text_bytes=40_000)]
)
def test_deduplicates_normalized_texts_before_applying_sample_limits(spark, bound):
    originals = [(n, make_toxicity_text(n), int(n % 5 == 0)) for n in range(100)]
    duplicates = [
        (n, f"{'Quiet' if n % 2 else 'QUIET'}{' ' * n}harbour{'!' * (n % 3)}", 1)
        for n in range(100, 1100)
    ]
    labelled = create_local_df(
        spark, originals + duplicates, "doc_id bigint, text string, toxic int"
    )
    fitted_chain = fit_classifier_chain(
        labelled, labelled, settings=ChainSettings(sample=bound)
    )
    scored = score_toxicity(
        documents(spark, [(1, "quiet harbour"), (2, "dimwit nitwit")]), fitted_chain
    )
    assert rows(scored, "doc_id", "kept") == [(1, True), (2, False)]


def test_sample_respects_limits_and_skips_invalid_labels(spark):
    records = [(n, "x" * (1000 if n % 10 == 0 else 10)) for n in range(100)]
    label_rows = [
        *((n, n % 2) for n in range(50)),
        (1, 0),
        (None, 1),
        (60, None),
        (61, 2),
    ]
    docs = documents(spark, records * 2)
    labels = create_local_df(spark, label_rows, "doc_id bigint, label int")

    def collect_sample(*limits):
        return rows(labelled_sample(docs, labels, ["label"], SampleLimits(*limits)))

    assert_same_rows(
        collect_sample(1000, 999),
        [(n, text, n % 2) for n, text in records[:50] if n % 10],
    )
    assert len(collect_sample(7, 10**6)) == 7


def make_quality_text(doc_id):
    """Generate a text, applying a low-quality transform for every fourth ID."""
    words = generate_text(doc_id, 80).split()
    return (
        LOW_QUALITY_TRANSFORMS[doc_id % 3](words)
        if doc_id % 4 == 0
        else " ".join(words)
    )


@pytest.fixture(scope="module")
def training(spark):
    labels = create_local_df(
        spark, [(n, int(n % 4 > 0)) for n in range(300)], "doc_id bigint, quality int"
    )
    return (
        documents(
            spark, [*((n, make_quality_text(n)) for n in range(299)), (299, None)]
        ),
        labels,
    )


@pytest.fixture(scope="module")
def classifier(training):
    return fit_classifier(*training, settings=FAST_SETTINGS)


def test_detects_low_quality_in_unseen_texts(spark, classifier):
    scored = score_quality(
        documents(spark, [(n, make_quality_text(n)) for n in range(1000, 1200)]),
        classifier,
    )
    assert rows(scored, "doc_id", F.col("score") >= 0.7) == [
        (n, n % 4 > 0) for n in range(1000, 1200)
    ]


def test_fit_depends_on_seed_but_not_on_partitioning_or_duplicates(
    training, classifier
):
    docs, labels = training
    shuffled = add_conflicting_columns(docs.union(docs), "label", "shard").repartition(
        5
    )
    refitted = fit_classifier(shuffled, labels.union(labels), settings=FAST_SETTINGS)
    reseeded = fit_classifier(docs, labels, settings=replace(FAST_SETTINGS, seed=1))
    assert np.array_equal(refitted.model.embeddings, classifier.model.embeddings)
    assert not np.array_equal(reseeded.model.embeddings, classifier.model.embeddings)


def test_quality_score_depends_only_on_text_for_edge_case_rows(spark, classifier):
    records = make_edge_case_records(LONG_TEXT)
    scored = rows(
        score_quality(
            add_conflicting_columns(documents(spark, records), "score"), classifier
        )
    )
    score_by_text = {text: score for _, text, score in scored}
    assert scored == [(doc_id, text, score_by_text[text]) for doc_id, text in records]
    assert all(0 <= score <= 1 for score in score_by_text.values())
    assert score_by_text[None] == score_by_text[""] == score_by_text[" "]
    assert score_by_text[LONG_TEXT] > 0.7
    assert rows(score_quality(documents(spark, []), classifier)) == []


def test_quality_and_toxicity_query_accuracy_on_sample_corpus(spark, sample_data):
    labels = read_corpus_table(spark, sample_data, "labels")
    quality_scores = (
        queries.quality_scores(spark, sample_data)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    held_out = rows(quality_scores, "score", "quality", "predicted")
    assert compute_pairwise_auc([row[:2] for row in held_out]) > 0.98
    assert (
        np.mean(
            [
                label == predicted == (score >= 0.7)
                for score, label, predicted in held_out
            ]
        )
        > 0.95
    )
    toxicity_scores = queries.toxicity_scores(spark, sample_data).join(labels, "doc_id")
    assert compute_pairwise_auc(rows(toxicity_scores, "score", "toxic")) > 0.95
