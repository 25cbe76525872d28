"""Toxicity scoring with a classifier chain: one linear model per category, with earlier models' probabilities as inputs.

Each model is trained on *out-of-fold* probabilities from the earlier models. In-sample predictions are far more
confident than predictions on unseen text, so later models would otherwise give them too much weight.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shiprisk.llm.arrays import (
    WordBatch,
    mix64,
    lengths_to_offsets,
    pack_strings,
    sigmoid,
    sorted_distinct,
    make_text_udf,
)
from shiprisk.llm.execution import with_struct_fields
from shiprisk.llm.training_sample import SampleLimits, sample_distinct_documents
from shiprisk.sources.scratch import scratch_scope

# Common English words for four types of abuse. Used only to assign categories to texts already labelled toxic.
SEED_WORDS = {
    "obscenity": ("fuck", "fucking", "shit", "asshole", "bitch", "bastard"),
    "threat": ("kill", "murder", "stab", "shoot", "strangle"),
    "insult": ("idiot", "moron", "stupid", "dumb", "fool", "imbecile", "loser", "jerk"),
    "degradation": (
        "scum",
        "trash",
        "filth",
        "vermin",
        "subhuman",
        "worthless",
        "disgusting",
    ),
}

# Word prefixes of these lengths serve as language-independent stems.
_STEM_LENGTHS = range(4, 8)
_IS_ASCII_SEPARATOR = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
# A candidate term must occur in at least this many positive examples and pass a chi-square test at p < 0.001.
_MIN_POSITIVES, _MIN_CHI_SQUARE = 3, 10.83
# The L2 penalty on the weights of the intercept and earlier models, and the maximum step size per weight update.
_INPUT_L2, _MAX_STEP = 0.1, 2.0
_ENTRY_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class ChainSettings:
    """Training settings for a chain. Each model is an elastic-net logistic regression on all significant terms."""

    sample: SampleLimits = SampleLimits()
    folds: int = 5
    l1: float = 2.0
    l2: float = 0.2
    sweeps: int = 20


class _Occurrences(NamedTuple):
    """A sparse binary document-term matrix in COO format: the text at index ``texts[i]`` contains ``terms[i]``."""

    texts: np.ndarray
    terms: np.ndarray

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split the entries into one or more batches to limit the memory used by temporary arrays."""
        num_batches = len(self.terms) // _ENTRY_BATCH_SIZE + 1
        return zip(
            np.array_split(self.texts, num_batches),
            np.array_split(self.terms, num_batches),
            strict=True,
        )

    def holders(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each term's document frequency within ``text_mask``. Terms must be zero-based indices."""
        num_terms = self.terms.max(initial=-1) + 1
        return sum(
            np.bincount(terms[text_mask[texts]], minlength=num_terms)
            for texts, terms in self.blocks()
        )

    def among(self, vocabulary: np.ndarray) -> "_Occurrences":
        """Return the distinct entries for terms in ``vocabulary``, re-indexed and sorted by vocabulary position."""
        matches = []
        for texts, terms in self.blocks():
            indices = (
                pc.index_in(terms, value_set=pa.array(vocabulary))
                .fill_null(-1)
                .to_numpy()
            )
            matches.append(
                indices[indices >= 0].astype(np.int64) << 32 | texts[indices >= 0]
            )
        entries = sorted_distinct(np.concatenate(matches))
        return _Occurrences(entries & 0xFFFFFFFF, entries >> 32)


@dataclass(frozen=True)
class CategoryModel:
    """One category's model: term weights, plus input weights for the intercept and earlier models' probabilities."""

    terms: np.ndarray
    term_weights: np.ndarray
    input_weights: np.ndarray

    def probabilities(
        self, occurrences: _Occurrences, inputs: np.ndarray
    ) -> np.ndarray:
        """Predict the category's probability for each text."""
        texts, indices = occurrences.among(self.terms)
        return sigmoid(
            inputs @ self.input_weights
            + np.bincount(texts, self.term_weights[indices], len(inputs))
        )


ClassifierChain = dict[str, CategoryModel]


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] | None = None,
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit one model per 0/1 column of ``labels`` listed in ``categories``, in that order, on a bounded sample.

    For coarse labels, ``seed_words`` prepends finer categories to the chain. A sampled text is positive for one if it
    has any positive label and contains one of its seed words. The models learn other terms from these weak labels; the
    seed word lists are not used in scoring.

    Texts that differ only in case, punctuation or whitespace are deduplicated, keeping the union of their labels.
    Rows with a null label are excluded from training. A category with no positive examples always gets probability 0.
    """
    spark = docs.sparkSession
    is_positive = F.array_contains(F.array(*categories), 1)
    targets = {
        name: is_positive
        & F.arrays_overlap(F.split(F.lower("text"), r"\P{L}+"), F.lit(list(seeds)))
        for name, seeds in (seed_words or {}).items()
    } | {name: F.col(name) == 1 for name in categories}
    with scratch_scope(spark):
        digest = make_text_udf(spark, _word_digests, "binary")(
            F.make_valid_utf8("text")
        )
        sample = sample_distinct_documents(
            docs, labels, categories, settings.sample, digest
        ).select(
            "doc_id",
            F.pmod(F.xxhash64("text"), F.lit(settings.folds)).alias("fold"),
            make_text_udf(spark, _distinct_terms, "array<int>")(
                F.make_valid_utf8("text")
            ).alias("terms"),
            F.struct(*(target.alias(name) for name, target in targets.items())).alias(
                "targets"
            ),
        )
        chain = _fit_category_models(sample.toArrow().sort_by("doc_id"), settings)
    pa.default_memory_pool().release_unused()
    return chain


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``p_<category>`` for each model, their maximum as ``score``, and ``kept`` (``score < threshold``).

    Requires no shuffle. Features record only term presence, so abuse is not diluted in a long text. A null or empty
    text has no terms and gets the chain's base rates. Rows are scored independently, including duplicates and rows with
    a null id. Empty input gives empty output. Existing columns are preserved unless an output column has the same name.
    """
    output_cols = [f"p_{category}" for category in chain]

    def predict(texts: pa.Array) -> pa.Array:
        vocabulary = np.unique(
            np.concatenate([model.terms for model in chain.values()])
        )
        text_indices, term_indices = _extract_terms(texts).among(vocabulary)
        occurrences = _Occurrences(text_indices, vocabulary[term_indices])
        inputs = np.ones((len(texts), 1))
        for model in chain.values():
            inputs = np.column_stack([inputs, model.probabilities(occurrences, inputs)])
        return pa.StructArray.from_arrays(list(inputs.T[1:]), output_cols)

    predict_udf = make_text_udf(
        docs.sparkSession,
        predict,
        ", ".join(f"`{name}` double" for name in output_cols),
    )
    score = F.array_max(F.array(*output_cols))
    return with_struct_fields(docs, predict_udf(F.make_valid_utf8("text"))).withColumns(
        {"score": score, "kept": score < threshold}
    )


def _normalize_words(texts: pa.Array) -> WordBatch:
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts.view(pa.large_string())), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return WordBatch(cleaned.view(pa.large_binary()), _IS_ASCII_SEPARATOR.take)


def _word_digests(texts: pa.Array) -> pa.Array:
    """Return a 128-bit digest of each text's lowercased words, ignoring punctuation."""
    words = _normalize_words(texts)
    return pa.array(
        [
            xxh3_128_digest(text)
            for text in pack_strings(words.data, words.offsets).to_pylist()
        ],
        pa.binary(),
    )


def _extract_terms(texts: pa.Array) -> _Occurrences:
    """Return 32-bit hashes of each text's lowercased words and their stems, ignoring punctuation."""
    words = _normalize_words(texts)
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    heads = words.heads()
    lengths = words.ends - words.starts
    entries = [(text_ids, words.hashes())]
    for stem_length in _STEM_LENGTHS:
        longer_words = np.flatnonzero(lengths > stem_length)
        entries.append(
            (
                text_ids[longer_words],
                mix64(heads[longer_words] & ((1 << 8 * stem_length) - 1)),
            )
        )
    text_ids, hashes = map(np.concatenate, zip(*entries, strict=True))
    return _Occurrences(text_ids, hashes.astype(np.int32))


def _distinct_terms(texts: pa.Array) -> pa.Array:
    occurrences = _extract_terms(texts)
    entries = sorted_distinct(
        occurrences.texts << 32 | occurrences.terms.view(np.uint32)
    )
    counts = np.bincount(entries >> 32, minlength=len(texts))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts), entries.astype(np.int32)
    )


def _fit_category_models(sample: pa.Table, settings: ChainSettings) -> ClassifierChain:
    term_lists, targets = (
        sample[name].combine_chunks() for name in ("terms", "targets")
    )
    encoded = term_lists.flatten().dictionary_encode()
    pa.default_memory_pool().release_unused()
    texts = np.repeat(
        np.arange(len(sample), dtype=np.int32), term_lists.value_lengths().to_numpy()
    )
    occurrences = _Occurrences(texts, encoded.indices.to_numpy())
    hashes = encoded.dictionary.to_numpy()
    folds = sample["fold"].to_numpy()

    chain, inputs = {}, np.ones((len(sample), 1))
    for category in targets.type.names:
        target = targets.field(category).to_numpy(zero_copy_only=False)
        model = _fit_category_model(
            occurrences, inputs, target, np.ones(len(sample), bool), settings
        )
        chain[category] = CategoryModel(
            hashes[model.terms], model.term_weights, model.input_weights
        )
        if len(chain) < targets.type.num_fields:
            inputs = np.column_stack(
                [
                    inputs,
                    _predict_out_of_fold(occurrences, inputs, target, folds, settings),
                ]
            )
    return chain


def _predict_out_of_fold(
    occurrences: _Occurrences,
    inputs: np.ndarray,
    target: np.ndarray,
    folds: np.ndarray,
    settings: ChainSettings,
) -> np.ndarray:
    """Predict each text's probability with its fold held out from both term selection and training."""
    probabilities = np.zeros(len(target))
    for fold in np.unique(folds):
        model = _fit_category_model(
            occurrences, inputs, target, folds != fold, settings
        )
        probabilities[folds == fold] = model.probabilities(occurrences, inputs)[
            folds == fold
        ]
    return probabilities


def _fit_category_model(
    occurrences: _Occurrences,
    inputs: np.ndarray,
    target: np.ndarray,
    is_train: np.ndarray,
    settings: ChainSettings,
) -> CategoryModel:
    if not target[is_train].any():
        return CategoryModel(
            np.zeros(0, np.int32),
            np.zeros(0),
            np.array([-np.inf, *np.zeros(inputs.shape[1] - 1)]),
        )
    terms, log_ratios = _select_significant_terms(occurrences, target, is_train)
    texts, term_indices = occurrences.among(terms)
    examples = _Occurrences(
        (np.cumsum(is_train) - 1)[texts[is_train[texts]]], term_indices[is_train[texts]]
    )
    input_weights, term_weights = _run_coordinate_descent(
        inputs[is_train], examples, log_ratios, target[is_train], settings
    )
    return CategoryModel(
        terms[term_weights != 0], term_weights[term_weights != 0], input_weights
    )


def _select_significant_terms(
    occurrences: _Occurrences, target: np.ndarray, is_train: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the terms positively associated with the category in the training rows.

    Returns the terms in descending chi-square order, and their smoothed log-count ratios.
    """
    doc_freq = occurrences.holders(is_train)
    positives = occurrences.holders(is_train & target)
    rate = target[is_train].mean()
    excess = np.maximum(positives - rate * doc_freq, 0)
    chi_square = excess**2 / np.maximum(
        doc_freq * rate * (1 - rate) * (1 - doc_freq / is_train.sum()), 1e-9
    )
    candidates = np.flatnonzero(
        (positives >= _MIN_POSITIVES) & (chi_square >= _MIN_CHI_SQUARE)
    )
    terms = candidates[np.argsort(-chi_square[candidates], kind="stable")].astype(
        np.int32
    )
    return terms, np.log(
        (positives[terms] / rate + 1) / ((doc_freq - positives)[terms] / (1 - rate) + 1)
    )


def _run_coordinate_descent(
    inputs: np.ndarray,
    examples: _Occurrences,
    log_ratios: np.ndarray,
    target: np.ndarray,
    settings: ChainSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression by coordinate descent and return the input weights and term weights.

    Each term feature is scaled by its log-count ratio (Wang and Manning, 2012), so terms that are rare in negative
    examples are penalized least. Term weights are non-negative, and each iteration skips those that would stay at zero.
    """
    input_weights = np.zeros(inputs.shape[1])
    weights = np.zeros(len(log_ratios))
    margins = np.zeros(len(target))
    postings = np.split(
        examples.texts, np.searchsorted(examples.terms, np.arange(len(log_ratios)))
    )[1:]
    for _ in range(settings.sweeps):
        predicted = sigmoid(margins)
        hessian = (
            inputs.T * predicted * (1 - predicted)
        ) @ inputs + _INPUT_L2 * np.eye(len(input_weights))
        steps = np.linalg.solve(
            hessian, inputs.T @ (target - predicted) - _INPUT_L2 * input_weights
        )
        steps /= max(1, np.abs(steps).max() / _MAX_STEP)
        input_weights += steps
        margins += inputs @ steps

        residual_sums = np.bincount(
            examples.terms, (target - sigmoid(margins))[examples.texts], len(log_ratios)
        )
        for term in np.flatnonzero(
            (weights > 0) | (residual_sums * log_ratios > settings.l1)
        ):
            rows = postings[term]
            l1 = settings.l1 / log_ratios[term]
            l2 = settings.l2 / log_ratios[term] ** 2
            predicted = sigmoid(margins[rows])
            step = ((target[rows] - predicted).sum() - l1 - l2 * weights[term]) / (
                predicted @ (1 - predicted) + l2
            )
            step = min(max(step, -weights[term], -_MAX_STEP), _MAX_STEP)
            weights[term] += step
            margins[rows] += step
    return input_weights, weights
