"""A supervised text classifier based on subword embeddings.

Each word, word bigram and character n-gram is hashed to a learned embedding. The document embedding is their weighted
mean, with equal total weight per feature type so that the many character n-grams do not dominate the words. A two-class
softmax layer predicts the label. Training uses stochastic gradient descent (SGD) in NumPy: in each epoch, tasks train
on separate shards of the sample, and the resulting parameters are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.arrays import WordBatch, iter_chunks, mix64, sigmoid, make_text_udf
from shiprisk.llm.execution import prepare_workers
from shiprisk.llm.training_sample import SampleLimits, labelled_sample
from shiprisk.sources.scratch import scratch_scope

_NUM_CLASSES = 2


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for feature extraction, model size and training.

    A shard holds about ``shard_bytes`` of text. Shards with fewer than ``min_steps`` documents get multiple passes per
    epoch, so that the model is not undertrained on a small sample.
    """

    sample: SampleLimits = SampleLimits()
    char_ngrams: tuple[int, ...] = (2, 3, 4)
    bucket_bits: int = 17
    dimensions: int = 8
    epochs: int = 2
    min_steps: int = 1500
    learning_rate: float = 1.0
    shard_bytes: int = 6 << 20
    seed: int = 42


class SubwordModel(NamedTuple):
    """Model parameters: one embedding per hash bucket, and the softmax layer's weights and bias."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the settings used to extract its features."""

    model: SubwordModel
    settings: ClassifierSettings


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityClassifier:
    """Fit a classifier that predicts the 0/1 column ``label_col`` of ``labels`` from text alone.

    Training uses a sample limited by ``settings.sample``. The result depends on the sampled rows and the settings, not
    on partitioning or duplicate rows. Null labels are ignored. With no labelled documents, every text scores 0.5.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rng = np.random.default_rng(settings.seed)
    model = SubwordModel(
        np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32),
        rng.normal(
            0, settings.dimensions**-0.5, (settings.dimensions, _NUM_CLASSES)
        ).astype(np.float32),
        np.zeros(_NUM_CLASSES, np.float32),
    )
    with scratch_scope(spark):
        sample_df = labelled_sample(
            docs,
            labels.select("doc_id", F.col(label_col).alias("label")),
            ["label"],
            settings.sample,
        )
        num_rows, total_bytes = sample_df.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        for epoch in range(settings.epochs if num_rows else 0):
            shard_id = F.pmod(
                F.xxhash64("doc_id", F.lit(epoch)),
                F.lit(total_bytes // settings.shard_bytes + 1),
            )
            model = _train_epoch(
                sample_df.withColumn("shard", shard_id), model, epoch, settings
            )
    return QualityClassifier(model, settings)


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``score``, the probability of label 1, without a shuffle.

    Null or empty text has no features and is scored by the bias alone. Long text is not truncated. Rows are scored
    independently, including duplicates and rows with a null id. Empty input gives empty output. An existing ``score``
    column is replaced, and other columns are preserved.
    """
    spark, settings, (embeddings, output, bias) = (
        docs.sparkSession,
        classifier.settings,
        classifier.model,
    )
    # The layers are linear up to the softmax, so scoring only needs one logit margin per bucket.
    margins = spark.sparkContext.broadcast(embeddings @ (output[:, 1] - output[:, 0]))
    intercept = float(bias[1] - bias[0])

    def score_batch(texts: pa.Array) -> pa.Array:
        mean_margins = [
            sum(
                margins.value.take(buckets).mean(dtype=np.float64) / len(feature_groups)
                for buckets in feature_groups
            )
            for feature_groups in hash_subword_features(texts, settings)
        ]
        return pa.array(sigmoid(intercept + np.array(mean_margins)))

    return docs.withColumn("score", make_text_udf(spark, score_batch, "double")("text"))


def hash_subword_features(
    texts: pa.Array, settings: ClassifierSettings
) -> Iterator[list[np.ndarray]]:
    """Yield each text's hash buckets per non-empty feature type: words, word bigrams, and character n-grams by length.

    All bigrams that repeat the same word share one bucket, so repetition is detected even for unseen words.
    """
    words = WordBatch(texts)
    hashes = words.hashes()
    bigrams = np.where(
        hashes[:-1] == hashes[1:], 0, mix64(hashes[:-1]) + hashes[1:]
    ).astype(np.uint32)
    unigrams = hashes.astype(np.uint32)
    for i in range(len(texts)):
        start, end = words.bounds[i : i + 2]
        feature_groups = [unigrams[start:end], bigrams[start : max(start, end - 1)]]
        text = (
            words.data[words.offsets[i] : words.offsets[i + 1]]
            .tobytes()
            .decode(errors="replace")
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        ngrams = code_points * np.uint32(0x9E3779B1)
        for length in range(1, max(settings.char_ngrams) + 1):
            if length in settings.char_ngrams and end > start:
                feature_groups.append(ngrams)
            ngrams = (ngrams[:-1] + code_points[length:]) * np.uint32(0x9E3779B1)
        yield [
            group >> (32 - settings.bucket_bits)
            for group in feature_groups
            if len(group)
        ]


def _train_epoch(
    sample_df: DataFrame, model: SubwordModel, epoch: int, settings: ClassifierSettings
) -> SubwordModel:
    """Train a copy of ``model`` on each shard and average the parameters. The sample limit bounds the shard count."""
    broadcast_model = sample_df.sparkSession.sparkContext.broadcast(model)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_model = SubwordModel(*(param.copy() for param in broadcast_model.value))
        _run_sgd(
            local_model,
            shard.sort_by([("doc_id", "ascending"), ("text", "ascending")]),
            epoch,
            settings,
        )
        serialized_params = {
            name: [param.tobytes()] for name, param in local_model._asdict().items()
        }
        return pa.table({"shard": shard["shard"][:1], **serialized_params})

    schema = "shard bigint, embeddings binary, output binary, bias binary"
    shard_models = (
        sample_df.groupBy("shard")
        .applyInArrow(train_shard, schema)
        .toArrow()
        .sort_by("shard")
    )
    broadcast_model.destroy()
    sums = (
        sum(
            np.frombuffer(param.as_buffer(), np.float32) for param in shard_models[name]
        )
        for name in model._fields
    )
    return SubwordModel(
        *(
            total.reshape(param.shape) / len(shard_models)
            for total, param in zip(sums, model, strict=True)
        )
    )


def _compute_bucket_weights(
    feature_groups: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's unique hash buckets and their weights in its mean embedding."""
    sizes = np.array([len(buckets) for buckets in feature_groups], int)
    unique_buckets, inverse = np.unique(
        np.concatenate([np.zeros(0, np.uint32), *feature_groups]), return_inverse=True
    )
    return unique_buckets, np.bincount(
        inverse, np.repeat(1 / (sizes * len(feature_groups)), sizes)
    ).astype(np.float32)


def _run_sgd(
    model: SubwordModel, shard: pa.Table, epoch: int, settings: ClassifierSettings
) -> None:
    """Update ``model`` in place, one document at a time, decaying the learning rate to zero over the epochs."""
    chunks = iter_chunks(shard["text"].combine_chunks())
    examples = [
        _compute_bucket_weights(feature_groups)
        for (texts,) in chunks
        for feature_groups in hash_subword_features(texts, settings)
    ]
    one_hot_labels = np.eye(_NUM_CLASSES, dtype=np.float32)[shard["label"].to_numpy()]

    rng = np.random.default_rng([settings.seed, epoch])
    num_passes = math.ceil(settings.min_steps / len(examples))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(num_passes)]
    )
    embeddings, output, bias = model
    for step, example_index in enumerate(shuffled_indices):
        learning_rate = settings.learning_rate * (
            1 - (epoch + step / len(shuffled_indices)) / settings.epochs
        )
        buckets, weights = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        exp_logits = np.exp(logits - logits.max())
        delta = learning_rate * (
            one_hot_labels[example_index] - exp_logits / exp_logits.sum()
        )
        if len(buckets):
            # Normalize the update so that the mean embedding moves by the same amount regardless of feature count.
            embeddings[buckets] = vectors + np.outer(
                weights / (weights @ weights), output @ delta
            )
        output += np.outer(hidden, delta) / (1 + hidden @ hidden)
        bias += delta
