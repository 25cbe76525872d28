"""Quality rules in plain Spark SQL: text statistics and a likelihood ratio of hashed n-grams.

The ratio compares two multinomials over n-gram hash buckets, one fitted on trusted documents and one on the whole raw
corpus. A document's score is the mean log ratio of its n-grams, so it is independent of length: about 0 or higher for
text that resembles the trusted documents, and well below 0 for text that does not.

Spark interprets higher-order function lambdas, so n-grams are exploded into rows instead. This allows code generation,
and the rows are partially aggregated before any shuffle.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.llm import expressions
from shiprisk.llm.expressions import WHITE_SPACE, WORD_PATTERN, let, coalesce_empty

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
_FIXED_POINT_SCALE = 10_000
# For n-grams, a run of punctuation is a separate token. Left attached to words, it would spread across all buckets.
_PUNCTUATION = "".join(f"\\{char}" for char in string.punctuation)
_TOKEN_PATTERN = f"[^{WHITE_SPACE}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet.

    The default ``min_log_ratio`` rejects text whose n-grams are 30% rarer in the trusted corpus than in the raw one.
    """

    min_words: int = 50
    max_repeat_pct: int = 50
    min_log_ratio: float = -0.35


@dataclass(frozen=True)
class RatioModel:
    """Log ratios of trusted to raw probability per hash bucket, for n-grams of up to ``order`` tokens."""

    log_ratios: tuple[float, ...]
    order: int

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return each distinct document's :func:`_row_identity_keys` and mean n-gram log ratio (0 with no n-grams)."""
        # Send one string to the JVM, where it is constant-folded into an array. Fixed-point integers sum exactly.
        ratios_csv = ",".join(
            str(round(ratio * _FIXED_POINT_SCALE)) for ratio in self.log_ratios
        )
        lookup = F.split(F.lit(ratios_csv), ",").cast("array<int>")
        buckets = _ngram_buckets(self.order, len(self.log_ratios))
        total = sum(F.zeroifnull(F.sum(lookup[bucket])) for bucket in buckets)
        num_ngrams = sum(F.count(f"t{offset}") for offset in range(self.order))
        return (
            _explode_token_windows(
                docs.select(*_row_identity_keys(), "text"), self.order
            )
            .groupBy("id_hash", "text_hash")
            .agg(
                (total / _FIXED_POINT_SCALE / F.greatest(num_ngrams, F.lit(1))).alias(
                    "log_ratio"
                )
            )
        )


def fit_ratio_model(
    raw_df: DataFrame,
    trusted_df: DataFrame,
    order: int = 2,
    num_buckets: int = 1 << 15,
    smoothing: float = 8.0,
) -> RatioModel:
    """Fit the model by counting all n-grams in both corpora. A task shuffles at most one count per bucket and corpus.

    Raw counts are scaled to the trusted total before ``smoothing`` is added to both, so that low-count buckets have a
    log ratio near 0. If either corpus has no words, all log ratios are 0.
    """

    def count_buckets(docs: DataFrame) -> dict[int, int]:
        windows_df = _explode_token_windows(docs.select("text"), order)
        ngrams_df = windows_df.select(
            F.explode(F.array(*_ngram_buckets(order, num_buckets))).alias("bucket")
        )
        return {
            bucket: count
            for bucket, count in ngrams_df.groupBy("bucket").count().collect()
            if bucket is not None
        }

    raw_counts = count_buckets(raw_df)
    trusted_counts = count_buckets(trusted_df)
    if not raw_counts:
        return RatioModel((0.0,) * num_buckets, order)
    scale = sum(trusted_counts.values()) / sum(raw_counts.values())
    ratios = (
        (trusted_counts.get(b, 0) + smoothing)
        / (raw_counts.get(b, 0) * scale + smoothing)
        for b in range(num_buckets)
    )
    return RatioModel(tuple(map(math.log, ratios)), order)


def evaluate_quality(
    docs: DataFrame,
    model: RatioModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, text statistics, a score and pass/fail flags for each row, without shuffling any text.

    - ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the occurrences of ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by trigrams that occur more than once in the text.
    - ``log_ratio``: the model's score.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: the base rules pass and the score meets its threshold. All thresholds are inclusive.

    Null or empty text gets all zeros and fails the minimum word count. Long text is evaluated in full, in O(n log n)
    time. Rows are evaluated independently, including duplicates and rows with a null id. Empty input gives empty
    output, and other columns are dropped.
    """
    text = coalesce_empty("text")
    words = F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    statistics = {
        "n_words": F.size(words),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words, F.col("windows")),
    }
    stats_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in statistics.items())
    )
    metrics_df = (
        docs.select("doc_id", "text", expressions.words("text").alias("words"))
        .withColumns(
            {
                "windows": _sorted_window_hashes(words),
                "word_chars": F.length(F.concat_ws("", words)),
            }
        )
        # The generator blocks predicate pushdown into the lambdas, which would split the text again for every word.
        .select("doc_id", *_row_identity_keys(), F.inline(F.array(stats_struct)))
        .join(model.scores(docs), ["id_hash", "text_hash"], "left")
        .drop("id_hash", "text_hash")
    )
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_pct * n_words
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= thresholds.min_log_ratio),
        }
    )


def _row_identity_keys() -> list[Column]:
    """Return non-null join keys that only duplicate rows share."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _explode_token_windows(docs: DataFrame, order: int) -> DataFrame:
    """Explode ``text`` into one row per token, with the token in ``t0`` and the next tokens in ``t1`` onwards.

    Positions past the end of the text are null. A text without tokens yields one row of nulls.
    """
    tokens = F.col("text")
    shifted = (
        F.slice(tokens, offset + 1, F.size(tokens)).alias(f"t{offset}")
        for offset in range(order)
    )
    tokenized_df = docs.withColumn(
        "text", F.regexp_extract_all(coalesce_empty("text"), F.lit(_TOKEN_PATTERN), 0)
    )
    return tokenized_df.select(
        *docs.drop("text").columns, F.inline_outer(F.arrays_zip(*shifted))
    )


def _ngram_buckets(order: int, num_buckets: int) -> list[Column]:
    """Return the hash bucket of each n-gram starting at a :func:`_explode_token_windows` row, or null if incomplete."""
    tokens = [F.col(f"t{offset}") for offset in range(order)]
    return [
        F.when(last.isNotNull(), F.pmod(F.hash(*tokens[: offset + 1]), num_buckets))
        for offset, last in enumerate(tokens)
    ]


def _window_words(words: Column, pos: Column) -> list[Column]:
    return [words[pos + offset if offset else pos] for offset in range(_REPEAT_WINDOW)]


def _sorted_window_hashes(words: Column) -> Column:
    """Return a sorted array with one long per window: its hash in the high 32 bits and its position in the low 32."""

    def pack_hash_and_position(first_word: Column, pos: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(first_word, *_window_words(words, pos)[1:]), 32
        ).bitwiseOR(pos)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_REPEAT_WINDOW - 1), F.lit(0))
    )
    return F.sort_array(F.transform(first_words, pack_hash_and_position))


def _count_repeated_words(words: Column, window_hashes: Column) -> Column:
    """Count the words covered by repeated windows. Only the few windows with matching hashes are compared in full."""

    def decode_window(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *_window_words(words, pos)).cast("binary").alias("text"),
            pos.alias("at"),
        )

    candidates = F.transform(
        _filter_adjacent_duplicates(
            window_hashes, lambda packed: F.shiftright(packed, 32)
        ),
        decode_window,
    )
    repeats = let(
        F.sort_array(candidates),
        lambda arr: _filter_adjacent_duplicates(arr, lambda window: window["text"]),
    )
    covered = F.transform(
        repeats["at"],
        lambda pos: F.array(*(pos + offset for offset in range(_REPEAT_WINDOW))),
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share their key with an adjacent element."""
    tail_indices = F.slice(
        F.sequence(F.lit(0), F.size(sorted_array)),
        2,
        F.greatest(F.size(sorted_array) - 1, F.lit(0)),
    )
    match_indices = F.filter(
        tail_indices, lambda i: key(sorted_array[i]) == key(sorted_array[i - 1])
    )
    duplicate_indices = F.array_distinct(
        F.flatten(F.transform(match_indices, lambda i: F.array(i - 1, i)))
    )
    return F.transform(duplicate_indices, lambda i: sorted_array[i])
