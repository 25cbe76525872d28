"""Report queries that run each corpus operator with production settings. Large outputs are reported as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.byte_bpe import decode_ids, encode_texts
from shiprisk.llm.exact_dedup import find_exact_duplicates
from shiprisk.llm.execution import broadcast_if_small
from shiprisk.llm.expressions import collapse_whitespace
from shiprisk.llm.packing import pack_documents
from shiprisk.llm.quality_classifier import fit_classifier, score_quality
from shiprisk.llm.quality_rules import fit_ratio_model, evaluate_quality
from shiprisk.llm.simhash import find_near_duplicate_components
from shiprisk.llm.substring_dedup import remove_repeated_spans
from shiprisk.llm.tables import read_corpus_table, read_repartitioned_documents
from shiprisk.llm.token_counts import count_tokens
from shiprisk.llm.toxicity import SEED_WORDS, fit_classifier_chain, score_toxicity
from shiprisk.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from shiprisk.llm.vocabularies import resolve_tokenizer_path

CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
BYTE_LEVEL_RANKS = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.7
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

_WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

TEXT_STATISTICS_SQL = rf"""
    WITH texts AS ({_WORDS_SQL}),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS pos,
               unnest([words[p:p + 2] FOR p IN range(1, len(words) - 1)]) AS phrase
        FROM texts),
    repeated AS (SELECT doc_id, pos FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    covered AS (SELECT doc_id, count(DISTINCT pos + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id),
    lined AS (SELECT *, [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
              FROM texts)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM lined LEFT JOIN covered USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules and resembles the high-quality set."""
    docs = read_repartitioned_documents(spark, data_dir).select("doc_id", "text")
    high_quality_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    model = fit_ratio_model(
        docs, docs.join(broadcast_if_small(high_quality_ids), "doc_id", "left_semi")
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, model).select(
        "doc_id", *stat_columns, "base_failed", "kept", "log_ratio"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read_repartitioned_documents(spark, data_dir),
        tokenizer_path,
        END_OF_DOCUMENT,
        CONTEXT_TOKENS,
    )
    return with_checksums(pieces).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that readers can verify their token ids."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category and overall toxicity probabilities and whether it passes the filter."""
    docs = read_repartitioned_documents(spark, data_dir).select("doc_id", "text")
    chain = fit_classifier_chain(
        docs, read_corpus_table(spark, data_dir, "labels"), ["toxic"], SEED_WORDS
    )
    return score_toxicity(docs, chain).select(
        "doc_id", "kept", "score", *(f"p_{category}" for category in chain)
    )


URL_VERDICTS_SQL = f"""
    WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
    urls AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages)
    SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    counts = count_tokens(
        read_repartitioned_documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_LEVEL_RANKS, tokenizer_dir)
    return decode_ids(
        encode_texts(read_repartitioned_documents(spark, data_dir), ranks_path),
        ranks_path,
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    components = find_near_duplicate_components(
        read_repartitioned_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained with a quarter of the labels held out."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_repartitioned_documents(spark, data_dir)
    classifier = fit_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, classifier).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


REMOVED_PASSAGES_SQL = f"""
    WITH texts AS ({_WORDS_SQL}),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 11)) AS pos,
               unnest([array_to_string(words[p:p + 12], ' ') FOR p IN range(1, len(words) - 11)]) AS phrase
        FROM texts),
    repeated AS (SELECT doc_id, pos FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
    covered AS (SELECT DISTINCT doc_id, pos + step AS pos FROM repeated, range(13) AS steps(step)),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS pos FROM texts),
    kept AS (SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY pos) AS rest
             FROM placed ANTI JOIN covered USING (doc_id, pos) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed,
           sha256(coalesce(rest, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)
"""


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13+ words found in earlier documents; return word counts and a digest of the retained words."""
    normalized_text = F.trim(collapse_whitespace("text"))
    deduplicated = remove_repeated_spans(
        read_repartitioned_documents(spark, data_dir), min_words=13
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


EXACT_DUPLICATES_SQL = r"""
    WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
           sha256(t) AS text_sha256
    FROM texts WINDOW equal AS (PARTITION BY t)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group size and the id to keep, comparing whitespace-normalized text."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
