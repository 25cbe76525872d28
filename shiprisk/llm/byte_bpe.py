"""Linear-time byte-level BPE encoding, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: running BPE on
the pair's concatenated bytes yields the same two tokens. So instead of merging, the encoder greedily takes the longest
token at each position and backtracks to shorter ones on an incompatible pair or a dead end. An Aho-Corasick automaton
finds the longest matches. It operates on strings, so bytes are decoded as Latin-1 (one character per byte).
"""

import base64
import math
from functools import cache, cached_property, lru_cache
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.arrays import lengths_to_offsets, make_text_udf
from shiprisk.llm.execution import prepare_workers
from shiprisk.llm.vocabularies import Vocabulary

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """BPE encoder for Latin-1 strings. Merges apply in rank order, with ties broken leftmost first."""

    def __init__(self, ranks: dict[str, int]):
        if any(chr(byte) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = ranks
        # The automaton reports matches by end position, so match in reverse to find tokens by start position.
        self._automaton = ahocorasick.Automaton()
        for token in ranks:
            self._automaton.add_word(token[::-1], token)
        self._automaton.make_automaton()
        self._shorter = cache(self._longest_proper_prefix)
        self._edges = cache(self._edge_histories)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, pre_token: str) -> list[int]:
        """Encode ``pre_token`` as token ranks. A pre-token that is already in the vocabulary is never split.

        Only one compatible sequence can end at a given position, so dead-end positions are never retried.
        """
        if pre_token in self._ranks:
            return [self._ranks[pre_token]]
        end = len(pre_token)
        longest_matches = dict(reversed(list(self._automaton.iter(pre_token[::-1]))))
        tokens, dead_ends, position, token = [], set(), 0, longest_matches.get(end - 1)
        while position < end:
            if not token:
                dead_ends.add(position)
                position -= len(tokens[-1])
                token = self._shorter(tokens.pop())
                continue
            # The first token has no predecessor to check against, but it must still be reachable through merges.
            is_valid = (
                self._compatible(tokens[-1], token) if tokens else self._edges(token)
            )
            if not is_valid or position + len(token) in dead_ends:
                token = self._shorter(token)
            else:
                tokens.append(token)
                position += len(token)
                token = longest_matches.get(end - 1 - position)
        return [self._ranks[token] for token in tokens]

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            (
                token[:end]
                for end in range(len(token) - 1, 0, -1)
                if token[:end] in self._ranks
            ),
            "",
        )

    def _edge_histories(self, token: str) -> list[tuple[float, str, str]]:
        """Return a token's merge history: the rank of each merge, with the first and last parts before that merge.

        A final sentinel of infinite rank holds the token itself. The list is empty if merges cannot produce the token.
        """
        parts, history = list(token), []
        while len(parts) > 1:
            rank, index = min(
                (self._ranks.get(a + b, math.inf), index)
                for index, (a, b) in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                return []
            history.append((rank, parts[0], parts[-1]))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (math.inf, token, token)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both tokens' merges in rank order and check that no cross-boundary merge takes priority."""
        left_history = self._edges(left)
        right_history = self._edges(right)
        i = j = 0
        while left_history and right_history:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self._ranks.get(left_suffix + right_prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)
        return False


class RankVocabulary(Vocabulary):
    """Vocabulary loaded from a ``.tiktoken`` file (one Base64 token and rank per line), with regex pre-tokenization."""

    def __init__(self, path: str | Path, pattern: str = SPLIT_PATTERN):
        super().__init__(path)
        self._pattern = regex.compile(pattern)

    @cached_property
    def _ranks(self) -> dict[str, int]:
        lines = (line.split() for line in self._content.splitlines() if line)
        return {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in lines
        }

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self._ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {
            rank: token.encode("latin-1") for token, rank in self._ranks.items()
        }
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        matches = [
            self._pattern.findall(text.decode(errors="replace"), concurrent=False)
            for text in texts.to_pylist()
        ]
        pre_tokens = pa.array(list(chain.from_iterable(matches)), pa.large_binary())
        return pre_tokens, lengths_to_offsets(
            np.array([len(text_matches) for text_matches in matches])
        )

    def encode_each(self, pre_tokens: list[bytes]) -> list[list[int]]:
        return [
            self._encoder.encode(pre_token.decode("latin-1"))
            for pre_token in pre_tokens
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if the list is null or contains a null or out-of-vocabulary id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def encode_texts(
    docs: DataFrame, ranks_path: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` by BPE-encoding each match of ``pattern``, as tiktoken does for ordinary text.

    Requires no shuffle. Null or empty text yields an empty array. Long texts and long matches are encoded in linear
    time without truncation. Rows are encoded independently, including duplicates and rows with a null id, and empty
    input produces empty output. Other columns pass through; an existing ``token_ids`` column is overwritten.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(RankVocabulary(ranks_path, pattern))
    encode_udf = make_text_udf(
        spark, lambda texts: vocabulary.value.encode(texts), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def decode_ids(df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which is valid UTF-8 only if no character was truncated.

    An empty array yields empty bytes. The result is null if the array is null or has a null or out-of-vocabulary id.
    """
    prepare_workers(df.sparkSession)
    vocabulary = df.sparkSession.sparkContext.broadcast(RankVocabulary(ranks_path))

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        chunks = (
            id_lists[start : start + 256] for start in range(0, len(id_lists), 256)
        )
        return pa.concat_arrays([vocabulary.value.decode(chunk) for chunk in chunks])

    return df.withColumn("decoded", decode_udf("token_ids"))
