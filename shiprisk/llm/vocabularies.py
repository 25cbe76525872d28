"""Wrappers for pretrained tokenizers that are cheap to broadcast and encode each distinct pre-token once.

A vocabulary is serialized as the bytes of its file, so only the driver needs that file. Each Python worker lazily
builds the encoder and a cache, and reuses both across tasks along with the broadcast variable.
"""

import os
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shiprisk.llm.arrays import SPACE, pack_strings, wrap_strings, unpack_strings
from shiprisk.llm.token_cache import TokenCache

# Larger chunks deduplicate better, since a smaller fraction of their pre-tokens is distinct.
TOKENIZER_CHUNK_BYTES = 2 << 20

# SentencePiece's space marker.
_SPACE_MARK = "▁"
# Used to detect how a tokenizer handles whitespace and characters that Unicode normalization would change.
_PROBE_TEXT = " It's  2024,\tthe\nend\r\n of\x0bthe\x0cﬁrst year. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary(ABC):
    """A tokenizer that encodes a text by concatenating the token ids of its pre-tokens."""

    def __init__(self, path: str | Path):
        self._content = Path(path).read_bytes()

    def __getstate__(self) -> dict:
        cached_attrs = {
            name
            for name in vars(self)
            if isinstance(getattr(type(self), name, None), cached_property)
        }
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_attrs
        }

    @abstractmethod
    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens, and the offsets that delimit each text within it."""

    @abstractmethod
    def encode_each(self, pre_tokens: list[bytes]) -> list[list[int]]:
        """Return the token ids of each pre-token, bypassing the cache."""

    @cached_property
    def _cache(self) -> TokenCache:
        return TokenCache()

    def encode_distinct(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of already deduplicated pre-tokens, using this worker's cache."""
        return self._cache.encode(pre_tokens, self.encode_each)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        pre_tokens, text_offsets = self.split(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        ids = self.encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)


def _as_single_pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts, np.arange(len(texts) + 1)


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece ``.model`` tokenizer. A pre-token is a run of spaces plus the text up to the next space.

    Splitting requires a model whose normalization only adds a leading space, and whose pieces never cross a pre-token
    boundary. For other models the whole text is one pre-token.
    """

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _splits(self) -> bool:
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        preserves_text = self._processor.normalize(
            _PROBE_TEXT
        ) == f" {_PROBE_TEXT}".replace(" ", _SPACE_MARK)
        return preserves_text and not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self._splits:
            return _as_single_pre_tokens(texts)
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        data, offsets = unpack_strings(
            pc.if_else(
                pc.equal(pc.binary_length(texts), 0),
                texts,
                wrap_strings(texts, b" ", b""),
            )
        )
        is_space = np.append(data == SPACE, False)
        is_boundary = is_space & ~np.roll(is_space, 1)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_strings(data, boundaries), np.searchsorted(boundaries, offsets)

    def encode_each(self, pre_tokens: list[bytes]) -> list[list[int]]:
        texts = [pre_token.decode(errors="replace") for pre_token in pre_tokens]
        if not self._splits:
            return self._processor.encode(texts, num_threads=1)
        # The processor restores the stripped leading space, unless the remaining text is empty.
        space_ids = [self._processor.piece_to_id(_SPACE_MARK)]
        return [
            ids or space_ids
            for ids in self._processor.encode(
                [text[1:] for text in texts], num_threads=1
            )
        ]


class JsonVocabulary(Vocabulary):
    """A Hugging Face ``.json`` tokenizer. Pre-tokens are words if it discards whitespace, otherwise whole texts."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits(self) -> bool:
        full_text_ids, *ids_by_word = self.encode_each(
            [_PROBE_TEXT.encode(), *_PROBE_TEXT.encode().split()]
        )
        return full_text_ids == [token_id for ids in ids_by_word for token_id in ids]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self._splits:
            return _as_single_pre_tokens(texts)
        words = pc.ascii_split_whitespace(texts.view(pa.large_string()))
        return words.values.view(pa.large_binary()), words.offsets.to_numpy()

    def encode_each(self, pre_tokens: list[bytes]) -> list[list[int]]:
        texts = [pre_token.decode(errors="replace") for pre_token in pre_tokens]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids: list[list[int]] = [[] for _ in texts]
        for word_index, token_id in zip(encoding.word_ids, encoding.ids, strict=True):
            ids[word_index].append(token_id)
        return ids


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a tokenizer from a ``.model`` or ``.json`` file."""
    class_by_suffix = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}
    if Path(path).suffix not in class_by_suffix:
        raise ValueError(
            f"Expected a tokenizer file that ends in {' or '.join(class_by_suffix)}, not {path}."
        )
    return class_by_suffix[Path(path).suffix](path)
