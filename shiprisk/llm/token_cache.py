"""Compact lookup tables for pre-tokens, the short text segments that a tokenizer encodes independently."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shiprisk.llm.arrays import mix64, lengths_to_offsets, concat_ranges, unpack_strings

CACHE_MISS = -1
MAX_KEY_BYTES = 23

_OVERSIZED_KEY_LENGTH = MAX_KEY_BYTES + 1
_KEY_BYTE_MASKS = (
    np.tri(_OVERSIZED_KEY_LENGTH + 1, MAX_KEY_BYTES + 1, -1, np.uint8) * 0xFF
).view(np.uint64)
_ENCODE_BATCH_SIZE = 10_000


def build_table_keys(pre_tokens: pa.Array) -> np.ndarray:
    """Pack each pre-token into three 64-bit integers: its zero-padded bytes, with length + 1 in the last byte."""
    data, offsets = unpack_strings(pre_tokens)
    lengths = np.minimum(np.diff(offsets), _OVERSIZED_KEY_LENGTH)
    padded = np.concatenate([data, np.zeros(MAX_KEY_BYTES + 1, np.uint8)])
    keys = (
        sliding_window_view(padded, MAX_KEY_BYTES + 1)[offsets[:-1]].view(np.uint64)
        & _KEY_BYTE_MASKS[lengths]
    )
    keys.view(np.uint8)[:, -1] = lengths + 1
    return keys


class PreTokenTable:
    """A vectorized hash table with linear probing that maps keys from :func:`build_table_keys` to integers.

    Keys store the raw bytes, so there are no false hits. A slot takes 32 bytes, a fifth of a ``dict`` entry.
    """

    def __init__(self, slots: int):
        self._slots = np.zeros((slots, 4), np.uint64)
        self.room = slots * 3 // 4

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``CACHE_MISS`` if it is not found."""
        values = np.full(len(keys), CACHE_MISS)
        pending = np.arange(len(keys))
        slot_indices = self._home(keys)
        while len(pending):
            slots = self._slots.take(slot_indices, axis=0)
            is_hit = _keys_equal(slots, keys)
            values[pending[is_hit]] = slots[is_hit, 3]
            collisions = np.flatnonzero(~is_hit & (slots[:, 2] != 0))
            pending = pending[collisions]
            keys = keys.take(collisions, axis=0)
            slot_indices = (slot_indices[collisions] + 1) % len(self._slots)
        return values

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert new, distinct keys up to the remaining capacity. Keys longer than ``MAX_KEY_BYTES`` are skipped."""
        entries = np.column_stack([keys, values.astype(np.uint64)])
        entries = entries[keys.view(np.uint8)[:, -1] <= _OVERSIZED_KEY_LENGTH][
            : self.room
        ]
        self.room -= len(entries)
        slot_indices = self._home(entries)
        while len(entries):
            is_empty = self._slots[slot_indices, 2] == 0
            self._slots[slot_indices[is_empty]] = entries[is_empty]
            is_collision = ~_keys_equal(self._slots.take(slot_indices, axis=0), entries)
            entries = entries[is_collision]
            slot_indices = (slot_indices[is_collision] + 1) % len(self._slots)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            mix64(mix64(keys[:, 0]) + keys[:, 1] * 0x9E3779B97F4A7C15 + keys[:, 2])
            % len(self._slots)
        ).astype(np.int64)


def _keys_equal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left[:, 0] == right[:, 0])
        & (left[:, 1] == right[:, 1])
        & (left[:, 2] == right[:, 2])
    )


class TokenCache:
    """A per-worker cache of token ids keyed by pre-token. It is cleared when full, at about 100 MB."""

    def __init__(self, slots: int = 1 << 21):
        self._size = slots
        self._clear()

    def _clear(self) -> None:
        self._table = PreTokenTable(self._size)
        self._ids = bytearray()

    def encode(
        self,
        pre_tokens: pa.Array,
        encoder: Callable[[list[bytes]], Sequence[Sequence[int]]],
    ) -> pa.ListArray:
        """Return token ids for ``pre_tokens``, which must be distinct. ``encoder`` is called only for cache misses."""
        if self._table.room == 0 or len(self._ids) > 16 * self._size:
            self._clear()
        keys = build_table_keys(pre_tokens)
        entries = self._table.get(keys)
        miss_indices = np.flatnonzero(entries == CACHE_MISS)
        for batch_start in range(0, len(miss_indices), _ENCODE_BATCH_SIZE):
            batch_indices = miss_indices[batch_start : batch_start + _ENCODE_BATCH_SIZE]
            entries[batch_indices] = self._store(
                encoder(pre_tokens.take(batch_indices).to_pylist())
            )
        self._table.put(keys[miss_indices], entries[miss_indices])

        starts, counts = np.divmod(entries, 1 << 32)
        ids = np.frombuffer(self._ids, np.int32)[concat_ranges(starts, counts)]
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), ids)

    def _store(self, encodings: Sequence[Sequence[int]]) -> np.ndarray:
        """Append token id lists to the buffer and return an entry for each, packed as ``offset << 32 | length``."""
        id_lists = pa.array(encodings, pa.large_list(pa.int32()))
        offsets = id_lists.offsets.to_numpy() + len(self._ids) // 4
        self._ids += id_lists.values.to_numpy().tobytes()
        return offsets[:-1] << 32 | np.diff(offsets)
