"""NumPy and Arrow text utilities for operators that run in Python workers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.execution import prepare_workers

# Temporary arrays are several times the size of the input text, so process it in chunks to bound worker memory.
CHUNK_BYTES = 1 << 20
SPACE = 0x20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a ``large_binary`` array and the offsets of its string boundaries."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a ``large_binary`` array from bytes and offsets; the inverse of :func:`unpack_strings`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def wrap_strings(strings: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Add ``prefix`` and ``suffix`` to each string."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(prefix, strings, suffix, separator)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Equivalent to ``np.unique``, whose hashing is much slower on large arrays."""
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


class WordBatch:
    """A batch of texts split into words and normalized to one space around and between words: `` like this ``.

    Text ``t`` is ``data[offsets[t]:offsets[t + 1]]`` and spans word indices ``bounds[t]`` to
    ``bounds[t + 1]`` (exclusive). Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_separator: Callable[[np.ndarray], np.ndarray] = is_white_space,
    ):
        data, offsets = unpack_strings(wrap_strings(texts, b" ", b" "))
        separator_mask = is_separator(data)
        redundant_mask = separator_mask & np.roll(separator_mask, 1)
        redundant_mask[offsets[:-1]] = False
        space_offsets = np.flatnonzero(separator_mask[~redundant_mask])
        self.data = data[~redundant_mask]
        self.data[space_offsets] = SPACE
        self.offsets = offsets - np.searchsorted(
            np.flatnonzero(redundant_mask), offsets
        )

        first_space_indices = np.searchsorted(space_offsets, self.offsets)
        self.starts = np.delete(space_offsets, first_space_indices[1:] - 1) + 1
        self.ends = np.delete(space_offsets, first_space_indices[:-1])
        self.bounds = first_space_indices - np.arange(len(first_space_indices))
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a fast 64-bit hash of each word from its length and its first and last eight bytes."""
        suffixes = self._eight_bytes(np.maximum(self.ends - 8, self.starts))
        return mix64(
            mix64(self.heads())
            + suffixes * 0x9E3779B97F4A7C15
            + (self.ends - self.starts).astype(np.uint64)
        )

    def heads(self) -> np.ndarray:
        """Return each word's prefix of up to eight bytes as a little-endian integer."""
        return self._eight_bytes(self.starts)

    def _eight_bytes(self, starts: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sliding_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return (
            sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(self.ends - starts, 8)]
        )


def iter_chunks(
    texts: pa.Array, *extra_columns: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield aligned slices of ``as_bytes(texts)`` and ``extra_columns``, about ``chunk_bytes`` of whole texts each."""
    if len(texts) == 0:
        return
    texts = as_bytes(texts)
    chunk_ids = unpack_strings(texts)[1][:-1] // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=True):
        yield tuple(column[start:end] for column in (texts, *extra_columns))


def make_text_udf(
    spark: SparkSession,
    chunk_fn: Callable[..., pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``chunk_fn`` to :func:`iter_chunks` slices of text and any extra columns."""
    prepare_workers(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                chunk_fn(*chunk)
                for chunk in iter_chunks(*columns, chunk_bytes=chunk_bytes)
            ]
        )

    return F.arrow_udf(process_batch, result_type)
