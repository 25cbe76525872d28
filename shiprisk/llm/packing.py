"""Pack documents into fixed-length training sequences with best-fit decreasing, splitting only oversized documents."""

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.arrays import (
    iter_chunks,
    lengths_to_offsets,
    pack_strings,
    concat_ranges,
)
from shiprisk.llm.execution import prepare_workers
from shiprisk.llm.expressions import coalesce_empty
from shiprisk.llm.vocabularies import TOKENIZER_CHUNK_BYTES, load_vocabulary

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
# Per-document overhead added to the text size, so that groups of very short documents are bounded too.
_ROW_BYTES = 128


class OpenWindows:
    """A segment tree of open windows, with one leaf for each possible remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so one root-to-leaf traversal finds the best fit.
    """

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, window_id: int, capacity: int) -> None:
        """Register window ``window_id`` with its remaining ``capacity``."""
        self._by_room[capacity].append(window_id)
        self._update(capacity)

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` tokens. Return its id and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        capacity = node - self._first_leaf
        window_id = self._by_room[capacity].pop()
        self._update(capacity)
        return window_id, capacity

    def _update(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._most_room[node] = capacity if self._by_room[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def pack_best_fit(lengths: Iterable[int], window: int) -> Iterator[tuple[int, int]]:
    """Yield the best-fit window id and offset for each length in order, opening a new window when none fits."""
    open_windows, num_windows = OpenWindows(window), 0
    for length in lengths:
        window_id, capacity = open_windows.pop_tightest(length) or (num_windows, window)
        num_windows = max(num_windows, window_id + 1)
        open_windows.add(window_id, capacity - length)
        yield window_id, window - capacity


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, window: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the token ids into full windows and a remainder."""
    prepare_workers(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )

    def process_chunk(texts: pa.Array, doc_ids: pa.Array) -> pa.RecordBatch:
        encoded = vocabulary.value.encode(texts)
        ids = np.insert(
            encoded.values.to_numpy().astype(_TOKEN_ID_DTYPE),
            encoded.offsets.to_numpy()[1:],
            end_id,
        )
        doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        piece_counts = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        token_ids = pack_strings(
            ids, lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
        ).cast(pa.binary())
        columns = [
            doc_ids.take(doc_indices),
            starts,
            lengths,
            doc_tokens[doc_indices],
            token_ids,
        ]
        return pa.record_batch(
            columns, names=["doc_id", "start", "length", "doc_tokens", "token_ids"]
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(*batch.columns, chunk_bytes=TOKENIZER_CHUNK_BYTES):
                yield process_chunk(*chunk)

    return docs.select("text", F.col("doc_id").cast("long")).mapInArrow(
        process_batches, _PIECE_SCHEMA
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    window: int = 4096,
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``window`` tokens.

    The columns are ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens``,
    ``token_ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (contiguous from 0). Other input columns are
    dropped.

    Pieces are hash-partitioned into groups of about ``group_bytes`` of text, so neither a long document nor a large
    source can overload a task. Each group is packed longest first and adds at most one nearly empty sequence. Ties in
    length are broken by id and start, so the result does not depend on input order.

    Null or empty text yields a piece containing only ``end_id``. Duplicate rows and rows with a null id are all packed.
    Empty input gives empty output.
    """
    total_bytes = docs.agg(
        F.zeroifnull(
            F.sum(F.octet_length(coalesce_empty("text")).cast("long") + _ROW_BYTES)
        )
    ).first()[0]
    num_groups = max(1, math.ceil(total_bytes / group_bytes))

    def pack_group(pieces: pa.Table) -> pa.Table:
        group_id = pieces["group"][0].as_py()
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "start", "token_ids")),
        ]
        pieces = pieces.drop_columns("group").sort_by(sort_keys)
        window_ids, offsets = np.array(
            list(pack_best_fit(pieces["length"].to_pylist(), window))
        ).T
        return pieces.append_column(
            "sequence_id", [window_ids * num_groups + group_id]
        ).append_column("offset", [offsets])

    doc_key = F.coalesce("doc_id", F.xxhash64("token_ids"))
    return (
        tokenize_and_split(docs, tokenizer_path, end_id, window)
        .withColumn("group", F.pmod(F.xxhash64(doc_key, "start"), F.lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint")
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into one row per training sequence.

    The columns are ``sequence_id``, ``n_tokens``, the pieces' ``doc_ids`` and ``offsets`` (for attention masks), and
    ``token_ids``, which is padded to ``window`` with ``pad_id`` unless the token count is already a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(window - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.concat(token_ids, padding).alias("token_ids"),
        )
    )
