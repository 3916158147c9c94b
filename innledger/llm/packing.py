"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    struct,
)

from innledger.llm.batches import (
    binary_array,
    map_slices,
    lengths_to_offsets,
    unique_column_name,
    sanitize_text,
)
from innledger.llm.byte_bpe import broadcast_tokenizer
from innledger.llm.sampling import seeded_row_hash
from innledger.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
MAX_OPEN_BINS = 512
LANE_PIECES = 1 << 15

_LANE_SHIFT = 32
_WAVE_PIECES_PER_BIN = 2


def tokenize_and_split(
    docs: DataFrame,
    path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize texts with the vocabulary at ``path``, append ``end_id`` and split long documents.

    Returns the id, ``piece`` (zero-based), ``start``, ``length`` and ``tokens``: unsigned
    little-endian ids of ``id_bytes`` each. A token id that overflows raises an error. A document
    of up to ``capacity`` tokens is one piece. In a longer one, the first piece holds the remainder
    and the rest are full. A null or empty text yields only ``end_id``. Rows are split
    independently, including those with null or duplicate ids. Other columns are ignored.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, path)

    def split_batch(batch: pa.RecordBatch) -> Iterator[list]:
        token_ids, offsets = get_tokenizer().encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        if token_ids.max() >= 256**id_bytes:
            raise ValueError(
                f"Token {token_ids.max()} does not fit into {id_bytes} bytes"
            )
        piece_counts = -(-doc_lengths // capacity)
        row_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_index = (
            np.arange(len(row_index)) - lengths_to_offsets(piece_counts)[row_index]
        )
        end = (
            doc_lengths[row_index]
            - (piece_counts[row_index] - 1 - piece_index) * capacity
        )
        start = np.maximum(end - capacity, 0)
        tokens = binary_array(
            token_ids.astype(f"<u{id_bytes}"), lengths_to_offsets(end - start)
        )
        yield [batch["id"].take(row_index), piece_index, start, end - start, tokens]

    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    schema = f"id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, tokens binary"
    return map_slices(texts, "text", schema, split_batch).withColumnRenamed(
        "id", id_col
    )


class OpenBins:
    """Tracks up to ``limit`` open sequences. Bit f of ``spaces`` is set if one has f free slots."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces = 0
        self.with_space: dict[int, list[int]] = defaultdict(list)
        self.open = self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit bin and return the bin id and the offset within it.

        If no bin has room, open a new one, first closing the fullest bin if at the limit.
        """
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece must have 1 to {self.capacity} tokens, not {length}"
            )
        if self.spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self.open == self.limit:
                self._take_tightest(0)
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        if remaining := free_space - length:
            self.with_space[remaining].append(bin_id)
            self.spaces |= 1 << remaining
            self.open += 1
        return bin_id, self.capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self.spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self.with_space[free_space].pop()
        if not self.with_space[free_space]:
            self.spaces ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
    lane_pieces: int = LANE_PIECES,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to the output of :func:`tokenize_and_split`.

    A seeded hash assigns pieces to buckets of about ``lane_pieces``, so the load is balanced and
    the result is deterministic across partitionings and retries. Each bucket is packed in one pass
    with its own ``open_bins`` bins, and a piece is never reassigned. Ties go to the most recently
    used bin. Pieces are processed in small groups sorted by descending length, which wastes about
    a tenth as much space as a random order.

    The hash covers all columns, so pieces with null or duplicate ids are distributed like any
    others. Duplicate rows are each packed. Existing columns with the added names are replaced;
    others pass through one shuffle. A piece that cannot fit in any sequence raises an error.
    """
    if open_bins < 1:
        raise ValueError("open_bins must be at least 1")
    pieces = materialize(pieces)
    n_pieces = max(pieces.count(), 1)
    n_buckets = ceil(n_pieces / lane_pieces)
    n_sort_groups = n_buckets * ceil(
        n_pieces / n_buckets / (_WAVE_PIECES_PER_BIN * open_bins)
    )
    hash_col, bucket_col, placement_col = (
        unique_column_name(pieces, name) for name in ("_draw", "_lane", "_place")
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def best_fit(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_bucket, bins = None, None
        for bucket_ids, lengths in batches:
            sequence_ids, offsets = [], []
            for bucket_id, length in zip(
                bucket_ids.to_numpy().tolist(), lengths.to_pylist()
            ):
                if bucket_id != current_bucket:
                    current_bucket = bucket_id
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length or 0)
                sequence_ids.append((bucket_id << _LANE_SHIFT) + bin_id)
                offsets.append(offset)
            yield pa.StructArray.from_arrays(
                [sequence_ids, offsets], ["sequence_id", "offset"]
            )

    packed = (
        pieces.withColumn(hash_col, seeded_row_hash(seed))
        .withColumn(bucket_col, pmod(hash_col, lit(n_buckets)))
        .repartition(bucket_col)
        .sortWithinPartitions(
            bucket_col, pmod(hash_col, lit(n_sort_groups)), desc("length"), hash_col
        )
        .withColumn(placement_col, best_fit.asNondeterministic()(bucket_col, "length"))
    )
    output_cols = {name: col(placement_col)[name] for name in ("sequence_id", "offset")}
    return packed.withColumns(output_cols).drop(hash_col, bucket_col, placement_col)


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its ``tokens`` and its documents' ``ids`` and ``offsets``.

    The offsets mark where attention masks reset. A group never exceeds one sequence's tokens.
    """
    parts = array_sort(
        collect_list(struct("offset", col(id_col).alias("id"), "tokens"))
    )
    tokens = aggregate("parts.tokens", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            tokens.alias("tokens"),
            col("parts.id").alias("ids"),
            col("parts.offset").alias("offsets"),
        )
    )
