"""Test that packing keeps every token exactly once and bitset best-fit matches a linear scan."""

import random
from collections import defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from innledger.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from innledger.llm.queries import tokenizer_path
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")
PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def count_gapless_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    placements = collect_tuples(packed.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan(lengths, max_open_bins):
    bins, free_spaces = OpenBins(20, max_open_bins), []
    for length in lengths:
        best_fit = min((space for space in free_spaces if space >= length), default=20)
        if best_fit < 20 or len(free_spaces) == max_open_bins:
            free_spaces.remove(best_fit if best_fit < 20 else min(free_spaces))
        free_spaces += [best_fit - length] * (best_fit > length)
        assert (
            bins.place(length)[1] == 20 - best_fit
            and bins.open == len(free_spaces) <= max_open_bins
        )


def test_sequences_preserve_document_tokens_in_order(spark):
    texts = [*generate_edge_case_texts(100), " a" * 63, " a" * 64, " a" * 127]
    docs = with_conflicting_columns(documents(spark, texts))
    packed = pack_pieces(
        tokenize_and_split(docs, TOKENIZER_PATH, 0, capacity=64),
        capacity=64,
        lane_pieces=3000,
    )
    count_gapless_sequences(packed, 64)
    assembled = collect_tuples(assemble_sequences(packed))
    sequences = {
        sequence_id: np.frombuffer(tokens, "<u4")
        for sequence_id, tokens, _, _ in assembled
    }
    tokens_by_doc = defaultdict(list)
    for doc_id, piece, start, length, sequence_id, offset in sorted(
        collect_tuples(packed.drop("tokens"))
    ):
        assert start == len(tokens_by_doc[doc_id]) and (piece == 0 or length == 64)
        tokens_by_doc[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    expected = Tokenizer.from_file(TOKENIZER_PATH).encode_batch_fast(
        [text or "" for text in texts]
    )
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in enumerate(expected)
    }


def test_packing_is_near_optimal_and_independent_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, 1 + int(rng.lognormvariate(6.5, 1)) % 2048)
        for doc_id in range(20_000)
    ]
    pieces = create_df(spark, rows, PIECE_SCHEMA)
    packed = pack_pieces(pieces, lane_pieces=10_000)
    assert count_gapless_sequences(packed, 2048) <= 1.01 * ceil(
        sum(row[2] for row in rows) / 2048
    )
    assert_same_rows(pack_pieces(pieces.repartition(7), lane_pieces=10_000), packed)


def test_pieces_with_null_ids_pack_efficiently(spark):
    rows = [(None, 0, (1100, 900)[i % 2], i.to_bytes(2)) for i in range(10_000)]
    pieces = create_df(spark, rows, f"{PIECE_SCHEMA}, tokens binary").selectExpr(
        "*", "map(1, 2) AS m"
    )
    assert (
        count_gapless_sequences(pack_pieces(pieces, lane_pieces=1000), 2048)
        <= 1.02 * 5000
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    pieces = with_conflicting_columns(
        create_df(spark, [(1, 0, 5), (None, 0, 5)] * 4, PIECE_SCHEMA)
    )
    packed = pack_pieces(pieces, capacity=10)
    assert count_gapless_sequences(packed, 10) == 4
    assert_same_rows(packed.drop("sequence_id", "offset"), pieces)


def test_handles_empty_input(spark):
    assert assemble_sequences(
        pack_pieces(tokenize_and_split(documents(spark, []), TOKENIZER_PATH, 0))
    ).isEmpty()


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        OpenBins(8, 2).place(9)
