"""Tests that token counts from the compiled transducer match the tokenizers library."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from innledger.llm import transducer
from innledger.llm.queries import tokenizer_path
from innledger.llm.token_counts import TokenCounter, count_tokens, read_word_bpe
from innledger.llm.transducer import CHUNK_SIZE, Transducer
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples

TOKENIZER_PATH = tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def by_library():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(*read_word_bpe(TOKENIZER_PATH))


def test_counts_match_tokenizer_on_edge_cases(spark, by_library):
    texts = generate_edge_case_texts()
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts)), TOKENIZER_PATH
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), enumerate(by_library(texts))
    )


def test_handles_duplicate_rows_and_empty_input(spark):
    duplicates_df = create_df(spark, [(None, "It's")] * 2, "doc_id bigint, text string")
    assert (
        collect_tuples(count_tokens(duplicates_df, TOKENIZER_PATH))
        == [(None, "It's", 2)] * 2
    )
    assert count_tokens(documents(spark, []), TOKENIZER_PATH).isEmpty()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=10))
def test_counts_match_tokenizer_on_arbitrary_unicode(counter, by_library, texts):
    assert counter.count(texts).tolist() == by_library(texts)


def test_counts_match_tokenizer_on_concatenated_tokens_and_multi_chunk_runs(
    counter, by_library
):
    rng = random.Random(0)
    tokens = [token for token in read_word_bpe(TOKENIZER_PATH)[0] if token.isascii()]
    texts = [
        "".join(rng.choices(tokens, k=rng.choice([2, 3, 200]))) for _ in range(150)
    ]
    texts += [
        "q" * shift + unit * 9000
        for shift in range(4)
        for unit in ("a", "ha", "!", "abc")
    ]
    assert counter.count(texts).tolist() == by_library(texts)


def test_state_table_reset_mid_word_preserves_counts(counter, by_library, monkeypatch):
    monkeypatch.setattr(transducer, "MAX_STATES", 2)
    texts = ["x " + "unbelievable" * 100_000]
    assert counter.count(texts).tolist() == by_library(texts)
    assert len(counter.transducer.states) < 100


def test_state_maps_compose_when_state_depends_on_entire_prefix():
    def add_with_carry(state, digit):
        return ((state + digit) % 7, (state + digit) // 7) if digit else (0, 0)

    chunks = np.random.default_rng(0).integers(1, 10, (300, CHUNK_SIZE))
    chunks[[99, 299], -1] = 0
    totals = Transducer(0, add_with_carry).count(chunks, np.repeat([0, 1], [100, 200]))
    assert totals.tolist() == [chunks[:100].sum() // 7, chunks[100:].sum() // 7]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        read_word_bpe(tokenizer_path("byte_bpe_50k.json"))
