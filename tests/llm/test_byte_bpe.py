"""Test byte-level BPE encoding against reference libraries, and round-trip decoding."""

from base64 import b64decode
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from innledger.llm import byte_bpe
from innledger.llm.byte_bpe import (
    ByteBpeTokenizer,
    decode_ids,
    encode_texts,
    read_vocabulary,
)
from innledger.llm.queries import tokenizer_path
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples

RANKS, JSON = map(tokenizer_path, ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"])
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tiktoken_encoding():
    lines = map(bytes.split, Path(RANKS).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoders():
    return ByteBpeTokenizer(read_vocabulary(RANKS)), tiktoken_encoding()


def test_rank_file_encoding_matches_tiktoken_and_round_trips(spark, encoders):
    texts = generate_edge_case_texts()
    encoded = encode_texts(
        with_conflicting_columns(documents(spark, texts)), RANKS, round_trip=True
    )
    expected = [
        (doc_id, encoders[1].encode_ordinary(text or ""), (text or "").encode(), "mine")
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(collect_tuples(encoded.select("doc_id", "ids", "decoded", "_derived")))
        == expected
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(" \n\t\r'sa1.é  \x1f\x85漢"), min_size=1, max_size=4))
def test_word_splitting_preserves_token_ids(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == encoders[1].encode_ordinary(
            text
        )


def test_word_cache_size_is_bounded(encoders, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 2000)
    for start in range(0, 400, 20):
        text = " ".join(map(str, range(start, start + 20)))
        assert encoders[0].encode(pa.array([text]))[0].tolist() == encoders[
            1
        ].encode_ordinary(text)
        assert encoders[0].known.get_total_buffer_size() <= 4000


def test_json_vocabulary_ids_and_offsets_match_huggingface(spark):
    texts = [text for text in generate_edge_case_texts() if len(text or "") < 100_000]
    encodings = Tokenizer.from_file(JSON).encode_batch([text or "" for text in texts])
    result = encode_texts(documents(spark, texts), JSON, offsets=True).drop("text")
    for (_, ids, starts, ends), expected in zip(
        sorted(collect_tuples(result)), encodings, strict=True
    ):
        assert (ids, list(zip(starts, ends))) == (expected.ids, expected.offsets)


def test_multibyte_character_split_across_chunks_can_be_reassembled(spark):
    text = "a😀漢é😀"
    ids = Tokenizer.from_file(JSON).encode(text).ids
    chunks = [chunk for pos in range(len(ids) + 1) for chunk in (ids[:pos], ids[pos:])]
    decoded = decode_ids(
        create_df(spark, enumerate(chunks), "n int, ids array<int>"), JSON
    )
    rows = [
        row[1:]
        for row in sorted(collect_tuples(decoded.select("n", "head", "text", "tail")))
    ]
    assert any(tail for _, _, tail in rows)
    for (_, first, tail), (head, second, _) in zip(rows[::2], rows[1::2]):
        assert first + (tail + head).decode() + second == text


def test_decode_handles_null_arrays_and_unknown_ids(spark):
    df = create_df(
        spark, [(None,), ([],), ([64, None, -5, 10**10, 65],)], "ids array<bigint>"
    )
    assert_same_rows(decode_ids(df, JSON).select("text"), [("",), ("",), ("a���b",)])


def test_handles_duplicate_rows_and_empty_input(spark):
    duplicates = create_df(spark, [(None, "a")] * 2, "doc_id bigint, text string")
    assert collect_tuples(encode_texts(duplicates, JSON)) == [(None, "a", [64])] * 2
    assert decode_ids(encode_texts(documents(spark, []), JSON), JSON).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(tokenizer_path("word_bpe_49k.json"))
