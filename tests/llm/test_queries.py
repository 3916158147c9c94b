"""Test each query on the sample tables against its reference SQL or reference library."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from innledger.llm import queries
from innledger.plain_sql import get_plain_sql
from tests.llm.corpus import documents
from tests.llm.test_byte_bpe import tiktoken_encoding
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    assert_same_rows,
    get_physical_plan,
    read_table,
    collect_tuples,
)

PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow|ExistingRDD")


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return {row["doc_id"]: row["text"] or "" for row in read_table(folder, "documents")}


@pytest.fixture(autouse=True)
def plans(monkeypatch):
    """Capture the physical plan of each Parquet write in a test and fail on unscalable plans."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    yield captured_plans
    assert not any(map(UNSCALABLE_PLAN_PATTERN.search, captured_plans))


def hex_digest(text):
    return sha256(text.encode()).hexdigest()


def get_reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_name))
    return dict(
        zip(
            texts,
            (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(list(texts.values()))
            ),
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.near_duplicate_groups,
        queries.embedding_duplicates,
        queries.archived_pages,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = conn.sql(get_plain_sql(query))
        result = query(spark, folder)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("query", [queries.document_shards, queries.exact_duplicates])
def test_sharding_and_exact_dedup_use_no_python_operators(spark, small, plans, query):
    plans.append(get_physical_plan(query(spark, small)))
    assert not any(map(PYTHON_OPERATOR_PATTERN.search, plans))


def test_document_shards(spark, folder, texts):
    rows = collect_tuples(queries.document_shards(spark, folder))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    counts = Counter(row[4] for row in rows)
    assert (
        set(counts) == set(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_token_round_trip(spark, folder, texts):
    token_ids = dict(
        zip(texts, tiktoken_encoding().encode_ordinary_batch(list(texts.values())))
    )
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            hex_digest(",".join(map(str, token_ids[doc_id]))),
            hex_digest(text),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.token_round_trip(spark, folder), expected)


def test_token_budgets(spark, folder, texts):
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in get_reference_token_ids("word_bpe_49k.json", texts).items()
    ]
    assert_same_rows(queries.token_budgets(spark, folder), expected)


def test_packed_pieces(spark, folder, texts):
    token_ids = {
        doc_id: [*ids, 0]
        for doc_id, ids in get_reference_token_ids("byte_bpe_50k.json", texts).items()
    }
    rows = collect_tuples(queries.packed_pieces(spark, folder))
    n_tokens = sum(map(len, token_ids.values()))
    for doc_id, _, start, length, crc, _, _ in rows:
        assert crc == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
    assert sum(row[3] for row in rows) == n_tokens
    assert len({row[5] for row in rows}) <= 1.01 * n_tokens / 2048


def test_secret_findings(spark, folder, texts):
    key_names = "password|passwd|secret|token|api_?key"
    patterns = {
        "assign": (rf"""(?ai)({key_names})["']? *[:=] *["']?([a-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = []
    for doc_id, text in texts.items():
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in patterns.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        formatted_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda s: s[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in patterns]
        expected.append((doc_id, *counts, hex_digest(formatted_spans), formatted_spans))
    result = queries.secret_findings(spark, folder).drop("n_random")
    assert any(row[-1] for row in expected)
    assert_same_rows(result, expected)


def test_secret_findings_assignment_spans_start_at_key_name(spark, tmp_path):
    # All keys, tokens and passwords here are fake test data.
    cases = {
        None: (0, 0, 0, ""),
        "password = abcde": (0, 0, 0, ""),
        "PassWord = 'abc.def'": (1, 0, 0, "assign:0:19"),
        '😀é my_token":"' + "0f" * 12: (1, 0, 1, "assign:6:38,hex:14:38"),
        "api_key=AKIA" + "EXAMPLE0" * 2: (1, 1, 0, "assign:0:28,access:8:28"),
        "0" * 23
        + "apikey=abcdef secret:ghijkl": (
            2,
            0,
            1,
            "hex:0:24,assign:23:36,assign:37:50",
        ),
    }
    documents(spark, cases).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, hex_digest(formatted_spans), formatted_spans, 0)
        for doc_id, (*counts, formatted_spans) in enumerate(cases.values())
    ]
    assert_same_rows(queries.secret_findings(spark, str(tmp_path)), expected)


def test_document_languages(spark, folder):
    labels = {row["doc_id"]: row["lang"] for row in read_table(folder, "documents")}
    rows = collect_tuples(queries.document_languages(spark, folder))
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in labels
    ]
    assert_same_rows([row[:2] for row in rows], expected_split)
    assert (
        np.mean(
            [
                prediction == labels[doc_id]
                for doc_id, held_out, prediction, _ in rows
                if held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= row[3] <= 1 for row in rows)
