"""Test secret patterns against hand-computed spans, and the Markov models on held-out strings.

All keys, tokens and passwords here are fake test data.
"""

import random
import string

import pytest

from innledger.llm.queries import read_table
from innledger.llm.secret_scan import (
    generate_training_samples,
    find_secrets,
    redact_secrets,
    train_secret_model,
)
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples

HEX_TOKEN = "0123456789abcdef01234567"
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
RANDOM_TOKEN = "xK9fT2qLz8Rw4NvB7mYc1HdP"
NON_SECRET_TEXTS = [
    *(
        "internationalization",
        "Donaudampfschifffahrtsgesellschaft",
        "getElementsByTagName",
    ),
    *(
        "AbstractSingletonProxyFactoryBean",
        "MAX_CONNECTION_POOL_SIZE",
        "read_csv_with_header_v2",
    ),
    *("usr/local/share/applications", "state-of-the-art-results", "1234567890123456"),
    *("XMLHttpRequestUpload", "--------------------", "2024-01-15_quarterly_report"),
]


@pytest.fixture(scope="module")
def model(spark, small):
    return train_secret_model(generate_training_samples(read_table(spark, small)))


def collect_secret_spans(spark, model, texts):
    findings = find_secrets(with_conflicting_columns(documents(spark, texts)), model)
    rows = sorted(collect_tuples(findings.select("doc_id", "secrets")))
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


def test_finds_expected_secret_spans(spark, model):
    cases = {
        None: [],
        "": [],
        "PassWord = 'abc.def'": [("assign", 12, 19)],
        "apikey:abcde token=token = abcdef": [],
        "ſecret=abcdef secret=abcédef secret\t=abcdef": [],
        f'😀é token":"{HEX_TOKEN}"': [("assign", 11, 35), ("hex", 11, 35)],
        f"api_key={AWS_ACCESS_KEY}": [("assign", 8, 28), ("access", 8, 28)],
        f"see {RANDOM_TOKEN}.": [("random", 4, 28)],
        "word " * 600_000 + HEX_TOKEN: [("hex", 3_000_000, 3_000_024)],
    }
    assert collect_secret_spans(spark, model, list(cases)) == list(cases.values())


def test_whole_matches_includes_key_name_and_preserves_model_spans(spark, model):
    docs = documents(spark, [f"token={RANDOM_TOKEN} {RANDOM_TOKEN}"])
    for whole_matches, start in [(False, 6), (True, 0)]:
        row = find_secrets(docs, model, whole_matches=whole_matches).first()
        assert row.secrets == [("assign", start, 30), ("random", 31, 55)]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_held_out_random_strings(model, alphabet):
    rng = random.Random(0)
    assert (
        sum(model.is_random("".join(rng.choices(alphabet, k=32))) for _ in range(500))
        >= 475
    )


def test_does_not_flag_ordinary_identifiers(model):
    assert [word for word in NON_SECRET_TEXTS if model.is_random(word)] == []


def test_training_labels_determine_classification(spark):
    rows = [("abab" * 6, True), ("cdcd" * 6, False)] * 20
    rows += [(None, True), ("é", False), ("x", None)]
    model = train_secret_model(create_df(spark, rows, "text string, is_random boolean"))
    assert model.is_random("ba" * 12) and not model.is_random("dc" * 12)


def test_only_patterns_match_without_training_samples(spark):
    empty_model = train_secret_model(generate_training_samples(documents(spark, [])))
    spans = collect_secret_spans(
        spark,
        empty_model,
        [RANDOM_TOKEN, HEX_TOKEN, HEX_TOKEN[1:], AWS_ACCESS_KEY[:-1]],
    )
    assert spans == [[], [("hex", 0, 24)], [], []]
    assert collect_secret_spans(spark, empty_model, []) == []


def test_redaction_merges_overlaps_and_preserves_clean_and_duplicate_rows(spark, model):
    def make_docs(text):
        rows = [(1, text), (1, text), (None, None), (2, ""), (3, "clean")]
        return with_conflicting_columns(
            create_df(spark, rows, "doc_id bigint, text string")
        )

    redacted = redact_secrets(make_docs(f"{RANDOM_TOKEN} é token={HEX_TOKEN}!"), model)
    assert_same_rows(redacted, make_docs("[REDACTED] é token=[REDACTED]!"))
