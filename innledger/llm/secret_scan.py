"""Detect secrets in text with regex patterns and a statistical model of random strings.

Two character-level Markov models are trained on labelled samples, one on random strings and one on
ordinary identifiers. A long candidate token is flagged if its log-likelihood ratio is high.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    left,
    lit,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sha2,
    shiftrightunsigned,
    split,
    stack,
    struct,
    substr,
    transform,
    translate,
    unhex,
    xxhash64,
)

from innledger.llm.batches import derive_columns, worker_singleton, sanitize_text
from innledger.llm.sampling import sample_per_label

# Secret kind -> (regex, minimum secret length). The regex's only capture group is the secret.
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
MODEL_KIND = "random"
SAMPLE_DOCS = 1000
SAMPLE_PHRASES = 5000

_CANDIDATE_PATTERN = r"[\w+/-]{16,}={0,2}"
_CHAR_CLASSES = (
    "^",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-/",
    "+",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_TO_INDEX = bytes.maketrans(_ALPHABET.encode(), bytes(range(len(_ALPHABET))))
_PRIOR_WEIGHT = 20.0


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random vs. ordinary) of each character given the previous two.

    A string is classified as random if it scores at least ``min_total`` nats overall and
    ``min_per_char`` nats per character.
    """

    log_ratios: np.ndarray
    min_total: float = 12.0
    min_per_char: float = 0.6

    def log_ratio(self, token: str) -> float:
        """Return the log-likelihood ratio of a token made of letters, digits and ``_-/+``."""
        codes = np.frombuffer(f"^^{token}".encode().translate(_CHAR_TO_INDEX), np.uint8)
        return float(self.log_ratios[codes[:-2], codes[1:-1], codes[2:]].sum())

    def is_random(self, token: str) -> bool:
        """Return whether the token meets both the total and the per-character threshold."""
        return self.log_ratio(token) >= max(
            self.min_total, self.min_per_char * len(token)
        )


def train_secret_model(
    samples: DataFrame, text_col: str = "text", label_col: str = "is_random"
) -> SecretModel:
    """Fit both Markov models to boolean-labelled strings by counting character trigrams in Spark.

    Only the counts are collected to the driver, at most about 300,000 per label. Characters outside
    the alphabet, null texts and null labels are skipped. If either label has no samples, the model
    is neutral and flags nothing.
    """
    padded = concat(lit("^^"), regexp_replace(col(text_col), r"[^\w+/-]", ""))
    trigrams = explode(regexp_extract_all(padded, lit("(?=(...))")))
    labelled = samples.filter(col(label_col).isNotNull())
    exploded = labelled.select(
        col(label_col).cast("int").alias("label"), trigrams.alias("triple")
    )
    totals = exploded.groupBy("label", "triple").count().toArrow()
    codes = "".join(totals["triple"].to_pylist()).encode().translate(_CHAR_TO_INDEX)
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    indices = (
        totals["label"].to_numpy(),
        *np.frombuffer(codes, np.uint8).reshape(-1, 3).T,
    )
    counts[indices] = totals["count"].to_numpy()
    ordinary, random = counts
    log_ratios = np.log(
        _estimate_transition_probabilities(random)
        / _estimate_transition_probabilities(ordinary)
    )
    return SecretModel(
        log_ratios.astype(np.float32) * (ordinary.any() and random.any())
    )


def _estimate_transition_probabilities(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate second-order transition probabilities with bigram and character-class backoff.

    The character-class model keeps half the weight so that words from unseen languages are not
    flagged as random.
    """
    class_sizes = np.array([len(chars) for chars in _CHAR_CLASSES])
    class_ids = np.repeat(np.arange(len(class_sizes)), class_sizes)
    class_index = np.ix_(class_ids, class_ids, class_ids)
    class_counts = np.full([len(class_sizes)] * 3, 0.5)
    np.add.at(class_counts, class_index, trigram_counts)
    class_probs = (class_counts / class_counts.sum(-1, keepdims=True) / class_sizes)[
        class_index
    ]
    probs = class_probs
    for counts in (trigram_counts.sum(0), trigram_counts):
        probs = (counts + _PRIOR_WEIGHT * probs) / (
            counts.sum(-1, keepdims=True) + _PRIOR_WEIGHT
        )
    return (probs + class_probs) / 2


def generate_training_samples(
    docs: DataFrame,
    text_col: str = "text",
    max_docs: int = SAMPLE_DOCS,
    max_phrases: int = SAMPLE_PHRASES,
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic ``(text, is_random)`` training samples from an unlabelled corpus.

    Up to ``max_phrases`` three-word phrases are sampled from up to ``max_docs`` documents. Negative
    samples are the phrases in common identifier styles. Positive samples are their digests in
    common key encodings.
    """
    texts = docs.select(lit("").alias("label"), sanitize_text(text_col).alias("text"))
    sample = sample_per_label(texts, {"": max(docs.count(), 1)}, max_docs, seed)
    phrase_pattern = lit(r"(?i)(?<!\S)([a-z]{2,24} [a-z]{2,24} [a-z]{2,24})(?!\S)")
    matches = sample.select(
        explode(regexp_extract_all("text", phrase_pattern)).alias("p")
    )
    matches = matches.select(_ascii_lower(col("p")).alias("p"))
    phrase = col("p")
    phrase_hash = xxhash64(lit(seed), "p")
    phrases = matches.distinct().orderBy(phrase_hash, phrase).limit(max_phrases)
    phrases = phrases.repartition(docs.sparkSession.sparkContext.defaultParallelism)

    digits = shiftrightunsigned(phrase_hash, 1).cast("string")
    title_case = array_join(transform(split(phrase, " "), _ascii_capitalize), " ")
    pascal_case = replace(title_case, lit(" "))
    identifiers = [
        *(translate(phrase, " ", sep) for sep in ("", "_", "-", "/")),
        *(translate(_ascii_upper(phrase), " ", sep) for sep in ("", "_")),
        *(translate(title_case, " ", sep) for sep in ("", "_")),
        concat(left(phrase, lit(1)), substr(pascal_case, lit(2))),
        concat(pascal_case, right(digits, lit(2))),
        concat_ws("_", translate(phrase, " ", "_"), right(digits, lit(4))),
        regexp_replace(digits, r"(\d{4})(?=\d)", "$1-"),
        digits,
    ]

    def base64_digest(salt: str):
        return base64(unhex(sha2(concat(lit(salt), phrase), 384)))

    keys = [
        sha2(phrase, 256),
        _ascii_upper(sha2(phrase, 512)),
        base64_digest("base64"),
        translate(base64_digest("url"), "+/", "-_"),
        translate(base64_digest("base62"), "+/", ""),
        regexp_replace(base64_digest("lower"), "[^a-z0-9]", ""),
        regexp_replace(base64_digest("upper"), "[^A-Z0-9]", ""),
    ]
    labelled = [(text, False) for text in identifiers] + [
        (key.substr(1, 32), True) for key in keys
    ]
    stack_args = (arg for text, label in labelled for arg in (text, lit(label)))
    return phrases.select(
        stack(lit(len(labelled)), *stack_args).alias("text", "is_random")
    )


def _ascii_upper(text: Column) -> Column:
    """Uppercase ASCII only, saving each executor the seconds spent building Unicode case tables."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _ascii_capitalize(word: Column) -> Column:
    return overlay(word, _ascii_upper(word.substr(1, 1)), 1)


class SecretScanner:
    """Per-worker scanner that applies the regex patterns and the model."""

    def __init__(self, *model_fields):
        self.model = SecretModel(*model_fields)

    def spans(
        self, texts: pa.Array, whole_matches: bool = False
    ) -> list[list[tuple[str, int, int]]]:
        """Return each text's ``(kind, start, end)`` spans, sorted by start, then pattern order."""
        spans_by_row = [[] for _ in range(len(texts))]
        seen = set()
        for kind, (pattern, min_length) in BASE_PATTERNS.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[1]) >= min_length:
                    spans_by_row[row].append(
                        (kind, *match.span(0 if whole_matches else 1))
                    )
                    seen.add((row, *match.span(1)))
        for row, match in _iter_matches(texts, _CANDIDATE_PATTERN):
            if (row, *match.span()) not in seen and self.model.is_random(
                match[0].rstrip("=")
            ):
                spans_by_row[row].append((MODEL_KIND, *match.span()))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row index, match)`` pairs, prefiltering the texts with Arrow's regex engine."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    find_matches = re.compile(pattern, re.ASCII).finditer
    for row, text in zip(rows.to_pylist(), texts.take(rows).to_pylist()):
        for match in find_matches(text):
            yield row, match


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``(kind, start, end)`` of every secret in the full text.

    Offsets are in code points and ``end`` is exclusive. An assignment's span covers its value, or
    runs from its name through its value if ``whole_matches`` is set. Matches of one pattern are
    leftmost and non-overlapping, but spans of different kinds may overlap. The model adds spans of
    kind ``random`` unless a pattern already matched exactly the same secret.

    Null and empty texts have no secrets. Rows are scanned independently, without a shuffle. An
    existing ``secrets`` column is replaced.
    """
    scanner = worker_singleton(docs.sparkSession, SecretScanner, *vars(model).values())
    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return derive_columns(
        docs,
        sanitize_text(text_col),
        schema,
        lambda texts: [scanner().spans(texts, whole_matches)],
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace secrets with ``mask``, merging overlaps. Texts without secrets are unchanged."""
    scanner = worker_singleton(docs.sparkSession, SecretScanner, *vars(model).values())

    def redact_batch(texts: pa.Array) -> list[list]:
        scanned = zip(texts, scanner().spans(texts))
        return [
            [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in scanned
            ]
        ]

    packed = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    redacted = derive_columns(
        packed, sanitize_text("text"), "redacted string", redact_batch
    )
    updated_row = col("row").withField(text_col, coalesce("redacted", "text"))
    return redacted.select(updated_row.alias("row")).select("row.*")


def _mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*segments, text[cursor:]])
