"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are TF-IDF vectors of hashed 1- to 3-grams. The weights are learned by FTRL-Proximal with an
elastic-net penalty (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013): each
epoch trains on several shards in parallel, and Spark averages their states. A temperature fitted on
a holdout set then calibrates the probabilities (Guo et al., "On Calibration of Modern Neural
Networks", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, avg, col, lit

from innledger.llm.batches import (
    derive_columns,
    map_batches,
    worker_singleton,
    find_run_starts,
    iter_slices,
    sanitize_text,
)
from innledger.llm.sampling import sample_per_label
from innledger.sources.workspace import materialize

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 2000
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_PATTERN = r"\p{L}"
# Treat ASCII non-letters as word separators so a key or phone number cannot dominate a short text.
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_HOLDOUT_INTERVAL = 5
# Small enough for a slice's n-grams to be sorted within the CPU cache.
_CACHE_SLICE_BYTES = 1 << 16

SparseFeatures = tuple[np.ndarray, np.ndarray]


def has_letter(text_col: str) -> Column:
    """Return whether the text contains a letter, which language identification requires."""
    return sanitize_text(text_col).rlike(_LETTER_PATTERN)


def _count_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each text's distinct features, their counts and its offset, one slice at a time."""
    lowercased = (
        pc.utf8_lower(texts).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    for row_slice in iter_slices(texts, _CACHE_SLICE_BYTES):
        normalized = (
            b" ".join(text.translate(_NON_LETTER_TO_SPACE).split())
            for text in lowercased[row_slice]
        )
        padded = [f" {text.decode()} " for text in normalized]
        joined = "".join(padded) + " " * _MAX_NGRAM_LENGTH
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        lengths = np.array([len(text) for text in padded])
        base_keys = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
        row_keys = base_keys[:-1].repeat(lengths)
        ends = lengths.cumsum()
        keys = np.empty((_MAX_NGRAM_LENGTH, len(row_keys)), np.uint32)
        hashes = np.ones_like(row_keys)
        for char_offset, ngram_keys in enumerate(keys):
            hashes ^= code_points[char_offset : char_offset + len(row_keys)]
            hashes *= _HASH_MULTIPLIER
            np.bitwise_or(hashes >> (32 - _FEATURE_BITS), row_keys, out=ngram_keys)
            # N-grams that run past the end of their text get a sentinel key that sorts last.
            ngram_keys[ends[:, None] - 1 - np.arange(char_offset)] = base_keys[-1]
        keys = keys.ravel()
        keys.sort()
        run_starts = find_run_starts(keys)
        distinct_keys = keys[run_starts[:-1]]
        features = (distinct_keys & (_NUM_FEATURES - 1)).astype(np.intp)
        yield features, np.diff(run_starts), np.searchsorted(distinct_keys, base_keys)


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[SparseFeatures]:
    """Yield each text's features and values: sublinear TF times IDF, L2-normalized."""
    for features, counts, offsets in _count_ngrams(texts):
        values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
        values /= np.sqrt(np.add.reduceat(values * values, offsets[:-1])).repeat(
            np.diff(offsets)
        )
        for start, end in pairwise(offsets.tolist()):
            yield features[start:end], values[start:end]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Map ``features`` to weight matrix rows starting at 1, and all other features to row 0."""
    feature_index = np.zeros(_NUM_FEATURES, np.int32)
    feature_index[features] = np.arange(1, len(features) + 1)
    return feature_index


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier with a weight per language in ``weights[rows[feature]]``; row 0 is zero."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated score of each language for one slice of texts."""
        vectors = _compute_tfidf_vectors(texts, self.idf)
        scores = [
            values @ self.weights.take(self.rows[features], 0)
            for features, values in vectors
        ]
        return np.array(scores, np.float64)


@dataclass(frozen=True)
class FtrlParams:
    """The per-coordinate learning rate ``alpha / (beta + sqrt(n))`` and the L1 and L2 penalties."""

    alpha: float = 0.2
    beta: float = 0.02
    l1: float = 0.01
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the summed adjusted gradients ``z`` and squared gradients ``n``."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, z: np.ndarray, n: np.ndarray, vector: SparseFeatures, label: int
    ) -> None:
        """Update the optimizer state in place with one training example."""
        rows, values = vector
        z_before, n_before = z[rows], n[rows]
        weights = self.weights(z_before, n_before)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        n[rows] = n_after = n_before + gradient * gradient
        sigma = (np.sqrt(n_after) - np.sqrt(n_before)) / self.alpha
        z[rows] = z_before + gradient - sigma * weights


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    rows_per_language: int = ROWS_PER_LANGUAGE,
    epochs: int = 3,
    shards: int = 8,
    ftrl: FtrlParams = FtrlParams(),
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the labelled rows whose text contains a letter.

    Document frequencies are counted over all such rows. The classifier is fitted on a seeded sample
    of at most ``rows_per_language`` distinct full texts per language, a fifth of which is held out
    for temperature scaling. Duplicate texts neither bias nor shrink the sample. The model does not
    depend on partitioning. With no eligible rows its language list is empty; more than
    ``MAX_LANGUAGES`` distinct labels raise ``ValueError``.
    """
    rows = docs.select(col(label_col).cast("string"), sanitize_text(text_col)).toDF(
        "label", "text"
    )
    labelled = rows.filter(
        col("label").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    distinct_counts = labelled.groupBy("label").agg(approx_count_distinct("text"))
    label_counts = dict(distinct_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} different values")
    sample = materialize(
        sample_per_label(labelled, label_counts, rows_per_language, seed)
    )
    languages = sorted(
        row.label for row in sample.filter("place = 1").select("label").collect()
    )

    # Every text is padded with spaces, so the maximum document frequency is the number of texts.
    doc_frequencies = _count_document_frequencies(labelled.select("text"))
    idf = (1 + np.log((1 + doc_frequencies.max()) / (1 + doc_frequencies))).astype(
        np.float32
    )
    seen_features = np.flatnonzero(doc_frequencies)
    zero_weights = np.zeros((len(seen_features) + 1, len(languages)), np.float32)
    model = LanguageModel(
        languages, idf, _build_feature_index(seen_features), zero_weights
    )
    if not languages:
        return model

    is_holdout = col("place") % _HOLDOUT_INTERVAL == 0
    examples = sample.filter(~is_holdout).withColumn("shard", col("place") % shards)
    state = np.stack([zero_weights, zero_weights])
    for _ in range(epochs):
        state = _run_epoch(examples, model, state, ftrl)
    weights = ftrl.weights(*state)
    is_nonzero = weights[1:].any(axis=1)
    model = replace(
        model,
        rows=_build_feature_index(seen_features[is_nonzero]),
        weights=weights[np.append(True, is_nonzero)],
    )
    return replace(
        model, temperature=_fit_temperature(sample.filter(is_holdout), model)
    )


def _count_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                for features, _, _ in _count_ngrams(batch["text"][row_slice]):
                    np.add.at(counts, features, 1)
        seen_features = np.flatnonzero(counts)
        yield pa.record_batch(
            {"feature": seen_features, "texts": counts[seen_features]}
        )

    partial_counts = map_batches(texts, count_partition, "feature bigint, texts bigint")
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), _NUM_FEATURES
    )


def _run_epoch(
    examples: DataFrame, model: LanguageModel, state: np.ndarray, ftrl: FtrlParams
) -> np.ndarray:
    """Train each shard for one epoch with languages interleaved, and return the merged state.

    Each coordinate is averaged over the shards that updated it.
    """
    broadcast_state = examples.sparkSession.sparkContext.broadcast(
        (model.idf, model.rows, state)
    )
    label_index = {language: i for i, language in enumerate(model.languages)}

    def train_shard(shard: pa.Table) -> pa.Table:
        idf, feature_index, initial_state = broadcast_state.value
        z, n = initial_state.copy()
        shard = shard.sort_by([("place", "ascending"), ("label", "ascending")])
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_pylist()
        for row_slice in iter_slices(texts):
            for (features, values), label in zip(
                _compute_tfidf_vectors(texts[row_slice], idf), labels[row_slice]
            ):
                ftrl.learn(z, n, (feature_index[features], values), label_index[label])
        changed = np.flatnonzero(z != initial_state[0])
        return pa.table({"cell": changed, "z": z.take(changed), "n": n.take(changed)})

    updates = examples.groupBy("shard").applyInArrow(
        train_shard, "cell bigint, z float, n float"
    )
    means = (
        updates.groupBy("cell").agg(avg("z").alias("z"), avg("n").alias("n")).toArrow()
    )
    broadcast_state.unpersist()
    new_state, (indices, *values) = state.copy(), (
        column.to_numpy() for column in means.columns
    )
    new_state.reshape(2, -1)[:, indices] = values
    return new_state


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss on the holdout set.

    Targets are smoothed as in Platt scaling; otherwise an error-free sample would drive it to 0.
    """
    get_model = worker_singleton(
        holdout.sparkSession, LanguageModel, *vars(model).values()
    )
    scored = derive_columns(
        holdout,
        col("text"),
        "logits array<double>",
        lambda x: [list(get_model().logits(x))],
    )
    rows = scored.select("label", "logits").collect()
    if not rows:
        return 1.0
    logits = np.array([row.logits for row in rows])
    one_hot = np.array(
        [[row.label == language for language in model.languages] for row in rows]
    )
    targets = (one_hot * len(rows) + 1) / (len(rows) + len(model.languages))
    temperatures = np.geomspace(0.05, 20, 241)
    losses = [
        -(targets * np.log(_softmax(logits / t) + 1e-300)).sum() for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def predict_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using only each row's full text.

    A null text, or one with no letters, gets ``und`` and 0, as does every text if the model has
    no languages. Ties are broken by language name. Rows are scored independently, without a
    shuffle. Existing columns with the same names are replaced.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    get_model = worker_singleton(
        docs.sparkSession, LanguageModel, *vars(model).values()
    )

    def predict(texts: pa.Array) -> list:
        worker_model = get_model()
        probs = _softmax(worker_model.logits(texts) / worker_model.temperature)
        contains_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        predictions = pa.array(worker_model.languages).take(probs.argmax(axis=1))
        return [
            pc.if_else(contains_letter, predictions, UNDETERMINED),
            pc.if_else(contains_letter, probs.max(1), 0.0),
        ]

    return derive_columns(
        docs, sanitize_text(text_col), "lang_pred string, score double", predict
    )
