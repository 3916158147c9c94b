"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, including extra ones. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from innledger.llm.exact_dedup import drop_exact_duplicates
from innledger.llm.jaccard_join import drop_near_duplicates
from innledger.llm.language_id import has_letter, predict_language, train_language_model
from innledger.llm.packing import tokenize_and_split, pack_pieces
from innledger.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_VOCABULARY,
    read_table,
    tokenizer_path,
)
from innledger.llm.secret_scan import (
    generate_training_samples,
    redact_secrets,
    train_secret_model,
)
from innledger.sources.workspace import release, scratch_scope

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or with a top language score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own language labels. If there are no labels, the score
    filter is skipped and every document that contains a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    scored = predict_language(docs.select(struct("*").alias("doc")), model, "doc.text")
    return scored.filter(col("score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for modified texts. No documents are dropped."""
    model = train_secret_model(generate_training_samples(docs))
    redacted = redact_secrets(docs.select(struct("*").alias("doc"), "text"), model)
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        new_length = when(col("text") != col("doc.text"), length("text"))
        doc = doc.withField("n_chars", coalesce(new_length, "doc.n_chars"))
    return redacted.select(doc.alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its 16-bit token ids and position in a sequence."""
    path = tokenizer_path(PACKING_VOCABULARY)
    return pack_pieces(tokenize_and_split(docs, path, END_OF_DOCUMENT_ID, id_bytes=2))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage.

    Once a stage's output is written, its scratch tables and the previous output are released.
    """
    docs = read_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        with scratch_scope(spark) as materialize_output:
            result = materialize_output(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs
