"""Queries that run each operator with production parameters on a full table in a source directory.

Every query is a function of ``(spark, source)``. It returns digests and counts instead of the
operator's full output, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from innledger.llm import secret_scan, warc
from innledger.llm.byte_bpe import encode_texts
from innledger.llm.embedding_dedup import cluster_by_cosine_similarity
from innledger.llm.exact_dedup import find_exact_duplicates, text_digest
from innledger.llm.jaccard_join import cluster_by_jaccard_similarity
from innledger.llm.language_id import predict_language, train_language_model
from innledger.llm.packing import SEQUENCE_TOKENS, tokenize_and_split, pack_pieces
from innledger.llm.sharding import assign_shards
from innledger.llm.token_counts import count_tokens
from innledger.sources.tables import table_path
from innledger.sources.workspace import materialize, resolve_output_folder

ROW_OVERHEAD_BYTES = 8
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read the table ``<name>.parquet`` from the ``source`` directory."""
    return spark.read.parquet(table_path(str(source), name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _text_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))


def document_shards(spark: SparkSession, source: str, n_shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, balanced by row count and stratified by source."""
    doc_stats = read_table(spark, source).select(
        "doc_id",
        "source",
        (length(_text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
    )
    return assign_shards(materialize(doc_stats), n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return encode_texts(read_table(spark, source), path, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one kept when deduplicating on whitespace-normalized text."""
    return find_exact_duplicates(
        read_table(spark, source), carry=[text_digest("text").alias("text_sha256")]
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret counts, a digest of the full pattern matches, and all spans."""
    docs = read_table(spark, source)
    model = secret_scan.train_secret_model(secret_scan.generate_training_samples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *map(count_spans, secret_scan.BASE_PATTERNS),
        sha2(format_spans(filter_spans(*secret_scan.BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_spans(secret_scan.MODEL_KIND),
    )


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to ``output`` as WARC archives, read them back and list their records."""
    output_dir = resolve_output_folder(spark, output)
    warc.write_archives(
        warc.build_page_records(read_table(spark, source, "pages")), output_dir
    )
    records = warc.build_record_index(warc.read_archives(spark, output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    path = tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = tokenize_and_split(read_table(spark, source), path, END_OF_DOCUMENT_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from all training."""
    is_holdout = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, source).withColumn("held_out", is_holdout)
    model = train_language_model(docs.filter(~col("held_out")))
    return predict_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return cluster_by_jaccard_similarity(
        read_table(spark, source), width=4, threshold=0.85
    )


def token_budgets(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and word-level tokens, and flag those over the sequence limit."""
    path = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return count_tokens(read_table(spark, source), path).select(
        "doc_id",
        length(_text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster embeddings that have a cosine similarity of at least 0.95."""
    return cluster_by_cosine_similarity(
        read_table(spark, source, "embeddings"), threshold=0.95
    )
