"""Exact duplicates by progressive refinement, with SQL functions only.

Texts are equal if they are identical once each run of ASCII white space is one space; null counts
as empty. Groups are refined in three steps, and a row leaves as soon as it is alone: by length,
by a hash of the first characters, and by SHA-256 of the whole text.

One scan measures all texts and keeps three numbers of each. A second scan takes up the content
only of rows that a :class:`~innledger.llm.sieve.Sieve` of the survivors catches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from innledger.llm.batches import unique_column_name
from innledger.llm.sieve import BloomFilter, deduplicate_by_key
from innledger.operators.skew import join_aggregate
from innledger.sources.workspace import materialize

PREFIX_CHARS = 256

# Any run of white space but a lone space, which needs no replacing.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"


def normalize_text(text_col: str) -> Column:
    """The text as it is compared."""
    return regexp_replace(
        coalesce(col(text_col), lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def text_digest(text_col: str) -> Column:
    """SHA-256 of the normalised text, in lower-case hex."""
    return sha2(normalize_text(text_col), 256)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[Column] = (),
) -> DataFrame:
    """For each row: its id, ``keep_id``, ``group_size``, ``kept`` and the columns in ``carry``.

    ``keep_id`` is the smallest id among equal texts, and ``kept`` says whether that is the row's
    own. A repeated row is listed and counted each time. A row without an id is kept only if no
    equal text has one. Other columns are ignored, and no text is shuffled.
    """
    flag = unique_column_name(docs, "_survives")
    marked = _build_candidate_filter(docs, id_col, text_col).mark(
        docs, col(id_col), flag
    )
    hashed = materialize(
        marked.select(
            struct(col(id_col), *carry).alias("row"),
            when(col(flag), unhex(text_digest(text_col))).alias("digest"),
        )
    )
    own_id = col("row")[id_col]
    contested = hashed.filter(col("digest").isNotNull())
    groups = contested.groupBy("digest").agg(
        F.min(own_id).alias("keep_id"), count("*").alias("group_size")
    )
    alone = hashed.filter(col("digest").isNull())
    judged = join_aggregate(contested, groups, ["digest"]).unionByName(
        alone.withColumns({"keep_id": own_id, "group_size": lit(1)})
    )
    carried = hashed.schema["row"].dataType.names[1:]
    return judged.select(
        own_id.alias(id_col),
        "keep_id",
        "group_size",
        own_id.eqNullSafe(col("keep_id")).alias("kept"),
        *(col("row")[name].alias(name) for name in carried),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Exactly one row for each text, unchanged: the one with the smallest id, null ids last."""
    key = text_digest(text_col)
    order = [col(id_col).asc_nulls_last(), col(text_col)]
    survivors = _build_candidate_filter(docs, id_col, text_col)
    return survivors.treat(
        docs, col(id_col), lambda some: deduplicate_by_key(some, key, order)
    )


def _build_candidate_filter(docs: DataFrame, id_col: str, text_col: str) -> BloomFilter:
    """A sieve for the ids of rows that share both length and prefix hash with another row."""
    texts = docs.select(col(id_col).alias("id"), normalize_text(text_col).alias("text"))
    prefix = xxhash64(substring("text", 1, PREFIX_CHARS))
    rows = materialize(
        texts.select("id", octet_length("text").alias("length"), prefix.alias("prefix"))
    )
    for keys in (["length"], ["length", "prefix"]):
        shared = rows.groupBy(*keys).count().filter(col("count") > 1).drop("count")
        rows = materialize(join_aggregate(rows, shared, keys, "left_semi"))
    return BloomFilter(rows.select("id"))
