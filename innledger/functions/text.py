"""Normalized text keys for matching and grouping."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    collate,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    struct,
    trim,
)


def collation_key(text: Column) -> Column:
    """Build a comparison and grouping key ignoring case, accents and trailing spaces in any script.

    The collation distinguishes accents from marks that are letters, but it also equates pairs like
    2 and ², æ and ae, or hiragana and katakana. The ``letters`` field keeps those distinct. It
    needs an Arrow UDF because Spark lacks Unicode decomposition, so deduplicate first if possible.
    """

    @arrow_udf("string")
    def normalize_letters(texts: pa.Array) -> pa.Array:
        stripped = pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFD"), r"\p{M}", ""
        )
        return pc.utf8_lower(pc.utf8_upper(stripped))

    collated = collate(text, "UNICODE_CI_AI_RTRIM")
    return struct(
        collated.alias("collated"), normalize_letters(rtrim(text)).alias("letters")
    )


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address; return null if the result is empty."""
    return nullif(lower(trim(email)), lit(""))


def normalize_phone(phone_number: Column) -> Column:
    """Strip non-digits from a phone number; return null if the result is empty."""
    return nullif(regexp_replace(phone_number, "[^0-9]+", ""), lit(""))
