"""Canonicalize spelling variants of origins and locations.

Values that differ only in case, accents or trailing spaces form one group, whose canonical spelling
is the minimum in code-point order. Collated comparison is slow, so rows are always reduced to
their distinct spellings before collation is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from innledger.functions.text import collation_key
from innledger.sources.workspace import materialize


def collation_window(column: str) -> WindowSpec:
    """Return a window partitioned by collation key, for input with one row per exact spelling."""
    return Window.partitionBy(collation_key(col(column)))


def aggregate_spelling_variants(
    variants: DataFrame, column: str, *measures: Column
) -> DataFrame:
    """Aggregate from one row per exact spelling to one row per collation key."""
    groups = variants.groupBy(collation_key(col(column)).alias("_group"))
    return groups.agg(F.min(column).alias(column), *measures).drop("_group")


def get_canonical_spellings(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of ``column`` with its canonical spelling in ``_label``.

    The result is materialized so that Spark knows its size and can avoid a shuffle when joining it.
    """
    spellings = df.select(column).distinct()
    return materialize(
        spellings.withColumn("_label", F.min(column).over(collation_window(column)))
    )


def canonicalize_spellings(
    df: DataFrame, column: str, mapping: DataFrame | None = None
) -> DataFrame:
    """Replace ``column`` with its canonical spelling in ``mapping``, derived from ``df`` by default."""
    mapping = get_canonical_spellings(df, column) if mapping is None else mapping
    return df.join(mapping, column).withColumn(column, col("_label")).select(df.columns)
