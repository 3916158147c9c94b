"""Seeded hash-based sampling that is deterministic across partitionings and task retries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

_OVERSAMPLING_FACTOR = 1.25


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def seeded_row_hash(seed: int) -> Column:
    """Return a seeded 64-bit hash of all of a row's columns, regardless of their types."""
    return xxhash64(lit(seed), struct("*").cast("string"))


def sample_per_label(
    df: DataFrame, label_counts: Mapping[str, int], limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` distinct ``(label, text)`` rows per label, ranked from 1 in ``place``.

    ``label_counts`` holds the approximate distinct text count per label, so the scan emits few
    surplus rows. Duplicates share a hash, so including them in the counts shrinks the sample.
    """
    sampling_rates = create_map(
        *(
            lit(item)
            for label, count in label_counts.items()
            for item in (label, _OVERSAMPLING_FACTOR * limit / count)
        )
    ).cast("map<string, double>")
    text_hash = uniform_hash(seed, "text")
    sampled = df.filter(text_hash < sampling_rates[col("label")]).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy(text_hash, "text"))
    return sampled.withColumn("place", rank).filter(col("place") <= limit)
