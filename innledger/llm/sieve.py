"""Bloom filter prefiltering, to process the few rows with given keys without shuffling the rest."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from innledger.llm.batches import unique_column_name
from innledger.sources.workspace import materialize

MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 6
_MAX_KEYS_PER_WORD = 32


class BloomFilter:
    """A Bloom filter over a single-column DataFrame of keys, built and probed with SQL functions.

    It has no false negatives and a false positive rate of about 2%. The broadcast bitmap is capped
    at ``max_words`` 64-bit words. If there are too many keys to fit, nothing is broadcast and every
    row is a candidate. This affects the cost of the exact step downstream, but not its result.
    """

    def __init__(self, keys: DataFrame, max_words: int = MAX_WORDS):
        self.keys = keys.toDF("key")
        self.size = keys.count()
        self.words = min(self.size // _KEYS_PER_WORD + 64, max_words)

    def _word(self, key: Column) -> Column:
        return pmod(shiftright(xxhash64(key), 18), lit(self.words))

    def _bits(self, key: Column) -> Column:
        offsets = (
            shiftright(xxhash64(key), n).bitwiseAND(63).cast("int") for n in (0, 6, 12)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in offsets
        )
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    def mark(self, df: DataFrame, key: Column, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true where the row's key may be in the filter."""
        if not 0 < self.size <= self.words * _MAX_KEYS_PER_WORD:
            return df.withColumn(flag_col, lit(self.size > 0))
        word_col = unique_column_name(df, "_word")
        bits_col = unique_column_name(df, "_bits")
        bitmap = self.keys.groupBy(self._word(col("key")).alias(word_col)).agg(
            bit_or(self._bits(col("key"))).alias(bits_col)
        )
        is_candidate = (
            col(bits_col).bitwiseAND(self._bits(key)).eqNullSafe(self._bits(key))
        )
        joined = df.join(broadcast(bitmap), self._word(key) == col(word_col), "left")
        return joined.withColumn(flag_col, is_candidate).drop(word_col, bits_col)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches and definite non-matches."""
        flag = unique_column_name(df, "_caught")
        flagged = self.mark(df, key, flag)
        return flagged.filter(col(flag)).drop(flag), flagged.filter(~col(flag)).drop(
            flag
        )

    def treat(
        self, df: DataFrame, key: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the candidate rows and pass the rest through.

        Equivalent to ``transform(df)`` as long as it leaves rows with other keys unchanged.
        """
        candidates, unmatched = self.split(df, key)
        return unmatched.union(transform(candidates))


def exclude_keys(df: DataFrame, key_col: str, keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` on ``key_col`` against the single-column ``keys``. Null keys are kept."""
    alias = unique_column_name(df, "_unwanted")
    candidates, unmatched = BloomFilter(keys).split(df, col(key_col))
    return unmatched.union(
        candidates.join(keys.toDF(alias), col(key_col) == col(alias), "left_anti")
    )


def deduplicate_by_key(
    df: DataFrame, key: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to ``order``. A task emits at most one row per key."""
    rank_col = unique_column_name(df, "_place")
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def deduplicate_by_id(
    df: DataFrame, id_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Drop rows with a null id and keep the first row per id according to ``order``."""
    key = col(id_col)
    df = df.filter(key.isNotNull())
    duplicate_ids = (
        df.groupBy(key.alias("key")).count().filter(col("count") > 1).select("key")
    )
    bloom_filter = BloomFilter(materialize(duplicate_ids))
    return bloom_filter.treat(
        df, key, lambda subset: deduplicate_by_key(subset, key, order)
    )
