"""Batch validation of column, foreign key and primary key constraints."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    length,
    lit,
    octet_length,
    struct,
    when,
    year,
)

from innledger.functions.dates import parse_datetime
from innledger.operators.narrowing import prefilter_by_key
from innledger.schema import FIRST_YEAR, Table
from innledger.sources.tables import Tables


class ValidationCheck(NamedTuple):
    """A row-level check that fails when ``broken`` is true. A null result counts as a pass."""

    rule: str
    column: str
    broken: Column


def checked_date(text: Column) -> Column:
    """Parse ``text`` as a date, dropping the time. Return null if it is invalid or out of range."""
    parsed_date = parse_datetime(text).cast("date")
    return when(year(parsed_date) >= FIRST_YEAR, parsed_date)


def build_length_checks(table: Table, rule: str = "too_long") -> list[ValidationCheck]:
    """Build maximum-length checks. Characters are counted as code points, without trimming."""
    checks = []
    for field in table.fields:
        if field.max_chars:
            checks.append(
                ValidationCheck(rule, field.name, length(field.name) > field.max_chars)
            )
        if field.max_bytes:
            checks.append(
                ValidationCheck(
                    rule, field.name, octet_length(field.name) > field.max_bytes
                )
            )
    return checks


def build_range_checks(
    table: Table, rule: str = "out_of_range"
) -> list[ValidationCheck]:
    """Build checks that flag numeric values outside their column's bounds."""
    bounded_fields = [field for field in table.fields if field.bounds]
    return [
        ValidationCheck(rule, f.name, ~col(f.name).between(*f.bounds))
        for f in bounded_fields
    ]


def build_date_check(column: str, rule: str = "bad_date") -> ValidationCheck:
    """Build a check that flags non-null strings that are not valid dates."""
    return ValidationCheck(
        rule, column, col(column).isNotNull() & checked_date(col(column)).isNull()
    )


def build_not_null_checks(
    columns: Iterable[str], rule: str = "not_null"
) -> list[ValidationCheck]:
    """Build checks that flag nulls in required columns."""
    return [ValidationCheck(rule, column, col(column).isNull()) for column in columns]


def look_up_parents(
    df: DataFrame, db: Tables, parents: Sequence[Table], rule: str = "foreign_key"
) -> tuple[DataFrame, list[ValidationCheck]]:
    """Return ``df`` with a ``_has_<key>`` flag per parent, and foreign key checks on those flags."""
    checks = []
    for parent in parents:
        flag_col = f"_has_{parent.key}"
        parent_keys = db[parent.name].select(parent.key, lit(True).alias(flag_col))
        df = df.join(parent_keys, parent.key, "left")
        checks.append(
            ValidationCheck(
                rule, parent.key, col(parent.key).isNotNull() & col(flag_col).isNull()
            )
        )
    return df, checks


def _violation_struct(fault: ValidationCheck) -> Column:
    violation = struct(
        lit(fault.column).alias("column_name"), lit(fault.rule).alias("rule")
    )
    return when(fault.broken, violation)


def first_violation(checks: Sequence[ValidationCheck]) -> Column:
    """Return a ``(column_name, rule)`` struct for the first failed check, or null if all pass."""
    return coalesce(*map(_violation_struct, checks))


def list_violations(
    df: DataFrame, feed: Table, checks: Sequence[ValidationCheck]
) -> DataFrame:
    """Return ``table_name``, ``row_key``, ``column_name`` and ``rule`` for every violation in every row.

    Redelivered records are deduplicated last, so only the violations are shuffled.
    """
    violations = inline(array_compact(array(*map(_violation_struct, checks))))
    row_key = col(feed.key).alias("row_key")
    invalid_df = df.filter(first_violation(checks).isNotNull())
    return invalid_df.select(
        lit(feed.name).alias("table_name"), row_key, violations
    ).distinct()


def check_key_uniqueness(
    requests: DataFrame,
    existing: DataFrame,
    key: str,
    claims_key: Column,
    within: Sequence[str] = (),
) -> tuple[DataFrame, ValidationCheck]:
    """Return ``requests`` with an ``_owns_key`` flag, and a check for duplicate ``key`` values.

    A key is a duplicate if it is in ``existing``, or is supplied by a request with a lower ``seq``
    that satisfies ``claims_key``. With ``within``, only requests that match on those columns conflict.
    """
    has_key = col(key).isNotNull()
    first_claims = (
        requests.filter(claims_key & has_key)
        .groupBy(key, *within)
        .agg(F.min("seq").alias("seq"))
    )
    valid_claims = first_claims.join(
        prefilter_by_key(existing.select(key), requests, key), key, "left_anti"
    )
    key_owners = valid_claims.select("seq", lit(True).alias("_owns_key"))
    check = ValidationCheck("primary_key", key, has_key & col("_owns_key").isNull())
    return requests.join(key_owners, "seq", "left"), check
