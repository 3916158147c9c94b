"""Edge-case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from innledger.functions.dates import (
    age_on,
    current_datetime,
    epoch_micros,
    whole_months,
    whole_years,
)
from innledger.functions.money import mean_rating, money_per
from innledger.functions.stays import Stay
from innledger.operators.spelling import canonicalize_spellings
from innledger.operators.validation import checked_date
from tests.odd_hotel import DST_GAP_TIME, TICK
from tests.support import assert_same_rows, create_df, collect_tuples


def assert_column_results(spark, column_fn, cases, schema_ddl):
    """Check ``column_fn`` against ``cases``, a mapping of input tuples to expected results."""
    df = create_df(spark, cases, schema_ddl)
    assert collect_tuples(df.select(column_fn(*map(col, df.columns)))) == list(
        zip(cases.values())
    )


def test_counts_only_complete_months_and_years(spark):
    spans = {
        ("2024-01-15 10:00:00", "2024-02-15 10:00:00"): 1,
        ("2024-01-15 10:00:00", "2024-02-15 09:59:59"): 0,
        ("2024-01-31 10:00:00", "2024-02-29 10:00:00"): 0,
        ("2024-01-31 10:00:00", "2024-03-01 09:00:00"): 1,
        ("2023-12-31 00:00:00", "2024-01-01 00:00:00"): 0,
        ("2024-02-29 10:00:00", "2025-02-28 23:00:00"): 11,
        ("2024-02-29 10:00:00", "2025-03-01 09:00:00"): 12,
        ("2024-02-10 03:00:00", "2024-03-10 02:30:00"): 0,
    }
    months = {tuple(map(datetime.fromisoformat, span)): n for span, n in spans.items()}
    months |= {(end, start): -n for (start, end), n in months.items()}
    schema_ddl = "start timestamp_ntz, end timestamp_ntz"
    assert_column_results(spark, whole_months, months, schema_ddl)
    assert_column_results(
        spark,
        whole_years,
        {span: int(n / 12) for span, n in months.items()},
        schema_ddl,
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    birth_date = date(2004, 2, 29)
    age_by_date = {date(2023, 2, 28): 18, date(2023, 3, 1): 19, date(2004, 2, 1): -1}
    cases = {(birth_date, day): age for day, age in age_by_date.items()}
    assert_column_results(spark, age_on, cases, "born date, day date")


def test_epoch_micros_ignores_session_time_zone(spark):
    times = [
        DST_GAP_TIME + TICK,
        datetime.min,
        datetime(1970, 1, 1) - TICK,
        datetime.max,
    ]
    cases = {(time,): (time - datetime(1970, 1, 1)) // TICK for time in times}
    assert_column_results(spark, epoch_micros, cases, "time timestamp_ntz")


def test_current_datetime_is_constant_across_rows_with_second_precision(spark):
    [(now,)] = collect_tuples(spark.range(100).select(current_datetime()).distinct())
    assert now.microsecond == 0 and now.tzinfo is None


def test_checked_date_returns_null_for_invalid_or_malformed_dates(spark):
    out_of_range = ["2023-02-29", "0999-12-31", "2024-02-09 24:00:00"]
    invalid = [*out_of_range, "2024", "", "2024-2-9", "2024-02-09\n"]
    valid = {
        ("2024-02-29",): date(2024, 2, 29),
        ("1000-01-01 23:59:59",): date(1000, 1, 1),
    }
    assert_column_results(
        spark, checked_date, valid | dict.fromkeys(zip(invalid)), "text string"
    )


def test_division_rounds_half_away_from_zero_and_returns_null_for_zero_divisor(spark):
    quotients = {
        ("2.01", 2): "1.01",
        ("-2.01", 2): "-1.01",
        ("1.00", 3): "0.33",
        ("5.00", 0): None,
    }
    money_cases = {
        (Decimal(amount), n): result and Decimal(result)
        for (amount, n), result in quotients.items()
    }
    assert_column_results(
        spark, money_per, money_cases, "amount decimal(22,2), n bigint"
    )
    rating_cases = {
        (1, 32): Decimal("0.0313"),
        (-1, 32): Decimal("-0.0313"),
        (0, 0): None,
    }
    assert_column_results(spark, mean_rating, rating_cases, "points bigint, n bigint")


def test_detects_stay_conflicts_for_normal_empty_and_inverted_intervals(spark):
    rejected = [
        (12, 18),
        (8, 12),
        (8, 18),
        (11, 13),
        (10, 15),
        (10, 10),
        (15, 15),
        (12, 8),
    ]
    accepted = [(15, 18), (5, 10), (18, 8), (9, 9)]
    booked_stay = Stay(lit(10), lit(15))
    cases = dict.fromkeys(rejected, True) | dict.fromkeys(accepted, False)
    assert_column_results(
        spark,
        lambda *stay: Stay(*stay).conflicts_with(booked_stay),
        cases,
        "a int, b int",
    )


def test_canonicalization_ignores_only_case_accents_and_trailing_spaces(spark):
    equivalent = ["Mexico", "MEXICO", "México", "Mexico  ", "México"]
    distinct = [" Mexico", "Mex ico", "Mexico.", "Mexico\t"]
    df = create_df(spark, zip(equivalent + distinct), "origin string")
    assert_same_rows(
        canonicalize_spellings(df, "origin"),
        zip(["MEXICO"] * len(equivalent) + distinct),
    )


def test_visually_or_phonetically_similar_characters_remain_distinct(spark):
    distinct = [
        "Hotel 2",
        "Hotel ²",
        "Cæsar",
        "Caesar",
        "Ｉｎｎ",
        "Inn",
        "はな",
        "ハナ",
        "कमल",
        "कमला",
    ]
    df = create_df(spark, zip([*distinct, "ΕΛΛΑΣ", "Ελλάς "]), "origin string")
    assert_same_rows(
        canonicalize_spellings(df, "origin"), zip([*distinct, "ΕΛΛΑΣ", "ΕΛΛΑΣ"])
    )
