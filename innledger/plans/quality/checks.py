"""Report key and column constraint violations in the feeds and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from innledger.operators.foreign_keys import get_parent_keys, unpivot_keys
from innledger.operators.pricing import default_payment_date, with_amount_due
from innledger.operators.skew import join_aggregate
from innledger.operators.validation import (
    build_date_check,
    first_violation,
    build_length_checks,
    list_violations,
    look_up_parents,
    build_not_null_checks,
    build_range_checks,
)
from innledger.schema import (
    CHILD_TABLES,
    CUSTOMERS,
    DATE,
    FEED_BY_TABLE,
    PAYMENTS,
    REVIEWS,
    Table,
    get_parent_tables,
)
from innledger.sources.tables import Source, open_tables, union_all


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer and payment requests whose id duplicates a stored row or earlier request."""
    db = open_tables(spark, source)

    def find_duplicate_keys(table: Table) -> DataFrame:
        feed = FEED_BY_TABLE[table]
        key = col(table.key).alias("key_value")
        supplied_keys = db[feed.name].select("seq", key).dropna()
        stored_keys = db[table.name].select(key, lit("stored").alias("rule"))
        duplicate_keys = (
            supplied_keys.groupBy("key_value")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .join(stored_keys, "key_value", "left")
            .filter(col("rule").isNotNull() | (col("first_seq") < col("last_seq")))
        )
        return (
            join_aggregate(supplied_keys, duplicate_keys, ["key_value"])
            .filter(col("rule").isNotNull() | (col("first_seq") < col("seq")))
            .fillna({"rule": "repeated"})
            .select(
                lit(feed.name).alias("table_name"),
                "seq",
                "key_value",
                "rule",
                "first_seq",
            )
        )

    return union_all(map(find_duplicate_keys, (CUSTOMERS, PAYMENTS))).distinct()


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return NOT NULL violations in the feeds, after deriving payment dates and amounts.

    Keys that can be generated are not required.
    """
    db = open_tables(spark, source)

    def find_null_violations(table: Table, feed: Table) -> DataFrame:
        df = db[feed.name]
        if table is PAYMENTS:
            derived_columns = {
                "payment_date": default_payment_date(),
                "amount": col("amount_due"),
            }
            df = with_amount_due(df, db).withColumns(derived_columns)
        return list_violations(df, feed, build_not_null_checks(table.columns[1:])).drop(
            "rule"
        )

    return union_all(
        find_null_violations(table, feed) for table, feed in FEED_BY_TABLE.items()
    )


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return every over-length string, out-of-range code and invalid date in the feeds."""
    db = open_tables(spark, source)

    def find_domain_violations(table: Table, feed: Table) -> DataFrame:
        date_checks = [
            build_date_check(field.name) for field in table.fields if field.type == DATE
        ]
        return list_violations(
            db[feed.name],
            feed,
            [*build_length_checks(feed), *build_range_checks(feed), *date_checks],
        )

    return union_all(
        find_domain_violations(table, feed) for table, feed in FEED_BY_TABLE.items()
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return orphaned child rows for all nine foreign keys."""
    db = open_tables(spark, source)

    def find_orphans(child: Table) -> DataFrame:
        parents = get_parent_tables(child)
        df, checks = look_up_parents(db[child.name], db, parents)
        check_results = [
            struct(
                check.broken.alias("orphaned"),
                lit(parent.key).alias("column_name"),
                col(parent.key).alias("missing_key"),
                lit(parent.name).alias("parent_table"),
            )
            for parent, check in zip(parents, checks)
        ]
        id_columns = [
            lit(child.name).alias("table_name"),
            col(child.key).alias("row_key"),
        ]
        orphans = df.filter(first_violation(checks).isNotNull())
        violations = (
            orphans.select(*id_columns, inline(array(*check_results)))
            .filter("orphaned")
            .drop("orphaned")
        )
        return violations.distinct() if child is REVIEWS else violations

    return union_all(map(find_orphans, CHILD_TABLES))


def unreferenced_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return parent rows that no foreign key references and that could therefore be deleted."""
    db = open_tables(spark, source)
    referenced_keys = union_all(
        db[child.name].select(unpivot_keys(get_parent_tables(child)))
        for child in CHILD_TABLES
    )
    referenced_keys = referenced_keys.distinct().withColumn("used", lit(True))
    # Avoid an anti-join: Spark would push it through the union and run it once per parent table.
    flagged = get_parent_keys(db).join(referenced_keys, ["parent_table", "key"], "left")
    return (
        flagged.filter(col("used").isNull()).drop("used").toDF("table_name", "row_key")
    )
