"""Link customers by shared contact details and merge duplicate customer records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count_if, lit, posexplode

from innledger.functions.text import collation_key, normalize_email, normalize_phone
from innledger.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from innledger.operators.foreign_keys import (
    cascade_key_changes,
    get_foreign_key_references,
)
from innledger.schema import CHILD_TABLES, CUSTOMERS
from innledger.sources.journal import Journal
from innledger.sources.tables import Source, open_tables
from innledger.sources.workspace import materialize


def _group_by_contact(customers: DataFrame, **match_keys: Column) -> DataFrame:
    """Return ``group_id`` and ``group_size`` for every customer linked to another.

    Two customers are linked if they share an email or phone number and agree on all ``match_keys``.
    """
    contacts = array(
        normalize_email(col("email")), normalize_phone(col("phone_number"))
    )
    customer_contacts = customers.withColumns(match_keys).select(
        "customer_id", posexplode(contacts).alias("channel", "contact"), *match_keys
    )
    edges = build_edges_by_shared_value(
        customer_contacts.dropna(subset=["contact"]),
        "customer_id",
        ["contact", "channel", *match_keys],
    )
    return connected_components(edges).toDF("customer_id", "group_id", "group_size")


def linked_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers linked by a shared email or phone number, directly or transitively."""
    customers = open_tables(spark, source)["customers"]
    return customers.join(_group_by_contact(customers), "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def merge_duplicate_customers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge customers with the same name, birth date and a shared contact into the oldest record.

    Publishes the deduplicated customers, with reservations, payments and reviews reassigned to the
    surviving id. Returns each removed customer with its survivor id and reassigned row counts.
    """
    db = open_tables(spark, source)
    groups = _group_by_contact(
        db["customers"],
        born=col("date_of_birth"),
        given_name=collation_key(col("first_name")),
        family_name=collation_key(col("last_name")),
    )
    duplicates = materialize(
        groups.filter(col("customer_id") != col("group_id")).select(
            "customer_id", col("group_id").alias("survivor_id")
        )
    )
    tables = cascade_key_changes(db, {CUSTOMERS: duplicates})
    tables["customers"] = db["customers"].join(duplicates, "customer_id", "left_anti")
    Journal(spark, output).commit("merges", tables)

    count_exprs = [
        count_if(col("table_name") == c.name).alias(f"moved_{c.name}")
        for c in CHILD_TABLES
    ]
    child_counts = (
        get_foreign_key_references(db, [CUSTOMERS])
        .groupBy(col("key").alias("customer_id"))
        .agg(*count_exprs)
    )
    return duplicates.join(child_counts, "customer_id", "left").fillna(0)
