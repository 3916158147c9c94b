"""Read and write CSV files losslessly, matching columns by header name.

An unquoted empty field is null and a quoted one is an empty string. Spaces, quotes and line breaks
inside values are preserved.
"""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from innledger.functions.dates import parse_datetime
from innledger.schema import DATE, DATETIME, Field, Table
from innledger.sources.tables import union_all
from innledger.sources.workspace import materialize

_CORRUPT_RECORD_COLUMN = "_misfit_record"
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    # With the default value, the parser drops NUL characters inside quotes.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Append ``df`` to a folder of CSV files, in the dialect that :func:`read_csv` expects."""
    string_df = df.select([col(name).cast("string") for name in df.columns])
    string_df.write.options(lineSep="\n", **_CSV_OPTIONS).csv(folder, mode="append")


def read_csv(
    spark: SparkSession, folder: str, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Load a folder of CSV files as ``(typed rows, malformed rows)``.

    Every file may order its columns differently or omit some; an unknown column is an error. A
    row is malformed if a value does not parse as its column's type or if it has too many or too
    few fields. Malformed rows keep their raw values, plus ``source_file`` and ``reason`` columns.
    """
    file_groups = _group_files_by_header(spark, folder)
    if not file_groups:
        raise FileNotFoundError(f"{folder} holds no CSV file with a header")
    raw_df = union_all(_read_text(spark, paths, table) for paths in file_groups)
    reason = coalesce(
        concat(lit("fields do not match the header: "), _CORRUPT_RECORD_COLUMN),
        *[
            when(
                col(f"original.{name}").isNotNull() & col(name).isNull(), f"bad {name}"
            )
            for name in table.columns
        ],
    )
    original = struct(*table.columns, "source_file").alias("original")
    is_malformed = col("reason").isNotNull()
    parsed_df = materialize(
        raw_df.select(
            *map(_parse_field, table.fields), original, _CORRUPT_RECORD_COLUMN
        )
        .withColumn("reason", reason)
        .select(
            *table.columns,
            "reason",
            when(is_malformed, col("original")).alias("original"),
        )
    )
    return (
        parsed_df.filter(~is_malformed).select(table.columns),
        parsed_df.filter(is_malformed).select("original.*", "reason"),
    )


def _parse_field(field: Field) -> Column:
    text = col(field.name)
    value = (
        parse_datetime(text, fractions=True) if field.type in (DATE, DATETIME) else text
    )
    return value.try_cast(field.type).alias(field.name)


def _group_files_by_header(spark: SparkSession, folder: str) -> list[list[str]]:
    """Group file paths by header line, since Spark maps fields by position within a single read.

    This collects one row per file to the driver, which is no more than Spark's own file listing.
    """
    lines = spark.read.text(folder).filter(col("_metadata.file_block_start") == 0)
    header_hashes = (
        lines.select(
            "_metadata.file_path", "value", monotonically_increasing_id().alias("line")
        )
        .groupBy("file_path")
        .agg(min_by(xxhash64("value"), "line"))
    )
    paths_by_header = defaultdict(list)
    for path, header_hash in header_hashes.collect():
        paths_by_header[header_hash].append(unquote(path))
    return list(paths_by_header.values())


def _read_text(spark: SparkSession, paths: list[str], table: Table) -> DataFrame:
    header = [
        name.strip().lower()
        for name in spark.read.options(**_CSV_OPTIONS).csv(paths[0]).columns
    ]
    if unknown_columns := sorted(set(header) - set(table.columns)):
        raise ValueError(
            f"{paths[0]}: {table.name} has no column {', '.join(unknown_columns)}"
        )
    df = spark.read.options(**_CSV_OPTIONS).csv(
        paths,
        schema=", ".join(
            f"{name} string" for name in (*header, _CORRUPT_RECORD_COLUMN)
        ),
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        # Spark reads this value as null. A random sentinel preserves "" as an empty string.
        nullValue=uuid4().hex,
    )
    missing_columns = {
        name: lit(None).cast("string") for name in table.columns if name not in header
    }
    return df.withColumn("source_file", col("_metadata.file_path")).withColumns(
        missing_columns
    )
