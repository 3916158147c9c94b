"""Helpers for applying NumPy and Arrow functions to a column in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Built = TypeVar("Built")
Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 21

_ROW_OVERHEAD_BYTES = 256
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with "" and malformed UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def worker_singleton(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter that lazily calls ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size. The instance and its
    caches are shared by all tasks that the worker runs for the same step.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_instance() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_instance


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``size`` bytes or list elements, including a per-row overhead."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    total = max(int(sizes.sum()), 1)
    starts = find_run_starts(
        lengths_to_offsets(sizes)[:-1] * round(total / size) // total
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` unless the session already sets a limit.

    Both the JVM and Python hold several off-heap copies of each batch. At Spark's default of
    64 MB, these copies use more executor memory than the computation itself.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)


@contextmanager
def _system_memory_pool() -> Iterator[None]:
    """Use the system pool so Arrow can reuse memory NumPy frees; release unused memory on exit."""
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
        system_pool.release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema_ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` in small batches, then release memory so idle workers do not hold it."""
    _set_default_batch_size(df.sparkSession)

    def map_partition(batches: Batches) -> Batches:
        with _system_memory_pool():
            yield from func(batches)

    return df.mapInArrow(wraps(func)(map_partition), schema_ddl)


def derive_columns(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    func: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to each slice of ``input_col``.

    Existing columns with the same names are replaced. All others stay in the JVM, unchanged.
    """
    _set_default_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _system_memory_pool():
            for values in batches:
                for row_slice in iter_slices(values):
                    arrays = list(func(values[row_slice]))
                    yield pa.record_batch(arrays, schema=arrow_schema).to_struct_array()

    # Marked nondeterministic only to stop a downstream filter from evaluating the UDF again.
    name = unique_column_name(df, "_derived")
    df = df.withColumn(name, compute_columns.asNondeterministic()(input_col))
    return df.withColumns({field: col(name)[field] for field in schema.names}).drop(
        name
    )


def map_slices(
    df: DataFrame,
    column: str,
    schema_ddl: str,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
) -> DataFrame:
    """Flat-map ``func`` over slices of ``df`` sized by ``column``, producing ``schema_ddl``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch[column]):
                for arrays in func(batch[row_slice]):
                    yield pa.record_batch(list(arrays), schema=arrow_schema)

    return map_batches(df, map_partition, schema_ddl)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and each value's offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets`` (in elements, not bytes)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
