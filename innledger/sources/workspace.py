"""Scratch space in the cluster's shared folder.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``, so they survive
executor loss. Each application creates its own subfolder, which is deleted on exit.
The library only deletes folders created by the running application.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from innledger.sources import files

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_owned_folders: set[tuple[str, str]] = set()
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="innledger-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark).rstrip("/")
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        folder = f"{shared_folder}/innledger-{uuid4().hex}"
        file_system, path = files.get_filesystem_and_path(spark, folder)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _run_folders[run_key] = folder
    return _run_folders[run_key]


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a scratch path for a dry run."""
    return str(output) if output else new_scratch_folder(spark)


def new_owned_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Return a new path under ``parent``, registered so :func:`delete_if_owned` can delete it."""
    folder = files.qualify_path(spark, f"{parent}/{prefix}{uuid4().hex[:12]}")
    _owned_folders.add((spark.sparkContext.applicationId, folder))
    return folder


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = files.get_filesystem_and_path(spark, folder)
    file_system.delete(path, True)


def delete_if_owned(spark: SparkSession, folder: str) -> None:
    """Delete a superseded folder only if this application created it."""
    if (folder_key := (spark.sparkContext.applicationId, folder)) in _owned_folders:
        _owned_folders.remove(folder_key)
        _delete_folder(spark, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the scratch space used inside the block on exit. Intended for iterative jobs.

    Yields a variant of :func:`materialize` whose results outlive the block.
    """
    folder = new_scratch_folder(spark)
    outer_context = copy_context()
    token = _scope_folder.set(folder)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _scope_folder.reset(token)
        _delete_folder(spark, folder)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch space and read them back in ``spark``, truncating their lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate
    size statistics, which Spark uses to choose broadcast joins.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_folder(spark)
    rows.write.parquet(folder)
    materialized = spark.read.schema(rows.schema).parquet(folder)
    _table_folders[materialized] = folder
    return materialized


def release(rows: DataFrame) -> None:
    """Delete a :func:`materialize` result that is no longer needed. No-op for other DataFrames."""
    if folder := _table_folders.pop(rows, None):
        _delete_folder(rows.sparkSession, folder)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
