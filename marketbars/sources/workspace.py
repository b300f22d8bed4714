"""Stage and cache reused intermediate results in a way that tolerates executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marketbars.sources.files import HadoopFolder, literal_path

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_lock = threading.RLock()
_staging_folders: dict[str, str] = {}
_local_folders: dict[str, str] = {}
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh path inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_get_shared_folder(spark).rstrip('/')}/marketbars/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics for later joins. Staged
    tables are kept until the enclosing ``short_lived_stages`` block exits or, without one, the application ends.
    """
    path = f"{_scratch_folder.get() or _get_staging_folder(rows.sparkSession)}/{prefix}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so that they do not accumulate in streaming jobs."""
    with HadoopFolder(spark, _get_staging_folder(spark)).scratch() as folder:
        token = _scratch_folder.set(folder.path)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks in one do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block so that several sinks can reuse them. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    with session_setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but persist to executor disks only, so that data of any size leaves task memory free."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a session config value for the duration of the block. A lock serializes overrides across threads."""
    with _lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, str(value))
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def _get_staging_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _staging_folders:
        folder = HadoopFolder(spark, new_work_folder(spark, "staging"))
        folder.create_for_this_run()
        _staging_folders[shared_folder] = folder.path
    return _staging_folders[shared_folder]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    if sc.applicationId not in _local_folders:
        _local_folders[sc.applicationId] = (
            f"file:{tempfile.mkdtemp(prefix='marketbars-')}"
        )
    return _local_folders[sc.applicationId]
