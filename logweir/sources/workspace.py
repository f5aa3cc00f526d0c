"""Scratch space in the cluster's shared directory, which survives executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from logweir.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweir-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    cache_key = spark.sparkContext.applicationId, shared_dir
    if cache_key not in _application_folders:
        _application_folders[cache_key] = FileSystem(
            spark, shared_dir
        ).make_application_folder(shared_dir, "logweir")
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, cleaned up when the ``scratch_scope`` or application ends."""
    scratch_dir = _scope_folder.get() or _get_application_folder(spark)
    return f"{scratch_dir}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in this context. Required for long-running applications."""
    app_dir = _get_application_folder(spark)
    with FileSystem(spark, app_dir).temporary_folder(app_dir, "scope") as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to delete shuffle files after each action instead of waiting for garbage collection."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def _store(rows: DataFrame, path: str) -> DataFrame:
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once.

    This truncates lineage in a way that survives executor loss. It also gives the planner accurate size statistics,
    so a join broadcasts the result if it is small, and otherwise shuffles it and splits skewed partitions.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        return _store(compute(), path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
