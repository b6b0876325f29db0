"""Materialise intermediate results in the cluster's shared scratch folder."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marginloom.storage.files import Files

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "scratch folder", default=None
)
_single_machine_folder: str | None = None


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared folder and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the result supports
    column pruning and has size statistics, which Spark uses to decide whether to broadcast one side of a join.
    """
    path = new_scratch_path(rows.sparkSession, name)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that all executors can reach, valid until the application or ``short_lived_scratch`` exits."""
    return f"{_scoped_scratch_folder.get() or get_run_folder(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the data staged inside the ``with`` block on exit. Intended for long-running applications."""
    folder = new_scratch_path(spark, "block")
    with Files(spark, folder).temporary_folder(folder):
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder. The subfolder is deleted when the application exits.

    The shared folder is ``spark.checkpoint.dir``, falling back to the Spark SQL warehouse directory. A cluster must
    configure one of the two, since the default warehouse directory is local to the driver.
    """
    with _run_folders_lock:
        shared_folder = _get_shared_folder(spark)
        if shared_folder not in _run_folders:
            folder = f"{shared_folder.rstrip('/')}/marginloom-{uuid.uuid4().hex}"
            Files(spark, folder).make_folder_until_exit(folder)
            _run_folders[shared_folder] = folder
        return _run_folders[shared_folder]


def set_local_shared_folder(folder: str) -> None:
    """Set the shared folder for sessions that have a ``local`` master and no checkpoint directory."""
    global _single_machine_folder
    _single_machine_folder = folder


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    is_local_mode = sc.master.partition("[")[0] == "local"
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if is_local_mode:
        return _single_machine_folder or warehouse_dir
    if warehouse_dir.startswith("file:") and warehouse_dir.rstrip("/").endswith(
        "/spark-warehouse"
    ):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return warehouse_dir
