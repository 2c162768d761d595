"""Session helpers: where jobs keep their intermediate and output tables.

Every job that materialises data (checkpoints, written tables, saved models)
places it under the folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage, so that any executor can read what
another wrote and a lost executor costs only recomputation. Without the setting, a
folder in the SQL warehouse is used; on a cluster, only if that is not a machine's own disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not shared_by_executors(sc.master, _scheme(spark, warehouse)):
        raise ValueError(f"set spark.checkpoint.dir to shared storage: {warehouse} is a folder of each machine's own")
    sc.setCheckpointDir(f"{warehouse}/panelcast-checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def _scheme(spark: SparkSession, path: str) -> str:
    """The file system that holds ``path``, such as ``file`` or ``hdfs``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme()


def shared_by_executors(master: str, scheme: str) -> bool:
    """Whether all executors of ``master`` see the same files in a folder of this file system."""
    return scheme != "file" or master.split("[")[0] == "local"


# Run folders that this process handed out, by application.
_RUN_DIRS: dict[str, list[str]] = {}


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the checkpoint dir."""
    path = f"{checkpoint_dir(spark)}/panelcast-runs/{job}-{uuid.uuid4().hex[:12]}"
    _RUN_DIRS.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def remove_run_dirs(spark: SparkSession) -> None:
    """Delete the run folders of this session's jobs, once their results are written elsewhere."""
    for path in _RUN_DIRS.pop(spark.sparkContext.applicationId, []):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def at_once(spark: SparkSession, tasks: Sequence[Callable]) -> list:
    """Results of functions that start Spark jobs of their own, run at the same time."""
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        return [future.result() for future in [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]]
