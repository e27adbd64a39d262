"""Where jobs keep checkpoints and intermediate tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor and a restarted driver can reach it.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="changelake-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


#: Lists of the folders made since each open ``passing_tables`` block of this thread began.
_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run of job ``name``."""
    folder = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    for made in _passing.get():
        made.append(folder)
    return folder


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders made inside the block when it ends, so that long jobs do not fill the shared folder.

    Write what is needed later to a folder named before the block, as a DataFrame that
    still reads one of the removed tables fails.
    """
    made: list[str] = []
    outer = _passing.set((*_passing.get(), made))
    try:
        yield
    finally:
        _passing.reset(outer)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _paths(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write into ``folder`` finished: Spark leaves its marker file last."""
    return bool(_paths(spark, f"{folder}/_SUCCESS"))


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that match ``pattern``."""
    return [folder.rsplit("/", 1)[-1] for folder in _paths(spark, pattern)]


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders matching ``pattern`` whose write has finished."""
    return [marker.rsplit("/", 2)[-2] for marker in _paths(spark, f"{pattern}/_SUCCESS")]
