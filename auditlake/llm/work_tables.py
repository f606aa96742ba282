"""Intermediate tables in the shared work folder.

A stored table cuts the lineage: if an executor is lost later, its tasks read the
table again instead of running everything before it.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from auditlake.session import checkpoint_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_folder(spark: SparkSession) -> str:
    """The folder ``spark.checkpoint.dir`` names.

    A local session without that setting gets a new temporary folder. On a cluster the
    setting is required, as executors share no local disk.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="auditlake-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


@contextlib.contextmanager
def _shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop a query's shuffle files as soon as its result is written."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


_folder: ContextVar[str | None] = ContextVar("folder", default=None)


def drop(spark: SparkSession, path: str) -> None:
    """Delete a table or folder that this run made."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextlib.contextmanager
def tables_dropped(spark: SparkSession) -> Iterator[None]:
    """Drop all tables stored meanwhile, once what was made from them is stored elsewhere."""
    folder = f"{work_folder(spark)}/steps-{uuid.uuid4().hex}"
    before = _folder.set(folder)
    try:
        yield
    finally:
        _folder.reset(before)
        drop(spark, folder)


def new_table(spark: SparkSession, name: str) -> str:
    """Where a new table of that name can be stored."""
    return f"{_folder.get() or work_folder(spark)}/{name}-{uuid.uuid4().hex}"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or that with underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table of its own in the work folder, or at ``path``, and read it back."""
    spark = df.sparkSession
    path = path or new_table(spark, name)
    with _shuffle_files_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
