"""Session helpers: where intermediate tables go, and when they leave."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one set
    on the context already). Only a local-mode session without one gets a
    fresh temporary folder; on a cluster a missing setting is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fiscal-lens-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
    return sc.getCheckpointDir()


# Per open ``intermediates`` block: the folders written inside it. Each thread has its own blocks.
_open: ContextVar[tuple[list[str], ...]] = ContextVar("open_intermediates", default=())


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each job run in this block when it ends. Else they stay
    on the disks of the executors until the driver happens to collect its garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df: DataFrame, keep: bool = False, row_group_bytes: int | None = None) -> DataFrame:
    """Compute ``df`` once and cut its lineage: write it as a Parquet table in
    a new folder under the shared checkpoint folder and read it back.

    Used for intermediate results that several later steps read: they are not
    recomputed per use, later scans prune columns and push filters down, and a
    lost executor does not send the job back to the raw scan. The table is
    deleted when the ``intermediates`` block around the call ends (with
    ``keep``, the next block further out), else when the application does. A file is
    read by one task per row group at most, so ``row_group_bytes`` can spread a costly
    next step over more tasks than wrote the table.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    fs, where = _file_system(spark, path)
    fs.deleteOnExit(where)
    blocks = _open.get()[:-1] if keep else _open.get()
    if blocks:
        blocks[-1].append(path)
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    with shuffles_deleted(spark):
        df.write.mode("error").options(compression="zstd", **options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_file_order(table: DataFrame) -> DataFrame:
    """The rows of a table of ``materialize`` in partitions that follow each other as its
    files do. Spark deals the files of one scan by their size, so each gets a scan of its own."""
    files = [unquote(f) for f in sorted(table.inputFiles())]
    return reduce(DataFrame.union, [table.sparkSession.read.schema(table.schema).parquet(f) for f in files])


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes inside this block at its
    end. For jobs that have stored their results by then."""
    written: list[str] = []
    token = _open.set((*_open.get(), written))
    try:
        yield
    finally:
        _open.reset(token)
        for path in written:
            fs, where = _file_system(spark, path)
            fs.delete(where, True)
