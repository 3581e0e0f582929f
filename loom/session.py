"""Session helpers: where jobs keep their working tables and how they read inputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and working tables.

    The cluster names it in ``spark.checkpoint.dir``. When that setting is missing and
    the session runs in local mode (tests, a laptop), a fresh folder is made and
    recorded in the session. On a cluster a missing setting is an error: a folder on
    one machine would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="loom-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, table: str) -> str:
    """Path of table ``table`` in a folder of Parquet tables."""
    return os.path.join(base_dir, f"{table}.parquet")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or directory at ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``; none if there is no such folder."""
    if not is_directory(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [entry.getPath().getName() for entry in found if entry.isDirectory()]


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(base_dir, table))


def stream_table(spark: SparkSession, base_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Read one Parquet table of a table folder as a stream.

    A file stream needs a directory, so the folder is watched with a glob that only
    admits the table's own file (or files, for a directory-shaped table).
    """
    schema = read_table(spark, base_dir, table).schema
    path = table_path(base_dir, table)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the checkpoint root and read back, for jobs
    that go over it several times."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def balanced(df: DataFrame) -> DataFrame:
    """Spread a batch input over the cluster before CPU-heavy per-row work when its
    scan yields fewer partitions than the cluster runs tasks at once (a few large
    row groups, one small file). Inputs that already have enough partitions, and
    streams, are returned as they are. Filters and column pruning still reach the scan
    below the round-robin exchange."""
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
