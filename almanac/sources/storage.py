"""Where jobs keep what they write: checkpoints, versioned tables and stream state.

Everything goes under one shared root that the cluster names: the session's
``spark.checkpoint.dir`` (or the checkpoint directory already set on the context).
Only a session on one machine may leave it unset; it uses the SQL warehouse directory.  Nothing is written to a machine-local
temporary folder, so the files survive the loss of any executor.

Tables are versioned: each write goes to a new directory, and readers take the
newest version that finished (it holds Spark's ``_SUCCESS`` marker).  A reader
therefore sees the old table or the new one, never a half-written one, and the
previous version stays readable.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSIONS = "_versions"
SUCCESS = "_SUCCESS"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for job output."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if the context has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/almanac-checkpoints")


def job_root(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Folder for the tables and stream state of one named job.

    ``source``, the input folder of the job, gives each input its own sub-folder,
    so a stream's checkpoint is never resumed against another input.
    """
    root = f"{shared_root(spark)}/almanac/{job}"
    if source is None:
        return root
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{root}/{digest}"


def new_version_name() -> str:
    """A version name that sorts after every earlier one written from this clock."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Finished versions of a versioned table, oldest first."""
    fs, _, jvm = _fs(spark, table_root)
    vroot = jvm.org.apache.hadoop.fs.Path(f"{table_root.rstrip('/')}/{VERSIONS}")
    if not fs.exists(vroot):
        return []
    done = []
    for status in fs.listStatus(vroot):
        p = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(p, SUCCESS)):
            done.append(p.getName())
    return sorted(done)


def latest_version_path(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest finished version, or None when the table has none."""
    versions = list_versions(spark, table_root)
    if not versions:
        return None
    return f"{table_root.rstrip('/')}/{VERSIONS}/{versions[-1]}"


def write_version(
    df: DataFrame,
    table_root: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as a new version of the table at ``table_root``; returns its path.

    Earlier versions are left in place and stay readable.
    """
    path = f"{table_root.rstrip('/')}/{VERSIONS}/{new_version_name()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_latest(spark: SparkSession, table_root: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """Newest finished version of a versioned table, or None."""
    path = latest_version_path(spark, table_root)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


class ScratchTables:
    """Tables that one run of a job writes for its own later steps, and drops when done.

    They lie in a new folder under ``root``, so runs never meet.  ``drop`` removes only
    what this object wrote; a result that still reads a table must keep it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{new_version_name()}"
        self.written: list[str] = []

    def store(self, df: DataFrame, files: int | None = None) -> DataFrame:
        """Writes ``df`` and returns it as read from the shared folder.

        ``files`` is the most files (and last tasks) a small table needs; without it
        every partition writes its own.
        """
        path = f"{self.path}/{len(self.written)}"
        df = df.coalesce(files) if files else df
        df.write.mode("errorifexists").parquet(path)
        self.written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, keep: int = 0) -> None:
        """Removes the tables written so far, but for the last ``keep``."""
        for path in self.written[: len(self.written) - keep]:
            fs, jpath, _ = _fs(self.spark, path)
            fs.delete(jpath, True)
