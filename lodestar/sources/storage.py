"""Shared storage for intermediate results.

Jobs that cut lineage (per-round graph state, staged table copies, stream
checkpoints and sinks) write under the folder that the cluster names in
``spark.checkpoint.dir``: a location every executor and the driver can reach,
so that an intermediate result survives the loss of an executor. Each job run
takes a fresh subfolder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_made_here: list[str] = []


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by the driver and all executors")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    _made_here.append(f"{shared_root(spark)}/lodestar/{job}-{uuid.uuid4().hex[:16]}")
    return _made_here[-1]


def remove_run_dirs(spark: SparkSession) -> int:
    """Delete every folder that ``new_run_dir`` named in this process, once
    the results read from them are no longer needed. Returns their number."""
    count = len(_made_here)
    while _made_here:
        remove_own_dir(spark, _made_here.pop())
    return count


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back: later uses
    neither repeat its work nor depend on any one executor."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.isFile(hpath))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``; creating it is the commit point of
    the step it records."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file that the driver made to shared storage."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(content))
    out.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """The content of a small file on shared storage."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created in this run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
