"""Where jobs keep their outputs and intermediate tables, and small file operations.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor and a restarted driver see the same files. File operations go
through Hadoop's ``FileSystem`` API, which works for local, HDFS and object-store
paths alike.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LIBRARY_FOLDER = "fareline"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, read from the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the driver and all executors"
        )
    return root.rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a job's outputs under the shared root."""
    return posixpath.join(shared_root(spark), LIBRARY_FOLDER, *parts)


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder name under the shared root that no earlier run has used."""
    return posixpath.join(shared_root(spark), LIBRARY_FOLDER, *parts, f"run-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint()`` write under the shared root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(posixpath.join(shared_root(spark), LIBRARY_FOLDER, "checkpoints"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; one without belongs to the cluster's default file system."""
    fs, p = _fs(spark, path)
    return p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def make_dirs(spark: SparkSession, folder: str) -> None:
    fs, p = _fs(spark, folder)
    fs.mkdirs(p)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Writes a file through a temporary name, then renames it into place.

    The rename replaces an earlier file of the same name, so readers see either
    the old or the new file, never a partial one.
    """
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    replace_file(spark, tmp.toString(), path)


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Moves ``src`` onto ``dst`` in one rename, replacing an earlier ``dst``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_p, dst_p = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_p.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src_p, dst_p, opts)


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a folder this run created itself (never a caller's path)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
