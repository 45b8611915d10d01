"""Small helpers over the Hadoop file system that Spark already uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process wrote earlier in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move the file ``source`` to ``target``, in one step where the store can."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs = jvm.org.apache.hadoop.fs
    start, end = fs.Path(source), fs.Path(target)
    store = fs.FileContext.getFileContext(end.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    option = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    options = gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    store.rename(start, end, options)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a table that may be one file.

    A folder is used as is. A single file becomes a glob that matches only
    that file, since the stream source watches folders or glob patterns.
    """
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"
