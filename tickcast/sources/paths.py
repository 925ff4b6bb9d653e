"""File-system checks through Hadoop's FileSystem API, so they work on any store Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path}/_SUCCESS")


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme and authority, the same from every working folder."""
    fs, p = _fs(spark, path)
    return str(p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString())


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def state(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files of a table (a file or a folder); empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return ""
    files = fs.listFiles(p, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(sorted(found))


def remove_made(spark: SparkSession, path: str) -> None:
    """Removes a folder that the calling function has just written and no longer needs."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
