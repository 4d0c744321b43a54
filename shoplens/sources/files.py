"""Folder checks through the Hadoop file system of the session (any scheme)."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Paths of all files below the folder, empty ones too, but for hidden ones and those in
    hidden folders (names starting with _ or ., as Spark's readers skip)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return
    root = fs.makeQualified(p).toUri().getPath().rstrip("/")
    files = fs.listFiles(p, True)
    while files.hasNext():
        found = files.next().getPath()
        parts = found.toUri().getPath()[len(root):].strip("/").split("/")
        if not any(part.startswith(("_", ".")) for part in parts):
            yield found.toString()


def has_data_files(spark: SparkSession, path: str) -> bool:
    return next(data_files(spark, path), None) is not None


def published_versions(spark: SparkSession, parent: str) -> list[str]:
    """Sub-folders of parent whose publish marker has committed, oldest name first."""
    p, fs = _fs(spark, parent)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(p):
        folder = status.getPath()
        done = jvm.org.apache.hadoop.fs.Path(jvm.org.apache.hadoop.fs.Path(folder, MARKER),
                                             "_SUCCESS")
        if status.isDirectory() and fs.exists(done):
            found.append(folder.toString())
    return sorted(found)


def publish(spark: SparkSession, folder: str, summary: str) -> None:
    """Write the publish marker last; a folder counts as published once the
    marker's own write has committed (its _SUCCESS file exists)."""
    (spark.createDataFrame([(summary,)], "value string").coalesce(1)
     .write.mode("overwrite").text(f"{folder}/{MARKER}"))
