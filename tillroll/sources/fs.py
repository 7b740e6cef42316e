"""File-system operations through Hadoop's FileSystem API, so that they work on any shared store.

Only metadata operations run on the driver (listing, renaming a folder,
writing a small marker file); data always moves through Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a file or folder; atomic for a folder on HDFS and local file systems."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file: to a hidden name first, then renamed into place."""
    fs, p = _fs_and_path(spark, path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(p.getParent(), "_" + p.getName() + ".tmp")
    fs.mkdirs(p.getParent())
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fs.delete(p, False)
    fs.rename(tmp, p)


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job created itself."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def move_files(spark: SparkSession, folder: str, moves: list[tuple[str, str, int]]) -> None:
    """Rename files into a folder and set their modification times: ``(source, new path, milliseconds)`` each."""
    fs, target = _fs_and_path(spark, folder)
    fs.mkdirs(target)
    new_path = spark._jvm.org.apache.hadoop.fs.Path  # looked up once: each look-up asks the JVM several times
    for source, path, millis in moves:
        moved = new_path(path)
        if not fs.rename(new_path(source), moved):
            raise OSError(f"could not move {source} to {path}")
        fs.setTimes(moved, int(millis), -1)


def as_url(path: str) -> str:
    """A path or Hadoop-style URI as a URL with an authority part (``file:/x`` -> ``file:///x``)."""
    if path.startswith("/"):
        return "file://" + path
    if path.startswith("file:") and not path.startswith("file://"):
        return "file:///" + path[len("file:"):].lstrip("/")
    return path
