"""File-system access through the Hadoop FileSystem of the session.

Works for any scheme the cluster is configured for (local, HDFS, object
stores). Deletion is restricted to paths this process created itself: every
writer of this package records its outputs with :func:`claim`, and
:func:`remove_owned` refuses anything unclaimed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_OWNED: set[str] = set()
_OWNED_NAMES: set[str] = set()


def _norm(path: str) -> str:
    return path.rstrip("/")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fsys, hpath = _fs_and_path(spark, path)
    return bool(fsys.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries of a folder; empty when it does not exist."""
    fsys, hpath = _fs_and_path(spark, path)
    if not fsys.exists(hpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fsys.listStatus(hpath)]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fsys, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fsys.exists(parent):
        fsys.mkdirs(parent)
    return bool(fsys.rename(hsrc, hdst))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fsys, hpath = _fs_and_path(spark, path)
    out = fsys.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fsys, hpath = _fs_and_path(spark, path)
    if not fsys.exists(hpath):
        return None
    stream = fsys.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def claim(path: str) -> str:
    """Record that this process created ``path`` (and so may remove it later)."""
    _OWNED.add(_norm(path))
    return path


def claim_new(spark: SparkSession, path: str) -> str:
    """Claim ``path`` before writing it, unless something is there already."""
    return path if exists(spark, path) else claim(path)


def claim_name(name: str) -> None:
    """Record that this process creates every folder of this name, which no other process uses."""
    _OWNED_NAMES.add(name)


def owned(path: str) -> bool:
    p = _norm(path)
    return not _OWNED_NAMES.isdisjoint(p.split("/")) or any(p == o or p.startswith(o + "/") for o in _OWNED)


def remove_owned(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` recursively, only if this process created it (or its parent)."""
    if not owned(path):
        return False
    fsys, hpath = _fs_and_path(spark, path)
    if not fsys.exists(hpath):
        return False
    return bool(fsys.delete(hpath, True))
