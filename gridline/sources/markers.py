"""Small durable marker files (progress records) and path helpers on any Hadoop-compatible file system.

Uses the Hadoop FileSystem of the session's configuration, so a marker costs a
metadata call instead of a Spark job. Sessions without a JVM gateway fall back
to one-row Spark writes and reads.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = getattr(spark, "_jvm", None) or getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return None, None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    if fs is not None:
        return bool(fs.exists(hpath))
    try:
        spark.read.text(path).limit(1).collect()
        return True
    except AnalysisException:
        return False


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, ascending."""
    fs, hpath = _fs(spark, path)
    if fs is None:
        raise RuntimeError("listing folders needs a session with a JVM gateway")
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write(spark: SparkSession, path: str, text: str) -> bool:
    """Create the marker ``path`` holding ``text``; an existing marker is left as it is.

    The text goes to a temporary name first and is renamed into place, so a
    reader never sees half a marker. Returns False when the marker existed.
    """
    fs, hpath = _fs(spark, path)
    if fs is None:
        if exists(spark, path):
            return False
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)
        return True
    if fs.exists(hpath):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(tmp, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    return bool(fs.rename(tmp, hpath))


def read(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    if fs is None:
        return "\n".join(r[0] for r in spark.read.text(path).collect())
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def qualify(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and authority of the file system it resolves to."""
    fs, hpath = _fs(spark, path)
    if fs is None:
        return path if ("://" in path or path.startswith("file:")) else "file:" + path
    return str(fs.makeQualified(hpath).toString())
