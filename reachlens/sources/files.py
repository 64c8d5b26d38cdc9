"""Filesystem steps through Hadoop's FileSystem API (works for local, HDFS
and object stores alike), reached from the session's JVM."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def create(spark: SparkSession, path: str, text: str) -> bool:
    """Write a new file. False if there is one already, which then stays as it is."""
    fs, p = _fs(spark, path)
    try:
        stream = fs.create(p, False)
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    stream.write(text.encode())
    stream.close()
    return True


def read(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def names(spark: SparkSession, path: str) -> list[str]:
    """What lies in a folder; nothing if it doesn't exist."""
    fs, p = _fs(spark, path)
    return [found.getPath().getName() for found in fs.listStatus(p)] if fs.exists(p) else []
