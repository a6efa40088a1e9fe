"""Folders that appear in one step.

A table or batch is first written to a folder whose name starts with an underscore, which
readers and streams skip, and then gets its real name. On a file system that renames
folders in one step (HDFS, local disks) a reader sees all of it or nothing, and a run that
dies before leaves nothing that anyone reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path itself."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _path(spark, path)
    return fs.exists(folder)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is not there."""
    fs, folder = _path(spark, path)
    return [found.getPath().getName() for found in fs.listStatus(folder)] if fs.exists(folder) else []


def write_folder(df: DataFrame, parent: str, name: str) -> bool:
    """Write ``df`` as the folder ``name`` of ``parent``, unless that is there already; tell whether it was written."""
    return write_parts({"": df}, parent, name)


def write_parts(parts: dict[str, DataFrame], parent: str, name: str) -> bool:
    """As ``write_folder``, for several tables that appear together, each as a subfolder of its name."""
    spark = next(iter(parts.values())).sparkSession
    final = f"{parent.rstrip('/')}/{name}"
    if exists(spark, final):
        return False
    hidden = f"{parent.rstrip('/')}/_unfinished-{uuid.uuid4().hex}"
    for part, df in parts.items():
        df.write.parquet(f"{hidden}/{part}" if part else hidden)
    fs, written = _path(spark, hidden)
    if not fs.rename(written, _path(spark, final)[1]):
        raise OSError(f"{hidden} could not be renamed to {final}")
    return True


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder. Call this only for folders that the same run has written."""
    fs, folder = _path(spark, path)
    fs.delete(folder, True)
