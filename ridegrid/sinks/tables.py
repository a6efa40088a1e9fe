"""Result tables written by batch and streaming jobs.

Streaming jobs write each micro-batch into its own ``batch=<id>`` partition
with dynamic partition overwrite: when a batch is replayed after a failure or
restart, it replaces its own earlier output instead of adding to it, so every
pane is written exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Fail the write when a required column is null (Parquet does not enforce it)."""
    for c in columns:
        df = df.withColumn(
            c,
            F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{table}: required column {c} is null"))).otherwise(F.col(c)),
        )
    return df


def write_batch(df: DataFrame, path: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows as partition ``batch=<batch_id>`` of ``path``.

    ``by`` names columns that partition the table above the batch number (for
    example a day), so readers can list only the folders they need.
    """
    (
        df.withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, "batch")
        .parquet(path)
    )


def side_by_side(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes at the same time, and fail if any of them does.

    A small write mostly waits for planning and for the file system.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        for running in [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]:
            running.result()


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches written by ``write_batch`` (with the ``batch`` column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    # Partition discovery infers the batch number as int; it is a bigint.
    return reader.parquet(path).withColumn("batch", F.col("batch").cast("bigint"))


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
