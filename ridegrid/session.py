"""Session settings every job relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = "4m"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FITTING_CACHES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Wall-clock columns are ``timestamp_ntz``; instants (``publish_time``, the
    ``ts`` attribute) are rendered as UTC wall-clock, which Spark does through the
    session zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of a few megabytes.

    Spark's own limit is far larger. Python holds a batch of texts several times over
    (as received, as strings, and what is made of them), in every task of a machine.
    """
    if spark.conf.get(_BATCH_BYTES) != BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES, BATCH_BYTES)


def in_memory(df: DataFrame) -> DataFrame:
    """Persist ``df`` in as many partitions as its size asks for.

    Spark otherwise keeps one for each shuffle partition, however small, and every
    later read of the frame runs that many tasks.
    """
    conf = df.sparkSession.conf
    before = conf.get(_FITTING_CACHES)
    conf.set(_FITTING_CACHES, "true")
    try:
        return df.persist()
    finally:
        conf.set(_FITTING_CACHES, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, staged inputs and intermediate tables go below it so
    they survive the loss of any executor. When the setting is absent, a
    single-machine (``local``) session gets a fresh temporary folder; any other
    session must name a shared folder, and this raises.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        value = tempfile.mkdtemp(prefix="ridegrid-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", value)
    return value.rstrip("/")


def checkpoint_ready(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")
