"""Relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.session import checkpoint_ready

# Bits of monotonically_increasing_id() that hold the row's position in its partition.
_ROW_BITS = 33


def _groupable(dt: T.DataType) -> bool:
    if isinstance(dt, (T.MapType, T.VariantType)):
        return False
    if isinstance(dt, T.StructType):
        return all(_groupable(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _groupable(dt.elementType)
    return True


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key, where the rows sharing a key are identical copies.

    Identical copies make this a ``distinct`` over the selected columns, which
    plans as a hash aggregate with a map-side partial step (only one copy per
    map task crosses the shuffle) and no sort. Keeping one row per key with
    ``dropDuplicates`` would plan a sort-based aggregate for text columns. Select
    the needed columns first: the shuffle then carries nothing else. Frames with
    map or variant columns, which cannot be grouped, fall back to
    ``dropDuplicates`` on the key.
    """
    if all(_groupable(f.dataType) for f in df.schema.fields):
        return df.distinct()
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def rank_top(
    counts: DataFrame,
    score: str,
    name: str,
    k: int,
    by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` best rows by ``score`` descending, then ``name`` ascending.

    Rows whose ``name`` is null are never ranked. Without ``by`` this is one
    global ranking, planned as a distributed ``TakeOrderedAndProject``; only the
    ``k`` winners meet in one task. With ``by``, one ranking per group, planned as
    a window with a per-group limit. String order is by code point.
    """
    named = counts.where(F.col(name).isNotNull())
    order = [F.col(score).desc(), F.col(name).asc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return named.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
    top = named.orderBy(*order).limit(k)
    # At most k rows remain, so one window over them is cheap.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_n(df: DataFrame, order: Sequence[Column], n: int, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 (a top-k report)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_sequence(df: DataFrame, order: Sequence[str], seq_col: str = "seq", partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without funnelling them through one task.

    The rows are range-partitioned and sorted, then checkpointed so the layout
    is fixed. Each partition's row count (one number per partition) gives its
    offset; a row's number is its partition offset plus its position in the
    partition. ``order`` must be a total order (end it with a unique key).
    """
    spark = df.sparkSession
    checkpoint_ready(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    sizes = ordered.groupBy(part.alias("p")).count().collect()
    if not sizes:
        return ordered.drop("_mid").withColumn(seq_col, F.lit(None).cast("bigint")).limit(0)
    counts = {int(row["p"]): int(row["count"]) for row in sizes}
    before = [0, *accumulate(counts.get(p, 0) for p in range(max(counts)))]
    # An array finds an offset by its place, so a row costs the same whatever the number of partitions.
    offset = F.get(F.lit(before).cast("array<bigint>"), part.cast("int"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ordered.withColumn(seq_col, (offset + position + 1).cast("bigint")).drop("_mid")


def most_frequent(value: Column) -> Column:
    """Most frequent non-null value of a group; ties go to the smallest value."""
    return F.mode(value, deterministic=True)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (JSON decoding) at least one partition per core.

    A scan yields one partition per file split; a few large row groups can leave
    most cores idle. Below the cluster's default parallelism the rows are
    spread round-robin; at scale the scan already has more splits and this is
    a no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
