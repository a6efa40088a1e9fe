"""Approximate aggregates: distinct-count sketches, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the register count of the distinct-count sketches (2^16 registers).
SKETCH_LG_REGISTERS = 16
# Rank accuracy of approximate percentiles: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_sketch(value: Column, lg_registers: int = SKETCH_LG_REGISTERS) -> Column:
    """Mergeable HyperLogLog sketch (binary) of a column's distinct values."""
    return F.hll_sketch_agg(value, lg_registers)


def distinct_estimate(value: Column, lg_registers: int = SKETCH_LG_REGISTERS) -> Column:
    """HyperLogLog estimate of the number of distinct values, as double."""
    return F.hll_sketch_estimate(distinct_sketch(value, lg_registers)).cast("double")


def merged_estimate(sketch: Column) -> Column:
    """Estimate of the union of several sketches (merge, then estimate)."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, True)).cast("double")


def approx_quantiles(value: Column, quantiles: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Values of the data at approximately the given quantile ranks (array)."""
    return F.percentile_approx(value, quantiles, accuracy)


def _misra_gries(batches: Iterator[pd.DataFrame], key: str, counters: int) -> Iterator[pd.DataFrame]:
    """Frequent-items summary of one partition in at most ``counters`` counters.

    Each Arrow batch is counted, merged into the running summary, and the
    summary is cut back to ``counters`` entries by subtracting the next count
    (Misra-Gries). Counts are under-estimated by at most rows / (counters + 1).
    """
    summary = pd.Series(dtype="int64")
    for pdf in batches:
        batch = pdf[key].dropna().value_counts()
        summary = summary.add(batch, fill_value=0).astype("int64")
        if len(summary) > counters:
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pd.DataFrame({key: summary.index.astype(object), "count": summary.values.astype("int64")})


def heavy_hitters(df: DataFrame, key: str, counters: int) -> DataFrame:
    """Approximate per-key counts of the most frequent keys, in bounded memory.

    Every partition keeps a Misra-Gries summary of ``counters`` counters; the
    per-partition summaries (at most ``counters`` rows each) are summed by key.
    A key's reported count is below its true count by at most N / (counters + 1).
    Null keys are ignored.
    """
    schema = f"`{key}` string, `count` bigint"
    partial = df.select(key).mapInPandas(lambda it: _misra_gries(it, key, counters), schema=schema)
    return partial.groupBy(key).agg(F.sum("count").alias("count"))
