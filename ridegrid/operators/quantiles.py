"""Exact nearest-rank percentiles per group without gathering a group in one task.

For a group of n values and quantile q, the answer is the value at rank
r = ceil(q * n) in ascending order. Each group's answer is narrowed to a value
bracket ``[lo, hi]`` together with ``below``, the number of the group's values
under ``lo``:

1. A quantile sketch (``percentile_approx``, rank error at most n / accuracy)
   gives a first bracket around rank r.
2. While a bracket holds more than ``gather_limit`` values (a hot group) and
   ``lo < hi``, the values inside it are counted in ``HISTOGRAM_BUCKETS``
   equal-width buckets; the bucket holding rank r becomes the new bracket.
   Bucketing is monotone in the value, so each bucket is a contiguous run of
   the sorted values and its minimum and maximum bound it exactly.
3. The values inside each bracket (at most ``gather_limit``) are gathered,
   sorted, and the answer is the (r - below)-th of them.

Every pass is an aggregation with a map-side partial step; per-group memory is
bounded by the sketch, the histogram and ``gather_limit``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
GATHER_LIMIT = 100_000
HISTOGRAM_BUCKETS = 1_000
MAX_REFINEMENTS = 8
# Broadcast the per-group bracket table only up to this many groups.
BROADCAST_GROUP_LIMIT = 1_000_000


def _side(brackets: DataFrame, groups: int) -> DataFrame:
    return F.broadcast(brackets) if groups <= BROADCAST_GROUP_LIMIT else brackets


def _counts(data: DataFrame, br: DataFrame, group: list[str], groups: int) -> DataFrame:
    """Add ``below`` and ``inside`` to one quantile's brackets."""
    v, lo, hi = F.col("_v"), F.col("lo"), F.col("hi")
    joined = data.join(_side(br, groups), group)
    stats = joined.groupBy(*group).agg(
        F.count(F.when(v < lo, 1)).alias("below"), F.count(F.when((v >= lo) & (v <= hi), 1)).alias("inside")
    )
    return br.join(_side(stats, groups), group)


def _refine(data: DataFrame, wide: DataFrame, group: list[str], groups: int) -> DataFrame:
    """New brackets for ``wide`` groups: the histogram bucket that holds rank r."""
    v, lo, hi = F.col("_v"), F.col("lo"), F.col("hi")
    inside = data.join(_side(wide.select(*group, "lo", "hi"), groups), group).where((v >= lo) & (v <= hi))
    bucket = F.least(F.floor((v - lo) / (hi - lo) * HISTOGRAM_BUCKETS), F.lit(HISTOGRAM_BUCKETS - 1))
    hist = inside.groupBy(*group, bucket.alias("b")).agg(
        F.count(F.lit(1)).alias("c"), F.min("_v").alias("bmin"), F.max("_v").alias("bmax")
    )
    order = Window.partitionBy(*group).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.join(wide.select(*group, "r", "below"), group).withColumn("cum", F.sum("c").over(order))
    hit = hist.where(F.col("below") + F.col("cum") >= F.col("r"))
    first = hit.groupBy(*group).agg(F.min_by(F.struct("bmin", "bmax"), "b").alias("nb"))
    return wide.select(*group, "n", "r").join(first, group).select(
        *group, "n", "r", F.col("nb.bmin").alias("lo"), F.col("nb.bmax").alias("hi")
    )


def _narrow(data: DataFrame, stats: DataFrame, group: list[str], groups: int, gather_limit: int) -> DataFrame:
    """Refine one quantile's brackets until each holds at most ``gather_limit`` values."""
    for _ in range(MAX_REFINEMENTS):
        wide = stats.where((F.col("inside") > gather_limit) & (F.col("lo") < F.col("hi")))
        if wide.isEmpty():
            break
        narrow = stats.join(wide.select(*group), group, "left_anti").select(*group, "n", "r", "lo", "hi")
        stats = _counts(data, narrow.unionByName(_refine(data, wide, group, groups)), group, groups).cache()
    return stats.select(*group, "r", "lo", "hi", "below")


def nearest_rank(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = ACCURACY,
    gather_limit: int = GATHER_LIMIT,
    ranks: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per group: ``group`` columns, ``n`` and one column per quantile.

    ``ranks`` gives other ranks in terms of ``n``, each next to its quantile's own at most.

    Null values are ignored. In the common case this is three passes over the
    values (sketch, counts, gather), shared by all quantiles.
    """
    group = list(group)
    if not group:
        raise ValueError("nearest_rank needs at least one grouping column")
    eps = 3.0 / accuracy
    probes: list[float] = []
    for q in quantiles:
        probes += [max(0.0, q - eps), min(1.0, q + eps)]
    data = df.select(*group, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    sketch = data.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", probes, accuracy).alias("_b"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    cols = [*group, "n"]
    for i, q in enumerate(quantiles):
        lo = F.col("_min") if q - eps <= 0 else F.col("_b")[2 * i]
        hi = F.col("_max") if q + eps >= 1 else F.col("_b")[2 * i + 1]
        # Decimal arithmetic: 0.95 * 20 must give rank 19, not 20.
        r = ranks[i] if ranks else F.ceil(F.lit(str(q)).cast("decimal(12,9)") * F.col("n"))
        r = r.cast("bigint")
        cols += [r.alias(f"r{i}"), lo.alias(f"lo{i}"), hi.alias(f"hi{i}")]
    brackets = sketch.select(*cols).cache()
    groups = brackets.count()

    # One pass counts, for every quantile, the values below and inside its bracket.
    v = F.col("_v")
    counts = data.join(_side(brackets, groups), group).groupBy(*group).agg(
        *[
            agg
            for i in range(len(quantiles))
            for agg in (
                F.count(F.when(v < F.col(f"lo{i}"), 1)).alias(f"below{i}"),
                F.count(F.when((v >= F.col(f"lo{i}")) & (v <= F.col(f"hi{i}")), 1)).alias(f"inside{i}"),
            )
        ]
    )
    stats = brackets.join(_side(counts, groups), group).cache()
    # One small aggregate tells which quantiles have a bracket too wide to gather.
    wide_flags = stats.agg(
        *[
            F.max(F.when(F.col(f"lo{i}") < F.col(f"hi{i}"), F.col(f"inside{i}"))).alias(f"w{i}")
            for i in range(len(quantiles))
        ]
    ).first()
    final = stats.select(*group, "n", *[F.col(f"{c}{i}") for i in range(len(quantiles)) for c in ("r", "lo", "hi", "below")])
    for i in range(len(quantiles)):
        widest = wide_flags[f"w{i}"]
        if widest is None or widest <= gather_limit:
            continue
        one = stats.select(
            *group, "n", F.col(f"r{i}").alias("r"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"),
            F.col(f"below{i}").alias("below"), F.col(f"inside{i}").alias("inside"),
        )
        one = _narrow(data, one, group, groups, gather_limit)
        refined = one.select(*group, *[F.col(c).alias(f"{c}{i}") for c in ("r", "lo", "hi", "below")])
        final = final.drop(*[f"{c}{i}" for c in ("r", "lo", "hi", "below")]).join(_side(refined, groups), group)
    final = final.cache()

    # One pass gathers, for every quantile, the values inside its (small) bracket.
    gathered = data.join(_side(final, groups), group).groupBy(*group).agg(
        *[
            F.array_sort(
                F.collect_list(F.when((v >= F.col(f"lo{i}")) & (v <= F.col(f"hi{i}")) & (F.col(f"lo{i}") < F.col(f"hi{i}")), v))
            ).alias(f"in{i}")
            for i in range(len(quantiles))
        ]
    )
    out = final.join(_side(gathered, groups), group, "left")
    picks = [
        F.when(F.col(f"lo{i}") == F.col(f"hi{i}"), F.col(f"lo{i}"))
        .otherwise(F.element_at(f"in{i}", (F.col(f"r{i}") - F.col(f"below{i}")).cast("int")))
        .alias(name)
        for i, name in enumerate(names)
    ]
    return out.select(*group, "n", *picks)


def median(df: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """One row per group: ``group`` columns, ``n`` and the exact median, the mean of the middle two for an even ``n``."""
    middle = [F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1]
    found = nearest_rank(df, group, value, [0.5, 0.5], ["_lower", "_upper"], ranks=middle)
    return found.select(*group, "n", ((F.col("_lower") + F.col("_upper")) / 2).alias(name))
