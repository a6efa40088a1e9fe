"""Sketches, heavy hitters, exact nearest-rank percentiles and global numbering."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ridegrid.operators import quantiles, relational, sketches


def test_distinct_sketch_on_a_million_values(spark):
    df = spark.range(1_000_000).select(F.col("id").cast("string").alias("v"), (F.col("id") % 4).alias("g"))
    parts = df.groupBy("g").agg(sketches.distinct_sketch(F.col("v")).alias("s"))
    merged = parts.agg(sketches.merged_estimate(F.col("s"))).first()[0]
    assert abs(merged - 1_000_000) / 1_000_000 < 0.02
    for row in parts.select(F.hll_sketch_estimate("s")).collect():
        assert abs(row[0] - 250_000) / 250_000 < 0.02


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(7)
    keys = ["hub"] * 30_000 + [f"s{rng.randint(0, 5000)}" for _ in range(70_000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(8)
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    counters = 200
    got = {r["k"]: r["count"] for r in sketches.heavy_hitters(df, "k", counters).collect()}
    n = len(keys)
    assert got["hub"] <= exact["hub"] and exact["hub"] - got["hub"] <= n / (counters + 1)
    for k, c in got.items():
        assert c <= exact[k]


def _nearest_rank(values, q):
    values = sorted(values)
    return values[math.ceil(round(q * len(values), 9)) - 1]


def test_nearest_rank_is_exact(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in enumerate([1, 2, 19, 20, 1000, 50_000]):
        vals = np.round(rng.exponential(10, n), 3)
        rows += [(g, float(v)) for v in vals]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r for r in quantiles.nearest_rank(df, ["g"], "v", [0.5, 0.95], ["p50", "p95"], accuracy=100).collect()}
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for g, vals in by_group.items():
        assert got[g]["p50"] == _nearest_rank(vals, 0.5)
        assert got[g]["p95"] == _nearest_rank(vals, 0.95)
        assert got[g]["n"] == len(vals)


def test_nearest_rank_refines_hot_groups(spark):
    rng = np.random.default_rng(5)
    rows = [(0, float(v)) for v in np.round(rng.normal(0, 1, 20_000), 4)]
    rows += [(1, 7.0)] * 5_000 + [(1, 8.0)] * 10  # heavy ties: the bracket collapses to one value
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r for r in quantiles.nearest_rank(df, ["g"], "v", [0.5, 0.95], ["p50", "p95"],
                                                     accuracy=50, gather_limit=40).collect()}
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for g, vals in by_group.items():
        assert got[g]["p50"] == _nearest_rank(vals, 0.5)
        assert got[g]["p95"] == _nearest_rank(vals, 0.95)


def test_global_sequence_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id"))
    out = relational.global_sequence(df, ["k", "id"], "seq", partitions=5).orderBy("seq").collect()
    assert [r["seq"] for r in out] == list(range(1, 5001))
    assert [r["k"] for r in out] == sorted(r["k"] for r in out)


def test_rank_top_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), (None, 9)], "name string, n long")
    got = [tuple(r) for r in relational.rank_top(df, "n", "name", 2).orderBy("rank").collect()]
    assert got == [("c", 3, 1), ("a", 2, 2)]
