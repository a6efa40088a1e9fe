"""Approximate jobs against exact answers computed from the same tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ridegrid.functions import times
from ridegrid.operators import sketches
from ridegrid.plans import trips as T


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_start_sketches_per_day_and_merged(spark, folder):
    est = {r["day"]: r["estimate"] for r in T.approx_distinct_starts_per_day(spark, folder).collect()}
    trips = T.parsed_trips(spark, folder).withColumn("day", times.day_label("start_ts"))
    exact = {r["day"]: r["n"] for r in trips.groupBy("day").agg(F.count_distinct("starttime").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.02 * n
    merged = T.daily_start_sketches(spark, folder).agg(sketches.merged_estimate(F.col("sketch"))).first()[0]
    union = trips.select("starttime").distinct().count()
    assert abs(merged - union) <= 0.02 * union


def test_bike_estimates(spark, folder):
    est = {r["day"]: r["bikes_estimate"] for r in T.approx_distinct_bikes_per_day(spark, folder).collect()}
    exact = {r["day"]: r["bikes"] for r in T.bike_daily_usage(spark, folder).collect()}
    for day, n in exact.items():
        assert abs(est[day] - n) <= (1 if n < 50 else 0.02 * n)


def test_top_stations_within_bounds(spark, folder):
    exact = {r["station"]: r["trips"] for r in T.trips_per_station(spark, folder).collect() if r["station"] is not None}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = T.approx_top_stations(spark, folder).orderBy("rank").collect()
    assert got[0]["station"] == max(exact, key=exact.get)
    for r in got:
        assert abs(r["trips"] - exact[r["station"]]) <= 0.001 * n
        assert exact[r["station"]] >= tenth - 0.002 * n
    reported = {r["station"] for r in got}
    for station, c in exact.items():
        if c > tenth + 0.002 * n:
            assert station in reported


def test_duration_quantile_ranks(spark, folder):
    got = {r["day"]: r for r in T.approx_duration_quantiles_per_day(spark, folder).collect()}
    trips = T.parsed_trips(spark, folder, complete=True).withColumn("day", F.to_date("start_ts"))
    per_day = trips.groupBy("day").agg(F.sort_array(F.collect_list("tripduration")).alias("d")).collect()
    for row in per_day:
        values, n = row["d"], len(row["d"])
        assert got[row["day"]]["trips"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[row["day"]][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            assert positions and min(abs(p - target) for p in positions) <= slack
