"""Predictive jobs over the trip history: trip duration and station demand."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions import times
from ridegrid.functions.geo import haversine_km
from ridegrid.plans.trips import parsed_trips

# Trips before this start train the duration model; trips from it on are scored.
MODEL_CUTOFF = _dt.datetime(2017, 10, 1)
MAX_TRAIN_SECONDS = 86_400
DISTANCE_BINS = 40


def _features(df: DataFrame) -> DataFrame:
    """Features known at the start of a trip: station distance, rider type, round trip."""
    usable_end = ~((F.col("end_station_latitude") == 0) & (F.col("end_station_longitude") == 0))
    dist = F.when(
        usable_end,
        haversine_km(
            F.col("start_station_latitude"),
            F.col("start_station_longitude"),
            F.col("end_station_latitude"),
            F.col("end_station_longitude"),
        ),
    )
    round_trip = F.coalesce(F.col("start_station_id") == F.col("end_station_id"), F.lit(False))
    return df.select(
        "trip_id",
        "start_ts",
        "tripduration",
        F.coalesce(dist, F.lit(-1.0)).alias("distance_km"),
        F.coalesce(F.col("usertype"), F.lit("unknown")).alias("rider"),
        round_trip.alias("round_trip"),
    )


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted duration (seconds) of every trip starting on or after the cutoff.

    The model is a binned median regressor: trips before the cutoff with a
    duration of 1 s to one day are cut into distance quantile bins, and the
    prediction is the median duration of the trip's (bin, rider type, round
    trip) cell, falling back to the bin's and then the overall median. Medians
    suit the skewed durations and minimise absolute error. Training and scoring
    are grouped aggregates and a small broadcast lookup.
    """
    trips = _features(
        parsed_trips(
            spark,
            folder,
            "tripduration",
            "start_station_id",
            "end_station_id",
            "start_station_latitude",
            "start_station_longitude",
            "end_station_latitude",
            "end_station_longitude",
            "usertype",
        )
    )
    cutoff = times.ntz_literal(MODEL_CUTOFF)
    train = trips.where(
        (F.col("start_ts") < cutoff) & F.col("tripduration").between(1, MAX_TRAIN_SECONDS)
    )
    binner = QuantileDiscretizer(
        numBuckets=DISTANCE_BINS, inputCol="distance_km", outputCol="bin", relativeError=0.001, handleInvalid="keep"
    ).fit(train)
    train = binner.transform(train)
    median = F.percentile_approx("tripduration", 0.5, 10_000).cast("double")
    cell = train.groupBy("bin", "rider", "round_trip").agg(median.alias("cell_median"))
    per_bin = train.groupBy("bin").agg(median.alias("bin_median"))
    overall = train.agg(median).first()[0]
    test = binner.transform(trips.where(F.col("start_ts") >= cutoff))
    # Lookup tables have one row per model cell: at most bins x rider types x 2.
    scored = (
        test.join(F.broadcast(cell), ["bin", "rider", "round_trip"], "left")
        .join(F.broadcast(per_bin), "bin", "left")
    )
    pred = F.coalesce("cell_median", "bin_median", F.lit(overall))
    return scored.select("trip_id", F.greatest(pred, F.lit(1.0)).alias("predicted_duration"))


# --- station demand ------------------------------------------------------------

# A week this many weeks older counts half as much.
FORECAST_HALF_LIFE_WEEKS = 8
HOURS_PER_WEEK = 7 * 24


def _hour_of_week(ts: Column) -> Column:
    # Monday 00:00 is hour 0.
    return ((F.dayofweek(ts) + 5) % 7) * 24 + F.hour(ts)


def station_demand_forecast(spark: SparkSession, folder: str, start=None) -> DataFrame:
    """Hourly trip starts per station for the week from ``start``.

    ``start`` defaults to the midnight after the last recorded start. The
    forecast for a station and hour is its mean number of starts in the same
    hour of the week over the whole history before ``start``, where recent weeks
    weigh more. Every station of the history gets all 168 hours.
    """
    trips = parsed_trips(spark, folder, "start_station_id").where(F.col("start_station_id").isNotNull())
    first, last = trips.agg(F.min("start_ts"), F.max("start_ts")).first()
    if start is not None:
        start = _dt.datetime.fromisoformat(str(start))
    else:
        start = _dt.datetime.combine((last or MODEL_CUTOFF).date() + _dt.timedelta(days=1), _dt.time())
    weeks = 1 + max(0, (start - (first or start)).days // 7)
    total = sum(0.5 ** (w / FORECAST_HALF_LIFE_WEEKS) for w in range(weeks))
    at = times.ntz_literal(start)
    past = trips.where(F.col("start_ts") < at)
    # Whole weeks before the forecast: a start in the last week has age 0.
    age = F.ceil(times.seconds_between(at, "start_ts") / F.lit(7 * 86_400)) - 1
    counts = past.groupBy("start_station_id", _hour_of_week(F.col("start_ts")).alias("how")).agg(
        F.sum(F.pow(F.lit(0.5), age / FORECAST_HALF_LIFE_WEEKS)).alias("n")
    )
    offset = _hour_of_week(at)
    grid = (
        past.select("start_station_id")
        .distinct()
        .select("start_station_id", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("h"))
        .withColumn("how", ((offset + F.col("h")) % HOURS_PER_WEEK).cast("int"))
    )
    out = grid.join(counts, ["start_station_id", "how"], "left")
    return out.select(
        F.col("start_station_id").alias("station_id"),
        (at + F.make_dt_interval(hours=F.col("h"))).cast("timestamp_ntz").alias("hour_start"),
        (F.coalesce(F.col("n"), F.lit(0.0)) / F.lit(total)).alias("expected_trips"),
    )
