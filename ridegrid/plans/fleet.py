"""Where bikes stand, how many are out, when riders start, and both bike systems' trips in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions import times
from ridegrid.operators import relational as rel
from ridegrid.plans.trips import parsed_trips, trips
from ridegrid.sources import tables


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Moves of a bike between two rides: the later ride starts where the earlier one did not end.

    ``idle_seconds`` is negative where the rides overlap and null where the earlier
    stop time cannot be read.
    """
    df = parsed_trips(spark, folder, "bikeid", "start_station_id", "end_station_id", "stoptime")
    ride = F.struct("trip_id", "end_station_id", times.parse_wallclock("stoptime").alias("stop_ts"))
    df = df.withColumn("last", F.lag(ride).over(Window.partitionBy("bikeid").orderBy("start_ts", "trip_id")))
    return df.where(F.col("last.end_station_id") != F.col("start_station_id")).select(
        "trip_id",
        F.col("last.trip_id").alias("previous_trip_id"),
        "bikeid",
        F.col("last.end_station_id").alias("from_station_id"),
        F.col("start_station_id").alias("to_station_id"),
        times.seconds_between("start_ts", F.col("last.stop_ts")).alias("idle_seconds"),
    )


def station_stock_needs(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes and free docks that a station needs at midnight to serve every rider of the day.

    Departures and arrivals count at their own times, even if the trip's other end
    is unknown; those of one instant take effect together.
    """
    df = rel.one_per_key(trips(spark, folder, "starttime", "stoptime", "start_station_id", "end_station_id"), "trip_id")

    def event(station: str, time: str, departures: int) -> Column:
        return F.struct(
            F.col(station).alias("station_id"), times.parse_wallclock(time).alias("at"),
            F.lit(departures).alias("departure"), F.lit(1 - departures).alias("arrival"),
        )

    events = df.select(F.inline(F.array(event("start_station_id", "starttime", 1), event("end_station_id", "stoptime", 0))))
    events = events.where(F.col("station_id").isNotNull() & F.col("at").isNotNull())
    instants = events.groupBy("station_id", F.to_date("at").alias("day"), "at").agg(
        F.sum("departure").alias("departures"), F.sum("arrival").alias("arrivals")
    )
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    missing = F.sum(F.col("departures") - F.col("arrivals")).over(so_far)
    return instants.withColumn("missing", missing).groupBy("station_id", "day").agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.greatest(F.max("missing"), F.lit(0)).cast("bigint").alias("bikes_needed"),
        F.greatest(-F.min("missing"), F.lit(0)).cast("bigint").alias("docks_needed"),
    )


def fleet_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the most trips under way at one moment, the first such moment, and the day's mean.

    Only trips with a readable start and a later stop count, from the day they start
    to the day they stop. The number under way is a running sum over all time, taken in three steps:
    days, minutes of a day, moments of a minute. So no task sorts more than one minute's
    moments, however many trips there are.
    """
    df = rel.one_per_key(trips(spark, folder, "starttime", "stoptime"), "trip_id")
    df = df.select(times.parse_wallclock("starttime").alias("start"), times.parse_wallclock("stoptime").alias("stop"))
    change = [F.struct(F.col(at).alias("at"), F.lit(n).alias("n")) for at, n in (("start", 1), ("stop", -1))]
    events = df.where(F.col("stop") > F.col("start")).select(F.inline(F.array(*change)))
    moments = events.groupBy("at").agg(F.sum("n").alias("n"))
    # A day also begins with a moment, at which those under way are carried over.
    midnights = moments.select(F.to_date("at").cast("timestamp_ntz").alias("at"), F.lit(0).cast("bigint").alias("n")).distinct()
    moments = moments.unionByName(midnights).groupBy("at").agg(F.sum("n").alias("n"))
    moments = moments.select("at", "n", F.to_date("at").alias("day"), F.date_trunc("minute", "at").cast("timestamp_ntz").alias("minute"))

    within = Window.partitionBy("minute").orderBy("at")
    so_far = moments.withColumn("under_way", F.sum("n").over(within))
    day_end = (F.col("day") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz")
    peak = F.max(F.struct("under_way", -F.unix_micros(F.col("at").cast("timestamp")))).alias("peak")
    minutes = so_far.groupBy("day", "minute").agg(
        peak, F.sum("n").alias("n"), F.sum(F.col("n") * times.seconds_between(day_end, "at")).alias("trip_seconds")
    )
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    minutes = minutes.withColumn("peak", F.struct((F.col("peak.under_way") + before).alias("trips"), F.col("peak.col2").alias("minus_at")))
    days = minutes.groupBy("day").agg(F.max("peak").alias("peak"), F.sum("n").alias("n"), F.sum("trip_seconds").alias("trip_seconds"))
    # One row for each day of the calendar is left, which one task can sum up.
    carried = F.coalesce(F.sum("n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return days.withColumn("carried", carried).select(
        "day",
        (F.col("peak.trips") + F.col("carried")).alias("peak_trips"),
        F.timestamp_micros(-F.col("peak.minus_at")).cast("timestamp_ntz").alias("peak_time"),
        (F.col("carried") + F.col("trip_seconds") / 86400).alias("mean_trips"),
    )


def daily_peak_frames(spark: SparkSession, folder: str) -> DataFrame:
    """The two hours with the most trip starts in each half of a day, as planners' fixed peak hours may miss them.

    A frame begins on a 10-minute mark and stays within its half; of equal ones the earliest wins.
    """
    df = parsed_trips(spark, folder, "tripduration")
    mark = F.floor((F.hour("start_ts") * 60 + F.minute("start_ts")) / 10).cast("int")
    marks = df.groupBy(F.to_date("start_ts").alias("day"), mark.alias("mark")).agg(
        F.count(F.lit(1)).alias("trips"), F.count("tripduration").alias("timed"), F.sum("tripduration").alias("seconds")
    )
    # Ten minutes of trips belong to the up to twelve frames that begin in the two hours before, within the half.
    noon = F.when(F.col("mark") < 72, 0).otherwise(72)
    frames = F.sequence(F.greatest(F.col("mark") - 11, noon), F.least(F.col("mark"), noon + 60))
    sums = marks.withColumn("frame", F.explode(frames)).groupBy("day", "frame").agg(
        *[F.sum(c).alias(c) for c in ("trips", "timed", "seconds")]
    )
    half = F.when(F.col("frame") < 72, "morning").otherwise("evening").alias("half")
    best = sums.groupBy("day", half).agg(F.max(F.struct("trips", -F.col("frame"), "timed", "seconds")).alias("best"))
    best = best.select("day", "half", F.col("best.trips").alias("trips"), (-F.col("best.col2")).alias("frame"), "best.timed", "best.seconds")
    start = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("frame") * 10)
    return best.select(
        "day", "half", start.alias("frame_start"), (start + F.expr("INTERVAL 2 HOURS")).alias("frame_end"), "trips",
        F.when(F.col("timed") > 0, F.col("seconds") / F.col("timed")).alias("average_duration"),
    )


def _rider_type(kind: str) -> Column:
    return F.lower(F.regexp_replace(kind, r"(?U)^\s+|\s+\z", ""))


def unified_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The trips of both systems in one layout; ``plans.trips.bike_trip_rejects`` has those without a start."""
    stations = ("start_station_id", "start_station_name", "end_station_id", "end_station_name")
    bike = parsed_trips(spark, folder, "tripduration", "usertype", "bikeid", *stations).select(
        F.lit("bike").alias("system"),
        F.col("trip_id").cast("string").alias("trip_id"),
        F.col("start_ts").alias("start_time"),
        F.col("tripduration").alias("duration_seconds"),
        _rider_type("usertype").alias("rider_type"),
        F.col("bikeid").cast("string").alias("bikeid"),
        *stations,
    )
    kiosk = tables.kiosk_trips(spark, folder).select(
        F.lit("kiosk").alias("system"),
        F.col("trip_id").cast("string").alias("trip_id"),
        times.utc_wallclock("start_time").alias("start_time"),
        (F.col("duration_minutes") * 60).alias("duration_seconds"),
        _rider_type("subscriber_type").alias("rider_type"),
        F.col("bikeid").cast("string").alias("bikeid"),
        *stations,
    )
    return bike.unionByName(kiosk)
