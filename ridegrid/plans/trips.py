"""Batch jobs over the warehouse bike-trip history (``bike_trips``).

Rows that share a ``trip_id`` are re-exported copies of one trip and are
counted once. Every job projects the columns it needs before de-duplicating,
so the de-duplication shuffle carries only those columns, and filters before
it wherever the filter is a function of the row (copies are identical).
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.functions import times
from ridegrid.operators import relational as rel
from ridegrid.operators import sketches
from ridegrid.sources import tables

PEAK_RANKING_SIZE = 10
SAMPLE_SIZE = 100
# Default end of the replay week: the week before it, shifted back six years,
# is the last week of the stored history (25-31 December 2017).
DEFAULT_AS_OF = _dt.date(2024, 1, 1)
REPLAY_SHIFT_YEARS = 6
SAMPLE_SHIFT_YEARS = 1
STATION_WINDOW_SECONDS = 2 * 3600
DURATION_WINDOW_SECONDS = 10 * 60
TUMBLING_SIZES = (300, 600, 3600, 7200, 86400)
# A recorded duration may differ from stop minus start by this much.
MISMATCH_TOLERANCE_SECONDS = 60
# Keys of the replay message payload, in the order they are written.
PAYLOAD_FIELDS = (
    "tripduration",
    "starttime",
    "stoptime",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
)


def _as_date(value) -> _dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def trips(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The trip table projected to ``trip_id`` and ``columns``."""
    df = tables.bike_trips(spark, folder)
    cols = ["trip_id", *[c for c in columns if c != "trip_id"]]
    return df.select(*cols)


def parsed_trips(spark: SparkSession, folder: str, *columns: str, complete: bool = False) -> DataFrame:
    """Trips whose ``starttime`` parses, one per ``trip_id``, with ``start_ts``.

    ``complete`` keeps only trips with a recorded duration.
    """
    cols = set(columns) | {"starttime"}
    if complete:
        cols.add("tripduration")
    df = trips(spark, folder, *sorted(cols)).withColumn("start_ts", times.parse_wallclock("starttime"))
    cond = F.col("start_ts").isNotNull()
    if complete:
        cond = cond & F.col("tripduration").isNotNull()
    return rel.one_per_key(df.where(cond), "trip_id")


def replay_week(
    spark: SparkSession,
    folder: str,
    as_of=None,
    *columns: str,
    years: int = REPLAY_SHIFT_YEARS,
    complete: bool = True,
) -> DataFrame:
    """Trips whose start, shifted ``years`` forward, lies in the week before ``as_of``.

    Both bounds are midnights and strict. A padded range on the stored text is
    added so Parquet can skip row groups outside the week; the exact predicate
    on the shifted time follows it.
    """
    as_of = _as_date(as_of)
    lo, hi = times.replay_bounds(as_of)
    lo_text, hi_text = times.replay_text_range(as_of, years)
    cols = set(columns) | {"starttime"}
    if complete:
        cols.add("tripduration")
    df = trips(spark, folder, *sorted(cols)).where(
        (F.col("starttime") >= F.lit(lo_text)) & (F.col("starttime") < F.lit(hi_text))
    )
    df = df.withColumn("start_ts", times.parse_wallclock("starttime")).withColumn(
        "shifted_start", times.shift_years("start_ts", years)
    )
    cond = (F.col("shifted_start") > times.ntz_literal(lo)) & (F.col("shifted_start") < times.ntz_literal(hi))
    if complete:
        cond = cond & F.col("tripduration").isNotNull()
    return rel.one_per_key(df.where(cond), "trip_id")


# --- replay-week reports ---------------------------------------------------------


def daily_trips(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Complete trips per original start day of the replay week."""
    df = replay_week(spark, folder, as_of)
    return (
        df.groupBy(times.day_label("start_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def daily_trip_estimate(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per replay-week day: exact trips, exact and sketched distinct start texts, and
    the accuracy percentage ``100 * estimate / trips``.

    Trips that start in the same second lower the percentage even with a
    perfect sketch; both inputs are returned so the figure can be read.
    """
    df = replay_week(spark, folder, as_of)
    out = df.groupBy(times.day_label("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("starttime").alias("distinct_starts"),
        sketches.distinct_estimate(F.col("starttime")).alias("estimate"),
    )
    return out.withColumn("ratio_pct", F.lit(100.0) * F.col("estimate") / F.col("trips"))


def peak_station_counts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    df = replay_week(spark, folder, as_of, "start_station_name").where(times.in_peak_hours("start_ts"))
    return df.groupBy(F.col("start_station_name").alias("station")).agg(F.count(F.lit(1)).alias("trips"))


def busiest_peak_stations(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The ten start stations with the most replay-week trips in peak hours."""
    ranked = rel.rank_top(peak_station_counts(spark, folder, as_of), "trips", "station", PEAK_RANKING_SIZE)
    return ranked.select("rank", "station", "trips")


def peak_station_message(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The peak-hour ranking as one ``', '``-joined text message (empty when none)."""
    ranked = busiest_peak_stations(spark, folder, as_of)
    names = F.array_sort(F.collect_list(F.struct("rank", "station")))
    return ranked.agg(F.array_join(F.transform(names, lambda s: s["station"]), ", ").alias("message"))


def popular_station(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The start station with the most replay-week trips; one row of nulls when none."""
    df = replay_week(spark, folder, as_of, "start_station_name")
    counts = df.groupBy(F.col("start_station_name").alias("station")).agg(F.count(F.lit(1)).alias("trips"))
    best = rel.rank_top(counts, "trips", "station", 1)
    # A global aggregate yields exactly one row: the winner, or nulls when empty.
    return best.agg(F.max("station").alias("station"), F.max("trips").alias("trips"))


def replay_payload() -> F.Column:
    """UTF-8 JSON text of the replay fields; nulls written as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in PAYLOAD_FIELDS]), {"ignoreNullFields": "false"})


def replay_trips(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """One JSON message per complete replay-week trip, with its shifted start."""
    df = replay_week(spark, folder, as_of, *PAYLOAD_FIELDS)
    return df.select("trip_id", "shifted_start", replay_payload().alias("payload"))


def history_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON message for each complete trip of the whole history, with its start shifted as in a replay."""
    df = parsed_trips(spark, folder, *PAYLOAD_FIELDS, complete=True)
    return df.select("trip_id", times.shift_years("start_ts", REPLAY_SHIFT_YEARS).alias("shifted_start"), replay_payload().alias("payload"))


def replay_first_trips(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The first 100 replay-week trips by shifted start, unknown durations included."""
    df = replay_week(spark, folder, as_of, *PAYLOAD_FIELDS, complete=False)
    top = rel.first_n(df, [F.col("shifted_start").asc(), F.col("trip_id").asc()], SAMPLE_SIZE)
    return top.select("position", "trip_id", "shifted_start", replay_payload().alias("payload"))


def trips_in_time_order(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The replay week's complete trips numbered in shifted start order."""
    df = replay_week(spark, folder, as_of).select("trip_id", "shifted_start")
    return rel.global_sequence(df, ["shifted_start", "trip_id"], "seq").select("seq", "trip_id", "shifted_start")


def replay_week_trips(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    df = replay_week(spark, folder, as_of)
    return df.select("trip_id", F.col("start_ts").alias("starttime"), "shifted_start")


def daily_count_messages(counts: DataFrame) -> DataFrame:
    """``["YYYY-MM-DD", n]`` JSON pair text per day."""
    return counts.select(
        "day",
        F.format_string('["%s", %d]', F.col("day"), F.col("trips")).alias("message"),
    )


def publish_daily_counts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return daily_count_messages(daily_trips(spark, folder, as_of))


def sample_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 earliest trips of the whole history, by start shifted one year."""
    df = parsed_trips(spark, folder, "tripduration", "start_station_name", "end_station_name").withColumn(
        "shifted_start", times.shift_years("start_ts", SAMPLE_SHIFT_YEARS)
    )
    top = rel.first_n(df, [F.col("shifted_start").asc(), F.col("trip_id").asc()], SAMPLE_SIZE)
    return top.select(
        "position", "trip_id", "shifted_start", "tripduration", "starttime", "start_station_name", "end_station_name"
    )


# --- whole-history reports ----------------------------------------------------


def peak_hour_trips(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder).where(times.in_peak_hours("start_ts"))
    return df.select("trip_id", F.col("start_ts").alias("starttime"))


def hourly_trips(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder)
    return df.groupBy(times.hour_label("start_ts").alias("hour_label")).agg(F.count(F.lit(1)).alias("trips"))


def station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per stored start station name (null is its own row), all trips."""
    df = rel.one_per_key(trips(spark, folder, "start_station_name"), "trip_id")
    return df.groupBy(F.col("start_station_name").alias("station")).agg(F.count(F.lit(1)).alias("trips"))


def trips_per_station(spark: SparkSession, folder: str) -> DataFrame:
    return station_counts(spark, folder)


def top_stations(spark: SparkSession, folder: str) -> DataFrame:
    ranked = rel.rank_top(station_counts(spark, folder), "trips", "station", PEAK_RANKING_SIZE)
    return ranked.select("rank", "station", "trips")


def station_window_counts(spark: SparkSession, folder: str, seconds: int = STATION_WINDOW_SECONDS) -> DataFrame:
    df = parsed_trips(spark, folder, "start_station_name")
    return df.groupBy(times.epoch_window("start_ts", seconds).alias("w"), F.col("start_station_name").alias("station")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def station_trips_per_window(spark: SparkSession, folder: str) -> DataFrame:
    df = station_window_counts(spark, folder)
    return df.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "station", "trips"
    )


def top_stations_per_window(spark: SparkSession, folder: str) -> DataFrame:
    df = station_window_counts(spark, folder)
    ranked = rel.rank_top(df, "trips", "station", PEAK_RANKING_SIZE, by=["w"])
    return ranked.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rank", "station", "trips"
    )


def avg_duration_per_window(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder, complete=True)
    out = df.groupBy(times.epoch_window("start_ts", DURATION_WINDOW_SECONDS).alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("average_duration")
    )
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips", "average_duration")


def avg_duration_per_month(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder, complete=True)
    return df.groupBy(times.month_label("start_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("average_duration")
    )


def tumbling_window_trip_counts(spark: SparkSession, folder: str, size: int = 3600) -> DataFrame:
    """Trips per epoch-aligned window of ``size`` seconds (300, 600, 3600, 7200, 86400)."""
    if int(size) not in TUMBLING_SIZES:
        raise ValueError(f"window size must be one of {TUMBLING_SIZES}")
    df = parsed_trips(spark, folder)
    out = df.groupBy(times.epoch_window("start_ts", size).alias("w")).agg(F.count(F.lit(1)).alias("trips"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips")


def usertype_daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder, "usertype", complete=True)
    return df.groupBy(F.to_date("start_ts").alias("day"), "usertype").agg(F.count(F.lit(1)).alias("trips"))


def bike_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder, "bikeid")
    out = df.groupBy(F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("bikeid").alias("bikes")
    )
    return out.withColumn("trips_per_bike", F.col("trips") / F.col("bikes"))


def round_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder, "start_station_id", "end_station_id")
    is_round = F.col("start_station_id").isNotNull() & (F.col("start_station_id") == F.col("end_station_id"))
    out = df.groupBy(F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.count(F.when(is_round, 1)).alias("round_trips")
    )
    return out.withColumn("share", F.col("round_trips") / F.col("trips"))


def peak_share_per_station(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder, "start_station_name")
    out = df.groupBy(F.col("start_station_name").alias("station")).agg(
        F.count(F.lit(1)).alias("trips"), F.count(F.when(times.in_peak_hours("start_ts"), 1)).alias("peak_trips")
    )
    return out.withColumn("peak_share", F.col("peak_trips") / F.col("trips"))


def duration_mismatch_trips(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder, "stoptime", complete=True).withColumn(
        "stop_ts", times.parse_wallclock("stoptime")
    )
    df = df.where(F.col("stop_ts").isNotNull())
    df = df.withColumn("elapsed_seconds", times.seconds_between("stop_ts", "start_ts")).withColumn(
        "difference", F.col("tripduration") - F.col("elapsed_seconds")
    )
    return df.where(F.abs("difference") > MISMATCH_TOLERANCE_SECONDS).select(
        "trip_id", "tripduration", "elapsed_seconds", "difference"
    )


# --- per-trip column jobs -----------------------------------------------------


def ingest_bike_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated trips; trips whose start does not parse are left out
    (see ``bike_trip_rejects``)."""
    df = rel.one_per_key(tables.bike_trips(spark, folder), "trip_id")
    df = df.withColumn("start_ts", times.parse_wallclock("starttime")).where(F.col("start_ts").isNotNull())
    return df.select(
        "trip_id",
        "tripduration",
        F.col("start_ts").alias("starttime"),
        times.parse_wallclock("stoptime").alias("stoptime"),
        "start_station_id",
        "start_station_name",
        "start_station_latitude",
        "start_station_longitude",
        "end_station_id",
        "end_station_name",
        "end_station_latitude",
        "end_station_longitude",
        "bikeid",
        "usertype",
        "birth_year",
        "gender",
    )


def bike_trip_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose start time cannot be read: ``trip_id``, raw ``starttime``, ``reason``."""
    df = rel.one_per_key(trips(spark, folder, "starttime"), "trip_id")
    reason = (
        F.when(F.col("starttime").isNull(), "null starttime")
        .when(F.trim("starttime") == "", "empty starttime")
        .when(~F.col("starttime").rlike(times.WALLCLOCK_TEXT), "starttime not YYYY-MM-DDTHH:MM:SS[.ffffff]")
        .otherwise("starttime is not a calendar time")
    )
    return df.where(~times.wallclock_ok("starttime")).select("trip_id", "starttime", reason.alias("reason"))


def dedupe_bike_trips(spark: SparkSession, folder: str) -> DataFrame:
    return rel.one_per_key(tables.bike_trips(spark, folder), "trip_id")


def trip_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of trip-history defects, one row per defect kind."""
    raw = trips(
        spark,
        folder,
        "tripduration",
        "starttime",
        "stoptime",
        "start_station_id",
        "start_station_name",
        "end_station_latitude",
        "end_station_longitude",
    )
    # Copies are identical rows: grouping by every column gives one group per
    # trip with its number of copies, in a hash aggregate.
    per_trip = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    start = times.parse_wallclock("starttime")
    stop = times.parse_wallclock("stoptime")
    mismatch = (
        start.isNotNull()
        & stop.isNotNull()
        & F.col("tripduration").isNotNull()
        & (F.abs(F.col("tripduration") - times.seconds_between(stop, start)) > MISMATCH_TOLERANCE_SECONDS)
    )
    defects = {
        "repeated_rows": F.sum(F.col("copies") - 1),
        "null_tripduration": F.count(F.when(F.col("tripduration").isNull(), 1)),
        "bad_starttime": F.count(F.when(start.isNull(), 1)),
        "bad_stoptime": F.count(F.when(stop.isNull(), 1)),
        "duration_mismatch": F.count(F.when(mismatch, 1)),
        "missing_start_station": F.count(
            F.when(F.col("start_station_name").isNull() | F.col("start_station_id").isNull(), 1)
        ),
        "zero_end_position": F.count(
            F.when((F.col("end_station_latitude") == 0) & (F.col("end_station_longitude") == 0), 1)
        ),
    }
    wide = per_trip.agg(*[F.coalesce(v, F.lit(0)).cast("bigint").alias(k) for k, v in defects.items()])
    rows = F.array(*[F.struct(F.lit(k).alias("defect"), F.col(k).alias("trips")) for k in defects])
    return wide.select(F.inline(rows))


def parse_trip_times(spark: SparkSession, folder: str) -> DataFrame:
    df = rel.one_per_key(trips(spark, folder, "starttime", "stoptime"), "trip_id")
    return df.select(
        "trip_id",
        times.parse_wallclock("starttime").alias("start_ts"),
        times.parse_wallclock("stoptime").alias("stop_ts"),
        times.wallclock_ok("starttime").alias("start_ok"),
        times.wallclock_ok("stoptime").alias("stop_ok"),
    )


def trip_epoch_seconds(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder)
    return df.select("trip_id", times.epoch_seconds("start_ts").alias("start_epoch"))


def trip_calendar_keys(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder)
    return df.select(
        "trip_id",
        F.to_date("start_ts").alias("day"),
        times.day_label("start_ts").alias("day_label"),
        times.hour_label("start_ts").alias("hour_label"),
        F.hour("start_ts").cast("int").alias("hour"),
        F.month("start_ts").cast("int").alias("month"),
    )


def project_trips(spark: SparkSession, folder: str) -> DataFrame:
    return rel.one_per_key(trips(spark, folder, *PAYLOAD_FIELDS), "trip_id")


def complete_trips(spark: SparkSession, folder: str) -> DataFrame:
    df = trips(spark, folder, "tripduration").where(F.col("tripduration").isNotNull())
    return rel.one_per_key(df, "trip_id")


def shift_trip_times(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder)
    return df.select(
        "trip_id",
        times.shift_years("start_ts", 1).alias("plus_1y"),
        times.shift_years("start_ts", 6).alias("plus_6y"),
    )


def encode_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    df = rel.one_per_key(trips(spark, folder, *PAYLOAD_FIELDS), "trip_id")
    return df.select("trip_id", replay_payload().alias("payload"))


# --- sketches and approximate reports ------------------------------------------


def approx_distinct_starts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct start texts per day (2^16 registers)."""
    return daily_start_sketches(spark, folder).select(
        "day", F.hll_sketch_estimate("sketch").cast("double").alias("estimate")
    )


def daily_start_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day mergeable sketches of the distinct start texts.

    Union them with ``sketches.merged_estimate`` for any set of days.
    """
    df = parsed_trips(spark, folder)
    return df.groupBy(times.day_label("start_ts").alias("day")).agg(
        sketches.distinct_sketch(F.col("starttime")).alias("sketch")
    )


def approx_distinct_bikes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder, "bikeid")
    return df.groupBy(F.to_date("start_ts").alias("day")).agg(
        sketches.distinct_estimate(F.col("bikeid")).alias("bikes_estimate")
    )


def approx_duration_quantiles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    df = parsed_trips(spark, folder, complete=True)
    out = df.groupBy(F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), sketches.approx_quantiles(F.col("tripduration"), [0.5, 0.9]).alias("q")
    )
    return out.select("day", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# Counters per task of the heavy-hitter summary: error at most N / 2001 < 0.001 N.
HEAVY_HITTER_COUNTERS = 2000


def approx_top_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest start stations from a bounded-memory frequent-items summary."""
    df = rel.one_per_key(trips(spark, folder, "start_station_name"), "trip_id")
    counts = sketches.heavy_hitters(df, "start_station_name", HEAVY_HITTER_COUNTERS)
    ranked = rel.rank_top(counts, "count", "start_station_name", PEAK_RANKING_SIZE)
    return ranked.select("rank", F.col("start_station_name").alias("station"), F.col("count").alias("trips"))


# --- station directory and names -----------------------------------------------


def station_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Each start station id with its usual name and position, name-variant count
    and trip count."""
    df = rel.one_per_key(
        trips(spark, folder, "start_station_id", "start_station_name", "start_station_latitude", "start_station_longitude"),
        "trip_id",
    ).where(F.col("start_station_id").isNotNull())
    pos = F.when(
        F.col("start_station_latitude").isNotNull() & F.col("start_station_longitude").isNotNull(),
        F.struct(F.col("start_station_latitude").alias("lat"), F.col("start_station_longitude").alias("lon")),
    )
    out = df.groupBy(F.col("start_station_id").alias("station_id")).agg(
        rel.most_frequent(F.col("start_station_name")).alias("name"),
        F.size(F.collect_set("start_station_name")).cast("bigint").alias("name_variants"),
        rel.most_frequent(pos).alias("pos"),
        F.count(F.lit(1)).alias("trips"),
    )
    return out.select(
        "station_id", "name", "name_variants", F.col("pos.lat").alias("latitude"), F.col("pos.lon").alias("longitude"), "trips"
    )


@F.pandas_udf(T.StringType())
def name_form_key(names: pd.Series) -> pd.Series:
    """Form key of a station name: Unicode NFC, surrounding white space removed, lower case."""
    return names.str.normalize("NFC").str.strip().str.lower()


def station_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored station names that differ from their group's usual form only by case,
    surrounding white space or Unicode composition."""
    df = rel.one_per_key(trips(spark, folder, "start_station_name", "end_station_name"), "trip_id")
    names = df.select(F.explode(F.array("start_station_name", "end_station_name")).alias("name")).where(
        F.col("name").isNotNull()
    )
    # Aggregate first: the Python key function then runs once per distinct name.
    uses = names.groupBy("name").agg(F.count(F.lit(1)).alias("uses")).withColumn("key", name_form_key("name"))
    best = uses.groupBy("key").agg(
        F.min_by("name", F.struct(-F.col("uses"), F.col("name"))).alias("canonical"),
        F.count(F.lit(1)).alias("forms"),
    )
    out = uses.join(best.where(F.col("forms") > 1), "key")
    return out.where(F.col("name") != F.col("canonical")).select(
        F.col("name").alias("variant"), "canonical", "uses"
    )


# --- expected results in SQL ----------------------------------------------------
# DuckDB statements of what some of the jobs above return, over views named after
# the tables. Used as independent checks of the Spark plans.

_WALLCLOCK_SQL = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?'"
_UNIQUE_TRIPS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
p AS (
  SELECT *, CASE WHEN regexp_full_match(starttime, {_WALLCLOCK_SQL})
                 THEN try_cast(starttime AS TIMESTAMP) END AS start_ts
  FROM t
),
week AS (
  SELECT *, start_ts + INTERVAL 6 YEAR AS shifted_start FROM p
  WHERE tripduration IS NOT NULL
    AND start_ts + INTERVAL 6 YEAR > TIMESTAMP '{DEFAULT_AS_OF.isoformat()} 00:00:00' - INTERVAL 7 DAY
    AND start_ts + INTERVAL 6 YEAR < TIMESTAMP '{DEFAULT_AS_OF.isoformat()} 00:00:00'
)
"""

DAILY_TRIPS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT strftime(start_ts, '%Y-%m-%d') AS day, count(*) AS trips FROM week GROUP BY 1
"""

BUSIEST_PEAK_STATIONS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, start_station_name) AS INTEGER) AS rank,
       start_station_name AS station, count(*) AS trips
FROM week
WHERE hour(start_ts) IN (7, 8, 17, 18) AND start_station_name IS NOT NULL
GROUP BY start_station_name
QUALIFY rank <= 10
"""

POPULAR_STATION_SQL = _UNIQUE_TRIPS_SQL + """
SELECT best.station, best.trips
FROM (SELECT 1 AS one) AS o
LEFT JOIN (
  SELECT start_station_name AS station, count(*) AS trips FROM week
  WHERE start_station_name IS NOT NULL GROUP BY 1 ORDER BY trips DESC, station LIMIT 1
) AS best ON true
"""

REPLAY_WEEK_TRIPS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT trip_id, start_ts AS starttime, shifted_start FROM week
"""

TRIPS_IN_TIME_ORDER_SQL = _UNIQUE_TRIPS_SQL + """
SELECT row_number() OVER (ORDER BY shifted_start, trip_id) AS seq, trip_id, shifted_start FROM week
"""

SAMPLE_TRIPS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY start_ts + INTERVAL 1 YEAR, trip_id) AS INTEGER) AS position,
       trip_id, start_ts + INTERVAL 1 YEAR AS shifted_start, tripduration, starttime,
       start_station_name, end_station_name
FROM p WHERE start_ts IS NOT NULL
QUALIFY position <= 100
"""

TRIPS_PER_STATION_SQL = _UNIQUE_TRIPS_SQL + """
SELECT start_station_name AS station, count(*) AS trips FROM t GROUP BY 1
"""

TOP_STATIONS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, start_station_name) AS INTEGER) AS rank,
       start_station_name AS station, count(*) AS trips
FROM t WHERE start_station_name IS NOT NULL GROUP BY start_station_name
QUALIFY rank <= 10
"""

HOURLY_TRIPS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT strftime(start_ts, '%Y-%m-%dT%H') AS hour_label, count(*) AS trips
FROM p WHERE start_ts IS NOT NULL GROUP BY 1
"""

AVG_DURATION_PER_MONTH_SQL = _UNIQUE_TRIPS_SQL + """
SELECT strftime(start_ts, '%Y-%m') AS month, count(*) AS trips, avg(tripduration) AS average_duration
FROM p WHERE start_ts IS NOT NULL AND tripduration IS NOT NULL GROUP BY 1
"""

USERTYPE_DAILY_TRIPS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT CAST(start_ts AS DATE) AS day, usertype, count(*) AS trips
FROM p WHERE start_ts IS NOT NULL AND tripduration IS NOT NULL GROUP BY 1, 2
"""

ROUND_TRIP_SHARE_SQL = _UNIQUE_TRIPS_SQL + """
SELECT CAST(start_ts AS DATE) AS day, count(*) AS trips,
       count(*) FILTER (WHERE start_station_id = end_station_id) AS round_trips,
       CAST(count(*) FILTER (WHERE start_station_id = end_station_id) AS DOUBLE) / count(*) AS share
FROM p WHERE start_ts IS NOT NULL GROUP BY 1
"""

PEAK_SHARE_PER_STATION_SQL = _UNIQUE_TRIPS_SQL + """
SELECT start_station_name AS station, count(*) AS trips,
       count(*) FILTER (WHERE hour(start_ts) IN (7, 8, 17, 18)) AS peak_trips,
       CAST(count(*) FILTER (WHERE hour(start_ts) IN (7, 8, 17, 18)) AS DOUBLE) / count(*) AS peak_share
FROM p WHERE start_ts IS NOT NULL GROUP BY 1
"""

BIKE_DAILY_USAGE_SQL = _UNIQUE_TRIPS_SQL + """
SELECT CAST(start_ts AS DATE) AS day, count(*) AS trips, count(DISTINCT bikeid) AS bikes,
       CAST(count(*) AS DOUBLE) / count(DISTINCT bikeid) AS trips_per_bike
FROM p WHERE start_ts IS NOT NULL GROUP BY 1
"""

COMPLETE_TRIPS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT trip_id, tripduration FROM t WHERE tripduration IS NOT NULL
"""

PROJECT_TRIPS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT trip_id, tripduration, starttime, stoptime, start_station_latitude, start_station_longitude,
       end_station_latitude, end_station_longitude
FROM t
"""

PEAK_HOUR_TRIPS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT trip_id, start_ts AS starttime FROM p WHERE hour(start_ts) IN (7, 8, 17, 18)
"""

SHIFT_TRIP_TIMES_SQL = _UNIQUE_TRIPS_SQL + """
SELECT trip_id, start_ts + INTERVAL 1 YEAR AS plus_1y, start_ts + INTERVAL 6 YEAR AS plus_6y
FROM p WHERE start_ts IS NOT NULL
"""

_BUCKET_SQL = "make_timestamp(CAST(floor(epoch_us(start_ts) / {us}) AS BIGINT) * {us})"

STATION_TRIPS_PER_WINDOW_SQL = _UNIQUE_TRIPS_SQL + f"""
SELECT {_BUCKET_SQL.format(us=7_200_000_000)} AS window_start,
       {_BUCKET_SQL.format(us=7_200_000_000)} + INTERVAL 2 HOUR AS window_end,
       start_station_name AS station, count(*) AS trips
FROM p WHERE start_ts IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_STATIONS_PER_WINDOW_SQL = _UNIQUE_TRIPS_SQL + f"""
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY trips DESC, station) AS INTEGER) AS rank,
       station, trips
FROM (
  SELECT {_BUCKET_SQL.format(us=7_200_000_000)} AS window_start,
         {_BUCKET_SQL.format(us=7_200_000_000)} + INTERVAL 2 HOUR AS window_end,
         start_station_name AS station, count(*) AS trips
  FROM p WHERE start_ts IS NOT NULL AND start_station_name IS NOT NULL GROUP BY 1, 2, 3
)
QUALIFY rank <= 10
"""

AVG_DURATION_PER_WINDOW_SQL = _UNIQUE_TRIPS_SQL + f"""
SELECT {_BUCKET_SQL.format(us=600_000_000)} AS window_start,
       {_BUCKET_SQL.format(us=600_000_000)} + INTERVAL 10 MINUTE AS window_end,
       count(*) AS trips, avg(tripduration) AS average_duration
FROM p WHERE start_ts IS NOT NULL AND tripduration IS NOT NULL GROUP BY 1, 2
"""

TUMBLING_WINDOW_TRIP_COUNTS_SQL = _UNIQUE_TRIPS_SQL + f"""
SELECT {_BUCKET_SQL.format(us=3_600_000_000)} AS window_start,
       {_BUCKET_SQL.format(us=3_600_000_000)} + INTERVAL 1 HOUR AS window_end, count(*) AS trips
FROM p WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""

TRIP_CALENDAR_KEYS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT trip_id, CAST(start_ts AS DATE) AS day, strftime(start_ts, '%Y-%m-%d') AS day_label,
       strftime(start_ts, '%Y-%m-%dT%H') AS hour_label, CAST(hour(start_ts) AS INTEGER) AS hour,
       CAST(month(start_ts) AS INTEGER) AS month
FROM p WHERE start_ts IS NOT NULL
"""

TRIP_EPOCH_SECONDS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT trip_id, epoch_us(start_ts) / 1000000.0 AS start_epoch FROM p WHERE start_ts IS NOT NULL
"""

PARSE_TRIP_TIMES_SQL = _UNIQUE_TRIPS_SQL + f"""
SELECT trip_id, start_ts,
       CASE WHEN regexp_full_match(stoptime, {_WALLCLOCK_SQL}) THEN try_cast(stoptime AS TIMESTAMP) END AS stop_ts,
       start_ts IS NOT NULL AS start_ok,
       coalesce(regexp_full_match(stoptime, {_WALLCLOCK_SQL}) AND try_cast(stoptime AS TIMESTAMP) IS NOT NULL,
                false) AS stop_ok
FROM p
"""

DURATION_MISMATCH_TRIPS_SQL = _UNIQUE_TRIPS_SQL + f"""
SELECT trip_id, tripduration, elapsed_seconds, tripduration - elapsed_seconds AS difference
FROM (
  SELECT trip_id, tripduration,
         (epoch_us(CASE WHEN regexp_full_match(stoptime, {_WALLCLOCK_SQL}) THEN try_cast(stoptime AS TIMESTAMP) END)
          - epoch_us(start_ts)) / 1000000.0 AS elapsed_seconds
  FROM p WHERE start_ts IS NOT NULL AND tripduration IS NOT NULL
)
WHERE elapsed_seconds IS NOT NULL AND abs(tripduration - elapsed_seconds) > 60
"""

DEDUPE_BIKE_TRIPS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT * FROM t
"""

STATION_DIRECTORY_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips WHERE start_station_id IS NOT NULL),
counts AS (SELECT start_station_id, count(*) AS trips FROM t GROUP BY 1),
names AS (
  SELECT start_station_id, start_station_name AS name, count(*) AS c FROM t
  WHERE start_station_name IS NOT NULL GROUP BY 1, 2
),
best_name AS (
  SELECT start_station_id, name FROM names
  QUALIFY row_number() OVER (PARTITION BY start_station_id ORDER BY c DESC, name) = 1
),
variants AS (SELECT start_station_id, count(*) AS name_variants FROM names GROUP BY 1),
positions AS (
  SELECT start_station_id, start_station_latitude AS latitude, start_station_longitude AS longitude, count(*) AS c
  FROM t WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL GROUP BY 1, 2, 3
),
best_position AS (
  SELECT start_station_id, latitude, longitude FROM positions
  QUALIFY row_number() OVER (PARTITION BY start_station_id ORDER BY c DESC, latitude, longitude) = 1
)
SELECT c.start_station_id AS station_id, n.name, coalesce(v.name_variants, 0) AS name_variants,
       p.latitude, p.longitude, c.trips
FROM counts c
LEFT JOIN best_name n USING (start_station_id)
LEFT JOIN variants v USING (start_station_id)
LEFT JOIN best_position p USING (start_station_id)
"""

PUBLISH_DAILY_COUNTS_SQL = _UNIQUE_TRIPS_SQL + """
SELECT strftime(start_ts, '%Y-%m-%d') AS day, printf('["%s", %d]', strftime(start_ts, '%Y-%m-%d'), count(*)) AS message
FROM week GROUP BY 1
"""

PEAK_STATION_MESSAGE_SQL = _UNIQUE_TRIPS_SQL + """
SELECT coalesce(string_agg(station, ', ' ORDER BY rank), '') AS message
FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, start_station_name) AS rank, start_station_name AS station
  FROM week
  WHERE hour(start_ts) IN (7, 8, 17, 18) AND start_station_name IS NOT NULL
  GROUP BY start_station_name
  QUALIFY rank <= 10
)
"""

TRIP_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
p AS (
  SELECT *,
         CASE WHEN regexp_full_match(starttime, {_WALLCLOCK_SQL}) THEN try_cast(starttime AS TIMESTAMP) END AS s,
         CASE WHEN regexp_full_match(stoptime, {_WALLCLOCK_SQL}) THEN try_cast(stoptime AS TIMESTAMP) END AS e
  FROM t
)
SELECT 'repeated_rows' AS defect, (SELECT count(*) FROM bike_trips) - (SELECT count(*) FROM t) AS trips
UNION ALL SELECT 'null_tripduration', count(*) FILTER (WHERE tripduration IS NULL) FROM p
UNION ALL SELECT 'bad_starttime', count(*) FILTER (WHERE s IS NULL) FROM p
UNION ALL SELECT 'bad_stoptime', count(*) FILTER (WHERE e IS NULL) FROM p
UNION ALL SELECT 'duration_mismatch', count(*) FILTER (
  WHERE s IS NOT NULL AND e IS NOT NULL AND tripduration IS NOT NULL
    AND abs(tripduration - (epoch_us(e) - epoch_us(s)) / 1000000.0) > 60) FROM p
UNION ALL SELECT 'missing_start_station',
  count(*) FILTER (WHERE start_station_name IS NULL OR start_station_id IS NULL) FROM p
UNION ALL SELECT 'zero_end_position',
  count(*) FILTER (WHERE end_station_latitude = 0 AND end_station_longitude = 0) FROM p
"""

INGEST_BIKE_TRIPS_SQL = _UNIQUE_TRIPS_SQL + f"""
SELECT trip_id, tripduration, start_ts AS starttime,
       CASE WHEN regexp_full_match(stoptime, {_WALLCLOCK_SQL}) THEN try_cast(stoptime AS TIMESTAMP) END AS stoptime,
       start_station_id, start_station_name, start_station_latitude, start_station_longitude,
       end_station_id, end_station_name, end_station_latitude, end_station_longitude,
       bikeid, usertype, birth_year, gender
FROM p WHERE start_ts IS NOT NULL
"""

BIKE_TRIP_REJECTS_SQL = _UNIQUE_TRIPS_SQL + f"""
SELECT trip_id, starttime,
       CASE WHEN starttime IS NULL THEN 'null starttime'
            WHEN trim(starttime) = '' THEN 'empty starttime'
            WHEN NOT regexp_full_match(starttime, {_WALLCLOCK_SQL}) THEN 'starttime not YYYY-MM-DDTHH:MM:SS[.ffffff]'
            ELSE 'starttime is not a calendar time' END AS reason
FROM p WHERE start_ts IS NULL
"""
