"""Batch jobs over the taxi meter message log and the zone boundaries.

Redelivered copies share a ``message_id`` and are identical; they count once.
Zone labels come from ``operators.spatial.locate``: the lowest-``ord`` zone that
strictly contains the point, ``unknown`` when none, null for an unnamed zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions import times
from ridegrid.functions.geo import haversine_km
from ridegrid.operators import quantiles
from ridegrid.operators import spatial
from ridegrid.sources import messages, tables, zones

REVENUE_WINDOW_SECONDS = 300
# A message counts for its window only if published before window end + this.
ALLOWED_LATENESS_SECONDS = 300


def zone_table(spark: SparkSession, folder: str) -> DataFrame:
    return zones.zones_table(tables.zone_shapes(spark, folder))


def unique_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message log with one row per ``message_id``.

    Copies are identical, so the attribute map is compared as its sorted
    entries and the copies collapse in a hash aggregate.
    """
    raw = tables.taxi_messages(spark, folder)
    entries = raw.select(
        "message_id", "publish_time", F.array_sort(F.map_entries("attributes")).alias("_attrs"), "data"
    )
    return entries.distinct().select(
        "message_id", "publish_time", F.map_from_entries("_attrs").alias("attributes"), "data"
    )


POSITION = ("latitude", "longitude")


def decoded_messages(spark: SparkSession, folder: str, fields=messages.ALL_FIELDS) -> DataFrame:
    """One decoded row per ``message_id`` (all outcomes), typed columns only."""
    return messages.decode_unique(tables.taxi_messages(spark, folder), fields)


def valid_messages(spark: SparkSession, folder: str, fields=messages.ALL_FIELDS) -> DataFrame:
    return decoded_messages(spark, folder, fields).where(F.col("outcome") == "valid")


def located_valid_messages(spark: SparkSession, folder: str, fields=messages.ALL_FIELDS) -> DataFrame:
    """Valid messages, one per id, with their zone in ``borough``."""
    df = valid_messages(spark, folder, (*POSITION, *fields))
    return spatial.locate(df, "longitude", "latitude", zone_table(spark, folder))


# --- decoding ------------------------------------------------------------------


def decode_taxi_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed valid messages; invalid ones are in ``taxi_message_rejects``."""
    df = valid_messages(spark, folder)
    return df.select(
        "message_id",
        times.utc_wallclock("event_ts").alias("event_time"),
        times.utc_wallclock("publish_time").alias("publish_time"),
        "ride_id",
        "point_idx",
        "latitude",
        "longitude",
        "meter_reading",
        "meter_increment",
        "ride_status",
        "passenger_count",
    )


def taxi_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid messages, once each: ``message_id``, raw ``data``, ``reason``."""
    df = messages.decode(tables.taxi_messages(spark, folder)).where(F.col("outcome") != "valid")
    return df.select("message_id", "data", messages.reject_reason(F.col("outcome")).alias("reason")).distinct()


def message_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per validation outcome; all four outcomes always present."""
    counts = decoded_messages(spark, folder, ()).groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
    every = spark.createDataFrame([(o,) for o in messages.OUTCOMES], "outcome string")
    return every.join(counts, "outcome", "left").select(
        "outcome", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")
    )


def message_event_times(spark: SparkSession, folder: str) -> DataFrame:
    df = tables.taxi_messages(spark, folder).select(
        "message_id", "publish_time", times.parse_event_instant(F.col("attributes")["ts"]).alias("event_ts")
    ).distinct()
    return df.select(
        "message_id",
        times.utc_wallclock("event_ts").alias("event_time"),
        times.utc_wallclock("publish_time").alias("publish_time"),
        times.seconds_between("publish_time", "event_ts").alias("lag_seconds"),
    )


def dedupe_taxi_messages(spark: SparkSession, folder: str) -> DataFrame:
    return unique_messages(spark, folder)


# --- zones -------------------------------------------------------------------------


def locate_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Zone of every message whose body is a JSON object (ts need not be valid)."""
    df = decoded_messages(spark, folder, POSITION).where(F.col("is_object"))
    located = spatial.locate(df, "longitude", "latitude", zone_table(spark, folder))
    return located.select("message_id", "latitude", "longitude", "borough")


# --- revenue -------------------------------------------------------------------


def revenue_windows(df: DataFrame) -> DataFrame:
    """Add the 5-minute event-time window ``w`` of each message."""
    return df.withColumn("w", times.epoch_window("event_ts", REVENUE_WINDOW_SECONDS))


def zone_revenue(located: DataFrame) -> DataFrame:
    """Sum of increments per zone and 5-minute window (``borough, value, window_start, window_end``)."""
    out = revenue_windows(located).groupBy("borough", "w").agg(F.sum("meter_increment").alias("value"))
    return out.select(
        "borough",
        "value",
        times.utc_wallclock(F.col("w.start")).alias("window_start"),
        times.utc_wallclock(F.col("w.end")).alias("window_end"),
    )


def zone_revenue_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per zone and 5-minute window over the whole log, however late."""
    return zone_revenue(located_valid_messages(spark, folder, ()))


def on_time(lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> Column:
    """Published before its window's end plus the allowed lateness (needs ``w``)."""
    return F.col("publish_time") < F.col("w.end") + F.make_dt_interval(secs=F.lit(lateness_seconds))


def zone_revenue_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue counting only messages within the stream's lateness allowance.

    The batch equivalent of the revenue stream's final table content.
    """
    df = revenue_windows(located_valid_messages(spark, folder, ()))
    df = df.where(on_time())
    out = df.groupBy("borough", "w").agg(F.sum("meter_increment").alias("value"))
    return out.select(
        "borough", "value", times.utc_wallclock("w.start").alias("window_start"), times.utc_wallclock("w.end").alias("window_end")
    )


def late_message_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per window, the valid messages the lateness allowance drops and their revenue."""
    df = revenue_windows(valid_messages(spark, folder, ()))
    late = df.where(~on_time())
    out = late.groupBy("w").agg(
        F.count(F.lit(1)).alias("late_messages"),
        F.sum("meter_increment").alias("late_value"),
        F.max(times.seconds_between("publish_time", F.col("w.end"))).alias("max_delay_seconds"),
    )
    return out.select(
        times.utc_wallclock("w.start").alias("window_start"),
        times.utc_wallclock("w.end").alias("window_end"),
        "late_messages",
        "late_value",
        "max_delay_seconds",
    )


def message_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Publishing delay per 5-minute event-time window: exact nearest-rank p50/p95,
    maximum and the count beyond the lateness allowance."""
    df = tables.taxi_messages(spark, folder).select(
        "message_id", "publish_time", times.parse_event_instant(F.col("attributes")["ts"]).alias("event_ts")
    ).distinct()
    df = revenue_windows(df.where(F.col("event_ts").isNotNull())).withColumn(
        "lag", times.seconds_between("publish_time", "event_ts")
    )
    df = df.withColumn("window_start", times.utc_wallclock("w.start"))
    stats = df.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("lag").alias("lag_max"),
        F.count(F.when(~on_time(), 1)).alias("over_allowance"),
    )
    ranks = quantiles.nearest_rank(df, ["window_start"], "lag", [0.5, 0.95], ["lag_p50", "lag_p95"])
    return stats.join(ranks.drop("n"), "window_start").select(
        "window_start", "messages", "lag_p50", "lag_p95", "lag_max", "over_allowance"
    )


# --- zone roll-ups -------------------------------------------------------------


def zone_ride_summary(spark: SparkSession, folder: str) -> DataFrame:
    df = located_valid_messages(spark, folder, ("ride_id",))
    return df.groupBy("borough").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("ride_id").alias("rides"),
        F.sum("meter_increment").alias("revenue"),
    )


def zone_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    df = located_valid_messages(spark, folder, ())
    return df.groupBy("borough", F.to_date(times.utc_wallclock("event_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("meter_increment").alias("revenue")
    )


def pickup_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    df = located_valid_messages(spark, folder, ("ride_status",)).where(F.col("ride_status") == "pickup")
    return df.groupBy("borough", F.date_trunc("hour", times.utc_wallclock("event_ts")).cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pickups")
    )


def ride_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ride: time span, points, fare, peak meter, pickup and dropoff zones.

    Two hash aggregations: per ride and point index (the zone of that index's
    lowest message id), then per ride (the zones at the lowest and highest point
    index). Zones travel as their integer ``ord`` and are named at the end from
    the fixed-size zone table.
    """
    z = zone_table(spark, folder)
    df = valid_messages(spark, folder, (*POSITION, "ride_id", "point_idx", "meter_reading")).where(
        F.col("ride_id").isNotNull()
    )
    df = spatial.locate(df, "longitude", "latitude", z, ord_out="zone_ord")
    # Unknown zones get ord -1 so that min_by/max_by can carry them.
    zone_key = F.coalesce(F.col("zone_ord"), F.lit(-1))
    per_point = df.groupBy("ride_id", "point_idx").agg(
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
        F.count(F.lit(1)).alias("points"),
        F.sum("meter_increment").alias("fare"),
        F.max("meter_reading").alias("max_meter"),
        F.min_by(zone_key, F.col("message_id")).alias("zone_key"),
    )
    has_idx = F.col("point_idx").isNotNull()
    per_ride = per_point.groupBy("ride_id").agg(
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.sum("points").alias("points"),
        F.sum("fare").alias("fare"),
        F.max("max_meter").alias("max_meter"),
        F.min_by(F.col("zone_key"), F.when(has_idx, F.col("point_idx"))).alias("pickup_key"),
        F.max_by(F.col("zone_key"), F.when(has_idx, F.col("point_idx"))).alias("dropoff_key"),
    )
    # One row per zone feature: a fixed-size table, broadcast to name the keys.
    names = F.broadcast(z.select(F.col("ord").alias("_k"), F.col("name").alias("_n")))

    def named(df: DataFrame, key: str, out: str) -> DataFrame:
        joined = df.join(names, F.col(key) == F.col("_k"), "left")
        label = F.when(F.col(key).isNull() | (F.col(key) == -1), F.lit(spatial.UNKNOWN_ZONE)).otherwise(F.col("_n"))
        return joined.withColumn(out, label).drop("_k", "_n")

    out = named(named(per_ride, "pickup_key", "pickup_zone"), "dropoff_key", "dropoff_zone")
    return out.select(
        "ride_id",
        times.utc_wallclock("first_event").alias("first_event"),
        times.utc_wallclock("last_event").alias("last_event"),
        F.col("points").cast("bigint").alias("points"),
        "fare",
        "max_meter",
        "pickup_zone",
        "dropoff_zone",
    )


def ride_meter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per ride: lost points, messages that revenue leaves out, and the fare metered and counted.

    A ride's first point starts the meter, so its increments are not part of ``counted``.
    """
    df = decoded_messages(spark, folder, ("ride_id", "point_idx", "meter_reading"))
    df = df.where(F.col("ride_id").isNotNull() & F.col("point_idx").isNotNull())
    counts = F.col("outcome") == "valid"
    per_point = df.groupBy("ride_id", "point_idx").agg(
        F.count(F.when(~counts, 1)).alias("uncounted"),
        F.min("meter_reading").alias("low"),
        F.max("meter_reading").alias("high"),
        F.sum(F.when(counts, F.col("meter_increment"))).alias("fare"),
    )
    first = F.min("point_idx").over(Window.partitionBy("ride_id"))
    return per_point.withColumn("first", first).groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("points"),
        (F.max("point_idx") - F.min("point_idx") + 1 - F.count(F.lit(1))).alias("missing_points"),
        F.sum("uncounted").alias("uncounted_messages"),
        (F.max("high") - F.min("low")).alias("metered"),
        F.coalesce(F.sum(F.when(F.col("point_idx") > F.col("first"), F.col("fare"))), F.lit(0.0)).alias("counted"),
    )


def zone_traffic_speed(spark: SparkSession, folder: str) -> DataFrame:
    """How fast taxis move in each zone, in 5-minute windows, from the straight lines between a ride's points.

    A line belongs to the zone and window of its earlier point. The meter plays no part, so
    messages without a fare count too.
    """
    points = decoded_messages(spark, folder, ("ride_id", *POSITION)).dropna(subset=["event_ts", "ride_id", *POSITION])
    following = F.lead(F.struct("event_ts", *POSITION)).over(Window.partitionBy("ride_id").orderBy("event_ts", "message_id"))
    legs = points.withColumn("next", following).where(F.col("next").isNotNull())
    legs = legs.select(
        "ride_id", "event_ts", *POSITION,
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("next.latitude"), F.col("next.longitude")).alias("km"),
        times.seconds_between("next.event_ts", "event_ts").alias("seconds"),
    )
    located = revenue_windows(spatial.locate(legs, "longitude", "latitude", zone_table(spark, folder)))
    sums = [F.sum(c).alias(c) for c in ("km", "seconds")]
    # Summing by ride first counts rides without keeping their ids for each zone.
    rides = located.groupBy("borough", "w", "ride_id").agg(F.count(F.lit(1)).alias("legs"), *sums)
    totals = rides.groupBy("borough", "w").agg(F.sum("legs").alias("legs"), F.count(F.lit(1)).alias("rides"), *sums)
    return totals.select(
        "borough", times.utc_wallclock("w.start").alias("window_start"), times.utc_wallclock("w.end").alias("window_end"),
        "legs", "rides", F.when(F.col("seconds") > 0, F.col("km") * 3600 / F.col("seconds")).alias("speed_kmh"),
    )


def zone_revenue_by_hour_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median revenue of each zone in each hour of the week; hour 0 is Monday 00:00 UTC.

    Hours in which a zone earned nothing count as 0, from the first to the last hour of
    the revenue table. A zone and hour of the week hold one value a week.
    """
    panes = tables.revenue_panes(spark, folder).distinct()
    hour = F.date_trunc("hour", "window_start")
    how = (F.weekday("hour") * 24 + F.hour("hour")).alias("hour_of_week")
    hourly = panes.groupBy("borough", hour.alias("hour")).agg(F.sum("value").alias("value"))
    hourly = hourly.select("borough", how, "value")
    span = panes.agg(F.min(hour).alias("first"), F.max(hour).alias("last"))
    period = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    weeks = period.groupBy(how).agg(F.count(F.lit(1)).alias("n_weeks"))
    every = panes.select("borough").distinct().select("borough", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("hour_of_week"))
    values = hourly.unionByName(every.withColumn("value", F.lit(None).cast("double")))
    values = values.groupBy("borough", "hour_of_week").agg(F.collect_list("value").alias("earned")).join(weeks, "hour_of_week")
    n = F.col("n_weeks").cast("int")
    ranked = F.array_sort(F.concat("earned", F.array_repeat(F.lit(0.0), n - F.size("earned"))))
    values = values.withColumn("ranked", ranked)
    middle = F.get("ranked", F.floor((n - 1) / 2).cast("int")) + F.get("ranked", F.floor(n / 2).cast("int"))
    return values.select(
        "borough",
        "hour_of_week",
        "n_weeks",
        (F.aggregate("earned", F.lit(0.0), lambda total, v: total + v) / n).alias("mean_revenue"),
        (middle / 2).alias("median_revenue"),
    )


# --- expected results in SQL (DuckDB, over a view named taxi_messages) -------------

MESSAGE_EVENT_TIMES_SQL = """
WITH m AS (SELECT DISTINCT message_id, publish_time, attributes['ts'] AS ts FROM taxi_messages),
e AS (
  SELECT message_id, timezone('UTC', publish_time) AS publish_time,
         CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z')
              THEN try_cast(replace(ts, 'Z', '') AS TIMESTAMP)
              WHEN regexp_full_match(ts, '-?[0-9]{1,18}')
              THEN try(make_timestamp(CAST(ts AS BIGINT) * 1000)) END AS event_time
  FROM m
)
SELECT message_id, event_time, publish_time,
       (epoch_us(publish_time) - epoch_us(event_time)) / 1000000.0 AS lag_seconds
FROM e
"""

_DECODED_SQL = """
WITH m AS (SELECT DISTINCT message_id, publish_time, attributes['ts'] AS ts, data FROM taxi_messages),
d AS (
  SELECT message_id, timezone('UTC', publish_time) AS publish_time,
         CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z')
              THEN try_cast(replace(ts, 'Z', '') AS TIMESTAMP)
              WHEN regexp_full_match(ts, '-?[0-9]{1,18}')
              THEN try(make_timestamp(CAST(ts AS BIGINT) * 1000)) END AS event_time,
         try(decode(data)) AS body
  FROM m
),
v AS (
  SELECT * EXCLUDE (body), CASE WHEN coalesce(json_valid(body), false) THEN body END AS valid_json FROM d
),
o AS (
  SELECT * EXCLUDE (valid_json), CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS body FROM v
),
f AS (
  SELECT *,
    CASE WHEN json_type(body, '$.meter_increment') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(body, '$.meter_increment') AS DOUBLE) END AS meter_increment,
    CASE WHEN event_time IS NULL THEN 'bad_ts'
         WHEN body IS NULL THEN 'bad_json'
         WHEN NOT coalesce(json_type(body, '$.meter_increment') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
              THEN 'no_meter_increment'
         ELSE 'valid' END AS outcome
  FROM o
)
"""

DECODE_TAXI_MESSAGES_SQL = _DECODED_SQL + """
SELECT message_id, event_time, publish_time,
       CASE WHEN json_type(body, '$.ride_id') = 'VARCHAR' THEN json_extract_string(body, '$.ride_id') END AS ride_id,
       CASE WHEN json_type(body, '$.point_idx') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(body, '$.point_idx') AS BIGINT) END AS point_idx,
       CASE WHEN json_type(body, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(body, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS longitude,
       CASE WHEN json_type(body, '$.meter_reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.meter_reading') AS DOUBLE) END AS meter_reading,
       meter_increment,
       CASE WHEN json_type(body, '$.ride_status') = 'VARCHAR'
            THEN json_extract_string(body, '$.ride_status') END AS ride_status,
       CASE WHEN json_type(body, '$.passenger_count') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(body, '$.passenger_count') AS BIGINT) END AS passenger_count
FROM f WHERE outcome = 'valid'
"""

MESSAGE_REJECT_REPORT_SQL = _DECODED_SQL + """
SELECT o.outcome, count(f.message_id) AS messages
FROM (VALUES ('bad_ts'), ('bad_json'), ('no_meter_increment'), ('valid')) AS o(outcome)
LEFT JOIN f ON f.outcome = o.outcome
GROUP BY o.outcome
"""

MESSAGE_ARRIVAL_LAG_SQL = """
WITH m AS (SELECT DISTINCT message_id, publish_time, attributes['ts'] AS ts FROM taxi_messages),
e AS (
  SELECT timezone('UTC', publish_time) AS publish_time,
         CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z')
              THEN try_cast(replace(ts, 'Z', '') AS TIMESTAMP)
              WHEN regexp_full_match(ts, '-?[0-9]{1,18}')
              THEN try(make_timestamp(CAST(ts AS BIGINT) * 1000)) END AS event_time
  FROM m
),
w AS (
  SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 300000000) AS BIGINT) * 300000000) AS window_start,
         (epoch_us(publish_time) - epoch_us(event_time)) / 1000000.0 AS lag,
         publish_time
  FROM e WHERE event_time IS NOT NULL
)
SELECT window_start, count(*) AS messages,
       list_sort(list(lag))[CAST((50 * count(*) + 99) // 100 AS BIGINT)] AS lag_p50,
       list_sort(list(lag))[CAST((95 * count(*) + 99) // 100 AS BIGINT)] AS lag_p95,
       max(lag) AS lag_max,
       count(*) FILTER (WHERE publish_time >= window_start + INTERVAL 10 MINUTE) AS over_allowance
FROM w GROUP BY window_start
"""
