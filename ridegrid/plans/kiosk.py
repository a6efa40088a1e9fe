"""Jobs over the second, kiosk-based trip system (``kiosk_trips``).

Each row is one trip; ``start_time`` is an instant, read as UTC wall-clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions import times
from ridegrid.operators import relational as rel
from ridegrid.sources import tables

RANKING_SIZE = 10
REPLAY_SHIFT_YEARS = 1
# Default end of the kiosk replay week: the week before it, shifted back one
# year, is the last week of the stored history (25-31 December 2017).
DEFAULT_AS_OF = _dt.date(2019, 1, 1)


def kiosk_daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    df = tables.kiosk_trips(spark, folder)
    return df.groupBy(F.to_date(times.utc_wallclock("start_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("bigint").alias("minutes"),
    )


def kiosk_top_stations(spark: SparkSession, folder: str) -> DataFrame:
    df = tables.kiosk_trips(spark, folder)
    counts = df.groupBy(F.col("start_station_name").alias("station")).agg(F.count(F.lit(1)).alias("trips"))
    return rel.rank_top(counts, "trips", "station", RANKING_SIZE).select("rank", "station", "trips")


def kiosk_replay_week(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Last week's kiosk trips shifted one year forward, numbered in time order."""
    as_of = _dt.date.fromisoformat(str(as_of)) if as_of is not None else DEFAULT_AS_OF
    lo, hi = times.replay_bounds(as_of)
    # A padded range on the stored instant, which Parquet can use to skip row
    # groups; the exact predicate on the shifted wall-clock time follows.
    lo_text, hi_text = times.replay_text_range(as_of, REPLAY_SHIFT_YEARS)
    df = tables.kiosk_trips(spark, folder).where(
        (F.col("start_time") >= F.lit(lo_text).cast("timestamp")) & (F.col("start_time") < F.lit(hi_text).cast("timestamp"))
    )
    df = df.withColumn(
        "timestamp", times.shift_years(times.utc_wallclock("start_time"), REPLAY_SHIFT_YEARS)
    )
    df = df.where((F.col("timestamp") > times.ntz_literal(lo)) & (F.col("timestamp") < times.ntz_literal(hi)))
    df = df.select("trip_id", "subscriber_type", "bikeid", "timestamp", "start_station_id", "start_station_name")
    numbered = rel.global_sequence(df, ["timestamp", "trip_id"], "seq")
    return numbered.select(
        "seq", "trip_id", "subscriber_type", "bikeid", "timestamp", "start_station_id", "start_station_name"
    )


# --- expected results in SQL (DuckDB, over a view named kiosk_trips) --------------

KIOSK_DAILY_TRIPS_SQL = """
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, count(*) AS trips,
       CAST(coalesce(sum(duration_minutes), 0) AS BIGINT) AS minutes
FROM kiosk_trips GROUP BY 1
"""

KIOSK_TOP_STATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, start_station_name) AS INTEGER) AS rank,
       start_station_name AS station, count(*) AS trips
FROM kiosk_trips WHERE start_station_name IS NOT NULL GROUP BY start_station_name
QUALIFY rank <= 10
"""

KIOSK_REPLAY_WEEK_SQL = f"""
SELECT row_number() OVER (ORDER BY "timestamp", trip_id) AS seq, trip_id, subscriber_type, bikeid, "timestamp",
       start_station_id, start_station_name
FROM (SELECT *, timezone('UTC', start_time) + INTERVAL 1 YEAR AS "timestamp" FROM kiosk_trips)
WHERE "timestamp" > TIMESTAMP '{DEFAULT_AS_OF.isoformat()} 00:00:00' - INTERVAL 7 DAY
  AND "timestamp" < TIMESTAMP '{DEFAULT_AS_OF.isoformat()} 00:00:00'
"""
