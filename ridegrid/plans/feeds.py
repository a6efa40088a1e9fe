"""Batch jobs over the JSON trip feeds: the line feed (``trip_lines``) and the
uploaded JSON-array exports (``trip_exports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions import times
from ridegrid.operators import sketches
from ridegrid.sources import feeds, tables

TYPED_TRIP_COLUMNS = (
    "tripduration",
    "starttime",
    "stoptime",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "bikeid",
)


class InvalidFeedLine(RuntimeError):
    """Raised by strict ingestion on the first invalid line."""


EXPORT_TRIP_COLUMNS = (
    "tripduration", "starttime", "stoptime", "start_station_id", "start_station_name", "end_station_id", "end_station_name", "bikeid",
)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Valid feed lines as typed trips (``line_id, file_name`` and the trip columns)."""
    parsed = feeds.parse_lines(lines)
    return parsed.where(F.col("outcome") == "valid").select("line_id", "file_name", *TYPED_TRIP_COLUMNS)


def line_rejects(lines: DataFrame) -> DataFrame:
    """Invalid feed lines: ``line_id, file_name, line_no, line, reason``."""
    parsed = feeds.parse_lines(lines)
    return parsed.where(F.col("outcome") != "valid").select(
        "line_id", "file_name", "line_no", "line", feeds.line_reason(F.col("outcome")).alias("reason")
    )


def trip_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return line_rejects(tables.trip_lines(spark, folder))


def ingest_trip_lines(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Typed trips from the line feed; ``strict`` fails on the first invalid line."""
    lines = tables.trip_lines(spark, folder)
    if strict:
        first_bad = line_rejects(lines).orderBy("line_id").first()
        if first_bad is not None:
            raise InvalidFeedLine(f"{first_bad['file_name']}:{first_bad['line_no']}: {first_bad['reason']}")
    return typed_lines(lines)


def feed_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file: lines and their count per validation outcome."""
    parsed = feeds.parse_lines(tables.trip_lines(spark, folder).select("file_name", "line"))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in feeds.LINE_OUTCOMES],
    )


def export_trips(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.valid_export_trips(tables.trip_exports(spark, folder))


def ingest_trip_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips of the uploaded exports; identical elements of a file once."""
    return export_trips(spark, folder).select(
        "export_id",
        "tripduration",
        "starttime",
        "stoptime",
        "start_station_id",
        "start_station_name",
        "end_station_id",
        "end_station_name",
        "bikeid",
    )


def export_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.export_file_rejects(tables.trip_exports(spark, folder))


def export_element_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.export_element_rejects(tables.trip_exports(spark, folder))


def trips_from_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed trips of a folder of JSON-array files, with their place in the file; equal elements of a file once."""
    return feeds.element_trips(feeds.export_file_elements(spark, path)).select("export_id", "position", *EXPORT_TRIP_COLUMNS)


def load_export_files(spark: SparkSession, path: str, table: str) -> None:
    """Write the typed trips of a folder of export files to ``table``, and what was rejected beside them.

    The tables are ``trips``, ``file_rejects`` (file_name, reason) and ``element_rejects``
    (export_id, position, reason). Files are read once.
    """
    elements = feeds.export_file_elements(spark, path)
    feeds.element_trips(elements).select("export_id", "position", *EXPORT_TRIP_COLUMNS).write.parquet(f"{table}/trips")
    elements.where(F.col("reason").isNotNull()).select("file_name", "reason").write.parquet(f"{table}/file_rejects")
    feeds.element_rejects(elements).write.parquet(f"{table}/element_rejects")


def trips_from_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed trips of a folder of JSON-lines files, each with its file and line number."""
    parsed = feeds.parse_lines(feeds.read_json_lines(spark, path))
    return parsed.where(F.col("outcome") == "valid").select("file_name", "line_no", *TYPED_TRIP_COLUMNS)


def load_line_files(spark: SparkSession, path: str, table: str) -> None:
    """Write the typed trips of a folder of JSON-lines files to ``table/trips`` and all other lines to ``table/rejects``."""
    trips_from_line_files(spark, path).write.parquet(f"{table}/trips")
    rejects = line_rejects(feeds.read_json_lines(spark, path)).select("file_name", "line_no", "line", "reason")
    rejects.write.parquet(f"{table}/rejects")


def daily_trips_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    df = export_trips(spark, folder)
    return df.groupBy(times.day_label("starttime").alias("day")).agg(F.count(F.lit(1)).alias("trips"))


def daily_estimate_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Per export day: trips, exact and sketched distinct start texts, accuracy percentage."""
    df = export_trips(spark, folder)
    out = df.groupBy(times.day_label("starttime").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("starttime_text").alias("distinct_starts"),
        sketches.distinct_estimate(F.col("starttime_text")).alias("estimate"),
    )
    return out.withColumn("ratio_pct", F.lit(100.0) * F.col("estimate") / F.col("trips"))


# --- expected results in SQL (DuckDB, over a view named trip_lines) ----------------

FEED_REJECT_REPORT_SQL = """
WITH l AS (
  SELECT file_name,
         CASE
           WHEN regexp_full_match(line, '\\s*') THEN 'blank'
           WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'not_json'
           WHEN coalesce(json_type(line, '$.starttime'), '') <> 'VARCHAR'
                OR NOT regexp_full_match(json_extract_string(line, '$.starttime'),
                       '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                OR try_cast(json_extract_string(line, '$.starttime') AS TIMESTAMP) IS NULL THEN 'bad_starttime'
           WHEN coalesce(json_type(line, '$.tripduration'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                THEN 'bad_tripduration'
           ELSE 'valid'
         END AS outcome
  FROM trip_lines
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'valid') AS valid,
       count(*) FILTER (WHERE outcome = 'blank') AS blank,
       count(*) FILTER (WHERE outcome = 'not_json') AS not_json,
       count(*) FILTER (WHERE outcome = 'bad_starttime') AS bad_starttime,
       count(*) FILTER (WHERE outcome = 'bad_tripduration') AS bad_tripduration
FROM l GROUP BY file_name
"""

_WALLCLOCK_SQL = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?'"


def _typed_sql(field: str, kind: str) -> str:
    path = f"'$.{field}'"
    if kind == "integer":
        return f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, {path}) AS BIGINT) END"
    if kind == "number":
        return (f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN CAST(json_extract(j, {path}) AS DOUBLE) END")
    return f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) END"


def _time_sql(field: str) -> str:
    text = _typed_sql(field, "string")
    return f"CASE WHEN regexp_full_match({text}, {_WALLCLOCK_SQL}) THEN try_cast({text} AS TIMESTAMP) END"


INGEST_TRIP_LINES_SQL = f"""
WITH v AS (
  SELECT line_id, file_name,
         CASE WHEN coalesce(json_valid(line), false) AND NOT regexp_full_match(line, '\\s*') THEN line END AS valid_json
  FROM trip_lines
),
o AS (SELECT line_id, file_name, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS j FROM v)
SELECT line_id, file_name,
       {_typed_sql("tripduration", "integer")} AS tripduration,
       {_time_sql("starttime")} AS starttime,
       {_time_sql("stoptime")} AS stoptime,
       {_typed_sql("start_station_id", "integer")} AS start_station_id,
       {_typed_sql("start_station_name", "string")} AS start_station_name,
       {_typed_sql("start_station_latitude", "number")} AS start_station_latitude,
       {_typed_sql("start_station_longitude", "number")} AS start_station_longitude,
       {_typed_sql("end_station_id", "integer")} AS end_station_id,
       {_typed_sql("end_station_name", "string")} AS end_station_name,
       {_typed_sql("end_station_latitude", "number")} AS end_station_latitude,
       {_typed_sql("end_station_longitude", "number")} AS end_station_longitude,
       {_typed_sql("bikeid", "integer")} AS bikeid
FROM o
WHERE j IS NOT NULL
  AND {_time_sql("starttime")} IS NOT NULL
  AND coalesce(json_type(j, '$.tripduration'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
"""

DAILY_TRIPS_FROM_EXPORTS_SQL = f"""
WITH files AS (
  SELECT export_id, content FROM trip_exports
  WHERE coalesce(json_valid(content), false) AND json_type(content) = 'ARRAY'
),
elements AS (
  SELECT DISTINCT export_id, CAST(e AS VARCHAR) AS j
  FROM files, unnest(json_extract(content, '$[*]')) AS u(e)
),
objects AS (SELECT export_id, j FROM elements WHERE json_type(j) = 'OBJECT')
SELECT strftime({_time_sql("starttime")}, '%Y-%m-%d') AS day, count(*) AS trips
FROM objects
WHERE {_time_sql("starttime")} IS NOT NULL
  AND coalesce(json_type(j, '$.tripduration'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
GROUP BY 1
"""
