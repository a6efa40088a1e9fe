"""Parsing of JSON trip objects from the line feed and the uploaded exports.

A trip object is *valid* when it is a JSON object whose ``starttime`` parses as
wall-clock time and whose ``tripduration`` is a JSON integer, null or absent.
Other fields take their JSON value when it has the expected type, else null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions import json as J
from ridegrid.functions import times
from ridegrid.operators.relational import spread
from ridegrid.sources import arrays
from ridegrid.sources.schemas import FEED_TRIP_FIELDS

LINE_OUTCOMES = ("valid", "blank", "not_json", "bad_starttime", "bad_tripduration")


def trip_fields(obj: Column) -> list[Column]:
    """Typed trip columns of a variant object; times parsed to ``timestamp_ntz``."""
    cols = []
    for name, kind in FEED_TRIP_FIELDS:
        value = J.typed_field(obj, name, kind)
        if name in ("starttime", "stoptime"):
            cols.append(times.parse_wallclock(value).alias(name))
            cols.append(value.alias(f"{name}_text"))
        else:
            cols.append(value.alias(name))
    return cols


def object_outcome(obj: Column) -> Column:
    """``not_json`` / ``bad_starttime`` / ``bad_tripduration`` / ``valid`` of a variant."""
    start = times.parse_wallclock(J.typed_field(obj, "starttime", "string"))
    return (
        F.when(obj.isNull(), F.lit("not_json"))
        .when(start.isNull(), F.lit("bad_starttime"))
        .when(~J.is_integer_null_or_absent(obj, "tripduration"), F.lit("bad_tripduration"))
        .otherwise(F.lit("valid"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``outcome`` and the typed trip fields to feed lines (batch or stream)."""
    obj = J.parse_object(F.col("line"))
    df = (lines if lines.isStreaming else spread(lines)).select("*", J.once("_obj", obj))
    outcome = F.when(F.col("line").rlike(r"^\s*$"), F.lit("blank")).otherwise(
        object_outcome(F.col("_obj"))
    )
    return df.select("*", outcome.alias("outcome"), *trip_fields(F.col("_obj"))).drop("_obj")


def line_reason(outcome: Column) -> Column:
    return (
        F.when(outcome == "blank", F.lit("blank line"))
        .when(outcome == "not_json", F.lit("not a complete JSON object"))
        .when(outcome == "bad_starttime", F.lit("starttime missing or not YYYY-MM-DDTHH:MM:SS[.ffffff]"))
        .when(outcome == "bad_tripduration", F.lit("tripduration is not an integer or null"))
    )


def _typed_elements(elements: DataFrame) -> DataFrame:
    """Array elements with ``elem`` (variant, null unless a JSON object) and ``outcome``."""
    obj = F.when(F.ltrim("text").startswith("{"), F.try_parse_json("text"))
    return elements.where(F.col("reason").isNull()).select("*", J.once("elem", obj)).withColumn("outcome", object_outcome(F.col("elem")))


def element_trips(elements: DataFrame) -> DataFrame:
    """Valid trips among array elements; elements of a file that are equal as JSON values are one, at the first position.

    ``elements`` has the columns of ``sources.arrays.ELEMENTS`` and ``export_id``.
    """
    valid = _typed_elements(elements).where(F.col("outcome") == "valid")
    # The JSON text of a variant has its keys in order and no spaces.
    first = valid.groupBy("export_id", "file", F.to_json("elem").alias("elem_text")).agg(F.min("position").alias("position"))
    return first.select("export_id", "position", J.once("elem", F.parse_json("elem_text"))).select("export_id", "position", *trip_fields(F.col("elem")))


def element_rejects(elements: DataFrame) -> DataFrame:
    """Invalid elements: ``export_id, position, reason``."""
    bad = _typed_elements(elements).where(F.col("outcome") != "valid")
    reason = F.when(F.col("outcome") == "not_json", F.lit("element is not a JSON object")).otherwise(line_reason(F.col("outcome")))
    return bad.select("export_id", "position", reason.alias("reason"))


def export_elements(exports: DataFrame) -> DataFrame:
    """Array elements of uploaded exports (``export_id, file_name, content``); see ``element_trips``."""
    files = spread(exports).select(F.to_json(F.struct("export_id", "file_name")).alias("file"), "content")
    named = F.from_json("file", "export_id long, file_name string")
    return arrays.content_elements(files).select("*", named["export_id"].alias("export_id"), named["file_name"].alias("file_name"))


def export_file_rejects(exports: DataFrame) -> DataFrame:
    """Whole files that are not one complete JSON array: ``export_id, file_name, reason``."""
    return export_elements(exports).where(F.col("reason").isNotNull()).select("export_id", "file_name", "reason")


def valid_export_trips(exports: DataFrame) -> DataFrame:
    """Valid trip objects of valid files, identical elements of a file kept once."""
    return element_trips(export_elements(exports))


def export_element_rejects(exports: DataFrame) -> DataFrame:
    """Invalid elements of valid files: ``export_id, position, reason``."""
    return element_rejects(export_elements(exports))


def _plain(name: str | Column) -> Column:
    """A file name as it is on disk; Spark gives it as in a URL, but with plus signs as they are."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def export_file_elements(spark: SparkSession, path: str) -> DataFrame:
    """Array elements of a folder of export files of any size; see ``element_trips``.

    A file named by a number has that as its ``export_id``, any other a hash of its path.
    """
    name = F.element_at(F.split("file", "/"), -1)
    number = F.regexp_extract(name, r"^([0-9]+)(\.[^.]*)?$", 1).try_cast("long")
    found = arrays.file_elements(spark, path).withColumn("file_name", _plain(name))
    return found.withColumn("export_id", F.coalesce(number, F.xxhash64("file")))


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """A folder of JSON-lines files as feed lines: ``line_id, file_name, written_at, line_no, line``.

    Only a newline ends a line. Several tasks read a large file, each one stretch of it. A
    first pass counts the lines of every stretch, which tells where the numbers of the next one start.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), _plain(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("number"), F.col("value").alias("line"),
    )
    stretches = lines.groupBy("file", "start").agg(F.count("number").alias("lines"), F.min("number").alias("first"))
    before = F.sum("lines").over(Window.partitionBy("file").orderBy("start")) - F.col("lines")
    numbered = lines.join(stretches.select("file", "start", "first", before.alias("before")), ["file", "start"])
    numbered = numbered.withColumn("line_no", F.col("before") + F.col("number") - F.col("first") + 1)
    return numbered.select(F.xxhash64("file", "line_no").alias("line_id"), "file_name", "written_at", "line_no", "line")


def read_json_array_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of small JSON-array export files, one row per file: ``export_id, file_name, exported_at, content``.

    ``export_file_elements`` reads files of any size.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("export_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.col("value").alias("content"),
    )
