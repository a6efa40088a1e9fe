"""Readers for the raw tables, each with its declared schema.

A *folder* holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.session import ensure_utc
from ridegrid.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(schema).parquet(table_path(folder, name))


def bike_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bike_trips", schemas.BIKE_TRIPS)


def taxi_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_messages", schemas.TAXI_MESSAGES)


def trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_lines", schemas.TRIP_LINES)


def trip_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_exports", schemas.TRIP_EXPORTS)


def kiosk_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kiosk_trips", schemas.KIOSK_TRIPS)


def zone_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zone_shapes", schemas.ZONE_SHAPES)


def revenue_panes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "revenue_panes", schemas.REVENUE_PANES)
