"""Zone boundaries: GeoJSON geometry text to an ordered polygon table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions import json as J
from ridegrid.sources import tables

POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"


def polygons_of(geometry) -> F.Column:
    """GeoJSON ``Polygon``/``MultiPolygon`` text as a list of polygons, each a list of
    rings (outer first, then holes), each a list of ``[lon, lat]`` points.

    Any other geometry fails the job: lookups on a half-loaded zone table would
    silently label points ``unknown``.
    """
    kind = F.get_json_object(geometry, "$.type")
    coords = F.get_json_object(geometry, "$.coordinates")
    single = F.from_json(coords, POLYGON)
    multi = F.from_json(coords, MULTIPOLYGON)
    return (
        F.when((kind == "Polygon") & single.isNotNull(), F.array(single))
        .when((kind == "MultiPolygon") & multi.isNotNull(), multi)
        .otherwise(F.raise_error(F.concat(F.lit("zone geometry is not a GeoJSON Polygon or MultiPolygon: "),
                                          F.coalesce(kind, F.lit("no type")))))
    )


def zones_table(shapes: DataFrame) -> DataFrame:
    """``ord, name, polygons`` from the raw boundary features, in file order."""
    return shapes.select(
        F.col("feature_ord").cast("int").alias("ord"),
        F.col("boro_name").alias("name"),
        polygons_of(F.col("geometry")).alias("polygons"),
    )


def load_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone table: one row per feature with its polygons, ordered by ``ord``."""
    return zones_table(tables.zone_shapes(spark, folder)).orderBy("ord")


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """The zones of a GeoJSON FeatureCollection file: ``ord, code, name, shape_area, polygons``.

    ``ord`` is a feature's place in the file, from 0. A file that is no
    FeatureCollection, or has a geometry that is no polygon, fails the job.
    """
    whole = spark.read.text(path, wholetext=True).select(J.once("doc", J.parse_object("value")))
    features = F.try_variant_get("doc", "$.features", "array<variant>")
    is_collection = (F.try_variant_get("doc", "$.type", "string") == "FeatureCollection") & features.isNotNull()
    checked = F.when(is_collection, features).otherwise(F.raise_error(F.lit("zone file is not a GeoJSON FeatureCollection")))
    feature = F.col("feature")
    return whole.select(F.posexplode(checked).alias("ord", "feature")).select(
        "ord",
        F.try_variant_get(feature, "$.properties.boro_code", "bigint").alias("code"),
        F.try_variant_get(feature, "$.properties.boro_name", "string").alias("name"),
        F.try_variant_get(feature, "$.properties.shape_area", "double").alias("shape_area"),
        polygons_of(F.to_json(F.try_variant_get(feature, "$.geometry", "variant"))).alias("polygons"),
    )
