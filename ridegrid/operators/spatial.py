"""Point-in-zone lookup: label each point with the first zone that contains it.

Zones come from ``sources.zones.zones_table`` (``ord, name, polygons``). A point
is *inside* a zone when a ray from it towards +x crosses an odd number of the
zone's edges (all rings of all parts, so holes and multipolygons need no special
case) and the point lies on none of them: boundary and hole points are outside.
Coordinates are planar, x = longitude and y = latitude.

Testing every point against every edge does not scale. Edges are bucketed into
horizontal *bands*; a band row lists, per zone in ``ord`` order, the edges whose
y-range meets the band. A horizontal ray at height y only crosses edges whose
y-range contains y, and those are all in y's band, so a point needs only its
own band row. The point side joins to the band table on the band number: one
row per point, no fan-out, no regrouping, so the same plan works on a stream.
The band table is broadcast when its measured size allows it; otherwise the
join shuffles on the band number and adaptive execution splits hot bands.

Most points are far from any edge. A band row therefore also lists its *gaps*, the
ranges of x that no edge of the band reaches into. All points of a gap lie in the same
zone, found when the index is built, so only points beside an edge are tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.json import once
from ridegrid.session import in_memory

UNKNOWN_ZONE = "unknown"
# Height of a band in degrees of latitude (about 110 m).
BAND_HEIGHT = 0.001
# Largest band table (total edge entries) that is broadcast to every task.
BROADCAST_EDGE_LIMIT = 2_000_000
_ENDLESS = float("inf")


def zone_edges(zones: DataFrame) -> DataFrame:
    """One row per boundary edge: ``ord, name, x1, y1, x2, y2``."""
    rings = zones.select("ord", "name", F.explode("polygons").alias("polygon")).select(
        "ord", "name", F.explode("polygon").alias("ring")
    )
    pairs = rings.select(
        "ord",
        "name",
        F.arrays_zip(
            F.slice("ring", 1, F.size("ring") - 1).alias("a"),
            F.slice("ring", 2, F.size("ring") - 1).alias("b"),
        ).alias("segs"),
    )
    seg = pairs.select("ord", "name", F.explode("segs").alias("s"))
    return seg.select(
        "ord",
        "name",
        F.col("s.a")[0].alias("x1"),
        F.col("s.a")[1].alias("y1"),
        F.col("s.b")[0].alias("x2"),
        F.col("s.b")[1].alias("y2"),
    )


def band_of(y: Column, band_height: float = BAND_HEIGHT) -> Column:
    return F.floor(y / F.lit(band_height)).cast("bigint")


def band_index(zones: DataFrame, band_height: float = BAND_HEIGHT) -> DataFrame:
    """``band, zones, gaps`` where ``zones`` is the ``ord``-sorted list of
    ``struct<ord, name, edges>`` of the zones with edges in that band, and ``gaps``
    that of ``struct<lo, hi, zone>``: between ``lo`` and ``hi`` every point of the band
    is in ``zone`` (``struct<ord, name>``, null for none)."""
    edges = zone_edges(zones)
    lo = band_of(F.least("y1", "y2"), band_height)
    hi = band_of(F.greatest("y1", "y2"), band_height)
    banded = edges.withColumn("band", F.explode(F.sequence(lo, hi)))
    per_zone = banded.groupBy("band", "ord", "name").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges")
    )
    bands = per_zone.groupBy("band").agg(
        F.array_sort(F.collect_list(F.struct("ord", "name", "edges"))).alias("zones")
    )
    y = (F.col("band") + 0.5) * F.lit(band_height)
    x = F.when(F.col("lo") == -_ENDLESS, F.col("hi") - 1).when(F.col("hi") == _ENDLESS, F.col("lo") + 1).otherwise((F.col("lo") + F.col("hi")) / 2)
    known = _gaps(banded).join(bands, "band").select("band", F.struct("lo", "hi", _first_zone("zones", x, y).alias("zone")).alias("gap"))
    gaps = known.groupBy("band").agg(F.array_sort(F.collect_list("gap")).alias("gaps"))
    return bands.join(gaps, "band")


def _gaps(banded: DataFrame) -> DataFrame:
    """``band, lo, hi``: the ranges of x between the edges of each band, and those on both sides of them all."""
    edges = banded.select("band", F.least("x1", "x2").alias("x"), F.greatest("x1", "x2").alias("to"))
    ends = edges.groupBy("band").agg(F.lit(_ENDLESS).alias("x"), F.lit(_ENDLESS).alias("to"))
    before = Window.partitionBy("band").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("to").over(before), F.lit(-_ENDLESS))
    return edges.union(ends.select("band", "x", "to")).select("band", reached.alias("lo"), F.col("x").alias("hi")).where("lo < hi")


def _edge_side(e: Column, x: Column, y: Column) -> Column:
    """Cross product sign term: 0 on the edge's line, >0 left of the upward edge."""
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])


def _crosses(e: Column, x: Column, y: Column) -> Column:
    straddles = (e["y1"] > y) != (e["y2"] > y)
    return straddles & ((_edge_side(e, x, y) > 0) == (e["y2"] > e["y1"]))


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    return (
        (_edge_side(e, x, y) == 0)
        & (x >= F.least(e["x1"], e["x2"]))
        & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"]))
        & (y <= F.greatest(e["y1"], e["y2"]))
    )


def zone_contains(zone: Column, x: Column, y: Column) -> Column:
    """Strict containment of (x, y) in one band entry's zone."""
    crossings = F.size(F.filter(zone["edges"], lambda e: _crosses(e, x, y)))
    on_boundary = F.exists(zone["edges"], lambda e: _on_edge(e, x, y))
    return ((crossings % 2) == 1) & ~on_boundary


def _first_zone(zones: str, x: Column, y: Column) -> Column:
    """``struct<ord, name>`` of the first zone of a band's list that contains (x, y), else null."""
    hit = F.filter(zones, lambda z: zone_contains(z, x, y))
    return F.get(F.transform(hit, lambda z: F.struct(z["ord"].alias("ord"), z["name"].alias("name"))), 0)


def index_size(index: DataFrame) -> int:
    """Total edge entries of a band table (one small aggregate)."""
    row = index.select(
        F.coalesce(F.sum(F.aggregate("zones", F.lit(0), lambda acc, z: acc + F.size(z["edges"]))), F.lit(0))
    ).first()
    return int(row[0])


def prepare_index(zones: DataFrame, band_height: float = BAND_HEIGHT) -> tuple[DataFrame, bool]:
    """Band table (cached: it is built once and probed by every lookup) and
    whether it is small enough to broadcast."""
    index = in_memory(band_index(zones, band_height))
    return index, index_size(index) <= BROADCAST_EDGE_LIMIT


def locate(
    points: DataFrame,
    lon: str,
    lat: str,
    zones: DataFrame,
    out: str = "borough",
    band_height: float = BAND_HEIGHT,
    index: tuple[DataFrame, bool] | None = None,
    ord_out: str | None = None,
) -> DataFrame:
    """Add ``out``: name of the lowest-``ord`` zone strictly containing (lon, lat).

    ``unknown`` when no zone contains the point or a coordinate is null; null
    when the winning zone has no name. Every input row gives one output row.
    ``ord_out``, when given, also adds the winning zone's ``ord`` (null when no
    zone contains the point), a fixed-width key for later aggregation.
    """
    band_table, small = index or prepare_index(zones, band_height)
    if small:
        band_table = F.broadcast(band_table)
    key = f"_band_{out}"
    zcol, gcol = f"_zones_{out}", f"_gaps_{out}"
    band_table = band_table.select(F.col("band").alias(key), F.col("zones").alias(zcol), F.col("gaps").alias(gcol))
    x, y = F.col(lon), F.col(lat)
    probe = points.withColumn(key, F.when(x.isNotNull() & y.isNotNull(), band_of(y, band_height)))
    joined = probe.join(band_table, key, "left")
    # Each test is made once for each point, although its result is used several times.
    joined = joined.select("*", once(f"_gap_{out}", F.get(F.filter(gcol, lambda g: (x > g["lo"]) & (x < g["hi"])), 0)))
    gap = F.col(f"_gap_{out}")
    joined = joined.select("*", once(f"_hit_{out}", F.when(gap.isNotNull(), gap["zone"]).otherwise(_first_zone(zcol, x, y))))
    first = F.col(f"_hit_{out}")
    joined = joined.withColumn(out, F.when(first.isNull(), F.lit(UNKNOWN_ZONE)).otherwise(first["name"]))
    if ord_out:
        joined = joined.withColumn(ord_out, first["ord"])
    return joined.drop(key, zcol, gcol, f"_gap_{out}", f"_hit_{out}")
