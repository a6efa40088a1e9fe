"""Jobs on the zone boundaries themselves and on bike stations placed in zones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions import times
from ridegrid.operators import quantiles, spatial
from ridegrid.operators import relational as rel
from ridegrid.plans import trips as trip_plans
from ridegrid.sources import messages, tables, zones


# Largest located-position table joined to trips by broadcast.
POSITION_BROADCAST_LIMIT = 5_000_000


def load_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered polygon table ``ord, name, polygons``; fails on a non-polygon geometry."""
    return zones.load_zones(spark, folder)


def _ring_area2(ring: Column) -> Column:
    """Twice the absolute planar area of a closed ring (shoelace, shifted to its
    first point for precision)."""
    x0, y0 = ring[0][0], ring[0][1]
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 2)
    terms = F.transform(
        idx,
        lambda i: (ring[i][0] - x0) * (ring[i + 1][1] - y0) - (ring[i + 1][0] - x0) * (ring[i][1] - y0),
    )
    return F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t))


def _polygon_area(polygon: Column) -> Column:
    """Outer ring area minus hole areas."""
    outer = _ring_area2(polygon[0])
    holes = F.aggregate(F.slice(polygon, 2, F.size(polygon)), F.lit(0.0), lambda acc, r: acc + _ring_area2(r))
    return (outer - holes) / 2


def planar_area(polygons: Column) -> Column:
    return F.aggregate(polygons, F.lit(0.0), lambda acc, p: acc + _polygon_area(p))


def _closed(ring: Column) -> Column:
    """The ring's last point equals its first."""
    last = ring[F.size(ring) - 1]
    return (ring[0][0] == last[0]) & (ring[0][1] == last[1])


def validate_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Ring closure, counts, names and planar area against the stated area."""
    shapes = tables.zone_shapes(spark, folder)
    z = shapes.select("feature_ord", "boro_name", "shape_area", zones.polygons_of(F.col("geometry")).alias("polygons"))
    rings = F.flatten(F.col("polygons"))
    vertices = F.aggregate(
        rings, F.lit(0).cast("bigint"), lambda acc, r: acc + F.size(r) - F.when(_closed(r), 1).otherwise(0)
    )
    return z.select(
        F.col("feature_ord").cast("int").alias("ord"),
        F.col("boro_name").alias("name"),
        F.size("polygons").cast("int").alias("parts"),
        F.size(rings).cast("int").alias("rings"),
        vertices.cast("bigint").alias("vertices"),
        F.forall(rings, _closed).alias("all_closed"),
        planar_area(F.col("polygons")).alias("area"),
        (planar_area(F.col("polygons")) / F.col("shape_area")).alias("area_ratio"),
        F.col("boro_name").isNotNull().alias("named"),
    )


def station_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct station position placed in its zone."""
    df = tables.bike_trips(spark, folder).select(
        F.col("start_station_id").alias("station_id"),
        F.col("start_station_latitude").alias("latitude"),
        F.col("start_station_longitude").alias("longitude"),
    )
    df = df.where(F.col("station_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    df = df.distinct()
    located = spatial.locate(df, "longitude", "latitude", zones.zones_table(tables.zone_shapes(spark, folder)))
    return located.select("station_id", "latitude", "longitude", "borough")


TRIP_ENDS = ("start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude")


def with_trip_zones(df: DataFrame, zone_table: DataFrame) -> DataFrame:
    """``df`` with ``start_zone`` and ``end_zone`` in the place of the columns ``TRIP_ENDS``.

    Stations are few and trips many, so each distinct position is located once.
    """
    ends = df.select(*TRIP_ENDS).distinct()
    positions = ends.select(F.col(TRIP_ENDS[0]).alias("lat"), F.col(TRIP_ENDS[1]).alias("lon"))
    positions = positions.union(ends.select(*TRIP_ENDS[2:])).distinct()
    located = spatial.locate(positions, "lon", "lat", zone_table, out="zone").cache()
    # One row per distinct station position: broadcast only below a checked size.
    small = located.count() <= POSITION_BROADCAST_LIMIT
    side = F.broadcast(located) if small else located

    def with_zone(df: DataFrame, lat: str, lon: str, out: str) -> DataFrame:
        zone = side.select(F.col("lat").alias(lat), F.col("lon").alias(lon), F.col("zone").alias(out))
        cond = [df[lat].eqNullSafe(zone[lat]), df[lon].eqNullSafe(zone[lon])]
        return df.join(zone, cond, "left").drop(zone[lat]).drop(zone[lon])

    df = with_zone(with_zone(df, *TRIP_ENDS[:2], "start_zone"), *TRIP_ENDS[2:], "end_zone")
    return df.drop(*TRIP_ENDS)


def _complete_trip_ends(spark: SparkSession, folder: str) -> DataFrame:
    df = trip_plans.trips(spark, folder, "tripduration", *TRIP_ENDS)
    return rel.one_per_key(df.where(F.col("tripduration").isNotNull()), "trip_id")


def zone_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Complete trips counted from start zone to end zone."""
    pairs = _complete_trip_ends(spark, folder).groupBy(*TRIP_ENDS).agg(F.count(F.lit(1)).alias("trips"))
    # Positions and flows are both taken from these few rows.
    flows = with_trip_zones(pairs.cache(), zones.zones_table(tables.zone_shapes(spark, folder)))
    return flows.groupBy("start_zone", "end_zone").agg(F.sum("trips").cast("bigint").alias("trips"))


def taxi_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Each taxi ride's zones and length: ``start_zone, end_zone, seconds``, from its first to its last message."""
    point = ("latitude", "longitude")
    df = messages.decode_unique(tables.taxi_messages(spark, folder), ("ride_id", *point))
    df = df.where((F.col("outcome") == "valid") & F.col("ride_id").isNotNull())
    ends = df.groupBy("ride_id").agg(
        F.min(F.struct("event_ts", "message_id", *point)).alias("first"),
        # Of several last messages, too, the lowest number counts.
        F.max(F.struct("event_ts", -F.col("message_id"), *point)).alias("last"),
    )
    rides = ends.select(
        F.col("first.latitude").alias("start_lat"), F.col("first.longitude").alias("start_lon"),
        F.col("last.latitude").alias("end_lat"), F.col("last.longitude").alias("end_lon"),
        times.seconds_between("last.event_ts", "first.event_ts").alias("seconds"),
    )
    index = spatial.prepare_index(zones.zones_table(tables.zone_shapes(spark, folder)))
    rides = spatial.locate(rides, "start_lon", "start_lat", None, out="start_zone", index=index)
    return spatial.locate(rides, "end_lon", "end_lat", None, out="end_zone", index=index).select("start_zone", "end_zone", "seconds")


def bike_taxi_time_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Median travel times by bike and by taxi between zones, for pairs of zones that have both.

    Trips and rides that start or end outside all named zones are left out.
    """
    pair = ["start_zone", "end_zone"]

    def typical(trips: DataFrame, kind: str, count: str) -> DataFrame:
        named = trips.where(" and ".join(f"{zone} is not null and {zone} <> '{spatial.UNKNOWN_ZONE}'" for zone in pair))
        # The medians take several passes over the few columns that are left.
        return quantiles.median(named.cache(), pair, "seconds", f"{kind}_median").withColumnRenamed("n", count)

    ends = _complete_trip_ends(spark, folder).select(F.col("tripduration").alias("seconds"), *TRIP_ENDS)
    bikes = typical(with_trip_zones(ends, zones.zones_table(tables.zone_shapes(spark, folder))), "bike", "bike_trips")
    taxis = typical(taxi_rides(spark, folder), "taxi", "taxi_rides")
    return bikes.join(taxis, pair).select(*pair, "bike_trips", "taxi_rides", "bike_median", "taxi_median")


# --- overlaps --------------------------------------------------------------------

# Grid cell (degrees) for pairing zones whose bounding boxes meet.
PAIR_CELL_DEGREES = 0.01


def _x_at(edges: np.ndarray, y: float) -> np.ndarray:
    x1, y1, x2, y2 = edges[:, 0], edges[:, 1], edges[:, 2], edges[:, 3]
    return x1 + (y - y1) * (x2 - x1) / (y2 - y1)


def _covered(xs_a: np.ndarray, xs_b: np.ndarray) -> float:
    """Length of the overlap of two even-odd interval sets given as sorted crossings."""
    a_lo, a_hi = xs_a[0::2], xs_a[1::2]
    b_lo, b_hi = xs_b[0::2], xs_b[1::2]
    return float(np.clip(np.minimum.outer(a_hi, b_hi) - np.maximum.outer(a_lo, b_lo), 0, None).sum())


def intersection_area(edges_a: np.ndarray, edges_b: np.ndarray) -> float:
    """Exact-by-construction area of the intersection of two even-odd regions.

    The plane is cut into horizontal slabs at every vertex height and at every
    height where an edge of one region crosses an edge of the other. Inside a
    slab no edge order changes, so the covered width is linear in y and the
    trapezoid rule integrates it exactly.
    """
    ea = edges_a[edges_a[:, 1] != edges_a[:, 3]]
    eb = edges_b[edges_b[:, 1] != edges_b[:, 3]]
    if len(ea) == 0 or len(eb) == 0:
        return 0.0
    lo = max(min(ea[:, 1].min(), ea[:, 3].min()), min(eb[:, 1].min(), eb[:, 3].min()))
    hi = min(max(ea[:, 1].max(), ea[:, 3].max()), max(eb[:, 1].max(), eb[:, 3].max()))
    ys = np.unique(np.concatenate([ea[:, [1, 3]].ravel(), eb[:, [1, 3]].ravel()]))
    ys = ys[(ys >= lo) & (ys <= hi)]
    a_lo, a_hi = np.minimum(ea[:, 1], ea[:, 3]), np.maximum(ea[:, 1], ea[:, 3])
    b_lo, b_hi = np.minimum(eb[:, 1], eb[:, 3]), np.maximum(eb[:, 1], eb[:, 3])
    total = 0.0
    for y0, y1 in zip(ys[:-1], ys[1:]):
        act_a = ea[(a_lo <= y0) & (a_hi >= y1)]
        act_b = eb[(b_lo <= y0) & (b_hi >= y1)]
        if len(act_a) < 2 or len(act_b) < 2:
            continue
        d0 = _x_at(act_a, y0)[:, None] - _x_at(act_b, y0)[None, :]
        d1 = _x_at(act_a, y1)[:, None] - _x_at(act_b, y1)[None, :]
        swap = (d0 * d1) < 0
        cuts = y0 + (y1 - y0) * d0[swap] / (d0[swap] - d1[swap])
        heights = np.unique(np.concatenate([[y0, y1], cuts]))
        for s0, s1 in zip(heights[:-1], heights[1:]):
            mid = (s0 + s1) / 2
            oa = np.argsort(_x_at(act_a, mid))
            ob = np.argsort(_x_at(act_b, mid))
            w0 = _covered(_x_at(act_a, s0)[oa], _x_at(act_b, s0)[ob])
            w1 = _covered(_x_at(act_a, s1)[oa], _x_at(act_b, s1)[ob])
            total += (s1 - s0) * (w0 + w1) / 2
    return total


def _pair_overlap(pdf: pd.DataFrame) -> pd.DataFrame:
    ord_a, ord_b = int(pdf["ord_a"].iloc[0]), int(pdf["ord_b"].iloc[0])
    cols = ["x1", "y1", "x2", "y2"]
    a = pdf.loc[pdf["ord"] == ord_a, cols].to_numpy(dtype="float64")
    b = pdf.loc[pdf["ord"] == ord_b, cols].to_numpy(dtype="float64")
    return pd.DataFrame({"ord_a": [ord_a], "ord_b": [ord_b], "overlap_area": [intersection_area(a, b)]})


def zone_overlap_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Area where two zones overlap, and the share of the later zone it covers.

    Candidate pairs are zones whose bounding boxes share a grid cell (an
    equi-join on the cell). Each pair's edges are grouped into one task, which
    integrates the intersection exactly over horizontal slabs.
    """
    z = zones.zones_table(tables.zone_shapes(spark, folder))
    edges = spatial.zone_edges(z)
    boxes = edges.groupBy("ord").agg(
        F.min(F.least("x1", "x2")).alias("x0"),
        F.max(F.greatest("x1", "x2")).alias("x1"),
        F.min(F.least("y1", "y2")).alias("y0"),
        F.max(F.greatest("y1", "y2")).alias("y1"),
    )
    cell = F.lit(PAIR_CELL_DEGREES)
    cells = boxes.select(
        "ord",
        F.explode(F.sequence(F.floor(F.col("x0") / cell), F.floor(F.col("x1") / cell))).alias("cx"),
        F.col("y0"),
        F.col("y1"),
    ).select("ord", "cx", F.explode(F.sequence(F.floor(F.col("y0") / cell), F.floor(F.col("y1") / cell))).alias("cy"))
    pairs = (
        cells.alias("a")
        .join(cells.alias("b"), ["cx", "cy"])
        .where(F.col("a.ord") < F.col("b.ord"))
        .select(F.col("a.ord").alias("ord_a"), F.col("b.ord").alias("ord_b"))
        .distinct()
    )
    pair_edges = pairs.join(edges.withColumnRenamed("ord", "ord_a"), "ord_a").withColumn("ord", F.col("ord_a")).unionByName(
        pairs.join(edges.withColumnRenamed("ord", "ord_b"), "ord_b").withColumn("ord", F.col("ord_b"))
    )
    overlaps = pair_edges.select("ord_a", "ord_b", "ord", "x1", "y1", "x2", "y2").groupBy("ord_a", "ord_b").applyInPandas(
        _pair_overlap, "ord_a int, ord_b int, overlap_area double"
    )
    areas = z.select(F.col("ord").alias("ord_b"), planar_area(F.col("polygons")).alias("area_b"))
    out = overlaps.where(F.col("overlap_area") > 0).join(areas, "ord_b")
    return out.select("ord_a", "ord_b", "overlap_area", (F.col("overlap_area") / F.col("area_b")).alias("share_of_b"))
