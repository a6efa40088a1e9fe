"""Zone lookup on a small grid of made-up zones, against exact rational arithmetic."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridegrid.operators import spatial
from ridegrid.sources import tables, zones
from tests.helpers import write_zones


def gx(x):
    return -74.25 + x / 128


def gy(y):
    return 40.5 + y / 128


def ring(*pts):
    r = [[gx(x), gy(y)] for x, y in pts]
    return r + [r[0]]


# Made-up zones on a grid exact in binary floating point.
FEATURES = [
    ("alpha", {"type": "Polygon", "coordinates": [ring((4, 4), (28, 4), (28, 28), (4, 28)),
                                                  ring((12, 12), (20, 12), (20, 20), (12, 20))]}),
    ("bravo", {"type": "Polygon", "coordinates": [ring((28, 4), (60, 4), (60, 16), (40, 16), (40, 28), (28, 28))]}),
    ("charlie", {"type": "Polygon", "coordinates": [ring((4, 32), (36, 32), (20, 60))]}),
    ("delta", {"type": "MultiPolygon", "coordinates": [[ring((44, 32), (52, 32), (52, 40), (44, 40))],
                                                       [ring((54, 44), (62, 44), (62, 60), (54, 60))]]}),
    ("echo", {"type": "Polygon", "coordinates": [ring((24, 36), (48, 36), (48, 48), (24, 48))]}),
    (None, {"type": "Polygon", "coordinates": [ring((70, 70), (80, 70), (80, 80), (70, 80))]}),
]


@pytest.fixture(scope="module")
def zone_frame(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("zones"))
    write_zones(spark, folder, FEATURES)
    return zones.zones_table(tables.zone_shapes(spark, folder)).cache()


def _label(spark, zone_frame, points, band_height=spatial.BAND_HEIGHT):
    df = spark.createDataFrame(points, "id int, lon double, lat double")
    out = spatial.locate(df, "lon", "lat", zone_frame, band_height=band_height)
    return {r["id"]: r["borough"] for r in out.collect()}


def test_named_cases(spark, zone_frame):
    cases = {
        1: ((8, 8), "alpha"),
        2: ((58, 50), "delta"),
        3: ((26, 38), "charlie"),  # inside charlie and echo: the first wins
        4: ((16, 16), "unknown"),  # in alpha's hole
        5: ((28, 10), "unknown"),  # on the edge shared by alpha and bravo
        6: ((4, 4), "unknown"),  # on a vertex
        7: ((50, 20), "unknown"),  # in bravo's notch
        8: ((46, 44), "echo"),
        9: ((75, 75), None),  # unnamed zone
        10: ((100, 100), "unknown"),
    }
    points = [(i, gx(x), gy(y)) for i, ((x, y), _) in cases.items()]
    points += [(11, None, gy(8)), (12, gx(8), None)]
    got = _label(spark, zone_frame, points)
    for i, (_, want) in cases.items():
        assert got[i] == want, i
    assert got[11] == "unknown" and got[12] == "unknown"


def _exact(x, y):
    x, y = Fraction(x), Fraction(y)
    for name, geom in FEATURES:
        polys = [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
        crossings, on = 0, False
        for poly in polys:
            for r in poly:
                for (x1, y1), (x2, y2) in zip(r[:-1], r[1:]):
                    x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
                    c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                    if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                        on = True
                    elif (y1 > y) != (y2 > y) and (c > 0) == (y2 > y1):
                        crossings += 1
        if not on and crossings % 2 == 1:
            return name
    return "unknown"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 130), st.integers(0, 130)), min_size=1, max_size=60))
def test_matches_exact_arithmetic_on_half_grid(spark, zone_frame, pts):
    # Half-grid points hit edges, vertices and hole boundaries often.
    points = [(i, gx(x / 2), gy(y / 2)) for i, (x, y) in enumerate(pts)]
    got = _label(spark, zone_frame, points, band_height=0.01)
    for i, x, y in points:
        assert got[i] == _exact(x, y)


def test_index_size_is_measured(zone_frame):
    index, small = spatial.prepare_index(zone_frame)
    assert small
    assert spatial.index_size(index) > 0


def test_points_away_from_edges_need_no_edge(spark, zone_frame):
    index, _ = spatial.prepare_index(zone_frame)
    without = index.withColumn("zones", F.filter("zones", lambda z: F.lit(False)))
    cases = {1: ((8, 8), "alpha"), 2: ((16, 16), "unknown"), 3: ((58, 50), "delta"), 4: ((75, 75), None), 5: ((-900, 8), "unknown"), 6: ((900, 8), "unknown")}
    points = spark.createDataFrame([(i, gx(x), gy(y)) for i, ((x, y), _) in cases.items()], "id int, lon double, lat double")
    got = {r["id"]: r["borough"] for r in spatial.locate(points, "lon", "lat", None, index=(without, True)).collect()}
    assert got == {i: want for i, (_, want) in cases.items()}
