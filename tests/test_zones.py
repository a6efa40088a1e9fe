"""Zone geometry jobs on made-up polygons with known areas."""

import json

import pytest

from ridegrid.plans import zones as Z
from ridegrid.sources.zones import read_geojson
from tests.helpers import square, write_zones


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("zones"))
    features = [
        ("holed", {"type": "Polygon", "coordinates": [square(0, 0, 4, 4), square(1, 1, 2, 2)]}),
        ("right", {"type": "Polygon", "coordinates": [square(3, 0, 6, 4)]}),
        ("pair", {"type": "MultiPolygon", "coordinates": [[square(10, 0, 11, 1)], [square(0.5, 0.5, 2.5, 1.5)]]}),
        ("touching", {"type": "Polygon", "coordinates": [square(6, 0, 7, 1)]}),
        (None, {"type": "Polygon", "coordinates": [[[20, 0], [22, 0], [21, 2], [20, 0]]]}),
    ]
    write_zones(spark, folder, features)
    return folder


def test_validate_zones(spark, folder):
    rows = {r["ord"]: r for r in Z.validate_zones(spark, folder).collect()}
    assert (rows[0]["parts"], rows[0]["rings"], rows[0]["vertices"]) == (1, 2, 8)
    assert rows[0]["area"] == pytest.approx(15.0)
    assert rows[2]["parts"] == 2 and rows[2]["area"] == pytest.approx(3.0)
    assert rows[4]["area"] == pytest.approx(2.0) and rows[4]["named"] is False
    assert all(r["all_closed"] for r in rows.values())


def test_overlap_areas(spark, folder):
    got = {(r["ord_a"], r["ord_b"]): r for r in Z.zone_overlap_areas(spark, folder).collect()}
    # holed and right overlap in [3,4]x[0,4]; holed and pair's second part overlap outside
    # the hole: [0.5,2.5]x[0.5,1.5] minus [1,2]x[1,1.5]; right and touching only touch.
    assert set(got) == {(0, 1), (0, 2)}
    assert got[(0, 1)]["overlap_area"] == pytest.approx(4.0)
    assert got[(0, 1)]["share_of_b"] == pytest.approx(4.0 / 12.0)
    assert got[(0, 2)]["overlap_area"] == pytest.approx(2.0 - 0.5)


def test_load_zones_rejects_other_geometry(spark, scratch):
    write_zones(spark, scratch, [("line", {"type": "LineString", "coordinates": [[0, 0], [1, 1]]})])
    with pytest.raises(Exception, match="Polygon"):
        Z.load_zones(spark, scratch).collect()


def test_zones_from_a_geojson_file(spark, tmp_path):
    ring = square(0, 0, 4, 4)
    features = [
        {"geometry": {"coordinates": [ring], "type": "Polygon"}, "type": "Feature", "properties": {"boro_code": 3, "boro_name": " a\nb", "shape_area": 1.5}},
        {"type": "Feature", "properties": {"boro_name": None}, "geometry": {"type": "MultiPolygon", "coordinates": [[ring], [ring]]}},
    ]
    path = tmp_path / "zones.geojson"
    path.write_text(json.dumps({"features": features, "type": "FeatureCollection"}, indent=1) + "\n")
    rows = sorted(read_geojson(spark, str(path)).collect())
    assert [r[:4] for r in rows] == [(0, 3, " a\nb", 1.5), (1, None, None, None)]
    assert [r["polygons"] for r in rows] == [[[ring]], [[ring], [ring]]]


@pytest.mark.parametrize("text", [
    '{"type": "Feature"}', "[]", '{"type": "FeatureCollection"}', "",
    '{"type": "FeatureCollection", "features": [{"geometry": {"type": "Point", "coordinates": [1, 2]}}]}',
])
def test_other_files_are_no_zone_files(spark, tmp_path, text):
    path = tmp_path / "zones.geojson"
    path.write_text(text + "\n")
    with pytest.raises(Exception, match="not a GeoJSON"):
        read_geojson(spark, str(path)).collect()
