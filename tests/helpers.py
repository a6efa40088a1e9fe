"""Builders of small trip and message tables for tests."""

from __future__ import annotations

import json
import os

from ridegrid.sources import schemas

TRIP_COLUMNS = [f.name for f in schemas.BIKE_TRIPS.fields]


def trip(trip_id, starttime, tripduration=600, name="A", **extra):
    row = {c: None for c in TRIP_COLUMNS}
    row.update(
        trip_id=trip_id,
        tripduration=tripduration,
        starttime=starttime,
        stoptime=None,
        start_station_id=1,
        start_station_name=name,
        start_station_latitude=40.7,
        start_station_longitude=-73.9,
        end_station_id=2,
        end_station_name="B",
        end_station_latitude=40.71,
        end_station_longitude=-73.91,
        bikeid=trip_id,
        usertype="Subscriber",
        gender=1,
    )
    row.update(extra)
    return row


def write_table(spark, folder, name, rows, schema):
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def write_trips(spark, folder, rows):
    write_table(spark, folder, "bike_trips", rows, schemas.BIKE_TRIPS)


def message(message_id, ts, publish_time, body, origin="meter-v1"):
    """A meter message; ``body`` is a dict (encoded as JSON) or raw text/bytes."""
    if isinstance(body, dict):
        data = json.dumps(body).encode()
    elif isinstance(body, str):
        data = body.encode()
    else:
        data = body
    attrs = {"origin": origin}
    if ts is not None:
        attrs["ts"] = ts
    return {"message_id": message_id, "publish_time": publish_time, "attributes": attrs, "data": data}


def write_messages(spark, folder, rows):
    write_table(spark, folder, "taxi_messages", rows, schemas.TAXI_MESSAGES)


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def write_zones(spark, folder, features):
    """``features``: list of (name, geometry dict)."""
    rows = [
        {"feature_ord": i, "boro_code": 10 + i, "boro_name": name, "shape_area": 1.0, "geometry": json.dumps(geom)}
        for i, (name, geom) in enumerate(features)
    ]
    write_table(spark, folder, "zone_shapes", rows, schemas.ZONE_SHAPES)
