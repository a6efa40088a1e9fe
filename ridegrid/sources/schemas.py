"""Declared schemas of the raw tables. Readers never infer a schema."""

from pyspark.sql import types as T

BIKE_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("tripduration", T.LongType()),
        T.StructField("starttime", T.StringType()),
        T.StructField("stoptime", T.StringType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.LongType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
        T.StructField("bikeid", T.LongType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("birth_year", T.LongType()),
        T.StructField("gender", T.LongType()),
    ]
)

TAXI_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("data", T.BinaryType()),
    ]
)

TRIP_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TRIP_EXPORTS = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

KIOSK_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("subscriber_type", T.StringType()),
        T.StructField("bikeid", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("end_station_id", T.LongType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("duration_minutes", T.LongType()),
    ]
)

ZONE_SHAPES = T.StructType(
    [
        T.StructField("feature_ord", T.IntegerType()),
        T.StructField("boro_code", T.LongType()),
        T.StructField("boro_name", T.StringType()),
        T.StructField("shape_area", T.DoubleType()),
        T.StructField("geometry", T.StringType()),
    ]
)

REVENUE_PANES = T.StructType(
    [
        T.StructField("pane_id", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
)

# Fields of one trip object in the JSON feeds (lines and exports), with the JSON
# type each must have to be kept: "integer", "number" or "string".
FEED_TRIP_FIELDS = [
    ("tripduration", "integer"),
    ("starttime", "string"),
    ("stoptime", "string"),
    ("start_station_id", "integer"),
    ("start_station_name", "string"),
    ("start_station_latitude", "number"),
    ("start_station_longitude", "number"),
    ("end_station_id", "integer"),
    ("end_station_name", "string"),
    ("end_station_latitude", "number"),
    ("end_station_longitude", "number"),
    ("bikeid", "integer"),
]

# Fields of a taxi meter message body and their JSON types.
METER_FIELDS = [
    ("ride_id", "string"),
    ("point_idx", "integer"),
    ("latitude", "number"),
    ("longitude", "number"),
    ("meter_reading", "number"),
    ("meter_increment", "number"),
    ("ride_status", "string"),
    ("passenger_count", "integer"),
]
