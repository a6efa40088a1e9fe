"""Command-line entry points of the publishing, loading and streaming jobs.

Run ``python -m ridegrid.jobs <job> --help``. Every job reads the table folder
(``--tables``, one ``<table>.parquet`` per table) and writes to the named
destination: a topic folder of message envelopes or a Parquet table. Table
outputs must not exist yet (nothing at a given destination is replaced);
topics are appended to. The session's ``spark.checkpoint.dir`` must name a
shared folder for jobs that checkpoint.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ridegrid.plans import feeds, fleet, kiosk, taxi, trips
from ridegrid.session import ensure_utc
from ridegrid.sinks import messages as topic
from ridegrid.sinks import tables as out
from ridegrid.sources import tables, zones
from ridegrid.streaming import demand, feed, revenue

log = logging.getLogger("ridegrid")


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def daily_counts(spark, args):
    """Publish ``["day", trips]`` for each replay-week day."""
    msgs = trips.publish_daily_counts(spark, args.tables, args.as_of)
    topic.publish(msgs, "message", args.dest)


def daily_estimate(spark, args):
    """Publish ``["day", accuracy_pct]`` for each replay-week day."""
    est = trips.daily_trip_estimate(spark, args.tables, args.as_of)
    msgs = est.select(F.format_string('["%s", %s]', "day", F.col("ratio_pct").cast("string")).alias("message"))
    topic.publish(msgs, "message", args.dest)


def peak_stations(spark, args):
    """Publish the peak-hour ranking as one comma-separated message."""
    topic.publish(trips.peak_station_message(spark, args.tables, args.as_of), "message", args.dest)


def popular(spark, args):
    """Log the replay week's most popular start station."""
    row = trips.popular_station(spark, args.tables, args.as_of).first()
    log.info("Popular start station: %s (%s trips)", row["station"], row["trips"])


def replay(spark, args):
    """Publish one JSON message per replay-week trip, event time = shifted start."""
    msgs = trips.replay_trips(spark, args.tables, args.as_of)
    topic.publish(msgs, "payload", args.dest, event_time="shifted_start")


def replay_first(spark, args):
    msgs = trips.replay_first_trips(spark, args.tables, args.as_of)
    topic.publish(msgs, "payload", args.dest, event_time="shifted_start")


def publish_history(spark, args):
    """Publish one JSON message per complete trip of the whole history, once for each topic."""
    msgs = trips.history_messages(spark, args.tables)
    topic.publish(msgs, "payload", args.dest, event_time="shifted_start", message_id="trip_id", batch="history")


def demand_stream(spark, args):
    """Trip starts per zone from a topic of trip messages, until stopped."""
    z = zones.zones_table(tables.zone_shapes(spark, args.tables))
    demand.start_demand_job(spark, args.source, z, args.dest, args.checkpoint, available_now=args.once).awaitTermination()


def unify_trips(spark, args):
    """The trips of both bike systems in one table, and those without a start time."""
    fleet.unified_trips(spark, args.tables).write.parquet(f"{args.dest}/trips")
    trips.bike_trip_rejects(spark, args.tables).write.parquet(f"{args.dest}/rejects")


def sample(spark, args):
    """Log the 100 earliest trips."""
    for row in trips.sample_trips(spark, args.tables).orderBy("position").toLocalIterator():
        log.info("%s", row.asDict())


def kiosk_replay(spark, args):
    out.append(kiosk.kiosk_replay_week(spark, args.tables, args.as_of), args.dest)


def ingest_trips(spark, args):
    """Typed, de-duplicated trips and their rejects."""
    trips.ingest_bike_trips(spark, args.tables).write.parquet(f"{args.dest}/trips")
    trips.bike_trip_rejects(spark, args.tables).write.parquet(f"{args.dest}/rejects")


def decode_messages(spark, args):
    """Typed meter messages and the quarantined invalid ones."""
    if args.strict:
        bad = taxi.taxi_message_rejects(spark, args.tables).orderBy("message_id").first()
        if bad is not None:
            raise SystemExit(f"invalid message {bad['message_id']}: {bad['reason']}")
    taxi.decode_taxi_messages(spark, args.tables).write.parquet(f"{args.dest}/messages")
    taxi.taxi_message_rejects(spark, args.tables).write.parquet(f"{args.dest}/rejects")


def ingest_lines(spark, args):
    lines = tables.trip_lines(spark, args.tables)
    feeds.ingest_trip_lines(spark, args.tables, strict=args.strict).write.parquet(f"{args.dest}/trips")
    feeds.line_rejects(lines).write.parquet(f"{args.dest}/rejects")


def ingest_exports(spark, args):
    feeds.ingest_trip_exports(spark, args.tables).write.parquet(f"{args.dest}/trips")
    feeds.export_file_rejects(spark, args.tables).write.parquet(f"{args.dest}/file_rejects")
    feeds.export_element_rejects(spark, args.tables).write.parquet(f"{args.dest}/element_rejects")


def load_exports(spark, args):
    """Typed trips of a folder of raw export files, and what was rejected."""
    feeds.load_export_files(spark, args.source, args.dest)


def load_lines(spark, args):
    """Typed trips of a folder of raw JSON-lines files, and the rejected lines."""
    feeds.load_line_files(spark, args.source, args.dest)


def revenue_stream(spark, args):
    """Zone revenue panes from a message landing folder, until stopped."""
    z = zones.read_geojson(spark, args.zone_file) if args.zone_file else zones.zones_table(tables.zone_shapes(spark, args.tables))
    q = revenue.start_revenue_job(
        spark, args.source, z, f"{args.dest}/revenue", f"{args.dest}/ride_sketches", f"{args.dest}/rejects",
        args.checkpoint, available_now=args.once, compact_every=revenue.BATCHES_PER_COMPACTION,
    )
    q.awaitTermination()


def surge_stream(spark, args):
    """Each zone's revenue beside what it usually earns at that hour, until stopped."""
    z = zones.zones_table(tables.zone_shapes(spark, args.tables))
    usual = taxi.zone_revenue_by_hour_of_week(spark, args.tables)
    revenue.start_surge_job(spark, args.source, z, usual, args.dest, args.checkpoint, available_now=args.once).awaitTermination()


def feed_stream(spark, args):
    """Feed-derived tables and topics from a feed landing folder, until stopped."""
    q = feed.start_feed_job(spark, args.source, args.dest, args.checkpoint, available_now=args.once)
    q.awaitTermination()


def daily_stream(spark, args):
    q = feed.start_daily_count_job(spark, args.source, args.dest, args.checkpoint, available_now=args.once)
    q.awaitTermination()


JOBS = {
    "daily-counts": daily_counts,
    "daily-estimate": daily_estimate,
    "peak-stations": peak_stations,
    "popular-station": popular,
    "replay": replay,
    "replay-first": replay_first,
    "publish-history": publish_history,
    "demand-stream": demand_stream,
    "unify-trips": unify_trips,
    "sample": sample,
    "kiosk-replay": kiosk_replay,
    "ingest-trips": ingest_trips,
    "decode-messages": decode_messages,
    "ingest-lines": ingest_lines,
    "ingest-exports": ingest_exports,
    "load-export-files": load_exports,
    "load-line-files": load_lines,
    "revenue-stream": revenue_stream,
    "surge-stream": surge_stream,
    "feed-stream": feed_stream,
    "daily-stream": daily_stream,
}
# Jobs that read a folder of raw files and no tables.
FILE_JOBS = ("load-export-files", "load-line-files")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ridegrid.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", help="folder of <table>.parquet datasets")
    parser.add_argument("--zone-file", help="GeoJSON file of the zones; revenue-stream then needs no --tables")
    parser.add_argument("--dest", default=None, help="topic folder or output table")
    parser.add_argument("--as-of", type=_date, default=None, help="end of the replay week (YYYY-MM-DD)")
    parser.add_argument("--source", help="landing folder of a stream, or folder of raw files")
    parser.add_argument("--checkpoint", help="stream checkpoint folder (shared storage)")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--strict", action="store_true", help="fail on the first invalid record")
    args = parser.parse_args(argv)
    if args.job in FILE_JOBS:
        if not args.source or not args.dest:
            parser.error("--source and --dest are required")
    elif not args.tables and not (args.job == "revenue-stream" and args.zone_file):
        parser.error("--tables is required")
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"ridegrid-{args.job}").getOrCreate()
    ensure_utc(spark)
    JOBS[args.job](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
