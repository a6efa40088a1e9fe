"""Trip starts per zone and 5 minutes, from a topic of trip messages.

A trip message is what the replay and history jobs publish: a JSON object with the trip's
duration and positions, and its start as event time. Each micro-batch leaves its own counts
and sums for the zones and windows that it touched. They add up to the result in whatever
order messages arrive, so no watermark drops a late one, no state grows, and a
batch costs the same however many came before it. A repeated batch replaces its own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegrid.functions import json as J
from ridegrid.functions import times
from ridegrid.operators import spatial
from ridegrid.sinks.tables import read_batches, write_batch
from ridegrid.sources.messages import body_object
from ridegrid.streaming.revenue import message_stream

DEMAND_WINDOW_SECONDS = 300
EARLY_RESULT_INTERVAL = "10 seconds"
FILES_PER_TRIGGER = 100


def demand_writer(index: tuple[DataFrame, bool], out_dir: str):
    """``foreachBatch`` function that writes a batch's trips and seconds per zone and window."""

    def write(batch: DataFrame, batch_id: int) -> None:
        trips = batch.select(times.parse_event_instant(F.col("attributes")["ts"]).alias("event_ts"), J.once("body", body_object("data")))
        trips = trips.select(
            "event_ts", J.typed_field("body", "tripduration", "integer").alias("seconds"),
            J.typed_field("body", "start_station_longitude", "number").alias("lon"),
            J.typed_field("body", "start_station_latitude", "number").alias("lat"),
        )
        located = spatial.locate(trips, "lon", "lat", None, index=index)
        counts = located.groupBy("borough", times.epoch_window("event_ts", DEMAND_WINDOW_SECONDS).alias("w")).agg(
            F.count(F.lit(1)).alias("trips"), F.count("seconds").alias("timed"), F.sum("seconds").alias("seconds")
        )
        bounds = [times.utc_wallclock(f"w.{side}").alias(f"window_{side}") for side in ("start", "end")]
        write_batch(counts.select("borough", *bounds, "trips", "timed", "seconds"), out_dir, batch_id)

    return write


def start_demand_job(
    spark: SparkSession,
    topic_dir: str,
    zones: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start counting the trips of a topic; early results about every 10 s unless ``available_now``."""
    writer = demand_writer(spatial.prepare_index(zones), out_dir)
    q = message_stream(spark, topic_dir, files_per_trigger).writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime=EARLY_RESULT_INTERVAL)
    return q.start()


def trip_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    """Trips and their mean duration per zone and window, from all batches so far."""
    total = read_batches(spark, out_dir).groupBy("borough", "window_start", "window_end").agg(
        F.sum("trips").alias("trips"), (F.sum("seconds") / F.sum("timed")).alias("average_duration")
    )
    return total.select("borough", "window_start", "window_end", "trips", "average_duration")
