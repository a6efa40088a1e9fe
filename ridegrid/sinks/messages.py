"""Message topics as folders that streams can read back.

A topic has the columns of the raw message log: ``message_id``, ``publish_time``,
``attributes`` and ``data``, the UTF-8 message body. A message's event time is its
attribute ``ts``, in ISO-8601 UTC. Whatever publishes here, ``streaming.revenue.message_stream``
reads. Delivery order is not promised.

A topic consists of batches, and each becomes visible in one step. A batch that is
there already is not published again, so a job that is started anew after a failure
neither loses nor repeats a message.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.sinks.folders import write_folder


def envelope(body: Column, event_time: Column | None = None, message_id: Column | None = None) -> list[Column]:
    """Message columns for a text ``body``, an optional wall-clock ``event_time`` and the number of the message."""
    attrs = F.create_map().cast("map<string,string>")
    if event_time is not None:
        attrs = F.create_map(F.lit("ts"), F.date_format(event_time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    if message_id is None:
        message_id = F.xxhash64(F.lit(uuid.uuid4().hex), F.monotonically_increasing_id())
    return [
        message_id.cast("bigint").alias("message_id"), F.current_timestamp().alias("publish_time"),
        attrs.alias("attributes"), F.encode(body, "UTF-8").alias("data"),
    ]


def publish(df: DataFrame, body: str, topic_dir: str, event_time: str | None = None, message_id: str | None = None, batch: str | None = None) -> bool:
    """Publish one message per row of ``df``, and tell whether that was done.

    ``batch`` names what is published. A second call with the same name does nothing;
    without a name, every call publishes.
    """
    ts, number = (F.col(c) if c else None for c in (event_time, message_id))
    return write_folder(df.select(*envelope(F.col(body), ts, number)), topic_dir, f"batch={batch or uuid.uuid4().hex}")


def publish_batch(df: DataFrame, body: str, topic_dir: str, batch_id: int, event_time: str | None = None) -> None:
    """Publish a micro-batch's messages exactly once."""
    publish(df, body, topic_dir, event_time, batch=str(batch_id))
