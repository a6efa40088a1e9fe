"""Decoding of taxi meter messages (``message_id, publish_time, attributes, data``).

A message is *valid* when its ``ts`` attribute is an ISO-8601 UTC instant or
integer epoch milliseconds, and its body is UTF-8 text of one JSON object with
a numeric ``meter_increment``. The first failing check names the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions import json as J
from ridegrid.functions import times
from ridegrid.operators.relational import spread
from ridegrid.sources.schemas import METER_FIELDS

OUTCOMES = ("bad_ts", "bad_json", "no_meter_increment", "valid")


def body_object(data) -> F.Column:
    """Variant of a message body that is UTF-8 text of one JSON object, else null."""
    text = F.col(data).cast("string") if isinstance(data, str) else data.cast("string")
    return F.when(F.is_valid_utf8(text), J.parse_object(text))


ALL_FIELDS = tuple(name for name, _ in METER_FIELDS)


def decode(raw: DataFrame, fields=ALL_FIELDS) -> DataFrame:
    """Add the decoded columns to raw messages.

    Adds ``event_ts`` (instant), ``body`` (variant), the typed body ``fields``
    (``meter_increment`` always, as validity depends on it) and ``outcome``.
    Works on batch and streaming frames.
    """
    df = raw.withColumn("event_ts", times.parse_event_instant(F.col("attributes")["ts"]))
    df = df.select("*", J.once("body", body_object("data")))
    wanted = set(fields) | {"meter_increment"}
    for name, kind in METER_FIELDS:
        if name in wanted:
            df = df.withColumn(name, J.typed_field(F.col("body"), name, kind))
    outcome = (
        F.when(F.col("event_ts").isNull(), F.lit("bad_ts"))
        .when(F.col("body").isNull(), F.lit("bad_json"))
        .when(F.col("meter_increment").isNull(), F.lit("no_meter_increment"))
        .otherwise(F.lit("valid"))
    )
    return df.withColumn("outcome", outcome)


def reject_reason(outcome: F.Column) -> F.Column:
    return (
        F.when(outcome == "bad_ts", F.lit("ts attribute missing or not an ISO-8601 UTC time or epoch milliseconds"))
        .when(outcome == "bad_json", F.lit("body is not UTF-8 text of one JSON object"))
        .when(outcome == "no_meter_increment", F.lit("meter_increment missing, null or not a number"))
    )


def valid_messages(raw: DataFrame) -> DataFrame:
    """Decoded valid messages (duplicates not removed)."""
    return decode(raw).where(F.col("outcome") == "valid")


def decode_unique(raw: DataFrame, fields=ALL_FIELDS) -> DataFrame:
    """One decoded row per ``message_id`` (all outcomes), typed columns only.

    Decoding is a function of the message, so redelivered copies decode
    identically; they are collapsed after decoding, when rows are narrow and
    hashable, by a hash aggregate rather than a sort. Decode only the
    ``fields`` a job uses: the de-duplication keeps every decoded column.
    """
    wanted = [name for name in ALL_FIELDS if name in set(fields) | {"meter_increment"}]
    dec = decode(spread(raw), wanted)
    cols = ["message_id", "publish_time", "event_ts", *wanted, "outcome"]
    return dec.select(*cols, F.col("body").isNotNull().alias("is_object")).distinct()
