"""Training examples from conversations: one for each assistant turn, with all earlier turns as its context.

An example is the formatted text of a conversation up to the end of one reply, and only
that reply is trained on. The examples of a conversation of n turns therefore hold about
n^2 / 2 turns. They are written out one by one from the conversation's turns, which cross
the network once, so a task holds one conversation and one example at a time.

A formatted turn is ``<|role|>``, a new line, the text, ``</s>`` and a new line.
Control strings inside a text get a backslash after their first character;
reading takes it out again, so every text comes back as it was.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.json import once

END = "</s>\n"
# What may follow the first character of a control string: <s>, </s>, <|...|>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(?=/?s>|\||/?INST\]|/?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def _formatted(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.url_encode(turn["role"]), F.lit("|>\n"), escaped(turn["text"]), F.lit(END))


def examples(conversations: DataFrame) -> DataFrame:
    """Examples in full (conv_id, position, example, text, loss_start, loss_end, whole).

    ``conversations`` has conv_id, turn, role and text. Turns go by ``turn``, those
    without one first; ties go by role and text, and repeated rows stay. Null roles
    and texts are empty. ``text`` holds the first ``position`` turns, and ``loss_start`` to
    ``loss_end`` is the reply in it. ``example`` numbers a conversation's examples from 1.
    If a conversation does not end with a reply, a row without ``example`` and loss holds
    all of it. ``whole`` marks the rows that hold their whole conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))
    turns = turns.select(
        "conv_id", F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"), F.transform("turns", _formatted).alias("formatted")
    )
    n = F.size("formatted")
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: F.get("replies", i - 1) | (i == n))
    found = turns.select("*", F.posexplode(ends).alias("before", "position"))
    is_reply, last = F.get("replies", F.col("position") - 1), F.get("formatted", F.col("position") - 1)
    found = found.select(
        "conv_id",
        "position",
        F.when(is_reply, F.col("before") + 1).alias("example"),
        once("text", F.array_join(F.slice("formatted", 1, F.col("position")), "")),
        F.when(is_reply, F.length(last) - F.instr(last, "|>\n") - 2).alias("from_end"),
        (F.col("position") == n).alias("whole"),
    )
    size = F.length("text")
    return found.select(
        "conv_id", "position", "example", "text", (size - F.col("from_end")).alias("loss_start"),
        F.when(F.col("example").isNotNull(), size - len(END)).alias("loss_end"), "whole",
    )


_REPLY = "substring(text, loss_start + 1, loss_end - loss_start)"


def expanded(found: DataFrame) -> DataFrame:
    """Examples cut in two: conv_id, example, context and reply."""
    full = found.where(F.col("example").isNotNull())
    return full.select("conv_id", "example", F.expr("left(text, loss_start)").alias("context"), F.expr(_REPLY).alias("reply"))


def read_turns(found: DataFrame) -> DataFrame:
    """Role and text of every turn, and the text that is trained on, all as first given.

    Turns are read from the text of the whole conversation, trained text from under the loss
    mask of each example.
    """
    # No text holds an END of its own, as that would be escaped.
    pieces = F.filter(F.split("text", END), lambda piece: piece != "")
    nothing = F.lit(None).cast("string")
    turns = F.when(F.col("whole"), F.transform(pieces, lambda piece, i: F.struct((i + 1).alias("position"), piece.alias("piece"), nothing.alias("trained"))))
    trained = F.struct("position", nothing.alias("piece"), unescaped(F.expr(_REPLY)).alias("trained"))
    read = F.concat(F.coalesce(turns, F.array()), F.when(F.col("example").isNotNull(), F.array(trained)).otherwise(F.array()))
    rows = found.select("conv_id", F.explode(read).alias("r")).groupBy("conv_id", "r.position")
    rows = rows.agg(F.max("r.piece").alias("piece"), F.max("r.trained").alias("trained"))
    return rows.select(
        "conv_id",
        "position",
        F.url_decode(F.regexp_extract("piece", r"^<\|([^|]*)\|>", 1)).alias("role"),
        unescaped(F.expr("substring(piece, instr(piece, '|>\\n') + 3)")).alias("text"),
        "trained",
        (F.length("piece") + len(END)).alias("chars"),
    )


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digests(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``read_turns``: sizes and SHA-256 of its turns and of its trained text.

    Turns stream through the hashes in order, so a conversation of any length takes no memory.
    """

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, n, loss, size = None, 0, 0, 0
        turns_hash = loss_hash = None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.conv_id != conv:
                    if conv is not None:
                        done.append((conv, n, turns_hash.hexdigest(), loss, loss_hash.hexdigest(), size))
                    conv, n, loss, size = row.conv_id, 0, 0, 0
                    turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
                n, size = n + 1, size + row.chars
                turns_hash.update(f"{row.role}\n{row.text}\n".encode())
                if row.trained is not None:
                    loss += len(row.trained)
                    loss_hash.update(row.trained.encode())
            yield pd.DataFrame(done, columns=[c.split()[0] for c in DIGESTS.split(", ")])
        if conv is not None:
            last = (conv, n, turns_hash.hexdigest(), loss, loss_hash.hexdigest(), size)
            yield pd.DataFrame([last], columns=[c.split()[0] for c in DIGESTS.split(", ")])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInPandas(summed, DIGESTS)
