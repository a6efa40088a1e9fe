"""JSON arrays of any size, read element by element.

A file that holds one array can be larger than any single value that Spark can hold, so it
is read in pieces that end with a closing brace. One task goes through a file's pieces in
order and cuts out each element as soon as it is complete; only the element being
read is in memory. Whether a file is a complete array is known at its end: the elements of
a file that is not are taken back then.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.session import checkpoint_ready

NOT_AN_ARRAY = "content is not one complete JSON array"
ELEMENTS = "file string, position long, text string, reason string"
_WHITE_SPACE = re.compile(r"[ \t\r\n]*")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _decoder() -> json.JSONDecoder:
    # Numbers are kept as text: only where they end matters here.
    return json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_constant)


class ArrayReader:
    """Cuts the elements out of one JSON array whose text comes in pieces.

    ``broken`` tells that the text cannot be an array any more, ``complete`` that it has been one so far.
    """

    def __init__(self) -> None:
        self.rest = ""
        self.due = "start"
        self.enough = 0
        self.broken = False
        self.decoder = _decoder()

    @property
    def complete(self) -> bool:
        return self.due == "end" and not self.broken

    def feed(self, piece: str, last: bool = False) -> Iterator[str]:
        """The elements that ``piece`` completes. All but the ``last`` piece must end with a closing brace."""
        if self.broken:
            return
        self.rest += piece
        if len(self.rest) < self.enough and not last:
            return
        text, at = self.rest, 0
        while True:
            at = _WHITE_SPACE.match(text, at).end()
            if at == len(text):
                break
            mark = text[at]
            if self.due == "start" and mark == "[":
                self.due = "element or end"
            elif self.due in ("element or end", "comma or end") and mark == "]":
                self.due = "end"
            elif self.due == "comma or end" and mark == ",":
                self.due = "element"
            elif self.due in ("element", "element or end"):
                try:
                    end = self.decoder.raw_decode(text, at)[1]
                except json.JSONDecodeError as error:
                    # An element with braces inside may go on in the next piece.
                    self.broken = last or not (error.pos >= len(text) or error.msg.startswith("Unterminated string"))
                    break
                except (ValueError, RecursionError):
                    self.broken = True
                    break
                yield text[at:end]
                self.due, at = "comma or end", end
                continue
            else:
                self.broken = True
                break
            at += 1
        self.rest = "" if self.broken else text[at:]
        # A long element is tried again when its text has grown by half, not at each piece.
        self.enough = len(self.rest) * 3 // 2


def content_elements(files: DataFrame) -> DataFrame:
    """Rows of ``ELEMENTS`` for texts at hand: ``files`` has file and content.

    A text that is no complete array gives one row with a ``reason``.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"], strict=True):
                reader = ArrayReader()
                found = list(reader.feed(content or "", last=True))
                rows = [(file, i, text, None) for i, text in enumerate(found, 1)] if reader.complete else [(file, None, None, NOT_AN_ARRAY)]
                yield _frame(rows)

    return files.select("file", "content").mapInPandas(read, ELEMENTS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["file", "position", "text", "reason"]).astype({"position": "Int64"})


class FileReader:
    """The elements of one file whose bytes come in pieces, without the brace that ends each."""

    def __init__(self, file: str, size: int) -> None:
        self.file, self.size = file, size
        self.array = ArrayReader()
        self.held: bytes | None = None
        self.bytes_read = self.position = 0

    def _feed(self, piece: bytes, last: bool) -> Iterator[tuple]:
        self.bytes_read += len(piece)
        try:
            text = piece.decode()
        except UnicodeDecodeError:
            self.array.broken = True
            return
        for element in self.array.feed(text, last):
            self.position += 1
            yield self.file, self.position, element, None

    def add(self, piece: bytes) -> Iterator[tuple]:
        if self.held is not None:
            yield from self._feed(self.held + b"}", last=False)
        self.held = piece

    def finish(self) -> Iterator[tuple]:
        """The last elements, and a row with a reason if the file is no complete array."""
        # Only the file's size tells whether the last piece had a brace too.
        brace = b"}" if self.bytes_read + len(self.held) < self.size else b""
        yield from self._feed(self.held + brace, last=True)
        if not self.array.complete or self.bytes_read != self.size:
            yield self.file, None, None, NOT_AN_ARRAY


def file_elements(spark: SparkSession, path: str) -> DataFrame:
    """Rows of ``ELEMENTS`` for all files below a folder, each named by its full path.

    A file that is no complete array gives one row with a ``reason`` and no elements.
    """
    checkpoint_ready(spark)
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "}").text(path)
    pieces = files.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("number"),
        F.col("value").cast("binary").alias("piece"),
    )
    pieces = pieces.repartition("file").sortWithinPartitions("file", "start", "number")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = None
        for batch in batches:
            rows: list[tuple] = []
            for file, size, piece in zip(batch["file"], batch["size"], batch["piece"], strict=True):
                if reader is None or reader.file != file:
                    rows += reader.finish() if reader else ()
                    reader = FileReader(file, size)
                rows += reader.add(piece)
            yield _frame(rows)
        if reader:
            yield _frame(list(reader.finish()))

    read_so_far = pieces.mapInPandas(read, ELEMENTS).checkpoint()
    broken = read_so_far.where(F.col("reason").isNotNull())
    found = read_so_far.where(F.col("reason").isNull()).join(broken.select("file"), "file", "left_anti").union(broken)
    # Spark reads no row from a file without a byte, but lists its name.
    named = spark.createDataFrame([(name,) for name in files.inputFiles()], "file string")
    # It writes local paths in two ways.
    named = named.select(F.regexp_replace("file", "^file:///", "file:/").alias("file"))
    empty = named.join(read_so_far.select("file").distinct(), "file", "left_anti")
    return found.union(empty.select("file", F.lit(None).cast("long"), F.lit(None).cast("string"), F.lit(NOT_AN_ARRAY)))
