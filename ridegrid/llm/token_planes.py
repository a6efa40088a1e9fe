"""Token-id files: encode documents and store their ids as compressed byte planes.

Ids are cut into blocks of a fixed size. A block's ids are transposed so that
their lowest bytes stand together, then their second bytes, and so on; each such
plane is compressed with zstandard. High bytes are mostly alike, so planes
compress far better than whole ids. A chunk is one row of the file: the blocks
of some whole documents, with an index of those documents. Chunks therefore
decode alone, in any order, wherever a reader's tasks run.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ridegrid.llm.corpus import new_folder, table

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
# Encoded pieces, and words, that a worker remembers at most; past that it starts afresh.
KNOWN_PIECES = 800_000
# Pieces, and words, whose number of ids a worker remembers at least.
RECENT_COUNTS = 250_000

CHUNKS = "part int, chunk int, first long, n_ids long, doc_ids array<long>, sizes array<int>, blocks array<array<binary>>"


class Pieces(dict):
    """Ids of text pieces, as little-endian 32-bit bytes, each encoded when first asked for.

    The tokenizer must be a BPE with byte-level letters that drops white space and
    lower-cases. Most pieces are plain Latin words and marks: those are cut into words
    here and only their distinct words reach the BPE model. Any other piece (other
    scripts, control characters, special tokens) goes through the whole tokenizer.
    """

    PLAIN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    #: Characters below this one are Latin and never change under composition.
    BEYOND_LATIN = "\u0180"

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        chars = {c for i in range(ord(self.BEYOND_LATIN)) for c in chr(i).lower()}
        self.letters = {ord(c): letters.pre_tokenize_str(c)[0][0] for c in chars}

    def __missing__(self, piece: str) -> bytes:
        if not piece:
            ids = b""
        elif self.is_plain(piece):
            ids = b"".join(map(self.word, self.PLAIN.findall(piece.lower())))
        else:
            ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= KNOWN_PIECES:
            self.clear()
        self[piece] = ids
        return ids

    def is_plain(self, piece: str) -> bool:
        return piece.isprintable() and max(piece) < self.BEYOND_LATIN and "<|" not in piece

    def word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) >= KNOWN_PIECES:
                self.words.clear()
            ids = np.array([t.id for t in self.model.tokenize(word.translate(self.letters))], "<u4").tobytes()
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def pieces(tokenizer_json: str) -> Pieces:
    """One for each worker process, so that later tasks find what earlier ones encoded."""
    return Pieces(tokenizer_json)


class Recent(dict):
    """Results of ``make``, kept for the arguments last asked for: ``size`` of them at least, twice as many at most."""

    def __init__(self, make: Callable[[str], int], size: int):
        self.make, self.size = make, size
        self.older: dict[str, int] = {}

    def __missing__(self, key: str) -> int:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class TokenCounter:
    """Counts a text's ids as ``Pieces`` would encode them, in less time and memory than the ids take."""

    def __init__(self, tokenizer_json: str):
        self.encoder = Pieces(tokenizer_json)
        self.words = Recent(self._word, RECENT_COUNTS)
        self.pieces = Recent(self._piece, RECENT_COUNTS)

    def _word(self, word: str) -> int:
        return len(self.encoder.model.tokenize(word.translate(self.encoder.letters)))

    def _piece(self, piece: str) -> int:
        if not piece:
            return 0
        if self.encoder.is_plain(piece):
            return sum(map(self.words.__getitem__, self.encoder.PLAIN.findall(piece.lower())))
        return len(self.encoder.tokenizer.encode(piece, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def token_counter(tokenizer_json: str) -> TokenCounter:
    """One for each worker process, as with ``pieces``."""
    return TokenCounter(tokenizer_json)


def to_planes(ids: bytes) -> list[bytes]:
    """The byte planes of one block of 32-bit ids, lowest byte first, each compressed."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, 4).T
    return [zstandard.ZstdCompressor(level=3).compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes]) -> bytes:
    read = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(read.decompress(p), np.uint8) for p in planes], axis=1).tobytes()


def write(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents in ascending id order and write their chunks to ``path``.

    ``end_id`` follows each document; null and empty texts have that id alone.
    Rows that repeat an id are kept, side by side. An empty table gives no chunks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, end = pieces(shared.value), end_id.to_bytes(4, "little")
        part, chunk, first = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[int, bytes]] = []
        size = 0

        def row() -> pd.DataFrame:
            ids, step = b"".join(x for _, x in held), 4 * BLOCK_IDS
            blocks = [to_planes(ids[i : i + step]) for i in range(0, len(ids), step)]
            out = (part, chunk, first, size, [k for k, _ in held], [len(x) // 4 for _, x in held], blocks)
            return pd.DataFrame([out], columns=[c.split()[0] for c in CHUNKS.split(", ")])

        for batch in batches:
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                held.append((key, known.encode(text or "") + end))
                size += len(held[-1][1]) // 4
                if size >= CHUNK_IDS:
                    yield row()
                    held, chunk, first, size = [], chunk + 1, first + size, 0
        if held:
            yield row()

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(chunks, CHUNKS).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, start (ids before it), n_tokens and ids (little-endian 32-bit)."""
    files = spark.read.schema(CHUNKS).parquet(path)
    # One row for each written part: few, however many documents there are.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = parts.select("part", before.alias("before"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = b"".join(from_planes(b) for b in row.blocks)
                sizes = np.asarray(row.sizes, np.int64)
                ends = np.cumsum(sizes)
                raw = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends, sizes, strict=True)]
                yield pd.DataFrame({"doc_id": row.doc_ids, "start": row.before + row.first + ends - sizes, "n_tokens": sizes, "ids": raw})

    return files.join(parts, "part").mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to a new token file and read back each one's place, size and checksum.

    ``tokenizer`` is a tokenizer file; by default the word vocabulary in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = new_folder(spark, "token-ids")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        write(table(spark, folder, "documents"), path, f.read())
    return read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
