"""Vector codes: each vector as one entry number for each of its parts, from codebooks learned on all vectors.

Components are turned into whole numbers, so codebooks, assignments and errors are exact
and do not depend on how the rows are dealt out.

Learning goes over all parts several times, and most of them stay with their entry.
The first pass therefore leaves each part's closest entries with a lower bound on its
distance to each, in their order, and one outer bound for all other entries. When
entries move, bounds shrink by as much. The next pass computes the distance to the part's own
entry and then only those whose bound does not rule them out; where the outer bound
does not hold, it computes all. How many entries are listed is adapted to how many were
needed. Bounds are rounded down, and every comparison that they leave open is settled in
whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.corpus import kept, table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Components beyond this would overflow the sums of squares.
MOST = 1 << 16
# Vectors that are worked on at once.
CHUNK = 512

STATE = "vec_id long, label int, vector binary, own binary, listed binary, bounds binary, needed int, error long"


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(vec_id, label, vector) with whole components; vectors that are null or hold a null, NaN or infinite component are left out."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    large = F.exists(vector_col, lambda x: F.abs(x) > MOST)
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    checked = F.when(large, F.raise_error(F.lit(f"a vector has a component beyond {MOST}"))).otherwise(whole)
    given = vectors.where(F.col(vector_col).isNotNull() & usable)
    return given.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("int").alias("label"), checked.alias("vector"))


def distances(x: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Squared distances of parts (vector, part, place) to all entries (part, entry, place)."""
    return sum((x[:, :, None, i] - books[None, :, :, i]) ** 2 for i in range(books.shape[2]))


def _lower(bounds: np.ndarray) -> np.ndarray:
    """Half-precision numbers that are not above ``bounds``."""
    near = np.minimum(bounds, np.finfo(np.float16).max).astype(np.float16)
    return np.where(np.isinf(bounds), np.float16(np.inf), np.nextafter(near, np.float16(-np.inf)))


@dataclass
class Nearest:
    """For each vector and part: its entry, the next closest ones, and lower bounds on their distances and on all others'."""

    own: np.ndarray
    listed: np.ndarray
    bounds: np.ndarray
    error: np.ndarray
    needed: np.ndarray


def assign(x: np.ndarray, books: np.ndarray, listed: int) -> Nearest:
    """Compare every part with every entry; ties go to the lower entry."""
    squares = distances(x, books)
    order = np.argsort(squares, axis=2, kind="stable")[:, :, : listed + 2]
    ranked = np.take_along_axis(squares, order, 2)
    bounds = np.full((*x.shape[:2], listed + 1), np.inf)
    bounds[:, :, : order.shape[2] - 1] = np.sqrt(ranked[:, :, 1:])
    names = np.zeros((*x.shape[:2], listed), np.uint8)
    names[:, :, : order.shape[2] - 1] = order[:, :, 1 : listed + 1]
    return Nearest(order[:, :, 0].astype(np.uint8), names, _lower(bounds), ranked[:, :, 0], np.zeros(len(x), np.int32))


def reassign(x: np.ndarray, books: np.ndarray, moved: np.ndarray, last: Nearest, listed: int) -> Nearest:
    """The same result as ``assign`` from the bounds of the pass before; ``moved`` is how far each entry went since."""
    part = np.arange(x.shape[1])[None, :]
    own, names = last.own.astype(np.int64), last.listed.astype(np.int64)
    error = ((x - books[part, own]) ** 2).sum(axis=2)
    bounds = last.bounds.astype(np.float64)
    bounds[:, :, :-1] -= moved[part[:, :, None], names]
    bounds[:, :, -1] -= moved.max(axis=1)
    # An entry at the same distance may have the lower number, so it is compared too.
    open_ = bounds <= (np.sqrt(error) * (1 + 1e-9) + 1e-9)[:, :, None]

    row, p, place = np.nonzero(open_[:, :, :-1])
    squares = ((x[row, p] - books[p, names[row, p, place]]) ** 2).sum(axis=1)
    bounds[row, p, place] = np.sqrt(squares)
    # Distance first, then the entry's number.
    keys = np.full(names.shape, np.iinfo(np.int64).max)
    keys[row, p, place] = squares * ENTRIES + names[row, p, place]
    if names.shape[2]:
        best = keys.argmin(axis=2)[:, :, None]
        better = np.take_along_axis(keys, best, 2)[:, :, 0] < error * ENTRIES + own
        row, p = np.nonzero(better)
        place = best[row, p, 0]
        own[row, p], names[row, p, place] = names[row, p, place], own[row, p]
        bounds[row, p, place] = np.sqrt(error[row, p])
        error[row, p] = keys[row, p, place] // ENTRIES

    # The list in the order of its bounds; what is cut off counts as others.
    order = np.argsort(bounds[:, :, :-1], axis=2, kind="stable")
    ranked = np.take_along_axis(bounds[:, :, :-1], order, 2)
    others = np.minimum(bounds[:, :, -1], ranked[:, :, listed:].min(axis=2, initial=np.inf))
    names = np.take_along_axis(names, order, 2)[:, :, :listed].astype(np.uint8)
    bounds = _lower(np.concatenate([ranked[:, :, :listed], others[:, :, None]], axis=2))
    needed = (open_[:, :, :-1] * np.arange(1, open_.shape[2])).max(axis=(1, 2), initial=0)
    out = Nearest(own.astype(np.uint8), names, bounds, error, needed.astype(np.int32))

    row, p = np.nonzero(open_[:, :, -1])
    for at in np.unique(p):
        rows = row[p == at]
        anew = assign(x[rows, at][:, None], books[at][None], listed)
        for name in ("own", "listed", "bounds", "error"):
            getattr(out, name)[rows, at] = getattr(anew, name)[:, 0]
    return out


def _pass(rows: DataFrame, books: np.ndarray, listed: int, moved: np.ndarray | None = None) -> DataFrame:
    """``rows`` with their nearest entries: vectors at first, then the rows of the pass before."""
    shared = rows.sparkSession.sparkContext.broadcast((books, moved))

    def states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        books, moved = shared.value
        parts, _, places = books.shape
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                some = batch.iloc[start : start + CHUNK]
                n = len(some)

                def read(column: str, kind: type) -> np.ndarray:
                    return np.frombuffer(b"".join(some[column]), kind).reshape(n, parts, -1)

                if moved is None:
                    x = np.stack(some["vector"]).astype(np.int64).reshape(n, parts, places)
                    found = assign(x, books, listed)
                else:
                    x = read("vector", np.int32).astype(np.int64)
                    last = Nearest(read("own", np.uint8)[:, :, 0], read("listed", np.uint8), read("bounds", np.float16), None, None)
                    found = reassign(x, books, moved, last, listed)
                flat = {k: [r.tobytes() for r in v] for k, v in (("vector", x.astype(np.int32)), ("own", found.own), ("listed", found.listed), ("bounds", found.bounds))}
                yield pd.DataFrame({"vec_id": some["vec_id"].array, "label": some["label"].astype("Int32").array, **flat, "needed": found.needed, "error": found.error.sum(axis=1)})

    return kept(rows.mapInPandas(states, STATE), "vector-states")


def _centres(states: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its parts, rounded down; entries without parts stay."""
    shape = books.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            x = np.frombuffer(b"".join(batch["vector"]), np.int32).reshape(len(batch), shape[0], shape[2])
            own = np.frombuffer(b"".join(batch["own"]), np.uint8).reshape(len(batch), shape[0])
            part = np.broadcast_to(np.arange(shape[0]), own.shape)
            np.add.at(total, (part, own), x)
            np.add.at(count, (part, own), 1)
        part, entry, place = np.nonzero(np.broadcast_to(count[:, :, None], shape))
        yield pd.DataFrame({"part": part, "entry": entry, "place": place, "total": total[part, entry, place], "n": count[part, entry]})

    rows = states.select("vector", "own").mapInPandas(sums, "part int, entry int, place int, total long, n long")
    out = books.copy()
    # One row for each number in the codebooks.
    for part, entry, place, total, n in rows.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n")).collect():
        out[part, entry, place] = total // n
    return out


def encode(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = PARTS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, place).

    The codes have vec_id, label, code (one byte for each part) and error, the sum of
    squared distances to the entries. The codebooks start from the vectors with the smallest ids. All vectors
    must have the same length, a multiple of ``parts``. Null vectors and those with null, NaN or
    infinite components get no code. Repeated rows each get theirs. An empty table has empty codebooks.
    """
    whole = kept(whole_vectors(vectors, id_col, vector_col, label_col), "whole-vectors")
    sizes = whole.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] is None:
        none = whole.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return none, np.zeros((parts, 0, 0), np.int64)
    if sizes[0] != sizes[1] or sizes[0] % parts or not sizes[0]:
        raise ValueError(f"vectors have {sizes[0]} to {sizes[1]} components; all need the same number, a multiple of {parts}")
    first = [r["vector"] for r in whole.orderBy("vec_id", "vector").limit(ENTRIES).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    listed = min(ENTRIES // 4, len(first) - 1)
    states = _pass(whole, books, listed)
    for _ in range(rounds):
        last, books = books, _centres(states, books)
        moved = np.sqrt(((books - last) ** 2).sum(axis=2)) * (1 + 1e-9)
        states = _pass(states, books, listed, moved)
        needed = states.agg(F.max("needed")).first()[0]
        listed = min(listed, max(needed, ENTRIES // 8))
    return states.select("vec_id", "label", F.col("own").alias("code"), "error"), books


def encoded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's code and error, its label's error, and a digest of the codebooks."""
    codes, books = encode(table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
