"""Benchmark decontamination: find benchmark passages in training documents and drop those documents.

Each batch of documents is a shard with its own suffix array of words. The
array holds the suffixes that begin with a word sequence some benchmark passage
begins with; no other suffix can hold a match, so leaving them out loses
nothing and keeps the sort small. Every benchmark suffix is then looked up by
binary search, which gives all places where its next 13 words occur; runs of
such places give the longest verbatim match. Shards are searched where they are
read, so documents are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.corpus import slices, table
from ridegrid.llm.words import runs, words

WINDOW = 13
MIN_SHARE = 0.05
# The benchmark is sent to every task; a larger one is refused, not cut.
MAX_BENCHMARK_BYTES = 64 << 20

MATCHES = "n_words long, n_hit long, items array<string>, longest_match long, longest_match_item string, longest_match_at long"
_PREFIX_BITS = 20


@dataclass
class Passages:
    """Benchmark suffixes of up to ``window`` words: distinct keys, and the items and offsets each stands for."""

    window: int
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    uses: list[list[tuple[int, int]]]
    items: list[str]
    prefix: int
    prefixes: np.ndarray
    prefix_bits: np.ndarray


def _keys(hashes: np.ndarray, at: np.ndarray, end: np.ndarray, window: int, pad: int) -> np.ndarray:
    """The ``window`` words from each position as bytes that sort like the word sequence."""
    out = np.full((len(at), window), pad, dtype=">u8")
    for i in range(window):
        inside = at + i < end
        out[inside, i] = hashes[at[inside] + i]
    return np.ascontiguousarray(out).view(f"S{8 * window}").ravel()


def passages(items: list[tuple[object, str]], window: int = WINDOW) -> Passages:
    """Prepare (id, text) items. A short item is one passage; one without words has none."""
    found = words([text or "" for _, text in items])
    sizes = np.diff(found.first)
    at, end, owner, offset = [], [], [], []
    for i, (first, size) in enumerate(zip(found.first[:-1].tolist(), sizes.tolist(), strict=True)):
        for o in range(max(1, size - window + 1) if size else 0):
            at.append(first + o)
            end.append(first + min(size, o + window))
            owner.append(i)
            offset.append(o)
    at, end = np.array(at, dtype=np.int64), np.array(end, dtype=np.int64)
    low, high = (_keys(found.hashes, at, end, window, pad) for pad in (0, 2**64 - 1))
    low, index, same = np.unique(low, return_index=True, return_inverse=True)
    uses: list[list[tuple[int, int]]] = [[] for _ in low]
    for k, i, o in zip(same.ravel().tolist(), owner, offset, strict=True):
        uses[k].append((i, o))
    length = (end - at)[index] if len(at) else np.zeros(0, dtype=np.int64)
    prefix = int(min(3, length.min())) if len(length) else 1
    starts = np.unique(runs(found.hashes, prefix)[at]) if len(at) else np.zeros(0, dtype=np.uint64)
    bits = np.zeros(1 << _PREFIX_BITS, dtype=bool)
    bits[(starts >> np.uint64(64 - _PREFIX_BITS)).astype(np.int64)] = True
    return Passages(window, low, high[index] if len(at) else high, length, uses, ["" if k is None else str(k) for k, _ in items], prefix, starts, bits)


def _longest(hits: list[tuple[int, int, int]], length: dict[tuple[int, int], int]) -> tuple[int, int, int]:
    """(words, item, position) of the longest verbatim match in hits (item, offset in it, position)."""
    best = (0, 0, 0)
    previous, run = None, 0
    for item, shift, at in sorted((item, at - offset, at) for item, offset, at in hits):
        run = run + 1 if previous == (item, shift, at - 1) else 0
        previous = (item, shift, at)
        size = length[item, at - shift] + run
        if size > best[0]:
            best = (size, item, at - run)
    return best


def search(texts: list[str], bench: Passages) -> list[tuple]:
    """For each text a row of ``MATCHES``."""
    found = words(texts)
    first = found.first
    grams = runs(found.hashes, bench.prefix)
    maybe = np.flatnonzero(bench.prefix_bits[(grams >> np.uint64(64 - _PREFIX_BITS)).astype(np.int64)])
    maybe = maybe[np.isin(grams[maybe], bench.prefixes)]
    end = first[found.text_of(maybe) + 1]
    suffixes = _keys(found.hashes, maybe, end, bench.window, 0)
    order = np.argsort(suffixes, kind="stable")
    suffixes, places = suffixes[order], maybe[order]
    left = np.searchsorted(suffixes, bench.low, side="left")
    right = np.searchsorted(suffixes, bench.high, side="right")
    steps = np.zeros(len(found.hashes) + 1, dtype=np.int64)
    length = {use: int(n) for uses, n in zip(bench.uses, bench.length, strict=True) for use in uses}
    hits: dict[int, list[tuple[int, int, int]]] = {}
    for k in np.flatnonzero(right > left):
        at = places[left[k] : right[k]]
        np.add.at(steps, at, 1)
        np.add.at(steps, at + bench.length[k], -1)
        for text, place in zip(found.text_of(at).tolist(), at.tolist(), strict=True):
            hits.setdefault(text, []).extend((item, offset, place) for item, offset in bench.uses[k])
    covered = np.concatenate([[0], np.cumsum(np.cumsum(steps)[:-1] > 0)])
    n_hit = covered[first[1:]] - covered[first[:-1]]
    rows = []
    for i, (n, hit) in enumerate(zip(np.diff(first).tolist(), n_hit.tolist(), strict=True)):
        if i in hits:
            size, item, at = _longest(hits[i], length)
            ids = sorted({bench.items[k] for k, _, _ in hits[i]})
            rows.append((n, hit, ids, size, bench.items[item], at - int(first[i])))
        else:
            rows.append((n, hit, [], 0, None, None))
    return rows


def matches(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> Column:
    """A struct column of ``MATCHES`` for each text: its benchmark matches.

    ``n_words`` counts the text's words and ``n_hit`` those inside any occurrence
    of a benchmark passage: ``window`` consecutive words of an item, or all words
    of a shorter one. ``items`` lists the items with an occurring passage. Null
    and empty texts have no words; items that are null, empty or without words
    match nothing; repeated items count once.
    """
    rows = benchmark.select(F.col(id_col), F.col(text_col)).distinct()
    size = rows.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {MAX_BENCHMARK_BYTES} can be searched at once")
    shared = benchmark.sparkSession.sparkContext.broadcast(passages([tuple(r) for r in rows.collect()], window))

    @F.pandas_udf(MATCHES)
    def find(column: pd.Series) -> pd.DataFrame:
        texts = column.fillna("").tolist()
        out = [row for part in slices(texts) for row in search(texts[part], shared.value)]
        return pd.DataFrame(out, columns=[c.split()[0] for c in MATCHES.split(", ")]).astype({"longest_match_at": "Int64"})

    return find(text)


def is_contaminated(found: Column, min_share: float = MIN_SHARE) -> Column:
    """Whether benchmark passages cover at least ``min_share`` of a text's words (and any at all)."""
    return (found["n_hit"] > 0) & (found["n_hit"] + 1e-9 >= found["n_words"] * min_share)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """The documents that benchmark passages do not contaminate, with all their columns."""
    return docs.where(~is_contaminated(matches(F.col(text_col), benchmark), min_share))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its benchmark matches and whether it must go."""
    found = matches(F.col("text"), table(spark, folder, "benchmark"))
    m = F.col("m")
    return table(spark, folder, "documents").select("doc_id", found.alias("m")).select(
        "doc_id",
        m["n_words"].alias("n_words"),
        m["n_hit"].alias("n_hit"),
        F.size(m["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(m["items"], ","), 256).alias("items_sha256"),
        is_contaminated(m).alias("contaminated"),
        m["longest_match"].alias("longest_match"),
        m["longest_match_item"].alias("longest_match_item"),
        m["longest_match_at"].alias("longest_match_at"),
    )
