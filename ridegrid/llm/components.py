"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.corpus import kept

LINKS_AT_ONCE = 1 << 20


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger, or the other, neighbours of each node to its smallest neighbour."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    side = F.col("v") > F.col("u") if larger else F.col("v") <= F.col("u")
    tied = both.where(side).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        tied = tied.union(least.select("u", F.col("m").alias("v")))
    return tied.where("u <> v").distinct()


def spanning(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect what the given ones do: each node with the smallest that it is connected to."""
    nodes, place = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = place[: len(u)], place[len(u) :]
    root = np.arange(len(nodes))
    while (apart := root[a] != root[b]).any():
        ends = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(*ends), np.minimum(*ends))
        while (root[root] != root).any():
            root = root[root]
    tied = root != np.arange(len(nodes))
    return nodes[tied], nodes[root[tied]]


def _spanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A partition's links in slices of about ``LINKS_AT_ONCE``, each replaced by its ``spanning`` links."""
    held, size = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            size += len(batch)
        if held and (batch is None or size >= LINKS_AT_ONCE):
            links = pd.concat(held)
            yield pd.DataFrame(dict(zip("uv", spanning(links["u"].to_numpy(), links["v"].to_numpy()), strict=True)))
            held, size = [], 0


def _finished(links: DataFrame) -> bool:
    """Whether every node has one link at most, to a node that has none."""
    return links.union(links.select("v", "v")).distinct().groupBy("u").count().where("count > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    ``links`` has two id columns. Links that one task holds are joined up at once, which
    is all that a small graph needs. Then each round ties the neighbours of every node to
    the smallest of them, first the larger ones, then the rest, until every node is tied
    to its component; long chains shrink by half or more a round. Only tables of links
    move, never whole components.
    """
    ids = links.toDF("u", "v").select(F.col("u").cast("long"), F.col("v").cast("long"))
    links = kept(ids.where("u <> v").distinct().mapInPandas(_spanned, "u long, v long").distinct(), "links")
    while not _finished(links):
        links = kept(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
    return links.toDF("node", "component")
