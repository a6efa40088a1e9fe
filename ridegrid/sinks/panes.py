"""Revenue table that grows by panes and is compacted while it grows.

A pane adds revenue to a zone and window. Panes are appended in numbered batches, and a
compaction replaces those stored so far by one row per zone and window::

    <table>/panes/batch=<number>
    <table>/compactions/<version>-<last batch in it>/totals and ids

Every folder appears in one step, so a reader sees the table before or after an append or a
compaction, never between, and a run that dies leaves nothing that counts. The number in a
compaction's name says which batches it holds; later ones are added to it on reading, also
those appended while it was written.

Panes with an id count once, even if a copy comes after the original was compacted. For
that, compactions keep the ids. The ids of version ``n`` take in those of the versions before
it as a binary counter does (version 12 those of 9 to 12, version 16 all), so an id is
rewritten, and a reader opens folders, only as often as the logarithm of their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.sinks import folders

KEYS = ["borough", "window_start", "window_end"]
_TOTALS = "borough string, window_start timestamp_ntz, window_end timestamp_ntz, value double"
_PANES = f"pane_id bigint, number bigint, {_TOTALS}"
_IDS = "pane_id bigint, window_start timestamp_ntz"


def _holders(version: int) -> list[int]:
    """The versions whose ids together are all ids up to ``version``."""
    found = []
    while version:
        found.append(version)
        version &= version - 1
    return found


class PaneTable:
    """One revenue table. One run may append and compact at a time; any number may read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._made: set[str] = set()

    def _versions(self) -> dict[int, int]:
        """Last batch of each compaction by version; version 0 is the table before the first."""
        names = [n.split("-") for n in folders.names(self.spark, f"{self.folder}/compactions") if n[0].isdigit()]
        return {0: -1} | {int(version): int(last) for version, last in names}

    def _batches(self) -> list[int]:
        return sorted(int(n[6:]) for n in folders.names(self.spark, f"{self.folder}/panes") if n.startswith("batch="))

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _ids(self, versions: dict[int, int], held_by: list[int]) -> DataFrame:
        return self._read(_IDS, [f"{self.folder}/compactions/{v}-{versions[v]}/ids" for v in held_by])

    def _new_panes(self, versions: dict[int, int], batches: list[int]) -> DataFrame:
        """The panes of ``batches``, without copies of each other or of compacted ones."""
        panes = self._read(_PANES, [f"{self.folder}/panes/batch={b}" for b in batches])
        named = panes.where(F.col("pane_id").isNotNull())
        first, last = named.agg(F.min("window_start"), F.max("window_start")).first()
        # Panes without an id are never copies: their batch keeps them apart.
        unnamed = F.when(F.col("pane_id").isNull(), F.col("number")).alias("unnamed")
        panes = panes.select("pane_id", *KEYS, "value", unnamed).distinct()
        if first is None:
            return panes
        # A copy has its original's window, so only ids of the windows at hand are read.
        known = self._ids(versions, _holders(max(versions))).where(F.col("window_start").between(F.lit(first), F.lit(last)))
        return panes.join(known.select("pane_id"), "pane_id", "left_anti")

    def _totals(self, versions: dict[int, int], new: DataFrame) -> DataFrame:
        version, rows = max(versions), new.select(*KEYS, "value")
        if version:
            stored = self._read(_TOTALS, [f"{self.folder}/compactions/{version}-{versions[version]}/totals"])
            rows = stored.unionByName(rows)
        return rows.groupBy(*KEYS).agg(F.sum("value").alias("value"))

    def append(self, panes: DataFrame, batch: int) -> bool:
        """Add panes (``borough, value, window_start, window_end`` and perhaps ``pane_id``) as a batch.

        Numbers must rise. A batch that is there already, compacted or not, is not added
        again; the answer tells whether it was added.
        """
        if batch <= max(self._versions().values()):
            return False
        if "pane_id" not in panes.columns:
            panes = panes.withColumn("pane_id", F.lit(None).cast("bigint"))
        wallclock = [F.col(c).cast("timestamp_ntz").alias(c) for c in ("window_start", "window_end")]
        stored = panes.select("pane_id", F.lit(batch).cast("bigint").alias("number"), "borough", *wallclock, "value")
        added = folders.write_folder(stored, f"{self.folder}/panes", f"batch={batch}")
        if added:
            self._made.add(f"{self.folder}/panes/batch={batch}")
        return added

    def rows(self) -> DataFrame:
        """The table as it is now: one row per zone and window. Read it before the second compaction from now."""
        versions = self._versions()
        new = self._new_panes(versions, [b for b in self._batches() if b > versions[max(versions)]])
        return self._totals(versions, new).select("borough", "value", "window_start", "window_end")

    def compact(self) -> bool:
        """Replace the panes stored so far by one row per zone and window; tell whether there were any.

        Folders that neither the new table nor the one before it needs are removed if this
        object wrote them. ``unused`` names those that earlier runs left.
        """
        versions = self._versions()
        before = max(versions)
        batches = [b for b in self._batches() if b > versions[before]]
        if not batches:
            return False
        version = before + 1
        new = self._new_panes(versions, batches).persist()
        merged = [v for v in _holders(before) if v > version & before]
        ids = self._ids(versions, merged).unionByName(new.where(F.col("pane_id").isNotNull()).select("pane_id", "window_start"))
        parts = {"totals": self._totals(versions, new), "ids": ids.sort("window_start")}
        name = f"{version}-{batches[-1]}"
        if not folders.write_parts(parts, f"{self.folder}/compactions", name):
            raise RuntimeError(f"another run compacted {self.folder} meanwhile")
        new.unpersist()
        self._made.add(f"{self.folder}/compactions/{name}")
        for path in self._made.intersection(self.unused()):
            folders.remove(self.spark, path)
            self._made.remove(path)
        return True

    def unused(self) -> list[str]:
        """Folders that readers of the present table, and of the one before the last compaction, don't need."""
        versions = self._versions()
        newest = max(versions)
        before = max((v for v in versions if v < newest), default=0)
        needed = {newest, *_holders(newest), *_holders(before)}
        old = [f"{self.folder}/compactions/{v}-{last}" for v, last in versions.items() if v and v not in needed]
        return old + [f"{self.folder}/panes/batch={b}" for b in self._batches() if b <= versions[before]]
