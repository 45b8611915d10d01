"""Merge loads of the release feed into a keyed cell table: the latest load wins.

The target is split into buckets by a hash of the series. Merging writes the
changed cells of the buckets that the load touches as a new version and then a
log entry naming them and the loads it covers; a version without a log entry (a
stop between the two writes) is ignored and rewritten. Reading takes the latest
row of each cell over all versions of a bucket, so a merge costs as much as its
load and not as much as the table. A bucket with many versions is written anew as
one. Nothing is replaced in place, since Spark's
partition overwrite removes a partition before its successor is there. Restarting
reads the log, skips every load whose rows are all merged and continues. Because
"latest wins" only compares (loaded_at, file order), merging a load twice
gives the same table, and merging several loads at once equals merging them
one by one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeam.operators.clean import typed_long_panel
from panelbeam.session import materialize
from panelbeam.sources.tables import ORDER_COL
from panelbeam.streaming.store import path_exists, remove_own

SERIES = ["country_name", "indicator_code"]
CELL = [*SERIES, "year"]
UPSERT_COLUMNS = [
    "country_name",
    "indicator_code",
    "year",
    "value",
    "country_code",
    "indicator_name",
    "source",
    "loaded_at",
]


def latest_wins(rows: DataFrame) -> DataFrame:
    """One row per cell: the latest ``loaded_at``, ties to the later file position.

    A ``max_by`` aggregate, so repeated keys are reduced map-side. A null
    value in the winning row replaces an earlier value.
    """
    others = [c for c in rows.columns if c not in CELL and c != ORDER_COL]
    rank = F.struct(F.col("loaded_at"), F.col(ORDER_COL))
    kept = rows.groupBy(*CELL).agg(F.max_by(F.struct(*[F.col(c) for c in others], F.col(ORDER_COL)), rank).alias("_r"))
    return kept.select(*CELL, *[F.col("_r").getField(c).alias(c) for c in (*others, ORDER_COL)])


def typed_feed(raw_feed: DataFrame) -> DataFrame:
    """Feed rows typed as in cleaning (ids trimmed, year and value parsed), keys present."""
    return typed_long_panel(raw_feed)


@dataclass
class UpsertTarget:
    """A keyed table under ``root``, in buckets with versions, and a log of merged loads.

    ``buckets`` are written separately. More of them save work when loads touch
    few series and cost a file each otherwise; a stored table keeps its number.
    A bucket is written anew as a whole once it has ``most_versions``.
    """

    spark: SparkSession
    root: str
    buckets: int = 8
    most_versions: int = 64
    _versions: dict[int, list[int]] | None = None
    _written: set[tuple[int, int]] = field(default_factory=set)

    @property
    def _log(self) -> str:
        return f"{self.root.rstrip('/')}/_log"

    @property
    def _data(self) -> str:
        return f"{self.root.rstrip('/')}/data"

    def log(self) -> DataFrame | None:
        if not path_exists(self.spark, self._log):
            return None
        return self.spark.read.parquet(self._log)

    def _current(self) -> dict[int, list[int]]:
        """Committed versions that make up each bucket, oldest first (read from the log once, then tracked)."""
        if self._versions is None:
            self._versions = {}
            log = self.log()
            entries = [] if log is None else log.select("version", "buckets", "whole").orderBy("version").collect()
            for version, buckets, whole in entries:
                self._add_version(version, buckets, whole)
        return self._versions

    def _add_version(self, version: int, buckets: list[int], whole: list[int]) -> None:
        for b in buckets:
            self._versions[b] = [*([] if b in whole else self._versions.get(b, [])), version]

    def bucket_versions(self) -> dict[int, int]:
        """Latest committed version of each bucket."""
        return {b: versions[-1] for b, versions in self._current().items()}

    def current_version(self) -> int:
        """Latest committed version of the table."""
        return max(self.bucket_versions().values(), default=0)

    def merged_loads(self) -> DataFrame | None:
        """Merged loads as ``load_us``, in epoch microseconds, and ``merged_rows``, the rows they had."""
        log = self.log()
        if log is None:
            return None
        loads = log.select(F.explode(F.arrays_zip("loads", "sizes")).alias("l"))
        return loads.groupBy(F.col("l.loads").alias("load_us")).agg(F.max("l.sizes").alias("merged_rows"))

    def table(self, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The current rows, of all buckets or the given ones; to be read before the next merge."""
        current = self._current()
        chosen = [b for b in (current if buckets is None else buckets) if b in current]
        paths = [f"{self._data}/version={v}/bucket={b}" for b in chosen for v in current[b]]
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        return rows if len(paths) == len(chosen) else latest_wins(rows)

    def merge(self, rows: DataFrame, loads: list[int], sizes: list[int] | None = None) -> list[int]:
        """Merge typed feed ``rows`` (with file order) covering ``loads``; returns the buckets it touched.

        ``loads`` are load times in epoch microseconds, exact and free of any
        time zone. ``sizes`` are the rows of each load in the feed; a load whose
        size is unknown is merged again by the next ``merge_loads``. Versions
        that this object wrote are removed once a whole bucket takes their place.
        """
        bucket = F.pmod(F.xxhash64(*SERIES), F.lit(self.buckets)).cast("int")
        incoming = rows.select(*UPSERT_COLUMNS, ORDER_COL)
        touched = sorted(r[0] for r in incoming.select(bucket.alias("b")).distinct().collect())
        before = {b: self._current().get(b, []) for b in touched}
        whole = [b for b in touched if len(before[b]) >= self.most_versions]
        earlier, new = self.table(whole), self.current_version() + 1
        if touched:
            merged = latest_wins(incoming if earlier is None else earlier.unionByName(incoming)).withColumn("bucket", bucket)
            # Rebalancing gives small buckets one file each and deals large ones over several tasks.
            merged.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(f"{self._data}/version={new}")
        listed = {
            "buckets": (touched, "int"), "whole": (whole, "int"),
            "loads": (loads, "bigint"), "sizes": (sizes or [0] * len(loads), "bigint"),
        }
        entry = [F.array(*map(F.lit, values)).cast(f"array<{kind}>").alias(name) for name, (values, kind) in listed.items()]
        self.spark.range(0, 1, 1, 1).select(F.lit(new).alias("version"), *entry).write.mode("append").parquet(self._log)
        self._add_version(new, touched, whole)
        self._written |= {(new, b) for b in touched}
        for old in {(v, b) for b in whole for v in before[b]} & self._written:
            remove_own(self.spark, f"{self._data}/version={old[0]}/bucket={old[1]}")
            self._written.remove(old)
        return touched


def load_times(rows: DataFrame) -> list[int]:
    """Distinct load times of ``rows`` in epoch microseconds, oldest first.

    One value per delivered load (a monthly file), so the list grows with
    the number of deliveries, not with the data.
    """
    loads = rows.select(F.unix_micros("loaded_at").alias("load_us")).distinct().orderBy("load_us")
    return [int(r[0]) for r in loads.collect()]


def pending_loads(feed: DataFrame, target: UpsertTarget) -> dict[int, int]:
    """Loads with rows that aren't merged yet, oldest first: load time and rows in the feed.

    A load can arrive in several files. It is merged again as a whole when its
    number of rows has changed, which is safe because the latest row wins.
    """
    loads = feed.groupBy(F.unix_micros("loaded_at").alias("load_us")).agg(F.count("*").alias("rows"))
    done = target.merged_loads()
    if done is not None:
        loads = loads.join(done, "load_us", "left").where("merged_rows is null or merged_rows <> rows")
    return {int(r["load_us"]): int(r["rows"]) for r in loads.orderBy("load_us").collect()}


def release_of(load_us: int) -> str:
    """The monthly release that a load belongs to, such as 2017-03, in UTC."""
    return datetime.fromtimestamp(load_us // 1_000_000, timezone.utc).strftime("%Y-%m")


def merge_loads(feed_with_order: DataFrame, target: UpsertTarget, loads_per_step: int | None = None) -> DataFrame:
    """Merge every pending load of the feed into ``target``, oldest first.

    ``feed_with_order`` is the raw feed with its file-order column. Each step
    merges the pending files of one monthly release, or ``loads_per_step`` load
    times if given, and commits them; a stop at any point resumes after the last
    committed step. Returns the table.
    """
    spark = target.spark
    typed = typed_feed(feed_with_order)
    sizes = pending_loads(feed_with_order, target)
    todo = list(sizes)
    if todo:
        # Type the pending rows once; each step then reads only its own loads.
        load_us = F.unix_micros("loaded_at")
        staged = materialize(typed.withColumn("_load_us", load_us).where(F.col("_load_us").isin(*todo)), "feed")
    steps = [list(s) for _, s in groupby(todo, release_of)] if loads_per_step is None else batched(todo, loads_per_step)
    for step in steps:
        rows = staged.where(F.col("_load_us").isin(*step)).drop("_load_us")
        target.merge(rows, step, [sizes[x] for x in step])
    table = target.table()
    if table is None:
        return spark.createDataFrame([], typed.select(*UPSERT_COLUMNS).schema)
    return table.select(*UPSERT_COLUMNS)
