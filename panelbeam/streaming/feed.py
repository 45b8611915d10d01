"""Structured Streaming jobs over the release feed.

Both jobs read the feed with the file stream source and process micro-batches
with ``foreachBatch``. Exactly-once comes from the stream checkpoint plus
idempotent batch writes: a replayed batch rewrites its own batch folders or
re-merges rows that "latest wins" already holds, so a restart neither loses
nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeam.plans.cleaning import clean_long_panel
from panelbeam.sources.tables import parquet_order
from panelbeam.spec import ID_COLUMNS
from panelbeam.streaming.panel_state import PanelState
from panelbeam.streaming.store import path_exists, stream_path
from panelbeam.streaming.upsert import SERIES, UpsertTarget, load_times, typed_feed


def feed_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of raw rows with their file-order column."""
    schema = spark.read.parquet(feed_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, feed_path)).select("*", parquet_order())


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def stream_clean_long_panel(
    spark: SparkSession,
    feed_path: str,
    workdir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean the feed as it arrives; the settled result is the batch cleaning.

    Each micro-batch updates the state kept under ``workdir``, which computes
    again only the series and cross-sections that the batch touches (see
    ``PanelState``). Returns the clean table of everything received.
    """
    root = workdir.rstrip("/")
    state = PanelState(spark, f"{root}/panel")

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.add(typed_feed(batch).drop("raw_value"), batch_id)

    _run(feed_stream(spark, feed_path, max_files_per_trigger), handle, f"{root}/_checkpoint")
    if not path_exists(spark, f"{root}/panel/clean"):
        return clean_long_panel(spark.read.parquet(feed_path).select("*", parquet_order()).limit(0))
    clean = state.clean()
    first = [*ID_COLUMNS, "year", "value"]
    return clean.select(*first, *[c for c in clean.columns if c not in first])


def endpoints_of(cells: DataFrame) -> DataFrame:
    """First and last year with a value, the values there and the year count, per series."""
    valued = cells.where(F.col("value").isNotNull())
    return valued.groupBy(*SERIES).agg(
        F.min("year").alias("first_period"),
        F.max("year").alias("last_period"),
        F.min_by("value", "year").alias("first_value"),
        F.max_by("value", "year").alias("last_value"),
        F.count(F.lit(1)).alias("n_years"),
    )


def stream_series_endpoints(
    spark: SparkSession,
    feed_path: str,
    workdir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep each series' first and last valued year up to date as loads arrive.

    Every micro-batch is merged into a keyed cell table (latest load wins,
    see ``UpsertTarget``); then only the series the batch touched are
    recomputed and swapped into a new version of the endpoint table. A late
    row for an old year moves ``first_period`` back, a revision replaces a
    value and a revision to null removes its year.
    """
    root = workdir.rstrip("/")
    cells = UpsertTarget(spark, f"{root}/cells")
    ends_root = f"{root}/endpoints"

    def current_endpoints(before: int | None = None) -> DataFrame | None:
        """The newest endpoint version, or the newest one older than ``before``.

        A replayed batch reads the version before its own, so rewriting its
        own version never reads what it overwrites.
        """
        if not path_exists(spark, ends_root):
            return None
        tbl = spark.read.parquet(ends_root)
        if before is not None:
            tbl = tbl.where(F.col("version") < before)
        latest = tbl.agg(F.max("version")).first()[0]
        if latest is None:
            return None
        return tbl.where(F.col("version") == latest).drop("version")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = typed_feed(batch)
        buckets = cells.merge(rows, load_times(rows))
        if not buckets:
            return
        touched = rows.select(*SERIES).distinct()
        # A series lies in one bucket, so the rewritten ones hold all that is touched.
        fresh = endpoints_of(cells.table(buckets).join(touched, SERIES, "left_semi"))
        old = current_endpoints(before=batch_id)
        new = fresh if old is None else old.join(touched, SERIES, "left_anti").unionByName(fresh)
        new.write.mode("overwrite").parquet(f"{ends_root}/version={batch_id:09d}")

    _run(feed_stream(spark, feed_path, max_files_per_trigger), handle, f"{root}/_checkpoint")
    result = current_endpoints()
    if result is None:
        empty = spark.createDataFrame(
            [],
            "country_name string, indicator_code string, first_period int, last_period int, "
            "first_value double, last_value double, n_years bigint",
        )
        return empty
    return result.select(
        *SERIES, "first_period", "last_period", "first_value", "last_value", F.col("n_years").cast("long")
    )
