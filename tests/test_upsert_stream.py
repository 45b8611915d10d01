"""Load-by-load upsert and the streaming jobs over split feed files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from brute_force import ordered

from panelbeam.plans.cleaning import clean_long_panel, clean_typed
from panelbeam.sources.tables import parquet_order, read_table
from panelbeam.streaming.feed import endpoints_of, stream_clean_long_panel, stream_series_endpoints
from panelbeam.streaming.panel_state import PanelState
from panelbeam.streaming.upsert import UPSERT_COLUMNS, UpsertTarget, latest_wins, load_times, merge_loads, release_of, typed_feed


def _split_feed(small_dir: str, parts: int = 3) -> str:
    """The feed rewritten as several files in file order (part-0, part-1, ...)."""
    table = pq.read_table(os.path.join(small_dir, "indicator_long.parquet"))
    folder = tempfile.mkdtemp(prefix="panelbeam-feed-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return folder


def _one_pass(spark, small_dir):
    feed = read_table(spark, small_dir, "indicator_long", with_order=True)
    return latest_wins(typed_feed(feed).select(*UPSERT_COLUMNS, "_ord")).select(*UPSERT_COLUMNS)


def test_upsert_equals_one_pass_and_resumes(spark, small_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="panelbeam-up-"), "cells")
    feed = read_table(spark, small_dir, "indicator_long", with_order=True)
    loads = load_times(feed)
    # Stop after the first three loads, then resume with a fresh handle.
    first_three = feed.where(F.unix_micros("loaded_at").isin(*loads[:3]))
    part = merge_loads(first_three, UpsertTarget(spark, root), loads_per_step=1)
    assert part.count() > 0
    resumed = UpsertTarget(spark, root)
    final = merge_loads(feed, resumed, loads_per_step=40)
    want = _one_pass(spark, small_dir)
    assert ordered(final.collect()) == ordered(want.collect())
    version = resumed.current_version()
    # Merging an already merged load again changes nothing.
    again = typed_feed(feed).where(F.unix_micros("loaded_at") == loads[0])
    resumed.merge(again, [loads[0]])
    assert resumed.current_version() == version + 1
    assert ordered(resumed.table().select(*UPSERT_COLUMNS).collect()) == ordered(want.collect())


def test_stream_clean_settles_to_batch_cleaning(spark, small_dir):
    folder = _split_feed(small_dir)
    work = tempfile.mkdtemp(prefix="panelbeam-sc-")
    got = stream_clean_long_panel(spark, folder, work, max_files_per_trigger=1)
    want = clean_long_panel(spark.read.parquet(folder).select("*", parquet_order()))
    assert ordered(got.collect()) == ordered(want.collect())
    # A restart finds nothing new and returns the same table.
    again = stream_clean_long_panel(spark, folder, work, max_files_per_trigger=1)
    assert ordered(again.collect()) == ordered(got.collect())


def test_stream_endpoints_follow_latest_cells(spark, small_dir):
    folder = _split_feed(small_dir)
    work = tempfile.mkdtemp(prefix="panelbeam-se-")
    got = stream_series_endpoints(spark, folder, work, max_files_per_trigger=1)
    feed = spark.read.parquet(folder)
    cells = latest_wins(typed_feed(feed.select("*", parquet_order())).select(*UPSERT_COLUMNS, "_ord"))
    want = endpoints_of(cells)
    assert ordered(got.collect()) == ordered(want.collect())


def test_each_monthly_release_is_one_commit(spark, small_dir):
    target = UpsertTarget(spark, os.path.join(tempfile.mkdtemp(prefix="panelbeam-up-"), "cells"))
    feed = read_table(spark, small_dir, "indicator_long", with_order=True)
    last_loads = [x for x in load_times(feed) if release_of(x) >= "2018-06"]
    final = merge_loads(feed.where(F.unix_micros("loaded_at").isin(*last_loads)), target)
    months = [sorted({release_of(x) for x in r["loads"]}) for r in target.log().orderBy("version").collect()]
    assert months == [[m] for m in sorted({release_of(x) for x in last_loads})] and len(months) > 2
    assert final.count() > 0


def test_a_small_load_rewrites_only_its_buckets(spark, small_dir):
    target = UpsertTarget(spark, os.path.join(tempfile.mkdtemp(prefix="panelbeam-up-"), "cells"), buckets=32)
    rows = typed_feed(read_table(spark, small_dir, "indicator_long", with_order=True))
    assert len(target.merge(rows, [1])) > 20
    before = dict(target.bucket_versions())
    country, code = rows.select("country_name", "indicator_code").first()
    one = rows.where((F.col("country_name") == country) & (F.col("indicator_code") == code))
    later = one.withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 9 years")).withColumn("value", F.lit(5.0))
    (bucket,) = target.merge(later, [2])
    # A fresh handle reads the same from the log.
    again = UpsertTarget(spark, target.root, buckets=32)
    assert again.bucket_versions() == before | {bucket: 2}
    table = again.table()
    assert table.count() == latest_wins(rows.select(*UPSERT_COLUMNS, "_ord")).count()
    assert {r["value"] for r in table.join(one.select("country_name", "indicator_code"), ["country_name", "indicator_code"], "left_semi").collect()} == {5.0}


def test_a_merge_writes_its_load_and_not_the_whole_table(spark):
    target = UpsertTarget(spark, os.path.join(tempfile.mkdtemp(prefix="panelbeam-up-"), "cells"), buckets=1, most_versions=3)
    for i in range(5):
        cells = spark.createDataFrame([("A", 2000 + i, float(i)), ("B", 2000, float(i))], "country_name string, year int, value double")
        others = ["'x' indicator_code", "'' country_code", "'' indicator_name", "'' source", f"timestamp_seconds({i}) loaded_at", f"{i}L _ord"]
        target.merge(cells.selectExpr("*", *others), [i])
    # The fourth merge found three versions and wrote one for all; the fifth added only its own cells.
    assert [spark.read.parquet(f"{target.root}/data/version={v}").count() for v in (4, 5)] == [5, 2]
    assert {f for f in os.listdir(f"{target.root}/data/version=1") if f.startswith("bucket")} == set()
    for handle in (target, UpsertTarget(spark, target.root, buckets=1)):
        got = {(r["country_name"], r["year"]): r["value"] for r in handle.table().collect()}
        assert got == {("A", 2000 + i): float(i) for i in range(5)} | {("B", 2000): 4.0} and handle.table().count() == 6


def _typed(spark, rows):
    """Typed rows of (country, indicator, year, value, position)."""
    frame = spark.createDataFrame(rows, "country_name string, indicator_code string, year int, value double, at long")
    return frame.select("country_name", "indicator_code", "year", "value", F.concat("country_name", F.lit("!")).alias("note"), F.col("at").alias("_ord"))


def test_late_rows_update_only_what_they_touch(spark):
    # A has values, B has none and is filled by its cross-section, C only meets them in 2001.
    start = [("A", "x", 2000, 1.0, 0), ("A", "x", 2001, None, 1), ("B", "x", 2000, None, 2), ("B", "x", 2001, None, 3),
             ("C", "x", 2001, 9.0, 4), ("C", "x", 2005, None, 5), ("D", "y", 2000, 7.0, 6), ("D", "y", 2001, None, 7)]
    late = [("A", "x", 2000, 5.0, 8), ("A", "x", 2003, None, 9)]
    last = [("B", "x", 2003, 2.0, 10), ("E", "y", 2001, None, 11), ("A", "x", 2001, 4.0, -1)]
    root = tempfile.mkdtemp(prefix="panelbeam-state-")
    state, seen = PanelState(spark, root), []
    for i, rows in enumerate([start, late, late, [], last]):
        # The second batch runs twice, as after a stop before it was recorded.
        batch = i - (i > 1)
        state.add(_typed(spark, rows), batch)
        seen += rows if i != 2 else []
        want = clean_typed(_typed(spark, seen)).collect()
        assert ordered(state.clean().select("country_name", "indicator_code", "year", "value", "note").collect()) == ordered(want)
    clean = spark.read.parquet(f"{root}/clean")
    assert {r[0] for r in clean.where("batch = 1").select("country_name").collect()} == {"A", "B"}
    assert clean.where("batch = 2").isEmpty()
