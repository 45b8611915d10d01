"""Ready-to-run jobs over a folder of Parquet tables.

Every function takes a ``SparkSession`` and the folder holding the tables
(``indicator_wide``, ``indicator_long``, ``country_meta``, ``series_meta``,
``prompt_versions`` and the order tables) and returns a DataFrame. Jobs that
must write (reports, stored prompts, merged tables, streams) write under
``session.output_dir`` in a folder named after the job and its input, so a
rerun over the same input resumes or replaces its own output.

Operators are reached through their modules (``cl.``, ``gr.``, ...) because
many jobs carry the name of the operator they showcase.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeam.operators import approx as ap
from panelbeam.operators import clean as cl
from panelbeam.operators import dedup as dd
from panelbeam.operators import growth as gr
from panelbeam.operators import impute as im
from panelbeam.operators import insights as ins
from panelbeam.operators import observed as ob
from panelbeam.operators import pairs as pr
from panelbeam.operators import quality as qa
from panelbeam.operators import releases as re
from panelbeam.operators import reshape as rs
from panelbeam.operators import revisions as rv
from panelbeam.operators import synthetic as sy
from panelbeam.operators import wide as wd
from panelbeam.operators.order_stats import exact_median
from panelbeam.plans import cleaning as cp
from panelbeam.plans import commentary as cm
from panelbeam.plans import panels as pp
from panelbeam.plans import report as rp
from panelbeam.functions.text import strip_ws
from panelbeam.session import materialize, output_dir
from panelbeam.sources import csv as cv
from panelbeam.sources import orders as od
from panelbeam.sources.tables import ORDER_COL, parquet_order, read_table, spread, table_path
from panelbeam.spec import CATALOGUE, EDUCATION, ID_COLUMNS
from panelbeam.streaming import feed as fd
from panelbeam.streaming import upsert as up

TYPED = [*ID_COLUMNS, "year", "value"]
FEED = [*TYPED, "source", "loaded_at"]
# Focus country and peers the commentary compares, as named in the prompts.
FOCUS = "Veridia"
PEERS = ("Calmora", "Sundara")
TOP_K = 10
MASKED_YEARS = (2012,)
SYNTHETIC_YEARS = (2010, 2015)
SYNTHETIC_SEED = 42
# Loads before this time form the earlier of two compared releases.
EARLIER_RELEASE = datetime(2018, 1, 1, tzinfo=timezone.utc)


# Layout version of stored job state; a change of stored format bumps it so
# that reruns start fresh instead of resuming state they cannot read.
STATE_LAYOUT = 5


def job_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Output folder of a job for one input folder (stable across reruns)."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_dir(spark, name)}/v{STATE_LAYOUT}-{tag}"


def _wide(spark: SparkSession, d: str, order: bool = False) -> DataFrame:
    return spread(read_table(spark, d, "indicator_wide", with_order=order))


def _long(spark: SparkSession, d: str, order: bool = False) -> DataFrame:
    return spread(read_table(spark, d, "indicator_long", with_order=order))


def _typed_wide(spark: SparkSession, d: str) -> DataFrame:
    """Typed wide panel before any fill: values parsed, null ids dropped."""
    return cl.typed_wide_panel(_wide(spark, d, order=True))


def _typed_long(spark: SparkSession, d: str) -> DataFrame:
    return cl.typed_long_panel(_long(spark, d, order=True))


def _clean_rows(spark: SparkSession, d: str) -> rs.WidePanel:
    """The clean panel with all years of a series on one row."""
    return cp.clean_wide_rows(_wide(spark, d, order=True))


def _typed_rows(spark: SparkSession, d: str) -> rs.WidePanel:
    """The typed wide panel before any fill, with all years of a row side by side."""
    return wd.keyed(wd.typed_rows(_wide(spark, d, order=True)))


def _summary_all(spark: SparkSession, d: str) -> DataFrame:
    return gr.growth_summary(_clean_rows(spark, d), EDUCATION, CATALOGUE)


# Cleaning and imputation -----------------------------------------------------


def clean_wide_panel(spark: SparkSession, d: str) -> DataFrame:
    """Wide extract to a clean long panel, unique per country, indicator and year."""
    return cp.clean_wide_panel(_wide(spark, d, order=True))


def clean_long_panel(spark: SparkSession, d: str) -> DataFrame:
    """Release feed to a clean long panel, keeping source and load time."""
    return cp.clean_long_panel(_long(spark, d, order=True))


def clean_wide_panel_literal_nulls(spark: SparkSession, d: str) -> DataFrame:
    """Cleaning where a missing id becomes the text "nan" and is kept."""
    return cp.clean_wide_panel(_wide(spark, d, order=True), null_text="nan")


def impute_series_median(spark: SparkSession, d: str) -> DataFrame:
    """Step A over every typed row: null values take their series median."""
    return im.impute_series_median(_typed_rows(spark, d)).cells(*ID_COLUMNS)


def impute_cross_section_median(spark: SparkSession, d: str) -> DataFrame:
    """Step B after step A: remaining nulls take the indicator-year median."""
    return im.impute_cross_section_median(im.impute_series_median(_typed_rows(spark, d))).cells(*ID_COLUMNS)


def fill_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Both median steps, then drop rows neither could fill; duplicates remain."""
    return im.fill_gaps(_typed_rows(spark, d))


def dedup_keep_first(spark: SparkSession, d: str) -> DataFrame:
    """First row in file order per cell of the typed feed, null values included."""
    return dd.dedup_keep_first(_typed_long(spark, d), EDUCATION.cell, ORDER_COL).select(*FEED)


def series_medians(spark: SparkSession, d: str) -> DataFrame:
    """Step-A donors: exact median and value count of every series (null if no value)."""
    typed = _typed_wide(spark, d)
    series = typed.select(*EDUCATION.series).distinct()
    med = exact_median(typed, EDUCATION.series, "value")
    return series.join(med, EDUCATION.series, "left").select(
        *EDUCATION.series,
        F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values"),
        "median",
    )


def cross_section_medians(spark: SparkSession, d: str) -> DataFrame:
    """Step-B donors: exact median per indicator and year after step A."""
    rows = im.impute_series_median(_typed_rows(spark, d))
    groups = rows.cells("indicator_code").select(*EDUCATION.cross_section).distinct()
    med = wd.cross_section_medians(rows)
    return groups.join(med, EDUCATION.cross_section, "left").select(
        *EDUCATION.cross_section,
        F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values"),
        "median",
    )


def approx_cross_section_median(spark: SparkSession, d: str) -> DataFrame:
    """Sketch-based median per indicator and year after step A, with exact counts."""
    rows = im.impute_series_median(_typed_rows(spark, d)).cells("indicator_code")
    return ap.approx_medians(rows, EDUCATION.cross_section, "value", out="approx_median")


# Row-level operators on the raw tables --------------------------------------


def select_codes(spark: SparkSession, d: str) -> DataFrame:
    """Raw feed rows whose indicator code is exactly a catalogue code."""
    return cl.select_codes(_long(spark, d), list(CATALOGUE))


def label_codes(spark: SparkSession, d: str) -> DataFrame:
    """Raw feed rows with the catalogue label of their exact code."""
    return cl.label_codes(_long(spark, d), CATALOGUE)


def drop_empty_rows(spark: SparkSession, d: str) -> DataFrame:
    """Wide extract without rows whose every field is missing or a null token."""
    return cl.drop_empty_rows(_wide(spark, d))


def drop_missing(spark: SparkSession, d: str) -> DataFrame:
    """Raw feed without rows missing the name, the code or the year text."""
    return cl.drop_missing(_long(spark, d), ["country_name", "indicator_code", "year_text"], tokens_missing=True)


def unpivot_periods(spark: SparkSession, d: str) -> DataFrame:
    """One row per extract row and year column, empty cells kept."""
    return rs.unpivot_periods(_wide(spark, d), ID_COLUMNS, "year_text", "value_text")


def rename_columns(spark: SparkSession, d: str) -> DataFrame:
    """Feed with snake-case names: year_text and value_text become year and value."""
    return rs.rename_columns(_long(spark, d))


def coerce_numeric(spark: SparkSession, d: str) -> DataFrame:
    """Renamed feed with year and value parsed as doubles (never NaN)."""
    return cl.coerce_numeric(rs.rename_columns(_long(spark, d)), ["year", "value"])


def strip_text(spark: SparkSession, d: str) -> DataFrame:
    """Renamed feed with the four ids trimmed of Unicode white space."""
    return cl.strip_text(rs.rename_columns(_long(spark, d)))


def cast_period(spark: SparkSession, d: str) -> DataFrame:
    """Parsed feed with the year truncated toward zero to an int."""
    return cl.cast_period(cl.coerce_numeric(rs.rename_columns(_long(spark, d)), ["year", "value"]))


def pivot_periods(spark: SparkSession, d: str) -> DataFrame:
    """Clean panel laid out wide again, one double column per year of the extract."""
    periods = [rs.period_of(c) for c in rs.period_columns(_wide(spark, d))]
    return rs.pivot_periods(_clean_rows(spark, d), ID_COLUMNS, "year", "value", periods)


# Growth ----------------------------------------------------------------------


def period_bounds(spark: SparkSession, d: str) -> DataFrame:
    """Clean rows with their series' first and last year."""
    return gr.period_bounds(_clean_rows(spark, d))


def endpoint_rows(spark: SparkSession, d: str) -> DataFrame:
    """Clean rows at their series' first or last year, flagged."""
    return gr.endpoint_rows(_clean_rows(spark, d))


def series_endpoints(spark: SparkSession, d: str) -> DataFrame:
    """First and last year and value of every clean series."""
    return gr.series_endpoints(_clean_rows(spark, d))


def align_on_keys(spark: SparkSession, d: str) -> DataFrame:
    """First-year and last-year rows put side by side by a full outer join."""
    ends = gr.endpoint_rows(_clean_rows(spark, d))
    first = ends.where("is_first").select(
        *EDUCATION.series, F.col("year").alias("first_period"), F.col("value").alias("first_value")
    )
    last = ends.where("is_last").select(
        *EDUCATION.series, F.col("year").alias("last_period"), F.col("value").alias("last_value")
    )
    return gr.align_on_keys([first, last], EDUCATION.series).select(
        *EDUCATION.series, "first_period", "last_period", "first_value", "last_value"
    )


def absolute_growth(spark: SparkSession, d: str) -> DataFrame:
    """Series endpoints with last minus first value."""
    ends = gr.series_endpoints(_clean_rows(spark, d))
    return gr.add_growth(ends).drop("pct_growth")


def percent_growth(spark: SparkSession, d: str) -> DataFrame:
    """Series endpoints with percent growth; null on a zero base or a non-finite result."""
    ends = gr.series_endpoints(_clean_rows(spark, d))
    return gr.add_growth(ends, null_infinite=True).drop("abs_growth")


def rank_within(spark: SparkSession, d: str) -> DataFrame:
    """Competition rank of percent growth within each indicator (all indicators)."""
    pct = percent_growth(spark, d)
    return gr.rank_within(pct, ["indicator_code"]).select(
        *EDUCATION.series, "pct_growth", "growth_rank"
    )


def sort_rows(spark: SparkSession, d: str) -> DataFrame:
    """Clean panel ordered by indicator, country and year."""
    return gr.sort_rows(_clean_rows(spark, d), ["indicator_code", "country_name", "year"])


def _clean_catalogue(spark: SparkSession, d: str, null_text: str | None = None) -> DataFrame:
    """Clean panel of the catalogue indicators only, filtered before the unpivot."""
    return cp.clean_wide_panel(_wide(spark, d, order=True), null_text, codes=list(CATALOGUE))


def select_indicators(spark: SparkSession, d: str) -> DataFrame:
    """Clean rows of the catalogue indicators with their friendly label."""
    return rp.select_indicators(_clean_catalogue(spark, d))


def growth_ranking(spark: SparkSession, d: str) -> DataFrame:
    """Ranked growth summary of the catalogue indicators."""
    return rp.growth_ranking(_clean_catalogue(spark, d))


def _ranking_unordered(spark: SparkSession, d: str) -> DataFrame:
    """The catalogue ranking without its final global sort, for order-free consumers."""
    return rp.growth_ranking(_clean_catalogue(spark, d), ordered=False)


def growth_ranking_all_indicators(spark: SparkSession, d: str) -> DataFrame:
    """Ranked growth summary of every indicator of the clean panel."""
    return _summary_all(spark, d)


def growth_ranking_literal_nulls(spark: SparkSession, d: str) -> DataFrame:
    """Ranked catalogue summary where missing names form the entity "nan"."""
    return rp.growth_ranking(_clean_catalogue(spark, d, null_text="nan"))


def top_growers(spark: SparkSession, d: str) -> DataFrame:
    """Catalogue series ranked ten or better, ties at the boundary kept."""
    return gr.top_ranked(growth_ranking(spark, d), TOP_K)


def summary_preview(spark: SparkSession, d: str) -> DataFrame:
    """First ten rows of the ranked summary overall."""
    return rp.summary_preview(growth_ranking(spark, d), 10)


def growth_classes(spark: SparkSession, d: str) -> DataFrame:
    """Catalogue series labelled declining, stagnant, growing or accelerated."""
    return ins.classify_growth(_ranking_unordered(spark, d))


def growth_class_counts(spark: SparkSession, d: str) -> DataFrame:
    """Series per indicator and growth class."""
    return ins.class_counts(growth_classes(spark, d))


def peer_comparison(spark: SparkSession, d: str) -> DataFrame:
    """Focus country minus each peer per catalogue indicator."""
    return ins.compare_to_peers(_ranking_unordered(spark, d), FOCUS, PEERS)


def peer_comparison_all_indicators(spark: SparkSession, d: str) -> DataFrame:
    """Focus country minus each peer over every indicator of the full ranking."""
    return ins.compare_to_peers(_summary_all(spark, d), FOCUS, PEERS)


def region_growth_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per region and catalogue indicator: countries ranked and their median growth.

    Countries are matched to the country list by the name used in the data;
    aggregates and sub-national areas have no region and are left out. The
    median of percent growth is exact and computed per (region, indicator).
    """
    meta = read_table(spark, d, "country_meta").where(F.col("region").isNotNull())
    regions = meta.select(F.col("table_name").alias("country_name"), "region")
    joined = _ranking_unordered(spark, d).join(regions, "country_name")
    keys = ["region", "indicator_code"]
    counts = joined.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_series"))
    med = exact_median(joined, keys, "pct_growth", out="median_pct_growth", count_out="n_with_growth")
    return (
        counts.join(med, keys, "left")
        .select(
            *keys,
            "n_series",
            F.coalesce(F.col("n_with_growth"), F.lit(0)).cast("long").alias("n_with_growth"),
            "median_pct_growth",
        )
        .orderBy("indicator_code", "region")
    )


def label_from_series_meta(spark: SparkSession, d: str) -> DataFrame:
    """Full ranking labelled with indicator name and topic from the catalogue table."""
    meta = read_table(spark, d, "series_meta").select(
        F.col("series_code").alias("indicator_code"),
        strip_ws(F.col("indicator_name")).alias("series_name"),
        "topic",
    )
    return _summary_all(spark, d).join(meta, "indicator_code", "left").select(
        *EDUCATION.series, "pct_growth", "growth_rank", "series_name", "topic"
    )


def country_scorecard(spark: SparkSession, d: str) -> DataFrame:
    """Per country or area: how many indicators advance or decline, and its typical standing."""
    return ins.country_scorecard(_summary_all(spark, d))


# Observed values and releases ---------------------------------------------------


def indicator_comovement(spark: SparkSession, d: str) -> DataFrame:
    """Indicators that grow together across countries, as hints for recommendations."""
    return pr.rank_correlations(_summary_all(spark, d))


def similar_countries(spark: SparkSession, d: str) -> DataFrame:
    """The five countries most like each one across all indicators, as fitting peers for a comparison."""
    countries = read_table(spark, d, "country_meta").where("region is not null")
    names = countries.select(strip_ws(F.col("table_name")).alias("country_name")).distinct()
    return pr.similar_entities(ob.first_observed(_typed_wide(spark, d)), names)


def growth_spells(spark: SparkSession, d: str) -> DataFrame:
    """When each series stagnated, sped up or fell back, over observed years only."""
    return ob.growth_spells(ob.first_observed(_typed_wide(spark, d)))


def trend_ranking(spark: SparkSession, d: str) -> DataFrame:
    """Series ranked by their typical yearly change over observed years only."""
    return ob.trend_ranking(ob.first_observed(_typed_wide(spark, d)))


def subnational_disparity(spark: SparkSession, d: str) -> DataFrame:
    """How far a country's areas lie apart per indicator and year, beside the national figure."""
    cells = ob.first_observed(_typed_wide(spark, d), carry=["country_code"])
    return ob.subnational_disparity(cells, read_table(spark, d, "country_meta"))


def extract_feed_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Per indicator, how far extract and feed agree; cells that differ are written to a table."""
    extract = ob.first_observed(_typed_wide(spark, d), finite=False)
    feed = up.latest_wins(_typed_long(spark, d)).where("value is not null")
    matched = materialize(ob.match_cells(extract, feed), "matched-cells")
    differing = job_dir(spark, "extract_feed_reconciliation", d)
    matched.where("extract_value <> feed_value").write.mode("overwrite").parquet(differing)
    return ob.reconciliation(matched)


def cell_history(spark: SparkSession, d: str) -> DataFrame:
    """Every version of each cell of the feed with its time span, stored as a table."""
    dst = job_dir(spark, "cell_history", d)
    re.cell_history(_typed_long(spark, d)).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def rank_movement(spark: SparkSession, d: str, cutoff: datetime = EARLIER_RELEASE) -> DataFrame:
    """How growth ranks moved between the release before ``cutoff`` and the latest one."""
    return re.rank_movement(_typed_long(spark, d), cutoff)


def release_revision_report(spark: SparkSession, d: str) -> DataFrame:
    """What each monthly release added, delivered late, revised or repeated per indicator."""
    return rv.release_revisions(_typed_long(spark, d))


# Quality reports ---------------------------------------------------------------


def gap_fill_report(spark: SparkSession, d: str) -> DataFrame:
    """Cells observed, filled by each median step and dropped, per indicator and year."""
    return qa.gap_fill_report(_typed_rows(spark, d))


def entity_fill_report(spark: SparkSession, d: str) -> DataFrame:
    """Per country or area: cells observed, filled by each median step and dropped.

    Shows which entities' figures rest mostly on imputed values before their
    growth is read as real change.
    """
    return qa.gap_fill_report(_typed_rows(spark, d), EDUCATION, ["country_name"])


def series_fill_profile(spark: SparkSession, d: str) -> DataFrame:
    """Fill counts per series and whether its growth endpoints were observed."""
    return qa.series_fill_profile(_typed_rows(spark, d))


def cleaning_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Every unpivoted cell cleaning discards, with its reason, stored as a quarantine table."""
    rejects = qa.cleaning_rejects(wd.typed_rows(_wide(spark, d, order=True), texts=True))
    dst = job_dir(spark, "cleaning_rejects", d)
    rejects.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def indicator_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per indicator: reporting entities, values and the years they span."""
    return qa.coverage(_typed_wide(spark, d), "indicator_code", "country_name", "entities")


def entity_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per country or area: indicators reported, values and the years they span."""
    return qa.coverage(_typed_wide(spark, d), "country_name", "indicator_code", "indicators")


def approx_indicator_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per indicator: estimated reporting entities and exact value count."""
    return qa.coverage(_typed_wide(spark, d), "indicator_code", "country_name", "approx_entities", approx=True)


def duplicate_keys(spark: SparkSession, d: str) -> DataFrame:
    """Cells that occur more than once before deduplication, and whether they disagree."""
    return qa.duplicate_keys(_typed_wide(spark, d))


def value_parse_report(spark: SparkSession, d: str) -> DataFrame:
    """Per year column: null, token, number and junk cells of the raw extract."""
    return qa.value_parse_report(_wide(spark, d))


def unmapped_codes(spark: SparkSession, d: str) -> DataFrame:
    """Stored codes missing from the indicator catalogue, with trim and case hints."""
    return qa.unmapped_codes(_wide(spark, d), read_table(spark, d, "series_meta"))


# Order-table panels ---------------------------------------------------------


def _order_tables(spark: SparkSession, d: str):
    return tuple(read_table(spark, d, t) for t in ("orders", "customer", "nation"))


def nation_priority_panel(spark: SparkSession, d: str) -> DataFrame:
    """Masked yearly order value per nation and order priority."""
    return od.nation_priority_panel(*_order_tables(spark, d))


def nation_priority_growth(spark: SparkSession, d: str) -> DataFrame:
    """Within each order priority, which nations' yearly order value grew most."""
    return pp.panel_growth(nation_priority_panel(spark, d), od.NATION_PANEL)


def customer_priority_growth(spark: SparkSession, d: str) -> DataFrame:
    """Growth ranking with customers as entities: a sparse, median-filled panel."""
    return pp.panel_growth(od.customer_priority_panel(read_table(spark, d, "orders")), od.CUSTOMER_PANEL)


def priority_panel_fill_report(spark: SparkSession, d: str) -> DataFrame:
    """Fill counts of the nation-priority panel per priority and year."""
    return qa.gap_fill_report(nation_priority_panel(spark, d), od.NATION_PANEL)


# Synthetic panels -------------------------------------------------------------


def synthetic_panel(spark: SparkSession, d: str) -> DataFrame:
    """Seeded panel over the listed countries and the catalogue indicators."""
    return sy.synthetic_panel(
        read_table(spark, d, "country_meta"),
        read_table(spark, d, "series_meta"),
        SYNTHETIC_SEED,
        SYNTHETIC_YEARS,
    )


def mask_periods(spark: SparkSession, d: str) -> DataFrame:
    """The synthetic panel with 2012 blanked."""
    return sy.mask_periods(synthetic_panel(spark, d), MASKED_YEARS)


def synthetic_wide_panel(spark: SparkSession, d: str) -> DataFrame:
    """Generator job: masked synthetic panel laid out wide and written as CSV."""
    periods = list(range(SYNTHETIC_YEARS[0], SYNTHETIC_YEARS[1] + 1))
    wide = rs.pivot_periods(mask_periods(spark, d), ID_COLUMNS, "year", "value", periods)
    dst = job_dir(spark, "synthetic_wide_panel", d)
    cv.csv_sink(wide, dst, bom=False, single_file=True)
    schema = ", ".join([f"{c} string" for c in ID_COLUMNS] + [f"y{p} double" for p in periods])
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').schema(schema).csv(dst)


# Reports, text and generation ------------------------------------------------


def csv_sink(spark: SparkSession, d: str) -> DataFrame:
    """Ranked summary written as one CSV with a byte order mark, then read back."""
    dst = job_dir(spark, "csv_sink", d)
    cv.csv_sink(growth_ranking(spark, d), dst, bom=True)
    return cv.read_written(spark, dst, rp.SUMMARY_SCHEMA)


def growth_report_file(spark: SparkSession, d: str) -> DataFrame:
    """The growth report as one plain CSV file that other programs open by its path."""
    dst = f"{job_dir(spark, 'growth_report_file', d)}/dados_tratados.csv"
    cv.csv_file(rp.with_report_headers(growth_ranking(spark, d)), dst)
    return rp.read_report(spark, dst)


def growth_ranking_window(spark: SparkSession, d: str, start_year: int = 2005, end_year: int = 2015) -> DataFrame:
    """Growth of the catalogue's series between two chosen years, ranked within each indicator."""
    return gr.growth_between(select_indicators(spark, d), start_year, end_year)


def education_growth_report(spark: SparkSession, d: str) -> DataFrame:
    """End-to-end report from the wide extract, written as one CSV with a BOM."""
    dst = job_dir(spark, "education_growth_report", d)
    return rp.run_growth_report(spark, table_path(d, "indicator_wide"), dst)


def long_growth_report(spark: SparkSession, d: str) -> DataFrame:
    """End-to-end report from the long release feed."""
    dst = job_dir(spark, "long_growth_report", d)
    return rp.run_growth_report(spark, table_path(d, "indicator_long"), dst, show=False)


def render_context(spark: SparkSession, d: str) -> DataFrame:
    """One bounded text block of leading summary rows per catalogue indicator."""
    return ins.render_context(_ranking_unordered(spark, d))


def console_preview_block(spark: SparkSession, d: str) -> DataFrame:
    """The summary head as one console-style text block (first ten rows overall)."""
    return ins.console_block(_ranking_unordered(spark, d), 10)


def build_prompts(spark: SparkSession, d: str) -> DataFrame:
    """Each context paired with the latest system prompt version."""
    return ins.build_prompts(render_context(spark, d), read_table(spark, d, "prompt_versions"))


def peer_briefing_prompts(spark: SparkSession, d: str) -> DataFrame:
    """Prompts with the focus country beside its peers on every indicator, in blocks that fit the model."""
    briefing = ins.peer_briefing(_summary_all(spark, d), FOCUS, PEERS)
    prompts = ins.build_prompts(briefing, read_table(spark, d, "prompt_versions"), key="block")
    return prompts.select("block", "prompt_version", "system_prompt", "context")


def commentary_prompts(spark: SparkSession, d: str) -> DataFrame:
    """Prompt table job: one stored prompt per catalogue indicator, replaced each run."""
    dst = job_dir(spark, "commentary_prompts", d)
    return cm.write_prompt_table(spark, _ranking_unordered(spark, d), read_table(spark, d, "prompt_versions"), dst)


# Incremental and streaming ------------------------------------------------------


def release_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Monthly releases merged one by one into a keyed cell table; the latest load wins; resumable."""
    target = up.UpsertTarget(spark, job_dir(spark, "release_upsert", d))
    # The stored order names the file itself, so it still compares when files are added.
    feed = spread(read_table(spark, d, "indicator_long").select("*", parquet_order()))
    return up.merge_loads(feed, target)


def stream_clean_long_panel(spark: SparkSession, d: str) -> DataFrame:
    """The feed cleaned as a stream; settles to the batch cleaning."""
    return fd.stream_clean_long_panel(
        spark, table_path(d, "indicator_long"), job_dir(spark, "stream_clean_long_panel", d)
    ).select(*FEED)


def stream_series_endpoints(spark: SparkSession, d: str) -> DataFrame:
    """Series endpoints kept current as feed loads stream in, late rows included."""
    return fd.stream_series_endpoints(
        spark, table_path(d, "indicator_long"), job_dir(spark, "stream_series_endpoints", d)
    )
