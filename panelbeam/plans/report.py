"""The growth report: catalogue selection, ranked summary and its CSV file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeam.operators.clean import label_codes, select_codes
from panelbeam.operators.growth import growth_summary, preview
from panelbeam.plans.cleaning import clean_extract
from panelbeam.sources.csv import csv_scan, csv_sink, read_written
from panelbeam.sources.tables import spread, with_parquet_order
from panelbeam.spec import CATALOGUE, EDUCATION, REPORT_HEADERS

SUMMARY_SCHEMA = (
    "country_name string, indicator_code string, first_period int, last_period int, "
    "first_value double, last_value double, abs_growth double, pct_growth double, "
    "indicator_label string, growth_rank bigint"
)


def select_indicators(clean: DataFrame, catalogue: Mapping[str, str] = CATALOGUE) -> DataFrame:
    """Keep the catalogue's indicators and attach their friendly label.

    Every cleaning median is grouped by indicator, so filtering after cleaning
    equals cleaning only these codes; Catalyst pushes the ``IN`` filter below
    the median windows and joins.
    """
    return label_codes(select_codes(clean, list(catalogue)), catalogue)


def growth_ranking(clean: DataFrame, catalogue: Mapping[str, str] = CATALOGUE, ordered: bool = True) -> DataFrame:
    """Ranked growth summary of the catalogue's series.

    Ordered by indicator, rank (nulls last) and entity unless ``ordered`` is
    false, which skips the global sort for consumers that do not need it.
    """
    return growth_summary(select_codes(clean, list(catalogue)), EDUCATION, catalogue, ordered)


def with_report_headers(summary: DataFrame) -> DataFrame:
    """Rename summary columns to the report file's header."""
    return summary.withColumnsRenamed(REPORT_HEADERS)


def report_schema() -> str:
    """Schema of the report file under its own header."""
    out = SUMMARY_SCHEMA
    for ours, theirs in REPORT_HEADERS.items():
        out = out.replace(f"{ours} ", f"{theirs} ")
    return out


def read_extract(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read an extract with every column as text and its file order.

    CSV (by ``fmt`` or a ``.csv`` path) goes through ``csv_scan``, which
    rejects repeated headers; Parquet is read as stored. A missing path
    raises Spark's path-not-found error before anything is written.
    """
    kind = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if kind == "csv":
        return spread(csv_scan(spark, path, with_order=True))
    df = spark.read.parquet(path)
    if len(set(df.columns)) != len(df.columns):
        raise ValueError(f"repeated column names in {path}")
    non_text = [f.name for f in df.schema.fields if f.dataType.simpleString() != "string"]
    cols = [F.col(f"`{c}`").cast("string").alias(c) if c in non_text else F.col(f"`{c}`") for c in df.columns]
    return spread(with_parquet_order(df.select(*cols)))


def run_growth_report(
    spark: SparkSession,
    source: str,
    destination: str,
    catalogue: Mapping[str, str] = CATALOGUE,
    fmt: str | None = None,
    show: bool = True,
) -> DataFrame:
    """End-to-end report: extract to ranked summary, written as one CSV with a BOM.

    Reads the extract (wide or long), cleans it, keeps the catalogue's
    indicators, ranks growth and overwrites ``destination`` with the summary
    under the report header. Errors propagate: nothing reports success after
    a failure. Prints the first ten rows when ``show`` is set, and returns the
    written file read back, so later steps reuse it instead of recomputing.
    """
    raw = read_extract(spark, source, fmt)
    summary = growth_ranking(clean_extract(raw, codes=list(catalogue)), catalogue)
    csv_sink(with_report_headers(summary), destination, bom=True)
    written = read_report(spark, destination)
    if show:
        preview_rows = written.limit(10)
        preview_rows.show(10, truncate=False)
    return written


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file written by ``run_growth_report``."""
    return read_written(spark, path, report_schema())


def summary_preview(summary: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the ranked summary overall."""
    return preview(summary, n)


def run_pipeline(
    spark: SparkSession,
    source: str,
    destination: str,
    catalogue: Mapping[str, str] = CATALOGUE,
) -> DataFrame:
    """Scan, clean, select, rank and write: the whole report as one call."""
    return run_growth_report(spark, source, destination, catalogue)
