"""Cleaning plans: raw extract or feed to a typed, filled, unique long panel."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeam.operators.clean import typed_long_panel, typed_wide_panel
from panelbeam.operators.impute import TwoStepFill
from panelbeam.operators.reshape import WidePanel, is_wide, rename_columns
from panelbeam.operators.wide import can_stay_wide, fill_both, keyed, typed_rows
from panelbeam.sources.tables import ORDER_COL
from panelbeam.spec import EDUCATION, ID_COLUMNS, PanelSpec


def clean_typed(
    typed: DataFrame,
    spec: PanelSpec = EDUCATION,
    order_by: str | None = ORDER_COL,
    track: str | None = None,
) -> DataFrame:
    """Fill, drop and deduplicate a typed panel.

    Step A and step B medians are computed over every typed row (duplicates
    and step-A fills count). Rows still null are dropped, and per cell the
    first row by ``order_by`` is kept. Keep-first runs before the fill here:
    a cell that stays null after both steps has no value in any of its rows,
    so the result is the same as filling every row first, while only the
    kept rows are joined to the medians.
    """
    typed = typed.drop("raw_value")
    fill = TwoStepFill(typed, spec, order_by)
    return fill.fill(fill.first_rows(), track).where(F.col(spec.value).isNotNull())


def _column_order(df: DataFrame, extra_last: bool = True) -> DataFrame:
    base = [*ID_COLUMNS, "year", "value"]
    rest = [c for c in df.columns if c not in base]
    return df.select(*base, *rest) if extra_last else df.select(*base)


def clean_wide_panel(raw: DataFrame, null_text: str | None = None, codes: Iterable[str] | None = None) -> DataFrame:
    """Wide extract to a clean long panel, one row per country, indicator and year.

    Null tokens become missing, ids are trimmed of Unicode white space (rows
    with a missing name or code are dropped unless ``null_text`` names a
    replacement such as ``"nan"``), every year column becomes a row with a
    parsed value, gaps are filled with the two-step median, unfillable cells
    are dropped and the first row per cell in file order is kept. Pass the
    extract with its file-order column (``read_table(..., with_order=True)``).

    ``codes`` restricts cleaning to those indicator codes (compared after
    trimming). Every median and the keep-first step are grouped by indicator,
    so this equals cleaning everything and filtering afterwards, but the
    filter runs before the unpivot instead of after the stages.
    """
    if can_stay_wide(raw):
        return clean_wide_rows(raw, null_text, codes).long().select(*ID_COLUMNS, "year", "value")
    return _column_order(clean_typed(typed_wide_panel(raw, null_text, codes)))


def clean_wide_rows(raw: DataFrame, null_text: str | None = None, codes: Iterable[str] | None = None) -> WidePanel:
    """``clean_wide_panel`` with the periods of a series still on one row, for operators that work by series."""
    return fill_both(keyed(typed_rows(raw, null_text, codes))).where(F.col("_kept"))


def clean_long_panel(raw: DataFrame, null_text: str | None = None, codes: Iterable[str] | None = None) -> DataFrame:
    """Release feed to a clean long panel, keeping ``source`` and ``loaded_at``.

    As ``clean_wide_panel``, with the year parsed from ``year_text`` and
    truncated toward zero. First means file order, not load time, so a later
    revision of a cell counts in the medians but never replaces the first row.
    ``codes`` restricts cleaning to those indicator codes, as in
    ``clean_wide_panel``.
    """
    return _column_order(clean_typed(typed_long_panel(raw, null_text, codes)))


def clean_extract(raw: DataFrame, null_text: str | None = None, codes: Iterable[str] | None = None) -> DataFrame:
    """Clean either layout: source headers are renamed, wide input is unpivoted."""
    renamed = rename_columns(
        raw,
        {
            "Country Name": "country_name",
            "Country Code": "country_code",
            "Indicator Name": "indicator_name",
            "Indicator Code": "indicator_code",
            "Year": "year_text",
            "Value": "value_text",
        },
    )
    if is_wide(renamed):
        return clean_wide_panel(renamed, null_text, codes)
    return clean_long_panel(renamed, null_text, codes)


def clean_panel(
    df: DataFrame,
    spec: PanelSpec = EDUCATION,
    order_by: str | None = ORDER_COL,
    null_text: str | None = None,
) -> DataFrame:
    """Clean any panel: an extract in either layout, or a typed panel under ``spec``.

    Extracts (source headers, wide year columns or ``year_text``/``value_text``)
    go through ``clean_extract``. A panel that already has typed ``spec``
    columns is filled, dropped and deduplicated by ``order_by`` directly.
    """
    typed_cols = {spec.entity, spec.indicator, spec.period, spec.value}
    if typed_cols <= set(df.columns) and spec.value != "value_text":
        return clean_typed(df, spec, order_by)
    return clean_extract(df, null_text)
