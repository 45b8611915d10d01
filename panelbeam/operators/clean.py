"""Typing and filtering of raw panel rows: text, numbers, periods and codes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeam.functions.growth import label_of
from panelbeam.functions.numbers import parse_number, truncate_period
from panelbeam.functions.text import clean_id, is_null_token
from panelbeam.operators.reshape import unpivot_periods
from panelbeam.sources.tables import ORDER_COL
from panelbeam.spec import CATALOGUE, ID_COLUMNS


def coerce_numeric(df: DataFrame, cols: Sequence[str] = ("year", "value")) -> DataFrame:
    """Parse text columns as doubles; anything that is not a number becomes null."""
    return df.withColumns({c: parse_number(F.col(c)) for c in cols if c in df.columns})


def strip_text(df: DataFrame, cols: Sequence[str] = ID_COLUMNS, null_text: str | None = None) -> DataFrame:
    """Cast id columns to text, turn null tokens into null and trim Unicode space.

    Case and inner white space are kept; an id made only of white space
    becomes the empty string. With ``null_text`` a missing id becomes that
    text instead of null.
    """
    return df.withColumns({c: clean_id(F.col(c), null_text) for c in cols if c in df.columns})


def cast_period(df: DataFrame, col: str = "year") -> DataFrame:
    """Truncate a numeric period toward zero; infinite or out-of-range gives null."""
    return df.withColumn(col, truncate_period(F.col(col)))


def drop_empty_rows(df: DataFrame, ignore: Iterable[str] = (ORDER_COL,)) -> DataFrame:
    """Drop rows in which every column is null or a null token."""
    skip = set(ignore)
    cols = [c for c in df.columns if c not in skip]
    present = [~is_null_token(F.col(f"`{c}`").cast("string")) for c in cols]
    if not present:
        return df
    keep = present[0]
    for p in present[1:]:
        keep = keep | p
    return df.where(keep)


def drop_missing(df: DataFrame, cols: Sequence[str], tokens_missing: bool = False) -> DataFrame:
    """Drop rows missing any of ``cols``.

    With ``tokens_missing`` a null token counts as missing too (for raw text).
    """
    cond = None
    for c in cols:
        miss = is_null_token(F.col(c)) if tokens_missing else F.col(c).isNull()
        cond = miss if cond is None else (cond | miss)
    return df if cond is None else df.where(~cond)


def select_codes(df: DataFrame, codes: Iterable[str] | DataFrame = CATALOGUE, col: str = "indicator_code") -> DataFrame:
    """Keep rows whose code equals one of ``codes`` exactly (case-sensitive).

    ``codes`` may be a collection, planned as an ``IN`` filter that reaches
    the scan, or a one-column DataFrame, planned as a left semi join.
    """
    if isinstance(codes, DataFrame):
        key = codes.columns[0]
        return df.join(codes.select(F.col(key).alias(col)).distinct(), col, "left_semi")
    return df.where(F.col(col).isin(*list(codes)))


def label_codes(
    df: DataFrame,
    catalogue: Mapping[str, str] = CATALOGUE,
    col: str = "indicator_code",
    out: str = "indicator_label",
) -> DataFrame:
    """Add the catalogue label of each code; unknown codes and nulls get null."""
    return df.withColumn(out, label_of(F.col(col), catalogue))


def unpivot_typed(raw: DataFrame, null_text: str | None = None, codes: Iterable[str] | None = None) -> DataFrame:
    """Every cell of a wide extract as a typed row, missing ids included.

    Ids are cleaned (tokens to null, outer space trimmed), every period
    column becomes one row with ``year`` and the parsed ``value``, and free
    text columns are dropped. ``raw_value`` keeps the cell text as stored;
    ``_ord`` (file order) is carried when present. Ids are cleaned on the
    wide rows, before the unpivot multiplies them. With ``codes`` only rows
    whose cleaned indicator code is one of them are kept, also before the
    unpivot.
    """
    keep = [ORDER_COL] if ORDER_COL in raw.columns else []
    ids = raw.select(
        *[clean_id(F.col(c), null_text).alias(c) for c in ID_COLUMNS],
        *[F.col(f"`{c}`") for c in raw.columns if c not in ID_COLUMNS],
    )
    if codes is not None:
        ids = ids.where(F.col("indicator_code").isin(*list(codes)))
    long = unpivot_periods(ids, ID_COLUMNS, "year_text", "raw_value", keep=keep)
    return long.select(
        *ID_COLUMNS,
        F.col("year_text").cast("int").alias("year"),
        parse_number(F.col("raw_value")).alias("value"),
        "raw_value",
        *keep,
    )


def typed_wide_panel(raw: DataFrame, null_text: str | None = None, codes: Iterable[str] | None = None) -> DataFrame:
    """Typed long panel from a wide extract, before any fill.

    ``unpivot_typed`` without the rows whose name or code is missing. Null
    values and duplicate rows are kept.
    """
    typed = unpivot_typed(raw, null_text, codes)
    return typed.where(F.col("country_name").isNotNull() & F.col("indicator_code").isNotNull())


def typed_long_panel(raw: DataFrame, null_text: str | None = None, codes: Iterable[str] | None = None) -> DataFrame:
    """Typed long panel from the release feed, before any fill.

    ``year_text`` is parsed as a number and truncated toward zero, and
    ``value_text`` parsed as a number. Rows with a null name, code or year
    are dropped; null values, duplicates and the other columns are kept.
    With ``codes`` only rows whose cleaned indicator code is listed are kept.
    """
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in (*ID_COLUMNS, "year_text", "value_text")]
    typed = raw.select(
        *[clean_id(F.col(c), null_text).alias(c) for c in ID_COLUMNS],
        truncate_period(parse_number(F.col("year_text"))).alias("year"),
        parse_number(F.col("value_text")).alias("value"),
        *extra,
    )
    typed = typed.where(
        F.col("country_name").isNotNull() & F.col("indicator_code").isNotNull() & F.col("year").isNotNull()
    )
    return typed if codes is None else typed.where(F.col("indicator_code").isin(*list(codes)))
