"""Two-step fill and keep-first on the wide layout, where a row holds all periods of a series.

A wide row has few values, many gaps and long ids, so cells cost far more to
exchange than rows. The operators here keep the values of a row together as one
array and turn them into cells last:

1. Series that occur on one row take their median from that row. The few that
   repeat are found by a count of keys; their medians and first rows are one small table.
2. Cross-section medians read the stored rows twice and exchange counts only
   (``order_stats.narrowed_median``).
3. Keep-first drops whole rows, as all cells of a row share its place in file order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbeam.functions.numbers import parse_number
from panelbeam.functions.text import clean_id
from panelbeam.operators.joins import lookup_join
from panelbeam.operators.order_stats import exact_median, narrowed_median
from panelbeam.operators.reshape import VALUES, WidePanel, period_columns, period_of
from panelbeam.session import materialize
from panelbeam.sources.tables import ORDER_COL
from panelbeam.spec import ID_COLUMNS

TEXTS = "_texts"
# Most indicators whose medians of all periods are broadcast.
DONOR_ROWS = 50_000


def can_stay_wide(raw: DataFrame) -> bool:
    """True for a wide extract with a file order and no period twice."""
    periods = [period_of(c) for c in period_columns(raw)]
    return bool(periods) and len(set(periods)) == len(periods) and {ORDER_COL, *ID_COLUMNS} <= set(raw.columns)


def typed_rows(
    raw: DataFrame, null_text: str | None = None, codes: Iterable[str] | None = None, texts: bool = False
) -> WidePanel:
    """Wide extract with cleaned ids and parsed values, stored; rows without a name or code are kept.

    ``texts`` also keeps the cells as stored, in ``_texts``.
    """
    columns = sorted(period_columns(raw), key=period_of)
    ids = raw.select(
        *[clean_id(F.col(c), null_text).alias(c) for c in ID_COLUMNS],
        ORDER_COL,
        F.array(*[F.col(f"`{c}`").cast("string") for c in columns]).alias(TEXTS),
    )
    if codes is not None:
        ids = ids.where(F.col("indicator_code").isin(*list(codes)))
    parsed = ids.withColumn(VALUES, F.transform(TEXTS, lambda t: F.when(t.isNotNull(), parse_number(t))))
    stored = materialize(parsed if texts else parsed.drop(TEXTS), "rows")
    return WidePanel(stored, tuple(period_of(c) for c in columns))


def keyed(panel: WidePanel) -> WidePanel:
    """The rows that have both a name and a code."""
    s = panel.spec
    return panel.where(F.col(s.entity).isNotNull() & F.col(s.indicator).isNotNull())


def _row_median() -> Column:
    """Median of a row's own values; null without values or between opposite infinities."""
    ordered = F.sort_array(F.array_compact(VALUES))
    low = F.get(ordered, F.expr(f"cast((size(array_compact({VALUES})) - 1) div 2 as int)"))
    high = F.get(ordered, F.expr(f"cast(size(array_compact({VALUES})) div 2 as int)"))
    return F.when(low == high, low).otherwise(F.nullif(F.lit(0.5) * low + F.lit(0.5) * high, F.lit(float("nan"))))


def _repeated(panel: WidePanel) -> DataFrame:
    """Series on several rows: their first row by file order and their median over all of them."""
    s = panel.spec
    counts = panel.rows.groupBy(*s.series).agg(F.count(F.lit(1)).alias("_n"), F.min(ORDER_COL).alias("_first"))
    several = materialize(counts.where("_n > 1").drop("_n"), "repeated")
    rows = lookup_join(panel.rows, several.select(*s.series), s.series, "left_semi")
    values = replace(panel, rows=rows).cells(*s.series).where(F.col(s.value).isNotNull())
    medians = exact_median(values, s.series, s.value, out="_shared").drop("n_values")
    return materialize(several.join(medians, s.series, "left"), "repeated-medians")


def fill_from_series(panel: WidePanel) -> WidePanel:
    """Step A on rows that have a name, a code and a file order; the rows and their medians are stored.

    ``_observed`` keeps the values from before, and ``_kept`` is true on the first row of each series.
    """
    joined = lookup_join(panel.rows, _repeated(panel), panel.spec.series)
    alone = F.col("_first").isNull()
    median = F.when(alone, _row_median()).otherwise(F.col("_shared"))
    rows = joined.withColumns({"_kept": alone | (F.col("_first") == F.col(ORDER_COL)), "_median": median})
    # Stored without the filled values, which take as much room as the observed ones and follow from the median.
    stored = materialize(rows.drop("_first", "_shared"), "series-medians").withColumn("_observed", F.col(VALUES))
    filled = F.transform(VALUES, lambda v: F.coalesce(v, F.col("_median")))
    return replace(panel, rows=stored.withColumn(VALUES, filled).drop("_median"))


def cross_section_medians(panel: WidePanel) -> DataFrame:
    """(indicator, period, n_values, median) of a stored panel, for groups with a value."""
    s = panel.spec
    return narrowed_median(panel.cells(s.indicator), s.cross_section, s.value)


def fill_from_cross_sections(panel: WidePanel) -> WidePanel:
    """Step B on a stored panel; ``_before`` keeps the values from before."""
    s = panel.spec
    at = [F.max(F.when(F.col(s.period) == p, F.col("median"))) for p in panel.periods]
    donors = materialize(cross_section_medians(panel).groupBy(s.indicator).agg(F.array(*at).alias("_cross")), "donors")
    rows = lookup_join(panel.rows, donors, [s.indicator], max_rows=DONOR_ROWS).withColumn("_before", F.col(VALUES))
    fill = F.transform(VALUES, lambda v, i: F.coalesce(v, F.get(F.col("_cross"), i)))
    gaps = F.exists(VALUES, lambda v: v.isNull())
    return replace(panel, rows=rows.withColumn(VALUES, F.when(gaps, fill).otherwise(F.col(VALUES))).drop("_cross"))


def fill_both(panel: WidePanel) -> WidePanel:
    """Step A, then step B; all rows stay, and what neither could fill is null."""
    return fill_from_cross_sections(fill_from_series(panel))


def fill_counts(filled: WidePanel, keys: Sequence[str]) -> DataFrame:
    """Cells of a ``fill_both`` result that were observed, filled by either step or not at all, per ``keys``."""
    s = filled.spec
    how = F.transform(
        VALUES,
        lambda v, i: F.when(F.get("_observed", i).isNotNull(), 0)
        .when(F.get("_before", i).isNotNull(), 1)
        .when(v.isNotNull(), 2)
        .otherwise(3),
    )
    ids = [k for k in keys if k != s.period]
    cells = replace(filled, rows=filled.rows.select(*ids, how.alias(VALUES))).cells(*ids)
    names = ("observed", "filled_series", "filled_cross", "dropped")
    return cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cells"), *[F.count_if(F.col(s.value) == i).alias(n) for i, n in enumerate(names)]
    )
