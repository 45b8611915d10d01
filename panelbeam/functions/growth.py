"""Growth and labelling expressions over first and last values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelbeam.functions.numbers import nan_to_null


def absolute_growth(first: Column, last: Column) -> Column:
    """Last value minus first value."""
    return last - first


def percent_growth(first: Column, last: Column, null_infinite: bool = False) -> Column:
    """Total change in percent: ``(last - first) / first * 100``, in that order.

    Not annualised; the denominator keeps its sign, so -10 to -5 gives -50.
    A zero baseline gives null (``try_divide``), and a NaN that infinite input
    produces is null. With ``null_infinite`` an infinite result is null too.
    """
    pct = nan_to_null(F.try_divide(last - first, first) * F.lit(100.0))
    if null_infinite:
        pct = F.when(F.abs(pct) != F.lit(float("inf")), pct)
    return pct


def label_of(code: Column, catalogue: Mapping[str, str]) -> Column:
    """Catalogue label of a code, matched exactly; unknown codes give null."""
    if not catalogue:
        return F.lit(None).cast("string")
    pairs = [F.lit(x) for kv in catalogue.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), code)


def growth_class(pct: Column, flat: float = 1.0, fast: float = 5.0) -> Column:
    """Label percent growth: declining, stagnant, growing or accelerated.

    ``declining`` below ``-flat``; ``stagnant`` within ``±flat`` inclusive;
    ``accelerated`` from ``fast`` up; ``growing`` in between; null stays null.
    """
    return (
        F.when(pct.isNull(), F.lit(None).cast("string"))
        .when(pct < -flat, "declining")
        .when(pct <= flat, "stagnant")
        .when(pct >= fast, "accelerated")
        .otherwise("growing")
    )
