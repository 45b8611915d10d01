"""Numeric expressions: the number grammar of the extract and period casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelbeam.functions.text import strip_ws

# A number is an optional sign, digits with at most one decimal point and an
# optional exponent, or a signed inf/infinity in any case. Java-only forms
# that a plain cast would accept (1d, 0x1p3, NaN) are rejected.
NUMBER_PATTERN = (
    r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
    r"|^[+-]?(?i:inf|infinity)$"
)


# Most numbers: nothing to trim, no exponent. One match of this saves the full grammar.
_PLAIN_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def is_number_text(c: Column) -> Column:
    """True when the text, trimmed of outer white space, is a number."""
    return F.coalesce(strip_ws(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: Column) -> Column:
    """Parse text as a double; anything that is not a number becomes null.

    Null tokens fail the grammar too, so the result is never NaN.
    """
    text = c.cast("string")
    t = strip_ws(text)
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double")).when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def truncate_period(c: Column) -> Column:
    """Truncate a numeric period toward zero; infinite or out-of-range gives null."""
    return c.cast("double").try_cast("int")


def nan_to_null(c: Column) -> Column:
    """Map a double NaN to null and keep every other value."""
    return F.nanvl(c, F.lit(None).cast("double"))
