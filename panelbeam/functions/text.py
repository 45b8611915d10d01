"""Text expressions: missing-value tokens and Unicode white-space trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that the extract's CSV convention reads as missing, in the
# order pandas lists its default NA values (the empty string first).
NULL_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters that Python's str.strip() removes: ASCII controls \t to \r,
# the separators U+001C to U+001F, space, U+0085, no-break space and the
# Unicode space separators, line and paragraph separators. Java's \s is
# narrower, so the class is spelled out.
_WS = (
    r"\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_OUTER_WS = f"^[{_WS}]+|[{_WS}]+$"


def is_null_token(c: Column) -> Column:
    """True when the text is missing or exactly one of ``NULL_TOKENS``."""
    return c.isNull() | c.isin(*NULL_TOKENS)


def null_tokens_to_null(c: Column) -> Column:
    """The text itself, or null when it is a missing-value token."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(c, _OUTER_WS, "")


def clean_id(c: Column, null_text: str | None = None) -> Column:
    """Normalise an id column: tokens become missing, then outer space is removed.

    With ``null_text`` a missing id becomes that text instead; ``"nan"``
    gives what pandas' ``astype(str)`` does to a missing value, so such rows
    are kept under the name "nan".
    """
    text = null_tokens_to_null(c.cast("string"))
    if null_text is not None:
        text = F.coalesce(text, F.lit(null_text))
    return strip_ws(text)
