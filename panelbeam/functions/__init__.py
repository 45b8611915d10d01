"""Column expressions used by the panel operators; all run in the JVM."""

from panelbeam.functions.growth import absolute_growth, growth_class, label_of, percent_growth
from panelbeam.functions.numbers import (
    NUMBER_PATTERN,
    is_number_text,
    nan_to_null,
    parse_number,
    truncate_period,
)
from panelbeam.functions.text import NULL_TOKENS, clean_id, is_null_token, null_tokens_to_null, strip_ws

__all__ = [
    "NULL_TOKENS",
    "NUMBER_PATTERN",
    "absolute_growth",
    "clean_id",
    "growth_class",
    "is_null_token",
    "is_number_text",
    "label_of",
    "nan_to_null",
    "null_tokens_to_null",
    "parse_number",
    "percent_growth",
    "strip_ws",
    "truncate_period",
]
