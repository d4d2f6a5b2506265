"""Reusable column expressions (text cleaning, strict number parsing)."""

from cadence.functions.numeric import (
    finite_or_null,
    is_finite,
    parse_finite_double,
    parse_whole_int,
)
from cadence.functions.text import (
    DECIMAL_PATTERN,
    blank_to_null,
    is_blank,
    is_bytes_literal,
    is_decimal,
    readable_text,
    space_tokens,
    strip_control,
    trimmed_or_null,
    unwrap_bytes_literal,
)

__all__ = [
    "DECIMAL_PATTERN",
    "blank_to_null",
    "finite_or_null",
    "is_blank",
    "is_bytes_literal",
    "is_decimal",
    "is_finite",
    "parse_finite_double",
    "parse_whole_int",
    "readable_text",
    "space_tokens",
    "strip_control",
    "trimmed_or_null",
    "unwrap_bytes_literal",
]
