"""Column expressions for the text conventions of the catalogue's loaders.

All helpers return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation and never round-trip through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set Java's String.trim removes.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"

# A finite decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Inside a bytes literal: one escape, a run of plain text, or a backslash that escapes nothing.
_ESCAPED_PIECE = r"""\\x[0-9a-fA-F]{2}|\\[\\'"nrt]|[^\\]+|\\"""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Remove leading and trailing characters U+0000-U+0020 (Spark's trim only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after stripping U+0000-U+0020; never NULL."""
    return F.coalesce(strip_control(c) == F.lit(""), F.lit(True))


def blank_to_null(c: Column | str) -> Column:
    """The value unchanged, or NULL when it is blank."""
    col = _col(c)
    return F.when(is_blank(col), F.lit(None).cast("string")).otherwise(col)


def trimmed_or_null(c: Column | str) -> Column:
    """The value stripped of U+0000-U+0020 at both ends, or NULL when nothing is left."""
    return F.nullif(strip_control(c), F.lit(""))


def is_bytes_literal(c: Column | str) -> Column:
    """True for text written as a Python bytes literal, ``b'...'`` or ``b"..."``, of 3+ characters."""
    col = _col(c)
    single = col.startswith("b'") & col.endswith("'")
    double = col.startswith('b"') & col.endswith('"')
    return F.coalesce((F.length(col) >= 3) & (single | double), F.lit(False))


def unwrap_bytes_literal(c: Column | str) -> Column:
    """Drop the ``b'`` prefix and closing quote of a bytes literal; escapes such as \\xc3 stay as text.

    Other values are unchanged; a blank result becomes NULL.
    """
    col = _col(c)
    inner = F.substring(col, F.lit(3), F.length(col) - F.lit(3))
    unwrapped = F.when(is_bytes_literal(col), inner).otherwise(col)
    return F.when(is_blank(unwrapped), F.lit(None).cast("string")).otherwise(unwrapped)


def readable_text(c: Column | str) -> Column:
    """The text that a bytes literal stands for, decoded as UTF-8; invalid bytes become U+FFFD.

    ``\\xNN`` is one byte, ``\\\\ \\' \\" \\n \\r \\t`` are the usual characters, all else stands for
    itself. Other values are unchanged; a blank result becomes NULL.
    """
    col = _col(c)
    inner = F.substring(col, F.lit(3), F.length(col) - F.lit(3))

    def as_hex(piece: Column) -> Column:
        code = F.substring(piece, 2, 1)
        escaped = F.when(code == "n", "0A").when(code == "r", "0D").when(code == "t", "09").otherwise(F.hex(code))
        return (
            F.when(~piece.startswith("\\") | (F.length(piece) == 1), F.hex(piece))
            .when(code == "x", F.substring(piece, 3, 2))
            .otherwise(escaped)
        )

    pieces = F.regexp_extract_all(inner, F.lit(_ESCAPED_PIECE), F.lit(0))
    decoded = F.make_valid_utf8(F.unhex(F.array_join(F.transform(pieces, as_hex), "")).cast("string"))
    return blank_to_null(F.when(is_bytes_literal(col), decoded).otherwise(col))


def space_tokens(c: Column | str) -> Column:
    """Split on U+0020 and drop empty tokens; order, repeats and case are kept, NULL stays NULL."""
    return F.array_remove(F.split(_col(c), " "), "")


def is_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number (no ``nan``/``inf`` words)."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))
