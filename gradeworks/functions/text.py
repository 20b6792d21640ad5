"""Text helpers: number printing, trimming and word capitalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (spaces, tabs,
# no-break spaces, line and paragraph separators, file separators).
_EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f\x85]+|[\s\x1c-\x1f\x85]+$"


def double_text(col: Column) -> Column:
    """Print a double in its shortest form with at least one decimal.

    80 -> '80.0', 2.675 -> '2.675', 1e7 -> '10000000.0'.  Between 1e-3 and
    1e7 Java's own text of a double is already that form; from 1e-4 and
    up to 1e16 the same digits are printed without an exponent; zero keeps
    its sign; NaN, infinities and other magnitudes use Java's notation.
    The expression stays small so that it compiles inside whole-stage code
    even when several columns are printed together.
    """
    magnitude = F.abs(col)
    java = col.cast("string")
    digits = F.regexp_replace(col.cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    java_form = ((magnitude >= F.lit(1e-3)) & (magnitude < F.lit(1e7))) | (magnitude == 0) \
        | (magnitude >= F.lit(1e16)) | (magnitude < F.lit(1e-4))
    return F.when(F.isnan(col), F.lit("NaN")).when(java_form, java).otherwise(plain)


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def title_words(col: Column) -> Column:
    """Capitalise each space-separated word, lower-case the rest, trim spaces.

    Only the space character separates words and only spaces are trimmed,
    so tabs survive, and a suffix such as 'MD' becomes 'Md'.
    """
    return F.trim(F.initcap(col))
