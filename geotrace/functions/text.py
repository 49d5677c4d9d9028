"""Text predicates and repairs used when reading raw dumps.

Patterns end in ``\\z``: ``$`` would also accept a line break at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
DECIMAL_REGEX = "^" + DECIMAL + r"\z"
# A plain integer: optional sign and digits.
INTEGER_REGEX = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(text) -> Column:
    """True when the text is a plain decimal number."""
    return F.coalesce(_col(text).rlike(DECIMAL_REGEX), F.lit(False))


def decimal_or_null(text) -> Column:
    """The number a decimal text spells, or null for anything else (including
    numbers too large for a double)."""
    t = _col(text)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_REGEX) & (F.abs(value) < float("inf")), value)


def integer_or_null(text, spark_type: str) -> Column:
    """The integer an integer text spells, or null if it does not read or overflows."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_REGEX), t.try_cast(spark_type))


def text_or_null(text) -> Column:
    """The text verbatim, with empty text as null."""
    t = _col(text)
    return F.when(F.length(t) > 0, t)


def cut_at_comma(text) -> Column:
    """The text before its first comma, or the whole text if it has none."""
    return F.substring_index(_col(text), ",", 1)
