"""Text cleaning columns: Unicode trim, blank tests, case normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0 "
    "           "
    "    　"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (Spark's trim keeps tabs and NBSP)."""
    return F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after trimming Unicode white space."""
    c = col_of(c)
    return c.isNull() | (trim_ws(c) == F.lit(""))


def not_blank(c: Column | str) -> Column:
    c = col_of(c)
    return c.isNotNull() & (trim_ws(c) != F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Blank text becomes NULL; other values stay exactly as they are (untrimmed)."""
    c = col_of(c)
    return F.when(not_blank(c), c)


def normalize_lower(c: Column | str) -> Column:
    return F.lower(trim_ws(c))


def normalize_upper(c: Column | str) -> Column:
    return F.upper(trim_ws(c))
