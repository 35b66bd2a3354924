"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: tabs, newlines, no-break and ideographic spaces included.
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def strip_unicode(c: Column) -> Column:
    """Remove Unicode white space at both ends; inner white space is kept."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    """True for NULL or text that is empty after stripping Unicode white space."""
    return c.isNull() | (F.length(strip_unicode(c)) == 0)
