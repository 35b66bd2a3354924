"""Parsing of the store's free-text release dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# '9 Dec, 2020' and 'Dec 9, 2020'; any run of white space stands for each space.
_DAY_FIRST = r"(?U)\A([0-9]{1,2})\s+([A-Za-z]{3}),\s+([0-9]{4})\z"
_MONTH_FIRST = r"(?U)\A([A-Za-z]{3})\s+([0-9]{1,2}),\s+([0-9]{4})\z"


def _build(day: Column, mon: Column, year: Column) -> Column:
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    number = F.array_position(months, F.lower(mon))
    text = F.concat_ws("-", year, number.cast("string"), day)
    # try_to_date is NULL for impossible days such as 31 Feb, and for an unknown month (position 0).
    return F.when(number > 0, F.try_to_date(text, "y-M-d"))


def parse_release_date(text: Column) -> Column:
    """'D Mon, YYYY', else 'Mon D, YYYY', else NULL."""
    day_first = _build(
        F.regexp_extract(text, _DAY_FIRST, 1), F.regexp_extract(text, _DAY_FIRST, 2), F.regexp_extract(text, _DAY_FIRST, 3)
    )
    month_first = _build(
        F.regexp_extract(text, _MONTH_FIRST, 2), F.regexp_extract(text, _MONTH_FIRST, 1), F.regexp_extract(text, _MONTH_FIRST, 3)
    )
    return F.when(text.rlike(_DAY_FIRST), day_first).when(text.rlike(_MONTH_FIRST), month_first).cast("date")
