"""Relevance-grade parsing and the reasons a grade is unusable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable grade, once surrounding white space is removed: optional sign, digits
# with an optional decimal point and fraction, optional exponent.
GRADE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_grade(raw: Column | str) -> Column:
    """The raw grade without leading or trailing white space."""
    return F.regexp_replace(_col(raw), r"^\s+|\s+$", "")


def parse_grade(raw: Column | str) -> Column:
    """The grade as a double, or null when it does not parse.  No rounding, no range check."""
    text = trimmed_grade(raw)
    return F.when(text.rlike(GRADE_PATTERN), text.cast("double"))


def grade_problem(raw: Column | str) -> Column:
    """Why a grade is unusable: ``null``, ``empty``, ``malformed``; null when it parses."""
    raw = _col(raw)
    text = trimmed_grade(raw)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(~text.rlike(GRADE_PATTERN), F.lit("malformed"))
    )
