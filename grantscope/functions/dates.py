"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_iso_date(text: Column) -> Column:
    """True for a valid calendar date written ``YYYY-MM-DD``, else false."""
    valid = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(
        text, "yyyy-MM-dd"
    ).isNotNull()
    return F.coalesce(valid, F.lit(False))


def year_of_iso_date(text: Column, default: int) -> Column:
    """Year of a valid ``YYYY-MM-DD`` calendar date, else ``default``."""
    return F.when(is_iso_date(text), F.substring(text, 1, 4).cast("smallint")).otherwise(
        F.lit(default).cast("smallint")
    )


def four_digit_year(text: Column) -> Column:
    """A year written as exactly four digits, else NULL."""
    return F.when(text.rlike(r"^[0-9]{4}\z"), text.cast("smallint"))
