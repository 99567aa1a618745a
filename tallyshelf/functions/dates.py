"""Expressions for parsing unvalidated date strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string, returning null if it is not a valid date."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_year_month(text: Column) -> Column:
    """Extract ``YYYY-MM`` from a date string, returning null if it is not a valid date."""
    return F.when(parse_date(text).isNotNull(), F.substring(text, 1, 7))
