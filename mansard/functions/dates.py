"""Column functions for parsing sale dates and extracting years from file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import datediff, substring, substring_index, when

# Matches the file name of a yearly sales extract. The only capture group is the year.
EXTRACT_FILENAME_PATTERN = r"dvf_paris_([0-9]{4})\.csv\.gz"


def to_day(c: Column) -> Column:
    """Parse a strict YYYY-MM-DD string. Return null unless it is a valid date in the years 1900 to 2199."""
    return when(
        c.rlike(r"\A(?:19|20|21)[0-9]{2}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date")
    )


def years_between(start: Column, end: Column) -> Column:
    """Return the fractional number of years between two dates, assuming 365.25 days per year."""
    return datediff(end, start) / 365.25


def base_name(c: Column) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(c, "/", -1)


def year_from_filename(c: Column) -> Column:
    """Extract the year from a yearly sales extract's file name, or return null if the name does not match."""
    year_str = substring(substring_index(c, "_", -1), 1, 4)
    return when(c.rlike(rf"\A{EXTRACT_FILENAME_PATTERN}\z"), year_str.try_cast("long"))
