"""Parse and bucket retail timestamps. They are timezone-naive and unaffected by the session time zone."""

import re
from collections import defaultdict
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import TIMESTAMP_TYPE

ISO_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MONTH_FIRST_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{2})\z"
)
# Additional opt-in date formats supported by `parse_timestamp`.
COMMON_DATE_FORMATS = (
    "M/D/YYYY H:MM:SS",
    "YYYY-MM-DDTHH:MM:SS",
    "M/D/YYYY",
    "YYYY-MM-DD",
)
# Maps each date format placeholder to its field name and the regex that matches it.
FORMAT_PLACEHOLDERS = {
    "YYYY": ("year", "((?!0000)[0-9]{4})"),
    ":MM": ("minute", ":([0-5][0-9])"),
    ":SS": ("second", ":([0-5][0-9])"),
    "MM": ("month", "([0-9]{2})"),
    "DD": ("day", "([0-9]{2})"),
    "HH": ("hour", "([0-9]{2})"),
    "M": ("month", "([0-9]{1,2})"),
    "D": ("day", "([0-9]{1,2})"),
    "H": ("hour", "([0-9]{1,2})"),
}


def parse_iso_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS`, returning null for other formats and invalid dates."""
    return F.when(text.rlike(ISO_PATTERN), text).try_cast(TIMESTAMP_TYPE)


def parse_export_timestamp(text: Column) -> Column:
    """Parse `M/D/YYYY H:MM` or `YYYY-MM-DD HH:MM:SS`, returning null on failure."""
    reordered = F.regexp_replace(text, MONTH_FIRST_PATTERN, "$3-$1-$2 $4")
    year_first = F.when(text.rlike(MONTH_FIRST_PATTERN), reordered).when(
        text.rlike(ISO_PATTERN), text
    )
    return year_first.try_cast(TIMESTAMP_TYPE)


def parse_timestamp(text: Column, date_format: str) -> Column:
    """Parse text in a format such as `D.M.YYYY HH:MM`, or return null. Date-only formats default to midnight."""
    parts = re.split(f"({'|'.join(FORMAT_PLACEHOLDERS)})", date_format)
    groups = {
        FORMAT_PLACEHOLDERS[part][0]: f"${index}"
        for index, part in enumerate(parts[1::2], start=1)
    }
    if not {"year", "month", "day"} <= groups.keys() or len(groups) < len(parts[1::2]):
        raise ValueError(
            f"The date form {date_format!r} needs a year, a month and a day, and no field twice."
        )
    pattern = "".join(
        FORMAT_PLACEHOLDERS[part][1] if part in FORMAT_PLACEHOLDERS else rf"\Q{part}\E"
        for part in parts
    )
    year_first = "{year}-{month}-{day} {hour}:{minute}:{second}".format_map(
        defaultdict(lambda: "00", groups)
    )
    return F.when(
        text.rlike(rf"\A{pattern}\z"),
        F.regexp_replace(text, rf"\A{pattern}\z", year_first),
    ).try_cast(TIMESTAMP_TYPE)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timezone-naive timestamp literal; a date is treated as midnight."""
    return F.lit(value.isoformat()).cast(TIMESTAMP_TYPE)


def month_offset_literal(start_date: date, months: int) -> Column:
    """Return a timestamp literal for midnight `months` calendar months after `start_date`."""
    return F.add_months(F.lit(start_date), months).cast(TIMESTAMP_TYPE)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS`, appending six fractional digits only if they are nonzero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        text.contains("."), F.rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    ).otherwise(text)


def to_calendar_date(column_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column_name).cast("date")


def month_start(column_name: str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the month label."""
    return F.trunc(to_calendar_date(column_name), "month")


def month_label(column_name: str) -> Column:
    """Format a timestamp or date column as `YYYY-MM`."""
    return F.substring(to_calendar_date(column_name).cast("string"), 1, 7)


def month_index(column_name: str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(column_name) * 12 + F.month(column_name) - 1
