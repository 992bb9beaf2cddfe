"""Portal date parsing and calendar periods, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The portal's only date format, day first: '05-06-2025 9:00 PM'.
_PORTAL_TIMESTAMP_PATTERN = (
    r"^[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4} (?:0?[1-9]|1[0-2]):[0-5][0-9] [AP]M\z"
)


def portal_time(text: Column | str) -> Column:
    """Parse a portal date as ``TIMESTAMP_NTZ``; return null for other formats and invalid dates.

    The timestamp is built from its components because ``try_to_timestamp`` uses the session time
    zone, which would shift times that fall in a daylight-saving gap.
    """

    def extract_int(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    hour = extract_int(-8, 2) % 12 + F.when(
        F.endswith(text, F.lit("PM")), 12
    ).otherwise(0)
    timestamp = F.try_make_timestamp_ntz(
        years=extract_int(7, 4),
        months=extract_int(4, 2),
        days=extract_int(1, 2),
        hours=hour,
        mins=extract_int(-5, 2),
        secs=F.lit(0),
    )
    return F.when(F.rlike(text, F.lit(_PORTAL_TIMESTAMP_PATTERN)), timestamp)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def quarter_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar quarter."""
    return F.trunc(F.to_date(timestamp), "quarter")


def quarter_label(timestamp: Column | str) -> Column:
    """Format the timestamp's calendar quarter, e.g. '2025-Q3'."""
    date = F.to_date(timestamp)
    return F.concat(F.lpad(F.year(date), 4, "0"), F.lit("-Q"), F.quarter(date))


def month_number(date: Column | str) -> Column:
    """Return the months since year 0, so window range frames account for months with no data."""
    return F.year(date) * 12 + F.month(date)
