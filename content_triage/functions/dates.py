"""Calendar days of free-text article dates and of image times.

Everything here is independent of the session time zone: days are counted
from the Unix epoch and times are instants at midnight UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of an article date: 'October 12, 2018', 'Oct 12, 2018'
# and '12-Oct-18' (two-digit years are 20YY). Month names are English and
# matched without regard to case.
ARTICLE_DATE_PATTERNS = ("MMMM d, yyyy", "MMM d, yyyy", "dd-MMM-yy")

_MICROS_PER_DAY = 86_400_000_000


def parse_article_date(value: Column) -> Column:
    """The DATE of an article's free-text date, NULL when it has none."""
    text = F.trim(value, F.lit(" "))
    return F.coalesce(*[F.try_to_date(text, p) for p in ARTICLE_DATE_PATTERNS])


def day_start_utc(day: Column) -> Column:
    """The instant of midnight UTC that starts ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86_400))


def utc_day(instant: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def pseudo_day(item: Column) -> Column:
    """A stand-in 'day' for items that carry no time: length modulo 364."""
    return (F.length(item) % F.lit(364)).cast("int")
