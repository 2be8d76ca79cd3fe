"""Date handling for article timestamps, fixed two-day buckets and Portuguese month labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese three-letter month abbreviations, January to December, as the dashboard shows them.
MONTHS_PT = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

SEEN_PATTERN = "yyyyMMdd'T'HHmmss"


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def seen_timestamp(seendate: Column) -> Column:
    """The article time from the first 15 characters of ``seendate``; null when not a valid time."""
    return F.try_to_timestamp(F.substring(seendate, 1, 15), F.lit(SEEN_PATTERN))


def seen_day(seendate: Column, as_of: str | dt.date) -> Column:
    """Calendar day of the article; an unreadable ``seendate`` counts as the run date."""
    return F.coalesce(F.to_date(seen_timestamp(seendate)), F.lit(as_date(as_of)))


def _bucket_from_text(yyyymm: Column, dd: Column) -> Column:
    return F.concat(yyyymm, F.lpad((dd.cast("int") / 2).cast("int").cast("string"), 2, "0"))


def as_of_bucket(as_of: str | dt.date) -> str:
    d = as_date(as_of)
    return f"{d:%Y%m}{d.day // 2:02d}"


def day_bucket(seendate: Column, as_of: str | dt.date | Column) -> Column:
    """Fixed two-day bucket ``yyyyMM`` + ``dd div 2``: day 1 alone, then 2-3, 4-5 ... 30-31.

    Buckets never cross a month. When characters 7-8 of ``seendate`` are not two ASCII digits the
    bucket of the run date is used, which may be a column.
    """
    dd = F.substring(seendate, 7, 2)
    return F.when(
        dd.rlike("^[0-9]{2}$"), _bucket_from_text(F.substring(seendate, 1, 6), dd)
    ).otherwise(bucket_of_day(as_of) if isinstance(as_of, Column) else F.lit(as_of_bucket(as_of)))


def bucket_of_day(day: Column) -> Column:
    """The two-day bucket of a calendar date."""
    return F.concat(
        F.date_format(day, "yyyyMM"), F.lpad((F.dayofmonth(day) / 2).cast("int").cast("string"), 2, "0")
    )


def month_abbrev(day: Column) -> Column:
    """Portuguese abbreviation of the month of a date."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS_PT]), F.month(day))
