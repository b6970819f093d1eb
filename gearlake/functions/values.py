"""Typed values: money, integers, timestamps and the bronze source key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gearlake.schemas import MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(text) -> Column:
    """JSON number text (or numeric string) as decimal(12,2), rounded half up to cents; NULL if not numeric."""
    return _col(text).try_cast(MONEY)


def to_int(text) -> Column:
    """Whole-number text as int: a plain integer, or a JSON number with a zero fraction; NULL otherwise."""
    t = F.trim(_col(text))
    whole = F.regexp_extract(t, r"^(-?[0-9]+)(\.0*)?$", 1)
    return F.when(whole != "", whole.try_cast("int"))


def iso_text(ts) -> Column:
    """ISO-8601 text of a UTC timestamp, with the microsecond fraction omitted when it is zero."""
    full = F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def source_key(ref_no, url, scraped_at) -> Column:
    """SHA-256 hex of ``ref_no or ''`` | url | ISO scrape time: the content-independent bronze key."""
    return F.sha2(F.concat(F.coalesce(_col(ref_no), F.lit("")), F.lit("|"), _col(url), F.lit("|"),
                           iso_text(scraped_at)), 256)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC (the session zone is pinned to UTC)."""
    return F.to_date(_col(ts))
