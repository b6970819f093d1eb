"""Text cleaning and number extraction used on page text and free-text listing fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gearlake.schemas import MONEY

# Full-width digits U+FF10..U+FF19 and their ASCII counterparts, in the same order.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(s) -> Column:
    """Collapse runs of any Unicode whitespace to one space, trim; empty becomes NULL."""
    collapsed = F.regexp_replace(_col(s), r"(?U)[\s\x1c-\x1f]+", " ")
    return F.nullif(F.trim(collapsed), F.lit(""))


def fullwidth_to_ascii(s) -> Column:
    return F.translate(_col(s), FULLWIDTH_DIGITS, ASCII_DIGITS)


def amount(s) -> Column:
    """First run of digits and commas with an optional fraction, commas dropped, as decimal(12,2).

    Full-width digits count as digits. A run of commas alone (as in ``Sale, $5``) has no digits and
    gives NULL.
    """
    run = F.regexp_replace(F.regexp_extract(fullwidth_to_ascii(s), r"([0-9,]+(?:\.[0-9]+)?)", 1), ",", "")
    return F.when(run.rlike(r"^[0-9]"), run.try_cast(MONEY))


def percent(s) -> Column:
    """Integer written as ``(NN %)``."""
    p = F.regexp_extract(fullwidth_to_ascii(s), r"\(([0-9]+)\s*%\)", 1)
    return F.when(p != "", p.try_cast("int"))


def first_int(s) -> Column:
    """First run of digits as int (so ``1,234 reviews`` gives 1)."""
    d = F.regexp_extract(_col(s), r"([0-9]+)", 1)
    return F.when(d != "", d.try_cast("int"))


def digits_only(s) -> Column:
    """The text as int only when it consists of ASCII digits alone."""
    c = _col(s)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def strip_label(s, label: str) -> Column:
    """Remove a leading ``label:`` and trim; may leave an empty string."""
    return F.trim(F.regexp_replace(_col(s), r"^\s*" + label.replace(".", r"\.") + r"\s*:?", ""))


def name_country(s) -> tuple[Column, Column]:
    """Split ``NAME (COUNTRY)...`` into trimmed name and country; both NULL without parentheses."""
    c = _col(s)
    has = c.rlike(r"^[^(]*\([^)]*\)")
    name = F.trim(F.regexp_extract(c, r"^([^(]*)\(", 1))
    country = F.trim(F.regexp_extract(c, r"^[^(]*\(([^)]*)\)", 1))
    return F.when(has, name), F.when(has, country)


def ref_from_url(href) -> Column:
    """Listing reference of a link: the last path segment after trailing slashes are removed."""
    return F.substring_index(F.regexp_replace(_col(href), r"/+$", ""), "/", -1)


def nullif_dash(s) -> Column:
    """A value of exactly ``-`` is a placeholder for 'no value'."""
    return F.nullif(_col(s), F.lit("-"))


def tokens(s) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits, as an array."""
    lowered = F.lower(F.coalesce(_col(s), F.lit("")))
    spaced = F.regexp_replace(lowered, r"[^\p{L}\p{Nd}]+", " ")
    return F.filter(F.split(F.trim(spaced), " "), lambda t: t != "")
