"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from gearlake.functions.text import (
    amount, clean_text, digits_only, first_int, fullwidth_to_ascii, name_country, nullif_dash, percent,
    ref_from_url, strip_label, tokens,
)
from gearlake.functions.values import (
    iso_text, money, source_key, to_int, utc_date,
)

__all__ = ["amount", "clean_text", "digits_only", "first_int", "fullwidth_to_ascii", "name_country", "nullif_dash",
           "percent", "ref_from_url", "strip_label", "tokens", "iso_text", "money", "source_key", "to_int",
           "utc_date"]
