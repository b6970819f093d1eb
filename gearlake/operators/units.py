"""Free-text listing fields turned into numbers: mileage, engine size, registration date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First run of ASCII digits and commas with at most one point, containing at least one digit.
NUMBER_RUN = r"([0-9,]*[0-9][0-9,]*(?:\.[0-9,]*)?|[0-9,]*\.[0-9,]*[0-9][0-9,]*)"


def number_text(s: Column) -> Column:
    run = F.regexp_extract(s, NUMBER_RUN, 1)
    return F.when(run != "", F.regexp_replace(run, ",", ""))


def _number(s: Column) -> Column:
    return number_text(s).try_cast("decimal(30,6)")


def mileage_km(s: Column) -> Column:
    """Kilometres: the number, times 1.609344 when the text mentions miles ('mi'), rounded half up."""
    n = _number(s)
    km = F.when(F.lower(s).contains("mi"), n * F.lit(1.609344).cast("decimal(10,6)")).otherwise(n)
    return F.round(km, 0).try_cast("long")


def engine_cc(s: Column) -> Column:
    """Cubic centimetres: litres (an 'l' or 'L' right after the number) times 1000, else the number."""
    run = F.regexp_extract(s, NUMBER_RUN, 1)
    litres = F.regexp_extract(s, NUMBER_RUN + r"\s*[lL]", 1)
    n = _number(s)
    cc = F.when((litres != "") & (litres == run), n * 1000).otherwise(n)
    return F.round(cc, 0).try_cast("int")


def reg_year(s: Column) -> Column:
    t = F.trim(s)
    y = F.regexp_extract(t, r"^([0-9]{4})/[0-9]{1,2}$", 1)
    return F.when(y != "", y.try_cast("int"))


def reg_month(s: Column) -> Column:
    t = F.trim(s)
    m = F.regexp_extract(t, r"^[0-9]{4}/([0-9]{1,2})$", 1).try_cast("int")
    return F.when(m.between(1, 12), m)


def normalize_units(parts: DataFrame) -> DataFrame:
    """Numeric mileage (km), engine size (cc), registration year and month of each part snapshot."""
    return parts.select("ref_no", "scraped_at", mileage_km(F.col("mileage")).alias("mileage_km"),
                        engine_cc(F.col("engine_size")).alias("engine_cc"),
                        reg_year(F.col("reg_year_month")).alias("reg_year"),
                        reg_month(F.col("reg_year_month")).alias("reg_month"))
