"""Date text as ISO prefixes (YYYY, YYYY-MM, YYYY-MM-DD), as column expressions.

Dates stay text because their precision is data: '1975' is not '1975-01-01'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# German month names and the English abbreviations they are translated to.
GERMAN_MONTHS = {
    "Januar": "Jan",
    "Februar": "Feb",
    "März": "Mar",
    "April": "Apr",
    "Mai": "May",
    "Juni": "Jun",
    "Juli": "Jul",
    "August": "Aug",
    "September": "Sep",
    "Oktober": "Oct",
    "November": "Nov",
    "Dezember": "Dec",
}

# Day zero of spreadsheet date serials.
SERIAL_EPOCH = "1899-12-30"


def translate_months(v: Column) -> Column:
    for de, en in GERMAN_MONTHS.items():
        v = F.regexp_replace(v, de, en)
    return v


def _fmt(v: Column, shape: str, pattern: str) -> Column:
    parsed = F.try_to_date(v, pattern)
    return F.when(F.regexp_like(v, F.lit(shape)), F.date_format(parsed, "yyyy-MM-dd"))


def parse_date(v: Column) -> Column:
    """First format that fits a trimmed text, or null.

    Tried in order: YYYY-MM-DD, YYYY-MM and YYYY at their own precision; DD/MM/YYYY;
    D. Mon YYYY (German month names translated first); DD.MM.YYYY; a spreadsheet
    serial from 4,000 to 100,000.  Impossible dates fail their format.
    """
    t = translate_months(v)
    iso_day = F.when(
        F.regexp_like(t, F.lit(r"^\d{4}-\d{2}-\d{2}$")) & F.try_to_date(t, "yyyy-MM-dd").isNotNull(), t
    )
    iso_month = F.when(
        F.regexp_like(t, F.lit(r"^\d{4}-(0[1-9]|1[0-2])$")), t
    )
    iso_year = F.when(F.regexp_like(t, F.lit(r"^\d{4}$")), t)
    slash = _fmt(t, r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy")
    dotted_name = _fmt(t, r"^\d{1,2}\. [A-Za-z]{3} \d{4}$", "d. MMM yyyy")
    dotted = _fmt(t, r"^\d{1,2}\.\d{1,2}\.\d{4}$", "d.M.yyyy")
    serial_n = F.when(F.regexp_like(t, F.lit(r"^\d{1,6}$")), t.cast("int"))
    serial = F.when(
        serial_n.between(4000, 100000),
        F.date_format(F.date_add(F.to_date(F.lit(SERIAL_EPOCH)), serial_n), "yyyy-MM-dd"),
    )
    return F.coalesce(iso_day, iso_month, iso_year, slash, dotted_name, dotted, serial)


def years_in(v: Column) -> Column:
    """Distinct four-digit numbers from 1800 to 2100 in a text (array, in text order)."""
    found = F.regexp_extract_all(v, F.lit(r"(?<![0-9])([0-9]{4})(?![0-9])"), 1)
    return F.array_distinct(F.filter(found, lambda y: y.cast("int").between(1800, 2100)))


def parse_dates(v: Column) -> Column:
    """All date values of a trimmed text: one parsed date, else the years it names (maybe none)."""
    one = parse_date(v)
    return F.when(one.isNotNull(), F.array(one)).otherwise(years_in(v))


def iso_prefix(v: Column) -> Column:
    """Leading YYYY, YYYY-MM or YYYY-MM-DD of a text, or null (a time part is cut off)."""
    p = F.regexp_extract(v, r"^(\d{4}(?:-\d{2}(?:-\d{2})?)?)", 1)
    return F.when(p != "", p)
