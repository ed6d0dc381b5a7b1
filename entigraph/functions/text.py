"""Column expressions for text: white space, slugs, cells and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topics that make an entity a risk target.
RISK_TOPICS = (
    "sanction",
    "sanction.linked",
    "debarment",
    "export.control",
    "crime",
    "crime.fin",
    "poi",
    "role.pep",
    "role.rca",
    "corp.disqual",
    "role.oligarch",
)


def squash(c: Column) -> Column:
    """Collapse every run of white space (Unicode-aware) to one space and trim."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def slug(c: Column) -> Column:
    """Lower-case, runs of characters other than a-z and 0-9 become one '_', no edge '_'."""
    s = F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def sha1_hex(*parts: Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 bytes of the parts joined with no separator."""
    return F.sha1(F.concat_ws("", *parts).cast("binary"))


def utc_text(ts: Column) -> Column:
    """A timestamp as UTC text YYYY-MM-DDTHH:MM:SS, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")


def cell(values: Column) -> Column:
    """Join a set of strings into one export cell.

    Values are trimmed, empty ones dropped, ';' inside a value becomes ',', then the
    distinct values are sorted and joined by ';'.  An empty set gives ''.
    """
    cleaned = F.transform(values, lambda v: F.regexp_replace(F.trim(v), ";", ","))
    kept = F.filter(cleaned, lambda v: v.isNotNull() & (v != ""))
    return F.coalesce(F.array_join(F.array_sort(F.array_distinct(kept)), ";"), F.lit(""))


def sorted_set(c: Column) -> Column:
    """collect_set of a column, sorted, as an aggregate expression."""
    return F.array_sort(F.collect_set(c))
