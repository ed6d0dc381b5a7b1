"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kept_shares(rows: DataFrame, most: int, by: str) -> dict:
    """For each value of ``by``, the share of its rows that leaves about ``most``."""
    counts = rows.where(F.col(by).isNotNull()).groupBy(by).count().collect()
    return {r[by]: min(1.0, most / r["count"]) for r in counts}


def bounded_sample(rows: DataFrame, id_col: str, most: int, by: str, shares: dict | None = None) -> DataFrame:
    """About ``most`` rows for each value of ``by`` (all, if fewer), chosen by a hash of the ID.

    The choice depends on the row alone, so a task that runs again picks the same rows.  ``shares``
    are the ``kept_shares``, if they are known already.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), id_col), 1) / float(2**63)
    share = F.lit(0.0)
    for value, kept in (kept_shares(rows, most, by) if shares is None else shares).items():
        share = F.when(F.col(by) == value, kept).otherwise(share)
    return rows.where(place < share)
