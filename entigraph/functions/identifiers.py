"""Identifier formats with check digits, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def imo_parts(value: Column) -> tuple[Column, Column]:
    """(valid, normalised) for an IMO ship number.

    White space removed and upper-cased, an optional 'IMO' prefix, then seven digits;
    the first six weighted 7..2 sum to a number whose last digit is the seventh.
    """
    v = F.upper(F.regexp_replace(value, r"(?U)\s+", ""))
    digits = F.regexp_extract(v, r"^(?:IMO)?([0-9]{7})$", 1)
    weighted = F.aggregate(
        F.sequence(F.lit(1), F.lit(6)),
        F.lit(0),
        lambda acc, i: acc + F.substr(digits, i, F.lit(1)).cast("int") * (F.lit(8) - i),
    )
    ok = (digits != "") & ((weighted % 10) == F.substr(digits, F.lit(7), F.lit(1)).cast("int"))
    return F.coalesce(ok, F.lit(False)), F.concat(F.lit("IMO"), digits)


def isin_parts(value: Column) -> tuple[Column, Column]:
    """(valid, normalised) for an ISIN: two letters, nine letters or digits, a check digit.

    Letters become 10..35 and the Luhn check runs over the resulting digit string.
    """
    v = F.upper(value)
    shape = F.regexp_like(v, F.lit(r"^[A-Z]{2}[A-Z0-9]{9}[0-9]$"))
    chars = F.split(v, "")
    as_digits = F.array_join(
        F.transform(
            chars,
            lambda c: F.when(F.regexp_like(c, F.lit("^[A-Z]$")), (F.ascii(c) - 55).cast("string")).otherwise(c),
        ),
        "",
    )
    ok = F.when(shape, F.call_function("luhn_check", as_digits)).otherwise(F.lit(False))
    return F.coalesce(ok, F.lit(False)), v
