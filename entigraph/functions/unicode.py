"""Unicode normalisation, the one text step Spark has no built-in for.

It runs as an Arrow-batched pandas UDF whose input is null for pure-ASCII values
(already normalised), so Python only touches the rows that need it.  The module is
pickled by value, so executors need no installed copy of the package.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


_nfc = pandas_udf(_nfc_series, T.StringType())


def nfc(c: Column) -> Column:
    """Unicode NFC of a string column."""
    ascii_only = F.regexp_like(c, F.lit("^[\\x00-\\x7F]*$"))
    return F.coalesce(F.when(ascii_only, c), _nfc(F.when(~ascii_only, c)))


def _ascii_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode() if isinstance(v, str) else None)


_ascii = pandas_udf(_ascii_series, T.StringType())


def to_ascii(c: Column) -> Column:
    """A string column without accents; characters that have no ASCII form are left out."""
    plain = F.regexp_like(c, F.lit("^[\\x00-\\x7F]*$"))
    return F.coalesce(F.when(plain, c), _ascii(F.when(~plain, c)))
