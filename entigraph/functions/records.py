"""Comparing nested JSON whatever the order of its keys and lists.

Spark has no such comparison, so it runs as an Arrow-batched pandas UDF.  The module is pickled by
value, so executors need no installed copy of the package.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _ordered(value: object) -> object:
    if isinstance(value, dict):
        return {k: _ordered(value[k]) for k in sorted(value)}
    if isinstance(value, list):
        return sorted((_ordered(v) for v in value), key=lambda v: json.dumps(v))
    return value


def canonical(text: str | None) -> str | None:
    """JSON text with sorted keys and lists; text that is no JSON stays as it is."""
    try:
        return None if text is None else json.dumps(_ordered(json.loads(text)))
    except ValueError:
        return text


def _canonical_series(texts: pd.Series) -> pd.Series:
    return texts.map(canonical, na_action="ignore")


canonical_json = F.pandas_udf(_canonical_series, T.StringType())
