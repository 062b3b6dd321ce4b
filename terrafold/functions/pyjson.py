"""Ids hashed over Python-style JSON text (sorted keys, ASCII escapes, ``", "`` and ``": "``).

Stored label ids were computed over that exact text, which Spark's JSON writer
does not produce for non-ASCII values, so this one step runs as an
Arrow-batched pandas UDF over label rows.
"""

from __future__ import annotations

import hashlib
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def python_json_md5(row: dict) -> str:
    return hashlib.md5(json.dumps(row, sort_keys=True).encode("utf-8")).hexdigest()


@F.pandas_udf(T.StringType())
def _label_id(t: pd.Series, q: pd.Series, n: pd.Series, lang: pd.Series, label: pd.Series) -> pd.Series:
    def clean(v):
        return None if v is None or (isinstance(v, float) and v != v) else v

    return pd.Series(
        [
            python_json_md5({"type": clean(a), "question_name": clean(b), "name": clean(c),
                             "language": clean(d), "label": clean(e)})
            for a, b, c, d, e in zip(t, q, n, lang, label)
        ]
    )


@F.pandas_udf(T.StringType())
def _sorted_json(maps: pd.Series) -> pd.Series:
    def one(m):
        if m is None:
            return None
        d = dict(m) if not isinstance(m, dict) else m
        return json.dumps(d, sort_keys=True)

    return maps.map(one)


def sorted_json(col: Column) -> Column:
    """Python ``json.dumps(sort_keys=True)`` of a ``map<string,string>`` (the text behind content ids)."""
    return _sorted_json(col)


def label_id(*cols: str) -> Column:
    return _label_id(*[F.col(c) for c in cols])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
