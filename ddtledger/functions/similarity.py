"""The Ratcliff/Obershelp similarity ratio of two strings, as an Arrow-batched UDF.

This module is shipped to Python workers by value, so executors need nothing installed
beyond PySpark and pandas to score plates.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def matched_characters(a: str, b: str) -> int:
    """Characters matched by the Ratcliff/Obershelp rule: take the longest common
    contiguous block (earliest in ``a``, then earliest in ``b`` on ties), count it, and
    repeat on the pieces to its left and to its right."""
    total = 0
    pending = [(0, len(a), 0, len(b))]
    while pending:
        alo, ahi, blo, bhi = pending.pop()
        best_i, best_j, best_k = alo, blo, 0
        for i in range(alo, ahi):
            for j in range(blo, bhi):
                k = 0
                while i + k < ahi and j + k < bhi and a[i + k] == b[j + k]:
                    k += 1
                if k > best_k:
                    best_i, best_j, best_k = i, j, k
        if best_k:
            total += best_k
            pending.append((alo, best_i, blo, best_j))
            pending.append((best_i + best_k, ahi, best_j + best_k, bhi))
    return total


def similarity(a: str, b: str) -> float:
    """2 * matched characters / total length; 1.0 for two empty strings."""
    size = len(a) + len(b)
    return 2.0 * matched_characters(a, b) / size if size else 1.0


def _score_batch(known: pd.Series, observed: pd.Series) -> pd.Series:
    return pd.Series([similarity(k, o) for k, o in zip(known, observed)], dtype="float64")


cloudpickle.register_pickle_by_value(sys.modules[__name__])

similarity_udf = F.pandas_udf(_score_batch, T.DoubleType())
