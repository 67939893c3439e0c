"""Embedding columns as matrices, and the rows that can be compared."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_comparable(column: str = "embedding") -> Column:
    """True for vectors with finite components that are not all zero; never null."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of a column as rows in double precision."""
    return np.stack(column.to_list()).astype(np.float64)
