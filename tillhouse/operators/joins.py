"""Joins against small derived tables, broadcast only behind a size check.

Many jobs join the invoice lines with a table that has one row per file, per
customer or per product.  Such a side is small compared with the lines but
still grows with the data, so it is broadcast only after measuring it: up to
``max_rows`` and a number of bytes it is shipped to every task and the large side is not shuffled;
beyond that the join falls back to a shuffle join, where adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows and bytes up to which a derived side is broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 256 << 20


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes: the
    lengths of its texts and 16 bytes for any other value.  No more than
    ``max_rows + 1`` rows are measured."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    row = F.lit(16 * len(df.columns)).cast("bigint")
    for name in texts:
        row = row + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(row)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str] | Column,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with a derived table, broadcasting it when it is small."""
    if fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str], right_cols: list[str] | None = None) -> Column:
    """Join condition on ``cols`` where nulls match nulls."""
    right_cols = right_cols or cols
    cond = None
    for a, b in zip(cols, right_cols):
        c = left[a].eqNullSafe(right[b])
        cond = c if cond is None else cond & c
    return cond
