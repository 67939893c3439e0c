"""Column expressions: casts, normalisation and ordering helpers."""

from tillhouse.functions.casts import (
    INTEGER_TEXT,
    as_number,
    ascending_nulls_last,
    integer_part,
    is_cancellation,
    is_number,
    is_valid_price,
    line_total,
    month_text,
    normalize_country,
    parse_timestamp,
    round_price,
    trim_text,
    wall_time,
)

__all__ = [
    "INTEGER_TEXT",
    "as_number",
    "ascending_nulls_last",
    "integer_part",
    "is_cancellation",
    "is_number",
    "is_valid_price",
    "line_total",
    "month_text",
    "normalize_country",
    "parse_timestamp",
    "round_price",
    "trim_text",
    "wall_time",
]
