"""Scalar column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and all of them are safe under ANSI mode: text that does not
parse becomes null instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import EXPORT_DATE_FORMAT

# Optional sign, digits, then an optional dot with more digits; group 1 is the
# integer part.  Exported ids such as "20904.0" and quantities such as "6.9"
# keep their integer part; "1e3", "bad" or ".5" do not match.
INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?$"


# What a double can look like, and a little more: signs, digits, exponents, hexadecimal
# numbers, type letters and the names of special values.
NUMBER_TEXT = (
    r"(?i)^[\x00-\x20]*[+-]?([0-9.]+(e[+-]?[0-9]+)?[df]?|0x[0-9a-f.]+p[+-]?[0-9]+[df]?|nan|inf|infinity)[\x00-\x20]*$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str = EXPORT_DATE_FORMAT) -> Column:
    """Strictly parse text with ``fmt`` into a zoneless timestamp; anything
    else (junk, impossible dates, trailing seconds, other layouts) becomes
    null.  Like every stored timestamp it is UTC wall time without a zone.

    Text that fails in the parser costs many times what a date does, so text without
    the separators of a plain format does not get there."""
    text = _col(c)
    parsed = F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
    if set("'[") & set(fmt):
        return parsed
    for separator in sorted(set("-/:") & set(fmt)):
        parsed = F.when(text.contains(separator), parsed)
    return parsed


def integer_part(c: Column | str, type_name: str = "int") -> Column:
    """Integer part of space-trimmed numeric text, as ``type_name``.

    Null when the text is not a plain decimal number or the value overflows.
    """
    # Text that does not match gives '', which no number type takes.
    return F.regexp_extract(F.trim(_col(c)), INTEGER_TEXT, 1).try_cast(type_name)


def round_price(c: Column | str) -> Column:
    """Price text as a double, rounded half-up to two places.

    Spark rounds a double through its shortest decimal text, so 1.005 becomes
    1.01.  Text that is not a number becomes null; NaN and infinity pass
    through and are removed by :func:`is_valid_price`.
    """
    return F.round(_col(c).try_cast("double"), 2)


def is_valid_price(c: Column | str) -> Column:
    """Positive and finite.  NaN compares above every number in Spark, so the
    upper bound also removes it."""
    p = _col(c)
    return (p > 0) & (p < F.lit(float("inf")))


def as_number(c: Column | str) -> Column:
    """Space-trimmed text read as a double; null when it is not numeric."""
    return F.trim(_col(c)).try_cast("double")


def is_number(c: Column | str) -> Column:
    """Whether space-trimmed text reads as a double, for columns of any text: what does
    not look like a number is told by its form, as failed casts are slow."""
    text = F.trim(_col(c))
    return text.rlike(NUMBER_TEXT) & text.try_cast("double").isNotNull()


def normalize_country(c: Column | str) -> Column:
    """Trim spaces, then upper-case, so ' france' and 'FRANCE' group together."""
    return F.upper(F.trim(_col(c)))


def trim_text(c: Column | str) -> Column:
    """Trim spaces and keep case; blank text becomes '' rather than null."""
    return F.trim(_col(c))


def is_cancellation(c: Column | str) -> Column:
    """Invoice numbers starting with an upper-case C are cancellations."""
    return _col(c).startswith("C")


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price as an exact decimal(12,2), null on overflow.

    The price goes through its two-place decimal first, so 6 x 2.55 is 15.30
    and not 15.299999999999999.
    """
    q = _col(quantity).try_cast("decimal(10,0)")
    p = _col(unit_price).try_cast("decimal(20,2)")
    return (q * p).try_cast("decimal(12,2)")


def month_text(ts: Column | str) -> Column:
    """yyyy-MM month of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def ascending_nulls_last(*cols: Column | str) -> Column:
    """A struct whose natural order is ascending by ``cols`` with nulls last.

    Each value is preceded by its null flag (false sorts before true), so
    ``min`` over the struct picks the first row of that order.  Used as an
    aggregation key, it lets Spark combine rows map-side before a shuffle.
    """
    fields: list[Column] = []
    for i, c in enumerate(cols):
        col = _col(c)
        fields.append(col.isNull().alias(f"n{i}"))
        fields.append(col.alias(f"v{i}"))
    return F.struct(*fields)


def wall_time(at: _dt.datetime | None) -> Column:
    """A zoneless timestamp literal.  It is passed as text, since Spark reads a
    Python datetime in the time zone of the machine that runs the script."""
    return F.lit(None if at is None else at.isoformat(sep=" ")).cast("timestamp_ntz")
