"""Strict parsing of comma-separated number lines as column expressions.

All rules run inside the JVM as built-in expressions; no Python touches a row.

Point and adjacency lines follow the JVM's ``String.split(",")``: trailing
empty fields are dropped, then every field is trimmed of ASCII blanks.
Edge lines keep every field and turn a bad one into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from point and adjacency fields: space, tab, CR and LF.
FIELD_BLANKS = " \t\r\n"
# ASCII white space trimmed from edge fields: space, tab, LF, VT, FF and CR.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# A decimal integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with optional point and fraction
# (or a point and a fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_empty_fields(line: Column | str) -> Column:
    """The line without the commas that would only produce trailing empty
    fields ("1,2,," becomes "1,2"). A comma before a line break stays."""
    return F.regexp_replace(_col(line), r",+\z", "")


def trim_chars(field: Column | str, chars: str = FIELD_BLANKS) -> Column:
    return F.btrim(_col(field), F.lit(chars))


def strict_long(field: Column | str) -> Column:
    """A signed decimal integer that fits in 64 bits, else NULL.

    The pattern check comes first because Spark's cast also accepts forms
    such as ``1.0`` that are not integers here."""
    f = _col(field)
    return F.when(f.rlike(INTEGER_PATTERN), f.try_cast("bigint"))


def strict_double(field: Column | str) -> Column:
    """A decimal number as the nearest double, else NULL. Overflow such as
    ``1e400`` gives infinity; see :func:`is_finite`."""
    f = _col(field)
    return F.when(f.rlike(DECIMAL_PATTERN), f.try_cast("double"))


def is_finite(c: Column | str) -> Column:
    """True for a non-null, non-NaN, non-infinite double, else false. The
    plain conjunction lets Spark push ``IsNotNull`` into Parquet scans."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def point_fields(line: Column | str) -> tuple[Column, Column, Column]:
    """(x, y, valid) for an ``x,y`` line: at least two fields after dropping
    trailing empty ones, the first two finite decimal numbers, later fields
    ignored."""
    fields = F.split(drop_trailing_empty_fields(line), ",", -1)
    x = strict_double(trim_chars(F.get(fields, 0)))
    y = strict_double(trim_chars(F.get(fields, 1)))
    valid = (F.size(fields) >= 2) & is_finite(x) & is_finite(y)
    return x, y, F.coalesce(valid, F.lit(False))


def id_list(line: Column | str) -> tuple[Column, Column]:
    """(ids, valid) for an ``id,n1,n2,...`` line. ``ids`` holds every field as
    a long, head first; the line is valid when every field is a signed 64-bit
    decimal integer. An empty line has one empty field and is invalid."""
    fields = F.split(drop_trailing_empty_fields(line), ",", -1)
    ids = F.transform(fields, lambda f: strict_long(trim_chars(f)))
    valid = F.forall(ids, lambda v: v.isNotNull())
    return ids, F.coalesce(valid, F.lit(False))


def edge_fields(line: Column | str) -> tuple[Column, Column]:
    """(src, dst) of a ``src,dst`` line; a missing, empty or malformed field
    is NULL and fields after the second are ignored."""
    fields = F.split(_col(line), ",", -1)
    src = strict_long(trim_chars(F.get(fields, 0), ASCII_WHITESPACE))
    dst = strict_long(trim_chars(F.get(fields, 1), ASCII_WHITESPACE))
    return src, dst
