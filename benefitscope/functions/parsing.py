"""Column expressions that type the extract's text fields.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen and
never raise on bad input: a value that does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from benefitscope.config import DATE_FORMATS

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing spaces removed."""
    return F.trim(col_(c))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, NULL when empty."""
    t = trimmed(c)
    return F.when(t != "", t)


def int_text(c: str | Column, type_: str = "int") -> Column:
    """The integer written in the text (optionally signed digits, padding ignored).

    Anything else -- decimals, grouping commas, words, out-of-range values -- is NULL.
    """
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_))


def is_bad_number(c: str | Column) -> Column:
    """True when a present, non-blank value is not an optionally signed digit string."""
    t = trimmed(c)
    return (t != "") & ~t.rlike(INTEGER_TEXT)


def date_text(c: str | Column) -> Column:
    """A date written yyyy-MM-dd, dd-MM-yyyy or dd/MM/yyyy; anything else is NULL."""
    t = trimmed(c)
    return F.coalesce(*[F.when(t.rlike(rx), F.try_to_date(t, fmt)) for rx, fmt in DATE_FORMATS])


def known_date(c: str | Column) -> Column:
    """A date as in `date_text`; 1900-01-01 stands for an unknown one and gives NULL."""
    return F.nullif(date_text(c), F.lit("1900-01-01").cast("date"))


def iso_date_text(c: str | Column) -> Column:
    """A date written yyyy-MM-dd only."""
    rx, fmt = DATE_FORMATS[0]
    t = trimmed(c)
    return F.when(t.rlike(rx), F.try_to_date(t, fmt))


def decimal_text(c: str | Column, precision: int, scale: int) -> Column:
    """A plain decimal number in the text, rounded half up to `scale` places."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.try_cast(f"decimal({precision},{scale})"))


def whole_number_text(c: str | Column, type_: str = "int") -> Column:
    """An integer that may be written with a zero fraction ('31611.0')."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast(type_))


def percent_text(c: str | Column) -> Column:
    """The integer before a trailing '%' ('45%' gives 45); NULL when blank or malformed."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[0-9]+ *%?$"), F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("smallint"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
