"""Parsing raw text fields into typed values.

Every parser is a native Spark expression (regular-expression guards plus
``try_`` casts), so cleaning stays inside whole-stage code generation and
never raises on bad input under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number with an optional sign: "12", "-3", "4.5", ".5", "3.".
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

#: Accepted date layouts: (guard pattern, Spark datetime pattern).
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
)


#: The same with days written first, as some partners do.
DATE_LAYOUTS_DAY_FIRST = (*DATE_LAYOUTS, (r"^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$", "dd.MM.yyyy"))


def _text(c: Column | str) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c)


def parse_date(c: Column | str, layouts=DATE_LAYOUTS) -> Column:
    """Trimmed text in one of ``layouts`` as a date, else null.

    A time of day is dropped; impossible days such as 2023-02-30 give null.
    """
    t = _text(c)
    parsed = [F.when(t.rlike(guard), F.try_to_timestamp(t, F.lit(fmt)))
              for guard, fmt in layouts]
    return F.coalesce(*parsed).cast("date")


def is_plain_decimal(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number (null stays false)."""
    return F.coalesce(_text(c).rlike(PLAIN_DECIMAL), F.lit(False))


def parse_decimal(c: Column | str) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else null."""
    t = _text(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_count(c: Column | str) -> Column:
    """A count: a plain decimal truncated toward zero; anything else gives 0.

    The digits before the point are read as they stand, so large counts keep every digit.
    """
    t = _text(c)
    whole = F.regexp_extract(t, r"^[+-]?[0-9]*", 0)
    return F.coalesce(F.when(t.rlike(PLAIN_DECIMAL), whole.try_cast("long")), F.lit(0).cast("long"))


def parse_price(c: Column | str) -> Column:
    """A price: a plain decimal number; anything else gives 0.0."""
    return F.coalesce(parse_decimal(c), F.lit(0.0))


def is_flag_text(c: Column | str) -> Column:
    """True when the text reads as a flag: a plain number, or true/false in any case."""
    t = F.lower(_text(c))
    return F.coalesce(t.rlike(PLAIN_DECIMAL) | t.isin("true", "false"), F.lit(False))


def parse_flag(c: Column | str) -> Column:
    """A 0/1 flag: a number truncated to an integer, true/false in any case as 1/0, else 0."""
    t = F.lower(_text(c))
    number = parse_decimal(t).try_cast("int")
    boolean = F.when(t == "true", F.lit(1)).when(t == "false", F.lit(0))
    return F.coalesce(number, boolean, F.lit(0)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
