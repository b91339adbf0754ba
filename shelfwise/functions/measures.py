"""Row-level measures of stock and sales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: Column | str) -> Column:
    """A count with missing values read as 0."""
    return F.coalesce(_c(c), F.lit(0))


def revenue(units: Column | str = "units_sold", price: Column | str = "price") -> Column:
    """Units times price; null when either is null."""
    return _c(units) * _c(price)


def stockout_flag(units: Column | str = "units_sold",
                  stock: Column | str = "inventory_level") -> Column:
    """Demand exceeded the opening stock."""
    return _c(units) > _c(stock)


def empty_shelf_flag(stock: Column | str = "inventory_level") -> Column:
    """1 when the shelf held nothing (stock 0 or less), else 0; null stays null."""
    return (_c(stock) <= 0).cast("int")


def sell_through_rate(units: Column | str = "units_sold",
                      stock: Column | str = "inventory_level") -> Column:
    """units / (stock + units); null on a null input or a zero denominator."""
    u = _c(units).cast("double")
    return F.try_divide(u, _c(stock).cast("double") + u)


def calendar_fields(date: Column | str = "date") -> dict[str, Column]:
    """Year, month, day of month and full English weekday name of a date."""
    d = _c(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "weekday": F.date_format(d, "EEEE"),
    }


def day_number(date: Column | str = "date") -> Column:
    """Days since 1970-01-01, as used for trends and date statistics."""
    return F.unix_date(_c(date))
