"""Date expressions. Business dates are in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, trunc


def utc_date_sql(column: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp. A plain cast would use the session time zone."""
    return f"date_from_unix_date(cast(floor(unix_seconds({column}) / 86400) AS int))"


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(utc_date_sql(column))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of its month, which is cheaper to group by than a formatted string."""
    return trunc(date_col, "month")


def year_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")
