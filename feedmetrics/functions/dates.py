"""Calendar bucketing for DATE and TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(timestamp_col: str) -> Column:
    """Return the month of a date or timestamp as YYYYMM, or 0 for null."""
    return F.coalesce(F.year(timestamp_col) * 100 + F.month(timestamp_col), F.lit(0))


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. `date_trunc` would apply the session time zone."""
    midnight = F.col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp_col))


def days_since(timestamp_col: str, start_date_col: str) -> Column:
    """Return the number of calendar days from a start date to a TIMESTAMP_NTZ."""
    return F.date_diff(F.col(timestamp_col).cast("date"), start_date_col)
