"""Calendar helpers as DataFrame operators: timestamps from date parts, serial days, quarter shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptrace.functions.timefns import add_quarters, from_date_hour, from_date_interval, from_excel_serial


def date_hour_stamps(df: DataFrame, day: str, hour: str, out: str = "stamp") -> DataFrame:
    """Add ``out`` = ``day`` plus a 1-based hour column (hour 1 is midnight); rows whose hour is not numeric are dropped."""
    return df.withColumn(out, from_date_hour(day, hour)).where(F.col(out).isNotNull())


def quarter_hour_stamps(df: DataFrame, day: str, hour: str, minute: str | None = None,
                        quarter: str | None = None, out: str = "stamp") -> DataFrame:
    """Add ``out`` = ``day`` + hour + minute, or + (1-based fifteen-minute interval − 1) × 15 minutes."""
    return df.withColumn(out, from_date_interval(day, hour, minute=minute, quarter=quarter))


def excel_serial_dates(df: DataFrame, serial: str, out: str = "stamp") -> DataFrame:
    """Add ``out`` = spreadsheet serial day number as a timestamp cut to the second."""
    return df.withColumn(out, from_excel_serial(serial))


def shift_quarters(df: DataFrame, year: str, quarter: str, n: str, out_year: str = "shifted_year",
                   out_quarter: str = "shifted_quarter") -> DataFrame:
    """Add the (year, quarter) reached by moving ``n`` quarters from (``year``, ``quarter``)."""
    y, q = add_quarters(year, quarter, n)
    return df.withColumn(out_year, y).withColumn(out_quarter, q)
