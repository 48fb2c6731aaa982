"""Collect a table's distinct dates. Their cardinality is bounded by the calendar, regardless of table size."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.limits import CALENDAR_DAYS, collect_bounded


def count_rows_per_date(df: DataFrame) -> dict[date, int]:
    """Return the row count for each ``trade_date``, in date order."""
    counts_df = df.filter(F.isnotnull("trade_date")).groupBy("trade_date").count()
    return dict(sorted(collect_bounded(counts_df, CALENDAR_DAYS, "dates")))


def get_distinct_dates(df: DataFrame) -> list[date]:
    return list(count_rows_per_date(df))
