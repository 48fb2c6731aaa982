"""Row limits for small DataFrames that jobs collect to the driver."""

from pyspark.sql import DataFrame, Row

CALENDAR_DAYS = 3_652_059
"""Number of days from year 1 through 9999, the maximum row count of a table with one row per date."""


class TooManyRowsError(ValueError):
    """Raised when a table exceeds its row limit."""

    def __init__(self, description: str, limit: int):
        super().__init__(f"expected at most {limit:,} {description}")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising an error instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(description, limit)
    return rows
