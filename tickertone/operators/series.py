"""Time series definitions: the partition keys that identify a series and the time column that orders it."""

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Series:
    """Window specifications for time series with one row per key and time.

    A window processes each series in a single task. This is safe for deduplicated daily data, because the
    number of dates bounds the partition size even for hot keys. Higher-frequency series are split into
    time slices first; see ``operators.long_series``.
    """

    keys: tuple[str, ...]
    time: str

    @property
    def columns(self) -> list[str]:
        return [*self.keys, self.time]

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.time)

    @property
    def backwards(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(F.desc(self.time))

    @property
    def so_far(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def earlier(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, -1)

    def trailing(self, num_rows: int) -> WindowSpec:
        return self.window.rowsBetween(1 - num_rows, Window.currentRow)

    def previous(self, column: Column | str) -> Column:
        return F.lag(column).over(self.window)

    def next(self, column: Column | str) -> Column:
        return F.lead(column).over(self.window)

    def split_by(self, key: str) -> "Series":
        return Series((*self.keys, key), self.time)


DAILY = Series(("symbol",), "trade_date")
WEEKLY = Series(("symbol",), "week_start")
INTRADAY = Series(("symbol",), "bar_time")
NEWS = Series(("symbol",), "news_date")
DAILY_BY_MODEL = Series(("model_name", "symbol"), "trade_date")
