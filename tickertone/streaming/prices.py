"""Streaming jobs that compute daily bars and indicators from prices."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.dates import utc_date
from tickertone.operators.ema import IDLE_BARS
from tickertone.operators.indicators import DEFAULT_PERIODS, with_indicators
from tickertone.operators.prices import get_latest_bars, resample
from tickertone.operators.series import DAILY, INTRADAY
from tickertone.schemas import (
    BAR_VALUES,
    INDICATORS,
    INTRADAY_BARS,
    OHLCV,
    SYMBOL_DAY,
    to_ddl,
    double_fields,
)
from tickertone.sources.stored_tables import VISIBLE_COLUMN, AppendTable, KeyedTable
from tickertone.sources.tables import create_local_dataframe
from tickertone.sources.workspace import staged
from tickertone.streaming.job import StreamJob

DATED_INTRADAY_BARS = {**INTRADAY_BARS, "trade_date": "date"}
DAILY_BARS = {**SYMBOL_DAY, "bar_count": "bigint", **BAR_VALUES}
# ``reach`` is the earliest date that can contribute to a bar's indicator windows.
_RESUME_STATE_FIELDS = {IDLE_BARS: "bigint", "reach": "date"}
INDICATOR_STATE = {
    "bar_id": "bigint",
    **SYMBOL_DAY,
    **BAR_VALUES,
    **double_fields(INDICATORS),
    **_RESUME_STATE_FIELDS,
}
_LOOKBACK_BAR = {
    "trade_date": "date",
    **BAR_VALUES,
    "ema_10": "double",
    IDLE_BARS: "bigint",
}
LOOKBACK_STATE = {"symbol": "string", "tail": f"array<struct<{to_ddl(_LOOKBACK_BAR)}>>"}

# Compact often: nearly all lookback state changes in every batch, so older versions quickly become obsolete.
_LOOKBACK_BATCHES_PER_SNAPSHOT = 4


class DailyBars(StreamJob):
    """Maintains one bar per instrument and UTC day from a stream of ``intraday_bars``.

    A correction can invalidate a day's high or low, so intraday bars are retained and affected days are reaggregated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._deliveries = AppendTable(
            spark, f"{folder}/deliveries", DATED_INTRADAY_BARS, "trade_date"
        )
        self.days = KeyedTable(
            spark, f"{folder}/daily_bars", DAILY_BARS, DAILY.columns, "trade_date"
        )

    def apply(self, batch: DataFrame, version: int) -> DataFrame:
        new_bars = self._deliveries.write(
            batch.withColumn("trade_date", utc_date("bar_time")), version
        )
        affected_bars = self._deliveries.lookup(
            new_bars.select(*DAILY.columns), before=version + 1
        )
        daily_bars = resample(
            get_latest_bars(affected_bars, INTRADAY),
            INTRADAY,
            utc_date("bar_time").alias("trade_date"),
        )
        return self.days.write(daily_bars, version)

    def result(self) -> DataFrame:
        return self.days.read()


class LiveIndicators(StreamJob):
    """Maintains the bars that have all six indicators, from a stream of ``price_bars``.

    Each instrument's last 19 bars and their EMA state are kept as lookback state, so new days need no scan of stored
    bars, even after a long gap. A late or corrected bar restates its instrument from that date on; only days from the
    earliest ``reach`` of the restated bars onwards are read, and older rows are left unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bars = KeyedTable(
            spark, f"{folder}/indicators", INDICATOR_STATE, DAILY.columns, "trade_date"
        )
        self._tails = KeyedTable(spark, f"{folder}/tails", LOOKBACK_STATE, ["symbol"])
        self._tails.batches_per_snapshot = min(
            self._tails.batches_per_snapshot, _LOOKBACK_BATCHES_PER_SNAPSHOT
        )

    def apply(self, batch: DataFrame, version: int) -> DataFrame:
        input_columns = ["bar_id", *DAILY.columns, *OHLCV]
        with self._earlier_bars(batch, version) as stored_bars:
            lookback_bars = stored_bars.filter("stands").select(
                "symbol", *_LOOKBACK_BAR
            )
            input_bars = (
                stored_bars.filter("NOT stands")
                .select(*input_columns)
                .union(batch.select(*input_columns))
            )
            restated = with_indicators(
                get_latest_bars(input_bars, keep=["bar_id"]), lead_in=lookback_bars
            )
            written = self.bars.write(
                restated.withColumn(VISIBLE_COLUMN, DEFAULT_PERIODS.complete), version
            )

            newest_first = F.sort_array(
                F.collect_list(F.struct(*_LOOKBACK_BAR)), asc=False
            )
            bars_by_symbol = lookback_bars.union(
                written.select(*lookback_bars.columns)
            ).groupBy("symbol")
            self._tails.write(
                bars_by_symbol.agg(
                    F.slice(newest_first, 1, DEFAULT_PERIODS.look_back).alias("tail")
                ),
                version,
            )
        return written

    def result(self) -> DataFrame:
        return self.bars.read().drop("bar_id", *_RESUME_STATE_FIELDS)

    @contextmanager
    def _earlier_bars(self, batch: DataFrame, version: int) -> Iterator[DataFrame]:
        """Yield the stored bars the batch needs. ``stands`` is true for lookback bars and false for bars to restate."""
        if self._tails.is_new(version):
            yield create_local_dataframe(
                self.spark, [], {**INDICATOR_STATE, "stands": "boolean"}
            )
            return
        start_dates = batch.groupBy("symbol").agg(
            F.min("trade_date").alias("restate_from")
        )
        is_late = F.col("restate_from") <= F.col("tail")[0]["trade_date"]
        with staged(
            self._tails.resolve(
                self._tails.history(version).join(start_dates, "symbol")
            )
        ) as state:
            lookback_bars = state.filter(~is_late).select(
                "symbol", F.inline("tail"), F.lit(True).alias("stands")
            )
            with staged(
                self._bars_in_reach(
                    state.filter(is_late).select("symbol", "restate_from"), version
                )
            ) as reloaded_bars:
                yield reloaded_bars.unionByName(lookback_bars, allowMissingColumns=True)

    def _bars_in_reach(self, late_symbols: DataFrame, version: int) -> DataFrame:
        bars_to_restate = self.bars.history_since(late_symbols, "restate_from", version)
        lookback_starts = bars_to_restate.groupBy(*late_symbols.columns).agg(
            F.min("reach").alias("since")
        )
        bars = self.bars.resolve(
            self.bars.history_since(lookback_starts, "since", version)
        )
        return bars.select(
            "symbol",
            "bar_id",
            *_LOOKBACK_BAR,
            F.expr("trade_date < restate_from AS stands"),
        )
