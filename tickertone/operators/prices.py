"""Price bars: deduplication, range filters, vendor response flattening, resampling and data quality checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.aggregates import first_non_null, last_non_null
from tickertone.functions.dates import month_start
from tickertone.functions.numeric import finite
from tickertone.operators.calendar import get_distinct_dates
from tickertone.operators.indicators import simple_return
from tickertone.operators.latest import get_latest_rows
from tickertone.operators.series import DAILY, Series
from tickertone.schemas import OHLCV, PRICES, require_columns
from tickertone.sources.tables import create_local_dataframe

# The vendor's name for each of our bar columns.
VENDOR_FIELDS = dict(zip(OHLCV, ("Open", "High", "Low", "Close", "Volume")))


def with_finite_prices(bars: DataFrame) -> DataFrame:
    return bars.withColumns({name: finite(name) for name in PRICES})


def get_latest_bars(
    raw_bars: DataFrame, series: Series = DAILY, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the whole bar with the highest ``bar_id`` per series and time, with non-finite prices set to null."""
    require_columns(raw_bars, ["bar_id", *series.columns, *OHLCV, *keep], "price bars")
    return get_latest_rows(
        with_finite_prices(raw_bars), series.columns, "bar_id"
    ).select(*series.columns, *OHLCV, *keep)


def get_bars_between(
    raw_bars: DataFrame, start: date, end: date, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest daily bars in ``[start, end)``. The date and symbol filters are pushed down to the scan."""
    bars = get_latest_bars(raw_bars).filter(
        (F.col("trade_date") >= start) & (F.col("trade_date") < end)
    )
    return bars if symbols is None else bars.filter(F.col("symbol").isin(list(symbols)))


def get_news_spans(news: DataFrame) -> DataFrame:
    """Return each instrument's first and last news date."""
    require_columns(news, ["symbol", "news_date"], "news")
    return news.groupBy("symbol").agg(
        F.min("news_date").alias("news_start"), F.max("news_date").alias("news_end")
    )


def build_download_requests(news: DataFrame) -> DataFrame:
    """Return the date range to request from a price vendor per instrument, as ISO dates. The end date is exclusive."""
    return (
        get_news_spans(news)
        .filter(F.isnotnull("news_start"))
        .select(
            "symbol",
            F.date_format("news_start", "yyyy-MM-dd").alias("start_date"),
            F.date_format(F.date_add("news_end", 1), "yyyy-MM-dd").alias("end_date"),
        )
    )


def filter_to_news_span(bars: DataFrame, news: DataFrame) -> DataFrame:
    """Add each instrument's ``news_start`` and ``news_end`` and keep the bars within that inclusive range."""
    joined = bars.join(get_news_spans(news), "symbol")
    return joined.filter(
        F.col("trade_date").between(F.col("news_start"), F.col("news_end"))
    )


def extract_downloaded_bars(downloads: DataFrame) -> DataFrame:
    """Return one bar per accepted vendor response and date in the requested range, keeping the last one listed."""
    require_columns(
        downloads,
        ["download_id", "symbol", "start_date", "end_date", "headings", "bars"],
        "downloads",
    )
    positions = {
        f"{column}_at": F.array_position("headings.field_name", field).cast("int") - 1
        for column, field in VENDOR_FIELDS.items()
    }
    exploded = (
        downloads.filter(F.size(_missing_fields()) == 0)
        .withColumns(positions)
        .select("*", F.posexplode("bars").alias("listed_at", "bar"))
        .withColumn("trade_date", F.col("bar.trade_date"))
        .filter(
            (F.col("trade_date") >= F.col("start_date"))
            & (F.col("trade_date") < F.col("end_date"))
        )
    )
    ohlcv_cols = {
        column: finite(F.get("bar.cells", f"{column}_at")) for column in OHLCV
    }
    ohlcv_cols["volume"] = ohlcv_cols["volume"].try_cast("bigint")
    # Columns that are constant within a download go in the grouping key, leaving only fixed-width values to aggregate.
    keys = [
        "download_id",
        "trade_date",
        "symbol",
        *{"received_at"}.intersection(downloads.columns),
    ]
    flattened = exploded.withColumns(ohlcv_cols).select(*keys, "listed_at", *OHLCV)
    return get_latest_rows(flattened, keys, "listed_at").drop("listed_at")


def upsert_bars(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Keep the last bar received per instrument and day. Ties prefer a stored bar, then the highest ``download_id``."""
    merged = stored.unionByName(downloaded, allowMissingColumns=True).withColumn(
        "is_stored", F.isnull("download_id")
    )
    return get_latest_rows(
        merged, DAILY.columns, "received_at", "is_stored", "download_id"
    ).drop("is_stored")


def find_rejected_downloads(downloads: DataFrame) -> DataFrame:
    """Return the vendor responses that lack a required field, with their ``missing_fields``."""
    checked = downloads.select(
        "download_id", "symbol", _missing_fields().alias("missing_fields")
    )
    return checked.filter(F.size("missing_fields") > 0)


def _missing_fields() -> Column:
    required = F.lit(list(VENDOR_FIELDS.values()))
    return F.coalesce(F.array_except(required, "headings.field_name"), required)


def resample(bars: DataFrame, series: Series, period: Column) -> DataFrame:
    """Aggregate bars into one per series and ``period`` (a named column), ignoring nulls."""
    return bars.groupBy(*series.keys, period).agg(
        F.count("*").alias("bar_count"),
        first_non_null("open_price", series.time).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        last_non_null("close_price", series.time).alias("close_price"),
        F.sum("volume").alias("volume"),
    )


def with_quality_issues(raw_bars: DataFrame) -> DataFrame:
    """Add ``reasons``, the list of data quality checks each raw daily bar fails. It is empty for a valid bar."""
    require_columns(raw_bars, ["bar_id", *DAILY.columns, *OHLCV], "price bars")
    open_, high, low, close = map(F.col, PRICES)
    checks = {
        "superseded": F.isnull("winner_id"),
        "missing_value": F.greatest(*map(F.isnull, OHLCV)),
        "non_positive_price": F.least(*PRICES) <= 0,
        "high_below_low": high < low,
        "outside_range": (F.greatest(open_, close) > high)
        | (F.least(open_, close) < low),
        "negative_volume": F.col("volume") < 0,
    }
    # Join on the unique bar_id rather than the day to avoid skew when a day has many duplicate bars.
    latest_ids = (
        raw_bars.groupBy(*DAILY.columns)
        .agg(F.max("bar_id").alias("winner_id"))
        .select("winner_id")
    )
    reasons = F.array_compact(
        F.array(*[F.when(condition, reason) for reason, condition in checks.items()])
    )
    joined = with_finite_prices(raw_bars).join(
        latest_ids, F.col("bar_id") == F.col("winner_id"), "left"
    )
    return joined.select(*raw_bars.columns, reasons.alias("reasons"))


def find_trading_day_gaps(raw_bars: DataFrame) -> DataFrame:
    """Find runs of missing trading days within each instrument's history.

    A trading day is a date on which any instrument has a bar. Gaps are detected as jumps in the calendar's day number,
    so no rows are generated for the missing days.
    """
    days = get_distinct_dates(raw_bars)
    calendar_rows = zip(days, range(len(days)), [None, *days], [*days[1:], None])
    schema = {
        "trade_date": "date",
        "day_no": "bigint",
        "day_before": "date",
        "day_after": "date",
    }
    calendar = create_local_dataframe(raw_bars.sparkSession, calendar_rows, schema)
    return (
        raw_bars.select(*DAILY.columns)
        .distinct()
        .join(F.broadcast(calendar), "trade_date")
        .select(
            "symbol",
            DAILY.previous("day_after").alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            (F.col("day_no") - DAILY.previous("day_no") - 1).alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


def monthly_return_quantiles(
    bars: DataFrame, percents: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of all instruments' daily returns per month, with relative rank error ``1 / accuracy``."""
    returns = bars.select(
        month_start("trade_date").alias("month_start"),
        simple_return(DAILY).alias("value"),
    )
    quantiles = (
        returns.filter(F.isnotnull("value"))
        .groupBy("month_start")
        .agg(
            F.count("*").alias("return_count"),
            F.percentile_approx(
                "value", [percent / 100 for percent in percents], accuracy
            ).alias("values"),
        )
    )
    entries = F.explode(F.map_from_arrays(F.lit(list(percents)), "values")).alias(
        "pct", "return_value"
    )
    return quantiles.select("*", entries).select(
        "month_start", "pct", "return_count", "return_value"
    )
