"""An archive of daily bars, partitioned by month so that reads can be pruned by date range or news coverage."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.dates import month_start
from tickertone.operators.prices import get_latest_bars, get_news_spans
from tickertone.operators.series import DAILY
from tickertone.schemas import (
    OHLCV,
    PRICE_BARS,
    conform_to_schema,
    to_ddl,
    require_columns,
)
from tickertone.sources.files import escape_glob, find
from tickertone.sources.tables import create_local_dataframe
from tickertone.sources.versions import (
    ATTEMPT,
    VERSION,
    try_commit_version,
    next_version,
    list_committed_versions,
)

MONTH_COLUMN = "trade_month"
ARCHIVED_BAR_SCHEMA = {**PRICE_BARS, MONTH_COLUMN: "date"}


class PriceArchive:
    """Stores the latest bar per instrument and day. An update rewrites only the affected monthly partitions.

    Those partitions are committed atomically as a new version, and each month is read from the latest version that
    contains it. On a commit conflict, a load retries its merge on top of the concurrent one, so no update is lost.

    Passing ``version`` pins reads to that snapshot regardless of later writes, which makes runs reproducible.
    Version 0 is the empty archive.
    """

    def __init__(self, spark: SparkSession, base_path: str, version: int | None = None):
        if version and version not in list_committed_versions(spark, base_path):
            raise LookupError(f"{base_path} holds no version {version}")
        self._spark = spark
        self._folder = base_path
        self._version = version

    def exists(self) -> bool:
        return bool(self._month_folders())

    def add(self, raw_bars: DataFrame) -> int:
        """Upsert bars and return the new version. Keeps each key's highest ``bar_id``, regardless of order or duplicates."""
        if self._version is not None:
            raise ValueError("a fixed version of an archive cannot be added to")
        require_columns(raw_bars, PRICE_BARS, "price bars")
        incoming = (
            conform_to_schema(raw_bars, PRICE_BARS)
            .withColumn(MONTH_COLUMN, month_start("trade_date"))
            .dropna(subset=MONTH_COLUMN)
        )
        while True:
            version = next_version(self._spark, self._folder)
            existing = _prune_to_months(
                PriceArchive(self._spark, self._folder, version - 1).read(), incoming
            )
            merged = get_latest_bars(
                existing.unionByName(incoming),
                keep=["bar_id", "received_at", MONTH_COLUMN],
            )
            # Range partitioning splits a large month across tasks and narrows each file's symbol range for data skipping.
            if try_commit_version(
                merged.orderBy(MONTH_COLUMN, *DAILY.columns),
                self._folder,
                version,
                partition_by=MONTH_COLUMN,
            ):
                return version

    def read(self) -> DataFrame:
        """Read all bars, including the ``trade_month`` partition column."""
        return self._scan(self._month_folders())

    def between(self, start: date, end: date) -> DataFrame:
        """Read the bars from ``start`` (inclusive) to ``end`` (exclusive). Other partitions are pruned."""
        partition_filter = (F.col(MONTH_COLUMN) >= start.replace(day=1)) & (
            F.col(MONTH_COLUMN) < end
        )
        return self.read().filter(
            partition_filter
            & (F.col("trade_date") >= start)
            & (F.col("trade_date") < end)
        )

    def around_news(self, news: DataFrame) -> DataFrame:
        """Read the bars for every month in any instrument's news date range. Other partitions are pruned."""
        news_months = F.sequence(
            month_start("news_start"),
            month_start("news_end"),
            F.expr("INTERVAL 1 MONTH"),
        )
        return _prune_to_months(
            self.read(),
            get_news_spans(news).select(F.explode(news_months).alias(MONTH_COLUMN)),
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the bars ``added`` or ``revised`` after ``version``, with their ``bar_change`` and ``old_`` values.

        A bar redelivered with identical values is not a change. Only partitions rewritten since then are scanned.
        """
        if self._version is not None and version > self._version:
            raise ValueError(f"version {version} is later than version {self._version}")
        current_paths = set(self._month_folders())
        old_paths = set(
            PriceArchive(self._spark, self._folder, version)._month_folders()
        )
        old_columns = [f"old_{name}" for name in OHLCV]
        old_bars = (
            self._scan(old_paths - current_paths)
            .select(*DAILY.columns, *OHLCV)
            .toDF(*DAILY.columns, *old_columns)
        )
        joined = self._scan(current_paths - old_paths).join(
            old_bars.withColumn("was_known", F.lit(True)), DAILY.columns, "left"
        )
        has_changed = F.expr(
            " OR ".join(f"{name} IS DISTINCT FROM old_{name}" for name in OHLCV)
        )
        change_type = F.when(F.isnull("was_known"), "added").when(
            has_changed, "revised"
        )
        return joined.select(
            *DAILY.columns, change_type.alias("bar_change"), *OHLCV, *old_columns
        ).dropna(subset="bar_change")

    def _scan(self, partition_paths: Iterable[str]) -> DataFrame:
        escaped_paths = sorted(map(escape_glob, partition_paths))
        if not escaped_paths:
            return create_local_dataframe(self._spark, [], ARCHIVED_BAR_SCHEMA)
        reader = self._spark.read.schema(
            to_ddl({**ARCHIVED_BAR_SCHEMA, VERSION: "bigint", ATTEMPT: "string"})
        )
        return (
            reader.option("basePath", self._folder)
            .parquet(*escaped_paths)
            .select(*ARCHIVED_BAR_SCHEMA)
        )

    def _month_folders(self) -> list[str]:
        committed = list_committed_versions(self._spark, self._folder).items()
        version_by_path = {
            path: version
            for version, path in committed
            if self._version is None or version <= self._version
        }
        partitions = [
            path.rpartition("/")
            for path in find(
                self._spark, self._folder, f"{VERSION}=*/{ATTEMPT}=*/{MONTH_COLUMN}=*"
            )
        ]
        oldest_first = sorted(
            (version_by_path[parent], parent, month)
            for parent, _, month in partitions
            if parent in version_by_path
        )
        return list(
            {month: f"{parent}/{month}" for _, parent, month in oldest_first}.values()
        )


def _prune_to_months(bars: DataFrame, target_months: DataFrame) -> DataFrame:
    """Filter bars with dynamic partition pruning. The number of distinct months is bounded, so broadcasting is safe.

    Spark only prunes when the filtering side of the join has a comparison predicate, so an always-true one is added.
    """
    months = (
        target_months.select(MONTH_COLUMN)
        .filter(F.col(MONTH_COLUMN) >= F.expr("DATE '-999999-01-01'"))
        .distinct()
    )
    return bars.join(F.broadcast(months), MONTH_COLUMN, "left_semi").select(
        *bars.columns
    )
