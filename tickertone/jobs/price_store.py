"""The stored table of daily bars, updated incrementally from vendor downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.latest import get_latest_rows
from tickertone.operators.prices import (
    get_latest_bars,
    extract_downloaded_bars,
    find_rejected_downloads,
)
from tickertone.operators.series import DAILY
from tickertone.schemas import BAR_VALUES, SYMBOL_DAY
from tickertone.sources.stored_tables import AppendTable, KeyedTable

STORED_BAR_SCHEMA = {
    **SYMBOL_DAY,
    **BAR_VALUES,
    "received_at": "timestamp",
    "download_id": "bigint",
}
REJECTED_DOWNLOAD_SCHEMA = {
    "download_id": "bigint",
    "symbol": "string",
    "missing_fields": "array<string>",
}


class PriceStore:
    """Stores one bar per instrument and day. Merges are atomic and write only the changed bars."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.bars = KeyedTable(
            spark, f"{base_path}/bars", STORED_BAR_SCHEMA, DAILY.columns, "trade_date"
        )
        self.quarantine = AppendTable(
            spark, f"{base_path}/quarantine", REJECTED_DOWNLOAD_SCHEMA
        )

    def initialize(self, raw_bars: DataFrame) -> None:
        """Write the initial table from raw bars, unless it is already initialized."""
        self.bars.write(
            get_latest_bars(raw_bars, keep=["received_at"]).withColumn(
                "download_id", F.lit(None)
            ),
            0,
        )

    def merge(self, downloads: DataFrame) -> None:
        """Upsert downloaded bars. A stored bar is replaced in full, and only by one received strictly later."""
        candidates = get_latest_rows(
            extract_downloaded_bars(downloads),
            DAILY.columns,
            "received_at",
            "download_id",
        )
        rejected = find_rejected_downloads(downloads).join(
            self.quarantine.read(), "download_id", "left_anti"
        )
        self.quarantine.write(rejected, self.quarantine.next_version())
        self.bars.write_newer(candidates, "received_at", self.bars.next_version())
