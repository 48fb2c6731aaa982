"""Jobs that ingest raw data and quarantine invalid records with their rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.concurrency import run_concurrently
from tickertone.operators.news_files import (
    PARSED_RECORDS,
    parse_files,
    extract_headlines,
)
from tickertone.operators.outside_scores import (
    get_latest_scores,
    find_malformed_outputs,
)
from tickertone.operators.prices import (
    extract_downloaded_bars,
    find_rejected_downloads,
    with_quality_issues,
)
from tickertone.schemas import to_ddl
from tickertone.sources.stored_tables import AppendTable
from tickertone.sources.tables import write_table
from tickertone.sources.versions import (
    archive_versions,
    list_committed_versions,
    write_version,
)

FILE_HEADLINE_SCHEMA = {
    "file_id": "bigint",
    "record_no": "int",
    "slot": "int",
    "symbol": "string",
    "news_date": "date",
    "label": "int",
    "headline": "string",
}
FILE_REJECT_SCHEMA = {
    "file_id": "bigint",
    "record_no": "int",
    "symbol": "string",
    "reason": "string",
    "detail": "string",
}


class NewsFileIngest:
    """Ingests news CSV files into a table of cleaned headlines and a quarantine table of rejected records.

    Each file is parsed once. A run stages its parsed records, writes both tables from them, and finally records the
    files in a ledger. After an interruption, the next run completes the staged batch before processing its own files.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.headlines = AppendTable(
            spark, f"{base_path}/headlines", FILE_HEADLINE_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, f"{base_path}/quarantine", FILE_REJECT_SCHEMA
        )
        self.ledger = AppendTable(spark, f"{base_path}/ledger", {"file_id": "bigint"})
        self._spark = spark
        self._parsed = f"{base_path}/parsed"

    def run(self, files: DataFrame) -> None:
        """Ingest the files not yet in the ledger. Reruns are idempotent: they parse nothing and add no duplicates."""
        self._finish_parsed()
        new_files = files.join(self.ledger.read(), "file_id", "left_anti")
        write_version(parse_files(new_files), self._parsed, self.ledger.next_version())
        self._finish_parsed()

    def _finish_parsed(self) -> None:
        version = self.ledger.next_version()
        if path := list_committed_versions(self._spark, self._parsed).get(version):
            parsed = self._spark.read.schema(to_ddl(PARSED_RECORDS)).parquet(path)
            run_concurrently(
                self._spark,
                lambda: self.headlines.write(extract_headlines(parsed), version),
                lambda: self.quarantine.write(
                    parsed.filter(F.isnotnull("reason")), version
                ),
            )
            self.ledger.write(parsed.filter(F.isnull("record_no")), version)
            archive_versions(self._spark, self._parsed, before=version + 1)


def flatten_downloads(downloads: DataFrame, quarantine_path: str) -> DataFrame:
    """Flatten vendor responses into daily bars. Incomplete responses are quarantined with their missing field names."""
    bars = extract_downloaded_bars(downloads)
    write_table(find_rejected_downloads(downloads), quarantine_path)
    return bars


def split_price_bars(raw_bars: DataFrame, output_path: str) -> DataFrame:
    """Write sound bars to ``status=clean`` and the others to ``status=quarantine`` in one pass; return the latter."""
    status = F.when(F.size("reasons") == 0, "clean").otherwise("quarantine")
    written_bars = write_table(
        with_quality_issues(raw_bars).withColumn("status", status),
        output_path,
        partition_by=["status"],
    )
    return written_bars.filter(F.col("status") == "quarantine").drop("status")


def convert_model_outputs(outputs: DataFrame, quarantine_path: str) -> DataFrame:
    """Return class probabilities per headline and external scorer. Malformed outputs are quarantined."""
    scores = get_latest_scores(outputs)
    write_table(find_malformed_outputs(outputs), quarantine_path)
    return scores
