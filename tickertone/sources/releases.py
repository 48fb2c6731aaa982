"""Publish related tables atomically as numbered releases.

Readers always see a consistent snapshot of all tables in a release. Published files are never moved or modified, so
reads can continue while later releases are published. A run that stops before publishing leaves orphan files that no
manifest references, and does not consume a release number.
"""

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickertone.sources.csv_files import read_csv_parts, write_csv_parts
from tickertone.sources.files import escape_glob
from tickertone.sources.manifests import ReleaseLog, StoreState


class Release(Mapping[str, DataFrame]):
    """A snapshot of one release's tables, keyed by name and unaffected by later publishes or rollbacks."""

    def __init__(self, spark: SparkSession, log: ReleaseLog, number: int):
        self.number = number
        self._spark = spark
        self._log = log
        self._manifest = log.manifest(number)

    def __getitem__(self, name: str) -> DataFrame:
        metadata = self._manifest["tables"][name]
        return _read_release_table(
            self._spark, self._log.folder(self._manifest, name), metadata
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._manifest["tables"])

    def __len__(self) -> int:
        return len(self._manifest["tables"])


class DraftRelease:
    """A staged release that is invisible to readers until ``publish`` is called."""

    def __init__(self, log: ReleaseLog):
        self._log = log
        self._folder = log.new_draft()
        self._tables = {}

    def write(self, name: str, rows: DataFrame, as_csv: bool = False) -> DataFrame:
        """Write a table as Parquet or CSV and read it back, so downstream tables can be derived from the stored data."""
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(f"{name!r} is no name for a table")
        folder = f"{self._folder}/{name}"
        if as_csv:
            write_csv_parts(rows, folder)
        else:
            rows.write.parquet(folder)
        self._tables[name] = {"csv": as_csv, "schema": rows.schema.jsonValue()}
        return _read_release_table(rows.sparkSession, folder, self._tables[name])

    def publish(self, expected_state: StoreState | None = None) -> int:
        """Atomically publish the written tables as the current release and return its number.

        Raises ``ReleaseConflictError`` if ``expected_state`` is given and the store is no longer in that state.
        """
        return self._log.commit(self._folder, self._tables, expected_state)


class ReleaseStore:
    """The releases stored at a path. Jobs read the current one from that path, or ``<path>/<table>`` if it has several tables."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = ReleaseLog(spark, path)

    def create(self) -> None:
        """Initialize the store. Job output subsequently written to its path is published as a release."""
        self._log.create()

    def draft(self) -> DraftRelease:
        self.create()
        return DraftRelease(self._log)

    def numbers(self) -> list[int]:
        """Return all published release numbers, which are consecutive from 1."""
        return self._log.numbers()

    def state(self) -> StoreState:
        return self._log.state()

    def read(self, number: int | None = None) -> Release:
        """Return the release with the given number, defaulting to the current one."""
        return Release(
            self._spark, self._log, self._log.current() if number is None else number
        )

    def roll_back(self, number: int) -> None:
        """Make an earlier release current again. Later ones stay readable, and the next one gets a new number."""
        self._log.roll_back(number)


def _read_release_table(
    spark: SparkSession, folder: str, metadata: Mapping
) -> DataFrame:
    schema = StructType.fromJson(metadata["schema"])
    folder = escape_glob(folder)
    return (
        read_csv_parts(spark, folder, schema)
        if metadata["csv"]
        else spark.read.schema(schema).parquet(folder)
    )
