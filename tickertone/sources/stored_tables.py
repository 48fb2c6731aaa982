"""Versioned Parquet tables for incremental jobs that must survive restarts.

Each batch writes only its own rows to its own folder, so write cost scales with batch size, not table size.
Writes are idempotent, and partially written batches are never read. Batches are periodically compacted into a
snapshot and later archived, which bounds the number of folders to list and read.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.dates import utc_date
from tickertone.limits import CALENDAR_DAYS, collect_bounded
from tickertone.operators.latest import get_latest_rows
from tickertone.operators.skew import join_skewed
from tickertone.schemas import Schema, conform_to_schema, to_ddl
from tickertone.sources.tables import create_local_dataframe
from tickertone.sources.versions import (
    ATTEMPT,
    VERSION,
    next_version,
    archive_versions,
    list_committed_versions,
    write_version,
)

VISIBLE_COLUMN = "visible"

COMPACTION_SETTING = "spark.tickertone.store.batchesPerSnapshot"
"""Config key for the number of batches that triggers automatic compaction."""

_BATCHES_PER_SNAPSHOT = 32
_NAMED_SERIES = 32

DAY_NUMBER_COLUMN = "day_no"
"""UTC days since the Unix epoch, used for data skipping. Spark's default Parquet timestamps have no statistics."""


def day_number(rows: DataFrame, time: str) -> Column:
    return F.unix_date(time if dict(rows.dtypes)[time] == "date" else utc_date(time))


def get_distinct_day_numbers(rows: DataFrame, time: str) -> list[int]:
    """Return the sorted, distinct day numbers of a date or timestamp column."""
    days = (
        rows.select(day_number(rows, time).alias(DAY_NUMBER_COLUMN)).dropna().distinct()
    )
    return sorted(day for (day,) in collect_bounded(days, CALENDAR_DAYS, "days"))


class AppendTable:
    """Append-only table. Files are sorted by the day of ``time``, then by ``keys``, to enable data skipping."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        time: str | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.time = time
        self.keys = list(keys)
        self.batches_per_snapshot = int(
            spark.conf.get(COMPACTION_SETTING, str(_BATCHES_PER_SNAPSHOT))
        )
        self._stored_schema = schema
        self._batches = f"{path}/batches"
        self._snapshots = f"{path}/snapshots"

    def next_version(self) -> int:
        return max(
            next_version(self.spark, folder)
            for folder in (self._batches, self._snapshots)
        )

    def is_new(self, before: int | None = None) -> bool:
        """Return whether no batch has been committed, considering only versions below ``before`` if given."""
        return not any(self._versions(before))

    def write(self, rows: DataFrame, version: int) -> DataFrame:
        """Write a batch idempotently and return its stored rows, or an empty DataFrame if it has been archived."""
        path = list_committed_versions(self.spark, self._batches).get(version)
        if path is None:
            snapshots, batches = self._versions(None)
            if any(version <= snapshot_version for snapshot_version in snapshots):
                return self._scan(self._batches, {}).drop(VERSION, DAY_NUMBER_COLUMN)
            if len(batches) >= self.batches_per_snapshot:
                self.compact()
            rows = self._with_day(conform_to_schema(rows, self._stored_schema))
            if self.time:
                rows = rows.sortWithinPartitions(DAY_NUMBER_COLUMN, *self.keys)
            path = write_version(rows, self._batches, version)
        return self._scan(self._batches, {version: path}).drop(
            VERSION, DAY_NUMBER_COLUMN
        )

    def read(self) -> DataFrame:
        return self.history().drop(VERSION)

    def history(
        self, before: int | None = None, days: Column | None = None
    ) -> DataFrame:
        """Return stored rows with their version, limited to versions below ``before`` if given.

        ``days`` is a predicate on ``DAY_NUMBER_COLUMN`` that prunes the scan.
        """
        snapshots, batches = self._versions(before)
        rows = self._scan(self._batches, batches)
        if snapshots:
            rows = rows.unionByName(self._scan(self._snapshots, snapshots))
        return (rows if days is None else rows.filter(days)).drop(DAY_NUMBER_COLUMN)

    def overlapping(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Return the history for the days in ``rows``, or the full history if ``rows`` has no time column."""
        if self.time not in rows.columns or self.is_new(before):
            return self.history(before)
        days = ", ".join(map(str, get_distinct_day_numbers(rows, self.time)))
        return self.history(
            before, F.expr(f"{DAY_NUMBER_COLUMN} IN ({days})") if days else F.lit(False)
        )

    def history_since(
        self, series_starts: DataFrame, start: str, before: int | None = None
    ) -> DataFrame:
        """Return each series' history from its ``start`` onwards, joined to its single row in ``series_starts``.

        The first key identifies the series. Those with the earliest starts get individual scan predicates, so a few
        very old starts do not force a scan of old data for all other series.
        """
        series_key = self.keys[0]
        day = F.col(DAY_NUMBER_COLUMN)
        start_days = series_starts.select(
            series_key, day_number(series_starts, start).alias(DAY_NUMBER_COLUMN)
        ).dropna()
        earliest = start_days.orderBy(DAY_NUMBER_COLUMN, series_key).take(
            _NAMED_SERIES + 1
        )
        predicates = [
            (F.col(series_key) == name) & (day >= start_day)
            for name, start_day in earliest[:_NAMED_SERIES]
        ]
        predicates += [day >= start_day for _, start_day in earliest[_NAMED_SERIES:]]
        history = self.history(before, reduce(or_, predicates, F.lit(False)))
        return history.join(series_starts, series_key).filter(
            F.col(self.time) >= F.col(start)
        )

    def lookup(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the stored rows that match ``lookup_keys``, using all of its columns as join keys."""
        return join_skewed(
            self.overlapping(lookup_keys, before),
            lookup_keys.distinct(),
            lookup_keys.columns,
            "semi",
        ).drop(VERSION)

    def resolve(self, history: DataFrame) -> DataFrame:
        """Resolve a subset of the history to its current rows."""
        return history.drop(VERSION)

    def compact(self) -> None:
        """Compact all committed batches into one snapshot, which replaces them in later reads.

        Data covered by the previous snapshot is archived only now, so queries planned since then can still run.
        """
        snapshots, batches = self._versions(None)
        if batches:
            rows = self._with_day(self.resolve(self.history(max(batches) + 1)))
            if self.time:
                rows = rows.orderBy(DAY_NUMBER_COLUMN, *self.keys, F.hash(*self.schema))
            write_version(rows, self._snapshots, max(batches))
            for previous_version in snapshots:
                archive_versions(self.spark, self._batches, before=previous_version + 1)
                archive_versions(self.spark, self._snapshots, before=previous_version)

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(DAY_NUMBER_COLUMN, day_number(rows, self.time))
            if self.time
            else rows
        )

    def _versions(self, before: int | None) -> tuple[dict[int, str], dict[int, str]]:
        """Return version-to-path mappings for the latest snapshot, if any, and for the batches after it."""
        upper_bound = math.inf if before is None else before
        snapshots = list_committed_versions(self.spark, self._snapshots)
        batches = list_committed_versions(self.spark, self._batches)
        snapshot_version = max(
            (version for version in snapshots if version < upper_bound), default=-1
        )
        later_batches = {
            version: path
            for version, path in batches.items()
            if snapshot_version < version < upper_bound
        }
        return (
            {snapshot_version: snapshots[snapshot_version]}
            if snapshot_version in snapshots
            else {}
        ), later_batches

    def _scan(self, folder: str, paths: Mapping[int, str]) -> DataFrame:
        schema = {**self._stored_schema, DAY_NUMBER_COLUMN: "int", VERSION: "bigint"}
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(to_ddl({**schema, ATTEMPT: "string"})).option(
            "basePath", folder
        )
        return reader.parquet(*paths.values()).drop(ATTEMPT)


class KeyedTable(AppendTable):
    """Table with one row per key, where each batch is applied as an upsert.

    Writing a row with ``visible`` set to false soft-deletes its key. ``lookup`` still returns it, so the job
    that owns the table can keep state for a key that has no result yet, or no longer has one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        time: str | None = None,
    ):
        super().__init__(spark, path, schema, time, keys)
        self._stored_schema = {**schema, VISIBLE_COLUMN: "boolean"}

    def write(self, rows: DataFrame, version: int) -> DataFrame:
        return super().write(
            (
                rows
                if VISIBLE_COLUMN in rows.columns
                else rows.withColumn(VISIBLE_COLUMN, F.lit(True))
            ),
            version,
        )

    def write_newer(self, rows: DataFrame, order: str, version: int) -> DataFrame:
        """Upsert rows whose key is new or whose ``order`` exceeds the stored value. Expects one row per key."""
        stored = self.lookup(rows.select(*self.keys), version).select(
            *self.keys, F.col(order).alias("_stored")
        )
        upserts = rows.join(stored, self.keys, "left").filter(
            F.isnull("_stored") | (F.col(order) > F.col("_stored"))
        )
        return self.write(upserts, version)

    def lookup(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        return self.resolve(
            self.overlapping(lookup_keys, before).join(
                lookup_keys.distinct(), lookup_keys.columns, "semi"
            )
        )

    def read(self) -> DataFrame:
        return self.resolve(self.history()).filter(VISIBLE_COLUMN).select(*self.schema)

    def resolve(self, history: DataFrame) -> DataFrame:
        return get_latest_rows(history, self.keys, VERSION).drop(VERSION)
