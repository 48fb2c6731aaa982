"""The commit log of a release store, made up of small, immutable, atomically created files.

Tables are written to unreferenced folders and are never moved. Committing a manifest that references them atomically
assigns the release number and makes the release current. A rollback adds a marker file next to the latest manifest::

    _releases/000002.json             manifest listing the tables of release 2
    _releases/000003.json
    _releases/000003.rollback-1.json  overrides the current release while release 3 is the latest
    _tables/<draft>/<table>/part-...
"""

import json
import re
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import SparkSession

from tickertone.sources.files import (
    content_summary,
    count_matches,
    create_once,
    find,
    is_folder,
    get_fs_and_path,
    read_text,
)

_LOG, _TABLES = "_releases", "_tables"


class StoreState(NamedTuple):
    """The ``newest`` and ``current`` release numbers, which differ after a rollback. Both are 0 in an empty store."""

    newest: int
    current: int


class ReleaseConflictError(RuntimeError):
    """Raised when a publish or rollback has changed the store since a draft was derived from it."""


class ReleaseLog:
    """Assigns release numbers and tracks the current one. Concurrent publishes are safe where ``files.create_once`` is."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")
        self._log = f"{self._path}/{_LOG}"

    def exists(self) -> bool:
        return is_folder(self._spark, self._path) and is_folder(self._spark, self._log)

    def create(self) -> None:
        """Initialize the store if it does not exist. Fails if the path contains other data."""
        file_system, hadoop_path = get_fs_and_path(self._spark, self._path)
        if not self.exists() and (
            file_system.isFile(hadoop_path)
            or count_matches(self._spark, self._path, "[!_]*")
        ):
            raise FileExistsError(
                f"{self._path} is in use and cannot become a release store"
            )
        file_system.mkdirs(get_fs_and_path(self._spark, self._log)[1])

    def new_draft(self) -> str:
        """Return a unique folder path for the tables of a new release."""
        return f"{self._path}/{_TABLES}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def commit(
        self,
        draft: str,
        tables: Mapping[str, Mapping[str, object]],
        expected_state: StoreState | None = None,
    ) -> int:
        """Publish a draft's tables with the metadata needed to read them, and return the new release number.

        If ``expected_state`` is given, the store must still be in that state, and only one commit based on it succeeds.
        """
        summaries = {
            name: content_summary(self._spark, f"{draft}/{name}") for name in tables
        }
        table_metadata = {
            name: {**tables[name], "content": summary}
            for name, summary in summaries.items()
        }
        manifest = json.dumps(
            {"draft": draft.rpartition("/")[2], "tables": table_metadata}
        )
        if expected_state is not None:
            if self.state() != expected_state or not self._claim(
                expected_state.newest + 1, manifest
            ):
                raise ReleaseConflictError(
                    f"{self._path} has changed since release {expected_state.current} was read"
                )
            return expected_state.newest + 1
        number = max(self.numbers(), default=0) + 1
        while not self._claim(number, manifest):
            number += 1
        return number

    def roll_back(self, number: int) -> None:
        """Make a published release current until the next one is published."""
        self.manifest(number)
        newest = self.numbers()[-1]
        rollback_no = max(self._rollbacks(newest), default=0) + 1
        while not create_once(
            self._spark,
            f"{self._log}/{newest:06}.rollback-{rollback_no}.json",
            json.dumps(number),
        ):
            rollback_no += 1

    def numbers(self) -> list[int]:
        return self._listed(r"(\d+)\.json")

    def state(self) -> StoreState:
        current = newest = max(self.numbers(), default=0)
        if rollbacks := self._rollbacks(newest):
            current = json.loads(
                read_text(
                    self._spark,
                    f"{self._log}/{newest:06}.rollback-{rollbacks[-1]}.json",
                )
            )
        return StoreState(newest, current)

    def current(self) -> int:
        if not (number := self.state().current):
            raise LookupError(f"{self._path} holds no release")
        return number

    def manifest(self, number: int) -> dict:
        if not count_matches(self._spark, self._log, f"{number:06}.json"):
            raise LookupError(f"{self._path} holds no release {number}")
        return json.loads(read_text(self._spark, f"{self._log}/{number:06}.json"))

    def folder(self, manifest: dict, table: str | None = None) -> str:
        """Return the folder of ``table``, or of the release's only table. Fails if its file count or size has changed."""
        table_names = list(manifest["tables"])
        table = table_names[0] if table is None and len(table_names) == 1 else table
        if table not in table_names:
            raise LookupError(
                f"name one of the tables in {self._path}: {', '.join(table_names)}"
            )
        folder = f"{self._path}/{_TABLES}/{manifest['draft']}/{table}"
        if content_summary(self._spark, folder) != manifest["tables"][table]["content"]:
            raise OSError(f"{folder} no longer holds the files that were published")
        return folder

    def _claim(self, number: int, manifest: str) -> bool:
        return create_once(self._spark, f"{self._log}/{number:06}.json", manifest)

    def _rollbacks(self, newest: int) -> list[int]:
        return self._listed(rf"{newest:06}\.rollback-(\d+)\.json")

    def _listed(self, pattern: str) -> list[int]:
        file_names = (
            path.rpartition("/")[2] for path in find(self._spark, self._log, "*.json")
        )
        return sorted(
            int(match[1])
            for name in file_names
            if (match := re.fullmatch(pattern, name))
        )
