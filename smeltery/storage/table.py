"""A Parquet table with atomic overwrites and appends.

Each write gets a version number and a new folder named after the version range it covers:
`00000007-00000007` is an append, and `00000001-00000008` supersedes all earlier writes. A write is committed once
Spark creates its `_SUCCESS` marker. An interrupted write is therefore invisible to readers and safe to retry, and
previously read DataFrames stay valid. Concurrent writers are not supported.
"""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.operators.relational import conform_to_schema
from smeltery.storage import filesystem
from smeltery.storage.parquet import create_writer

MAX_LIVE_WRITES = 32

Progress = tuple[int, ...]
"""A writer's offset in each of its inputs. Encoded in the folder name, so it commits atomically with the data."""

_WRITE_FOLDER_PATTERN = re.compile(
    r"(?P<first>\d+)-(?P<number>\d+)(?P<progress>(?:_\d+)*)"
)
_log = logging.getLogger(__name__)


class Write(NamedTuple):
    """A folder containing the result of versions `first` through `number`."""

    first: int
    number: int
    progress: Progress
    folder: str


def build_scan_sql(folders: Sequence[str], schema: StructType | None) -> str:
    """Build a session-independent SQL query that scans the given Parquet folders."""
    if not folders:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    columns = ", ".join(f"`{name}`" for name in schema.names) if schema else "*"
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.`{filesystem.literal_path(path)}`"
        for path in folders
    )


class TableFolder(ABC):
    """Base class for tables stored as versioned writes under `folder`.

    Small writes are compacted once there are more than `max_live_writes`, for example during streaming.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_live_writes: int = MAX_LIVE_WRITES
    ):
        self.spark = spark
        self.folder = folder
        self._max_live_writes = max_live_writes

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""

    @abstractmethod
    def as_sql(self) -> str:
        """Return a SQL query for the snapshot that `read` currently returns, for use in a catalog view."""

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.live_writes())

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((write.number for write in self.live_writes()), default=0)

    def written_ms(self) -> int:
        """Return the latest commit time in epoch milliseconds, or 0 if there is none."""
        live = self.live_writes()
        return (
            filesystem.modified_ms(self.spark, f"{live[-1].folder}/_SUCCESS")
            if live
            else 0
        )

    def progress(self) -> Progress:
        """Return the last recorded input offsets, or an empty tuple if there are none."""
        live = self.live_writes()
        return live[-1].progress if live else ()

    def live_writes(self, after: int = 0) -> list[Write]:
        """Return the current snapshot's committed writes that are newer than version `after`, oldest first."""
        live = []
        for write in self._newest_first():
            is_superseded = live and write.number >= live[-1].first
            if write.number > after and not is_superseded and self._is_finished(write):
                live.append(write)
        return live[::-1]

    def only_appended_since(self, version: int) -> bool:
        """Return whether the writes since `version` contain only new rows."""
        return all(write.first > version for write in self.live_writes(version))

    def unused_folders(self) -> list[str]:
        """List superseded or aborted write folders, for a retention job to delete once no reader needs them."""
        live = self.live_writes()
        version = max((write.number for write in live), default=0)
        return sorted(
            write.folder
            for write in self._newest_first()
            if write not in live and write.number < version
        )

    @abstractmethod
    def _combined(self, writes: Sequence[Write]) -> DataFrame:
        """Return the rows to store when compacting these consecutive writes into one."""

    def _is_finished(self, write: Write) -> bool:
        return filesystem.exists(self.spark, f"{write.folder}/_SUCCESS")

    def _scan(self, folders: Sequence[str], schema: StructType | None) -> DataFrame:
        if folders:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(*map(filesystem.literal_path, folders))
        if schema:
            return conform_to_schema(self.spark.range(0).drop("id"), schema)
        raise FileNotFoundError(f"No table has been written to {self.folder}")

    def _commit(
        self,
        df: DataFrame,
        replace: bool,
        progress: Progress = (),
        partition_by: str | None = None,
    ) -> None:
        live = self.live_writes()
        next_version = (
            max((write.number for write in self._newest_first()), default=0) + 1
        )
        progress = progress or (live[-1].progress if live else ())
        self._write(
            df, 1 if replace else next_version, next_version, progress, partition_by
        )
        if not replace and len(live) >= self._max_live_writes:
            tail = self._small_tail(live)
            self._write(
                self._combined(tail),
                tail[0].first,
                tail[-1].number,
                tail[-1].progress,
                partition_by,
            )

    def _small_tail(self, writes: Sequence[Write]) -> Sequence[Write]:
        """Select the trailing writes to compact.

        Start at the oldest write no larger than all later ones combined, so that large writes are rarely rewritten.
        """
        sizes = [filesystem.total_size(self.spark, write.folder) for write in writes]
        start_indices = (
            index
            for index, size in enumerate(sizes[:-2])
            if size <= sum(sizes[index + 1 :])
        )
        return writes[next(start_indices, -2) :]

    def _newest_first(self) -> list[Write]:
        writes = [
            Write(
                int(match["first"]),
                int(match["number"]),
                tuple(map(int, match["progress"].split("_")[1:])),
                f"{self.folder}/{match[0]}",
            )
            for match in map(
                _WRITE_FOLDER_PATTERN.fullmatch,
                filesystem.list_names(self.spark, self.folder),
            )
            if match
        ]
        return sorted(writes, key=lambda write: (-write.number, write.first))

    def _write(
        self,
        df: DataFrame,
        first: int,
        last: int,
        progress: Progress,
        partition_by: str | None,
    ) -> None:
        folder = f"{self.folder}/{first:08d}-{last:08d}" + "".join(
            f"_{offset}" for offset in progress
        )
        create_writer(df).parquet(
            folder, mode="errorifexists", partitionBy=partition_by
        )
        _log.info("Wrote %s", folder)


class Table(TableFolder):
    """A table without a primary key. If `schema` is given, it reads as empty before its first write."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        max_live_writes: int = MAX_LIVE_WRITES,
    ):
        super().__init__(spark, folder, max_live_writes)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self, after: int = 0) -> DataFrame:
        """Read the current snapshot. With `after`, return at least the rows written since that version."""
        return self._combined(self.live_writes(after))

    def as_sql(self) -> str:
        return build_scan_sql(
            [write.folder for write in self.live_writes()], self.schema
        )

    def replace(self, df: DataFrame, progress: Progress = ()) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._commit(df, replace=True, progress=progress)

    def append(self, df: DataFrame, progress: Progress = ()) -> None:
        """Append `df`, leaving existing rows unchanged."""
        self._commit(df, replace=False, progress=progress)

    def delete(self, condition: Column) -> None:
        """Delete rows where `condition` is true, keeping those where it is null. No-op if none match."""
        df = self.read()
        if not df.filter(condition).isEmpty():
            self.replace(df.filter(~condition.eqNullSafe(True)))

    def _combined(self, writes: Sequence[Write]) -> DataFrame:
        return self._scan([write.folder for write in writes], self.schema)
