"""A table with exactly-once file ingestion."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from smeltery.functions.dates import timestamp_ntz_literal
from smeltery.operators.relational import union_by_name
from smeltery.sources.stage import FileSet
from smeltery.storage import filesystem
from smeltery.storage.scratch import materialize, scratch_scope
from smeltery.storage.table import MAX_LIVE_WRITES, TableFolder, Write, build_scan_sql

SECTION = "section"
ROWS = "rows"
REJECTS = "rejects"
FILES = "files"
REMOVED = "removed"

# Load modes recorded in the file log. A withdrawn file is never loaded again.
LENIENT = "lenient"
STRICT = "strict"
WITHDRAWN = "withdrawn"


def union_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, tagging each row with its section name."""
    return union_by_name(
        df.withColumn(SECTION, lit(name)) for name, df in sections.items()
    )


class LoadTable(TableFolder):
    """A table that commits loaded rows, rejected input, the file log and removed rows atomically.

    Each is a section: a partition folder with its own schema. A single Spark job writes them all, so the input
    is parsed once, and a file is committed either to all sections or, if the load is interrupted, to none.

    A row's `ingested_at` is its file's arrival time, so later files take precedence regardless of how they are
    batched. The load time is stored separately in `loaded_at`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, str],
        max_live_writes: int = MAX_LIVE_WRITES,
    ):
        super().__init__(spark, folder, max_live_writes)
        self.schemas = {
            **schemas,
            FILES: "file_name string, load_mode string",
            REMOVED: schemas[ROWS],
        }

    def read(self, section: str = ROWS, after: int = 0) -> DataFrame:
        """Read a section, by default the loaded rows. With `after`, return at least the rows since that version."""
        return self._scan(
            self._folders(self.live_writes(after), section),
            StructType.fromDDL(self.schemas[section]),
        )

    def read_as_loaded(self) -> DataFrame:
        """Return the loaded rows with `ingested_at` set to their UTC load time."""
        df = self._stamped(self.live_writes(), ROWS)
        return df.withColumn("ingested_at", coalesce("loaded_at", "ingested_at")).drop(
            "loaded_at"
        )

    def as_sql(self, section: str = ROWS) -> str:
        return build_scan_sql(
            self._folders(self.live_writes(), section),
            StructType.fromDDL(self.schemas[section]),
        )

    def has_rows(self, section: str, after: int = 0) -> bool:
        """Return whether `read` would return any rows, checking only that the partition folders exist."""
        return bool(self._folders(self.live_writes(after), section))

    def known_files(self, mode: str = LENIENT) -> DataFrame:
        """Return the names of the files that a load in this mode skips."""
        return (
            self.read(FILES)
            .filter(_load_mode().isin(mode, WITHDRAWN))
            .select("file_name")
        )

    @scratch_scope()
    def load(
        self,
        files: FileSet,
        parse: Callable[[FileSet], DataFrame],
        reset: bool = False,
        mode: str = LENIENT,
    ) -> None:
        """Load new files incrementally. With `reset`, discard earlier loads and reload all files.

        `parse` converts files to rows with a `SECTION` column naming each row's target section. A file counts as
        loaded once it has a row in `FILES`; the others are retried on the next load. A file previously loaded in a
        different `mode` is reprocessed, replacing its earlier output.
        """
        is_incremental = not reset and self.exists()
        if is_incremental:
            files = files.without(self.known_files(mode))
            if files.names().isEmpty():
                return
        # Use a literal timestamp so that retried tasks write the same value.
        now = timestamp_ntz_literal(
            datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
        )
        loaded_df = parse(files).withColumns(
            {"loaded_at": now, "load_mode": when(col(SECTION) == FILES, mode)}
        )
        if (
            is_incremental
            and not files.names()
            .join(self.read(FILES), "file_name", "left_semi")
            .isEmpty()
        ):
            loaded_df = union_by_name([self._without_files(files.names()), loaded_df])
            reset = True
        self._commit(loaded_df, replace=reset, partition_by=SECTION)

    def adopt(self, df: DataFrame) -> None:
        """Bootstrap a new table from externally loaded rows and mark their source files as loaded."""
        if not self.exists():
            seed_df = union_sections({ROWS: df, FILES: _build_file_log(df, LENIENT)})
            self._commit(seed_df, replace=True, partition_by=SECTION)

    def delete(self, condition: Column) -> None:
        """Move rows matching `condition` to `REMOVED`. Their files stay marked as loaded. No-op if none match."""
        if not self.read().filter(condition).isEmpty():
            section = when((col(SECTION) == ROWS) & condition, REMOVED).otherwise(
                col(SECTION)
            )
            rewritten_df = self._combined(self.live_writes()).withColumn(
                SECTION, section
            )
            self._commit(rewritten_df, replace=True, partition_by=SECTION)

    @scratch_scope()
    def withdraw(self, file_names_df: DataFrame) -> None:
        """Remove all data from the given files and exclude them from future loads. Ignores files never loaded."""
        loaded_df = self.read(FILES).filter(_load_mode() != WITHDRAWN)
        withdrawn_df = materialize(
            _build_file_log(
                loaded_df.join(file_names_df, "file_name", "left_semi"), WITHDRAWN
            )
        )
        if not withdrawn_df.isEmpty():
            rewritten_df = union_by_name(
                [
                    self._without_files(withdrawn_df),
                    union_sections({FILES: withdrawn_df}),
                ]
            )
            self._commit(rewritten_df, replace=True, partition_by=SECTION)

    def _without_files(self, file_names_df: DataFrame) -> DataFrame:
        """Return all sections, moving the given files' rows to `REMOVED` and dropping their other entries."""
        excluded_df = file_names_df.select("file_name", lit(True).alias("_named"))
        section = when(isnull("_named"), col(SECTION)).when(
            col(SECTION).isin(ROWS, REMOVED), REMOVED
        )
        flagged_df = self._combined(self.live_writes()).join(
            excluded_df, "file_name", "left"
        )
        return (
            flagged_df.withColumn(SECTION, section)
            .filter(isnotnull(SECTION))
            .drop("_named")
        )

    def _combined(self, writes: Sequence[Write]) -> DataFrame:
        return union_sections(
            {name: self._stamped(writes, name) for name in self.schemas}
        )

    def _stamped(self, writes: Sequence[Write], section: str) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schemas[section]}, loaded_at timestamp_ntz")
        return self._scan(self._folders(writes, section), schema)

    def _folders(self, writes: Sequence[Write], section: str) -> list[str]:
        folders = [f"{write.folder}/{SECTION}={section}" for write in writes]
        return [folder for folder in folders if filesystem.exists(self.spark, folder)]


def _load_mode() -> Column:
    return coalesce("load_mode", lit(LENIENT))


def _build_file_log(df: DataFrame, mode: str) -> DataFrame:
    return df.select("file_name", lit(mode).alias("load_mode")).distinct()
