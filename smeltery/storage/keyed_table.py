"""Merge-on-read table whose upserts and deletes write only the changed rows."""

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when
from pyspark.sql.types import StructType

from smeltery.operators.dedup import Preference, keep_first
from smeltery.operators.membership import join_prefilter
from smeltery.storage.scratch import materialize, scratch_scope
from smeltery.storage.table import (
    MAX_LIVE_WRITES,
    Progress,
    TableFolder,
    Write,
    build_scan_sql,
)

RowFilter = Callable[[DataFrame], DataFrame]


class KeyedTable(TableFolder):
    """A table with a unique, non-null primary key column, `key`.

    Each write contains only changed rows, which supersede earlier rows with the same key. Files are sorted by
    `sorted_by`: the key itself or, if the key is a hash, a natural ID column that is constant for each key.
    New rows usually fall in a narrow ID range, so a merge can skip most of the stored data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        sorted_by: str | None = None,
        max_live_writes: int = MAX_LIVE_WRITES,
    ):
        super().__init__(spark, folder, max_live_writes)
        self.key, self.sorted_by = key, sorted_by or key
        self._schema = schema

    @property
    def columns(self) -> list[str]:
        """The declared column names, excluding internal metadata columns."""
        return self._stored_schema.names[:-2]

    @cached_property
    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self._schema}, _change_no int, _deleted boolean")

    def read(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered by `row_filter`.

        `row_filter` is applied directly to the scan, so only matching rows are checked against later changes.
        """
        return (
            self._latest(self.live_writes(), row_filter)
            .filter("NOT _deleted")
            .selectExpr(*self.columns)
        )

    def as_sql(self) -> str:
        folders = [write.folder for write in self.live_writes()]
        schema = self._stored_schema
        return (
            f"SELECT {', '.join(self.columns)} FROM ({build_scan_sql(folders, schema)}) stored "
            f"ANTI JOIN ({build_scan_sql(folders[1:], schema)}) later "
            f"ON stored.{self.key} = later.{self.key} AND stored._change_no < later._change_no WHERE NOT _deleted"
        )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current rows for `keys_df`, which must have distinct keys and the `sorted_by` column."""
        prefilter = join_prefilter(self.changes(), keys_df, self.sorted_by)
        return self.read(
            lambda df: df.filter(prefilter).join(
                keys_df.select(self.key), self.key, "left_semi"
            )
        )

    def written_rows(self, after: int = 0) -> DataFrame:
        """Return at least the rows written since version `after`, current or superseded, using only a scan."""
        return self.changes(after).filter("NOT _deleted").drop("_deleted")

    def changes(self, after: int = 0) -> DataFrame:
        """Return `written_rows` plus tombstones: the last values of deleted rows, flagged as `_deleted`."""
        return self._stored(self.live_writes(after)).drop("_change_no")

    def starting_rows(self) -> DataFrame:
        """Return the first write's rows if it recorded no progress (so it has no input to replay), else no rows."""
        return self._stored(self._start()).selectExpr(*self.columns)

    def unused_folders(self) -> list[str]:
        """Return the folders eligible for cleanup, excluding the one that contains `starting_rows`."""
        seed_folders = [write.folder for write in self._start()]
        return [
            folder for folder in super().unused_folders() if folder not in seed_folders
        ]

    def upsert(self, df: DataFrame, progress: Progress = ()) -> None:
        """Insert or overwrite rows by key. `df` must have one row per key."""
        self._apply(df.withColumn("_deleted", lit(False)), progress)

    @scratch_scope()
    def merge(
        self, df: DataFrame, preference: Preference, progress: Progress = ()
    ) -> None:
        """Merge `df` into the table, keeping the top-ranked row per key according to `preference`.

        The merge is idempotent, and the result does not depend on how the input is ordered or batched.
        """
        self.upsert(self.improvements(df, preference), progress)

    def improvements(self, df: DataFrame, preference: Preference) -> DataFrame:
        """Return the rows `merge` would upsert: each key's top-ranked row, if new or outranking the stored row.

        Adds a `replaced` column with the rank of the stored row, or null for a new key.
        """
        deduped_df = keep_first(df, [self.key], preference.order())
        rank = preference.rank()
        if not self.exists():
            return deduped_df.withColumn("replaced", when(lit(False), rank))
        deduped_df = materialize(deduped_df)
        existing_df = self.rows_for(deduped_df).select(self.key, rank.alias("replaced"))
        return deduped_df.join(existing_df, self.key, "left").filter(
            isnull("replaced") | (rank < col("replaced"))
        )

    def synchronize(
        self, keys_df: DataFrame, df: DataFrame, progress: Progress = ()
    ) -> None:
        """Insert, update and delete rows so that the table matches `df` for the keys in `keys_df`."""
        row_struct = struct(*self.columns)
        old_df = self.rows_for(keys_df).select(self.key, row_struct.alias("old"))
        diff_df = (
            df.select(self.key, row_struct.alias("new"))
            .join(old_df, self.key, "full")
            .filter("NOT new <=> old")
        )
        changes_df = diff_df.selectExpr(
            "coalesce(new, old) AS row", "new IS NULL AS _deleted"
        )
        self._apply(changes_df.select("row.*", "_deleted"), progress)

    def _start(self) -> list[Write]:
        first_committed = islice(
            filter(self._is_finished, reversed(self._newest_first())), 1
        )
        return [write for write in first_committed if not write.progress]

    def _apply(self, changes_df: DataFrame, progress: Progress) -> None:
        version = self.version()
        versioned_df = changes_df.selectExpr(
            *self.columns, f"{version + 1} AS _change_no", "_deleted"
        )
        self._commit(
            versioned_df.sortWithinPartitions(self.sorted_by),
            replace=version == 0,
            progress=progress,
        )

    def _combined(self, writes: Sequence[Write]) -> DataFrame:
        # Retain tombstones for consumers of the table's change feed.
        return self._latest(writes).sortWithinPartitions(self.sorted_by)

    def _latest(
        self, writes: Sequence[Write], row_filter: RowFilter | None = None
    ) -> DataFrame:
        df = row_filter(self._stored(writes)) if row_filter else self._stored(writes)
        if len(writes) <= 1:
            return df
        changes_df = self._stored(writes[1:]).selectExpr(
            f"{self.key} AS _changed_key", "_change_no AS _changed_in"
        )
        return df.join(
            changes_df,
            expr(f"{self.key} = _changed_key AND _change_no < _changed_in"),
            "left_anti",
        )

    def _stored(self, writes: Sequence[Write]) -> DataFrame:
        return self._scan([write.folder for write in writes], self._stored_schema)
