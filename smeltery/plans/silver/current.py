"""Access to the current Silver tables for reports, regardless of how the warehouse is maintained."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.skew import SaltCounts
from smeltery.plans.inputs import make_feed_reader
from smeltery.plans.silver.layer import DerivedSilver, Silver, StoredSilver
from smeltery.plans.silver.upserts import MergedSilver
from smeltery.storage import filesystem
from smeltery.storage.table import TableFolder
from smeltery.storage.warehouse import Warehouse


class CurrentSilver(Silver):
    """Reads the fully refreshed or merged table, whichever is newer, or computes it on demand if neither exists.

    Merged orders, products and payments keep only one row per key, so their full tables always take precedence.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._merged = MergedSilver(warehouse)
        self._has_silver = filesystem.exists(
            warehouse.spark, warehouse.folder("silver")
        )

    def table(self, name: str) -> DataFrame:
        df = self._source(name).table(name)
        return df.drop("source_format", "id_origin") if name == "transactions" else df

    def has_one_row_per_key(self, name: str) -> bool:
        return self._source(name).has_one_row_per_key(name)

    def hot_keys(self, keys: Sequence[str]) -> dict[str, SaltCounts]:
        return self._source("transactions").hot_keys(keys)

    def stored(self, name: str) -> TableFolder | None:
        """Return the stored table that takes precedence, or None if there is none."""
        if not self._has_silver:
            return None
        tables = [
            table
            for table in (
                self._warehouse.table(f"silver/{name}"),
                self._merged.keyed(name),
            )
            if table.exists()
        ]
        if self._merged.has_one_row_per_key(name):
            return next(iter(tables), None)
        return max(tables, key=TableFolder.written_ms, default=None)

    def as_sql(self, name: str) -> str | None:
        """Return the SQL query for a catalog view over the table, or None if the table is not stored."""
        if self._source(name) is self._merged:
            return self._merged.as_sql(name)
        return stored_table.as_sql() if (stored_table := self.stored(name)) else None

    def _source(self, name: str) -> Silver:
        stored_table = self.stored(name)
        if stored_table is None:
            return DerivedSilver(
                make_feed_reader(self._warehouse.spark, self._warehouse.root)
            )
        return (
            self._merged
            if stored_table.folder == self._merged.keyed(name).folder
            else StoredSilver(self._warehouse)
        )


def get_current_silver(spark: SparkSession, folder: str) -> CurrentSilver:
    """Return the Silver tables stored in `folder`, falling back to computing them on demand from its raw data."""
    return CurrentSilver(Warehouse(spark, folder))
