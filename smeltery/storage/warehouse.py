"""The warehouse root folder, which contains the tables of every layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.storage import filesystem
from smeltery.storage.scratch import new_scratch_path
from smeltery.storage.table import Progress, Table

LAYERS = ("bronze", "silver", "gold", "quarantine", "audit", "export")


class Warehouse:
    """Tables named like `silver/orders` under `root`; without a root, under a new shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")
        self._known_schemas: dict[str, StructType] = {}

    def folder(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def table_names(self) -> list[str]:
        """List the tables that have a folder in one of the `LAYERS`."""
        return [
            f"{layer}/{name}"
            for layer in LAYERS
            for name in filesystem.list_names(self.spark, self.folder(layer))
        ]

    def table(self, name: str) -> Table:
        """Return the named table, which need not exist yet."""
        return Table(self.spark, self.folder(name), self._known_schemas.get(name))

    def store(self, name: str, df: DataFrame, progress: Progress = ()) -> DataFrame:
        """Overwrite the named table with `df` and read it back."""
        self.table(name).replace(df, progress)
        self._known_schemas[name] = df.schema
        return self.table(name).read()
