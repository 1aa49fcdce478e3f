"""Deterministic deduplication by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr


@dataclass(frozen=True)
class Preference:
    """Row precedence for deduplication: `latest` timestamp descending, then `smallest` ascending, nulls last."""

    latest: str | None = None
    smallest: tuple[str, ...] = ()

    def then(self, *columns: str) -> "Preference":
        """Return a copy with `columns` appended as ascending tie-breakers."""
        return Preference(self.latest, (*self.smallest, *columns))

    def order(self) -> list[Column]:
        """Return sort expressions that put the preferred row first."""
        recency = [desc(self.latest)] if self.latest else []
        return recency + [asc_nulls_last(name) for name in self.smallest]

    def rank(self) -> Column:
        """Return a single struct sort key that is smallest for the preferred row."""
        age = (
            [f"TIMESTAMP_NTZ'1970-01-01' - {self.latest} AS age"] if self.latest else []
        )
        tie_breakers = [
            f"{name} IS NULL AS {name}_is_null, {name}" for name in self.smallest
        ]
        return expr(f"struct({', '.join(age + tie_breakers)})")


def keep_first(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given order. Null keys are treated as equal.

    Spark applies the limit in each input partition before the shuffle, so even a heavily duplicated key
    shuffles only one row per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
