"""Silver tables in which each row derives from a single Bronze row, so new loads can be appended incrementally.

These include the flattened XML table, which saves downstream jobs from parsing the documents again.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from smeltery.plans.bronze.loading import bronze_table
from smeltery.sources.feeds import TRANSACTIONS, Feed
from smeltery.sources.raw import FeedReader
from smeltery.sources.xml.extraction import child_records
from smeltery.storage.warehouse import Warehouse

FLAT_TABLE = "silver/xml_flatten"


def sync_from_bronze(
    warehouse: Warehouse,
    name: str,
    feeds: Sequence[Feed],
    transform: Callable[[FeedReader], DataFrame],
) -> None:
    """Transform and append the feeds' new loads. Fall back to a full refresh if any source table was rewritten."""
    table = warehouse.table(name)
    sources = {feed: bronze_table(warehouse, feed) for feed in feeds}
    versions = tuple(source.version() for source in sources.values())
    checkpoint = table.progress()
    if versions == checkpoint:
        return
    processed_versions = dict(zip(feeds, checkpoint))
    if processed_versions and all(
        sources[feed].only_appended_since(version)
        for feed, version in processed_versions.items()
    ):
        table.append(
            transform(lambda feed: sources[feed].read(after=processed_versions[feed])),
            versions,
        )
    else:
        warehouse.store(name, transform(lambda feed: sources[feed].read()), versions)


def refresh_flat_table(warehouse: Warehouse) -> DataFrame:
    """Overwrite the flattened table with the `child_records` of all Bronze documents and return the stored rows."""
    bronze = bronze_table(warehouse, TRANSACTIONS)
    checkpoint = (bronze.version(),)
    return warehouse.store(FLAT_TABLE, child_records(bronze.read()), checkpoint)


def refresh_and_read_new_records(warehouse: Warehouse, after_version: int) -> DataFrame:
    """Sync the flattened table and return the records loaded after a Bronze version. May include older records."""
    sync_from_bronze(
        warehouse,
        FLAT_TABLE,
        [TRANSACTIONS],
        lambda raw: child_records(raw(TRANSACTIONS)),
    )
    flat_table = warehouse.table(FLAT_TABLE)
    return flat_table.read(
        after=max(
            (
                write.number
                for write in flat_table.live_writes()
                if write.progress <= (after_version,)
            ),
            default=0,
        )
    )


def read_flat_records(warehouse: Warehouse) -> DataFrame:
    """Return the `child_records` of all Bronze documents, reusing the flattened table unless it is stale."""
    bronze = bronze_table(warehouse, TRANSACTIONS)
    flat_table = warehouse.table(FLAT_TABLE)
    return (
        flat_table.read()
        if flat_table.progress() == (bronze.version(),)
        else child_records(bronze.read())
    )
