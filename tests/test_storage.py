"""Tests for table storage: atomic writes, upserts and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from smeltery.jobs import JOBS
from smeltery.operators.dedup import Preference
from smeltery.operators.relational import literal_rows
from smeltery.session import run_concurrently
from smeltery.storage.keyed_table import KeyedTable
from smeltery.storage.scratch import materialize, new_scratch_path, scratch_scope
from smeltery.storage.table import Table
from tests.support.compare import values
from tests.support.faults import stopping_at
from tests.support.tables import write_tables

SCHEMA = "key string, value int"
PREFER_SMALLEST = Preference(smallest=("value",))


@pytest.fixture
def rows(spark):
    return lambda **values_by_key: literal_rows(
        spark, list(values_by_key.items()), SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/odd [folder]/table", SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/table", SCHEMA, "key", max_live_writes=3)


def contents(table):
    pairs = values(table.read(), "key", "value")
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def get_last_written_keys(table):
    return sorted(
        row.key
        for row in table.spark.read.parquet(table.live_writes()[-1].folder).collect()
    )


def test_unwritten_table_is_empty_with_schema_and_raises_without(spark, table):
    assert (
        table.read().dtypes == [("key", "string"), ("value", "int")]
        and contents(table) == {}
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, table.folder).read()


def test_replace_supersedes_previous_writes_with_snapshot_isolation(table, rows):
    table.append(rows(a=1))
    table.append(rows(b=2))
    previous_writes = table.live_writes()
    snapshot_df = table.read()
    table.replace(table.read().withColumn("value", col("value") * 10))
    table.append(rows(c=3))
    assert contents(table) == {"a": 10, "b": 20, "c": 3}
    assert values(snapshot_df, "value") == [(1,), (2,)]
    assert table.unused_folders() == [write.folder for write in previous_writes]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_uncommitted_write_is_not_visible(table, rows, write):
    table.append(rows(a=1))
    with stopping_at("table"):
        write(table, rows(b=2))
    assert len({file.parent for file in Path(table.folder).rglob("*.parquet")}) == 2
    assert contents(table) == {"a": 1}
    table.append(rows(c=3))
    assert contents(table) == {"a": 1, "c": 3}


def test_delete_keeps_rows_where_condition_is_null(table, rows):
    table.append(rows(a=1, b=2, c=None))
    table.delete(col("value") == 1)
    assert contents(table) == {"b": 2, "c": None}
    table.delete(col("value") == 1)
    assert table.version() == 2


def test_merge_writes_only_new_or_preferred_rows(keyed, rows):
    keyed.merge(rows(a=5, b=5, c=5, d=None), PREFER_SMALLEST)
    keyed.merge(rows(a=4, b=5, c=6, d=9, e=1), PREFER_SMALLEST)
    assert contents(keyed) == {"a": 4, "b": 5, "c": 5, "d": 9, "e": 1}
    assert get_last_written_keys(keyed) == ["a", "d", "e"]


def test_synchronize_inserts_updates_and_deletes_only_given_keys(keyed, rows):
    keyed.upsert(rows(a=1, b=2, c=3, d=4))
    keyed.synchronize(rows(a=0, b=0, c=0, e=0, f=0), rows(a=1, b=None, e=5))
    assert contents(keyed) == {"a": 1, "b": None, "d": 4, "e": 5}
    assert get_last_written_keys(keyed) == ["b", "c", "e"]
    keyed.upsert(rows(c=30))
    assert contents(keyed)["c"] == 30


def test_accumulated_writes_are_compacted(keyed, rows):
    expected = {}
    for step in range(9):
        changes = {"a": step, f"k{step}": step}
        keyed.upsert(rows(**changes))
        expected |= changes
        assert contents(keyed) == expected
        assert len(keyed.live_writes()) <= 3


def test_small_writes_are_compacted_without_rewriting_large_base(spark, keyed, rows):
    keyed.upsert(
        spark.range(5000).selectExpr("concat('k', id) AS key", "int(id) AS value")
    )
    base_write, expected = keyed.live_writes()[0], contents(keyed)
    for step in range(6):
        keyed.synchronize(rows(**{"a": 0, f"k{step}": 0}), rows(a=step))
        expected = {
            key: value for key, value in expected.items() if key != f"k{step}"
        } | {"a": step}
    assert contents(keyed) == expected
    assert keyed.live_writes()[0] == base_write and len(keyed.live_writes()) <= 3


def test_up_to_date_incremental_reader_sees_each_append_exactly_once(
    spark, table, rows
):
    table = Table(spark, table.folder, SCHEMA, max_live_writes=2)
    for step in range(5):
        version = table.version()
        table.append(rows(**{f"k{step}": step}))
        assert values(table.read(after=version), "value") == [(step,)]
    assert len(contents(table)) == 5 and len(table.live_writes()) == 2
    assert {(3,), (4,)} <= set(values(table.read(after=3), "value"))


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, table, rows):
    table = Table(spark, table.folder, SCHEMA, max_live_writes=2)
    table.append(rows(a=1))
    table.append(rows(b=2))
    with stopping_at("table", skip=1):
        table.append(rows(c=3))
    assert contents(table) == {"a": 1, "b": 2, "c": 3}
    table.append(rows(d=4))
    assert (
        contents(table) == {"a": 1, "b": 2, "c": 3, "d": 4}
        and len(table.live_writes()) == 2
    )


def test_progress_commits_atomically_with_rows_and_survives_later_writes(keyed, rows):
    keyed.upsert(rows(a=1), progress=(0, 7))
    with stopping_at("table"):
        keyed.upsert(rows(a=2), progress=(1, 8))
    for step in range(4):
        keyed.upsert(rows(b=step))
    assert keyed.progress() == (0, 7) and contents(keyed) == {"a": 1, "b": 3}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_scratch_scope_cleans_up_only_its_own_directories(rows):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_data_dir(materialize(rows(a=1)))
    with scratch_scope():
        outer_dir = get_data_dir(materialize(rows(a=1)))
        with pytest.raises(KeyError), scratch_scope():
            inner_dir = get_data_dir(materialize(rows(a=1)))
            raise KeyError
        assert outer_dir.exists() and not inner_dir.exists()
    assert unscoped_dir.exists() and not outer_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_failed_concurrent_step_does_not_cancel_others(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 1, 2])
    assert sorted(results) == [3, 6]


def test_default_applies_only_to_missing_column(spark, tmp_path):
    folder = write_tables(
        tmp_path, raw_orders_a=[{"order_id": "A"}], raw_orders_c=[{"order_id": "C"}]
    )
    appended_df = JOBS["append_table"](spark, folder, default_channel="Store")
    assert values(appended_df, "order_id", "channel") == [("A", None), ("C", "Store")]
