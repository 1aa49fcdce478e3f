"""Tests for withdrawing a loaded file from a merged table bootstrapped from raw tables. All customers are fictional."""

import pytest

from smeltery.operators.relational import literal_rows
from smeltery.plans.gold.withdrawal import WITHDRAWN_FILES_SCHEMA, withdraw_files
from smeltery.plans.silver.upserts import silver_customers_upsert
from smeltery.storage.keyed_table import KeyedTable
from tests.support.compare import values
from tests.support.tables import write_tables

HEADER = "customer_id,first_name,last_name,email,loyalty_tier,signup_source,is_active"


def test_withdrawing_file_restores_overwritten_raw_rows(spark, tmp_path, warehouse):
    initial_lines = [
        "C1,Ann,Lee,ann@example.org,Regular,Web,true",
        "C2,Bo,Ray,bo@example.org,Premier,Web,true",
    ]
    update_lines = [
        "C1,Ann,Lee,ann@example.org,VIP,Web,true",
        "C2,Bo,Ray,bo@example.org,Premier,Web,false",
        "C3,Cy,Orr,cy@example.org,VIP,Web,true",
    ]
    folder = write_tables(
        tmp_path / "input",
        raw_customers_a=[
            dict(zip(HEADER.split(","), line.split(","))) for line in initial_lines
        ],
        landed_csv=[
            {
                "file_name": "bad_Customer.csv",
                "content": "\n".join([HEADER, *update_lines]),
            }
        ],
    )

    def upsert_and_get_tiers():
        return dict(
            values(
                silver_customers_upsert(spark, folder, warehouse.root),
                "customer_id",
                "loyalty_tier",
            )
        )

    assert upsert_and_get_tiers() == {"C1": "VIP", "C3": "VIP"}
    withdraw_files(
        warehouse,
        literal_rows(
            spark, [("customers_a", "bad_Customer.csv")], WITHDRAWN_FILES_SCHEMA
        ),
    )
    assert upsert_and_get_tiers() == {"C1": "Regular", "C2": "Premier"}


@pytest.mark.parametrize(("progress", "starting"), [((), [(0,)]), ((1,), [])])
def test_compaction_retains_initial_write_only_if_not_replayable(
    spark, tmp_path, progress, starting
):
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        "key string, value int",
        "key",
        max_live_writes=2,
    )
    table.upsert(spark.sql("SELECT 'a' AS key, 0 AS value"), progress)
    (initial_write,) = table.live_writes()
    for value in (1, 2):
        table.upsert(spark.sql(f"SELECT 'a' AS key, {value} AS value"))
    assert (
        initial_write not in table.live_writes()
        and values(table.starting_rows(), "value") == starting
    )
    assert (initial_write.folder in table.unused_folders()) == bool(progress)
