"""Tests for the command-line interface."""

import pytest

from smeltery.cli import main
from smeltery.jobs import JOBS
from smeltery.session import TUNING_DEFAULTS, build_session
from tests.support.compare import assert_same_rows, run_job_sql, values


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert descriptions.keys() == JOBS.keys()


def test_run_stores_tables_and_saves_the_result(spark, odd_folder, warehouse, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "silver_orders",
            odd_folder,
            "--output-root",
            warehouse.root,
            "--save",
            result_path,
        ]
    )
    for df in (
        spark.read.parquet(result_path),
        warehouse.table("silver/orders").read(),
    ):
        assert_same_rows(df, run_job_sql("silver_orders", odd_folder))


def test_report_job_rejects_output_root(odd_folder, capsys):
    with pytest.raises(SystemExit):
        main(["run", "sales_cube", odd_folder, "--output-root", "anywhere"])
    assert "--save" in capsys.readouterr().err


def test_options_are_passed_to_job_as_typed_values(spark, odd_folder, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "top_products_by_category",
            odd_folder,
            "--set",
            "top=2",
            "--save",
            result_path,
        ]
    )
    assert set(values(spark.read.parquet(result_path), "sales_rank")) == {(1,), (2,)}


@pytest.mark.parametrize(
    ("assignment", "message"),
    [("feed=invoices", "no value for feed"), ("top=1", "it has: feed")],
)
def test_invalid_options_exit_with_error_message(
    odd_folder, capsys, assignment, message
):
    with pytest.raises(SystemExit):
        main(["run", "scan_table", odd_folder, "--set", assignment])
    assert message in capsys.readouterr().err


def test_warehouse_tables_can_be_listed_and_queried(
    spark, odd_folder, warehouse, capsys
):
    for _ in range(2):
        n_payments = JOBS["bronze_payments"](spark, odd_folder, warehouse.root).count()
    main(["tables", warehouse.root])
    assert capsys.readouterr().out.split() == ["bronze/payments", "version", "2"]
    main(["tables", warehouse.root, "--unused"])
    assert capsys.readouterr().out.split() == [
        warehouse.folder("bronze/payments/00000001-00000001")
    ]
    main(["sql", warehouse.root, "SELECT count(*) FROM bronze_payments"])
    assert f" {n_payments}|" in capsys.readouterr().out


def test_refresh_is_visible_to_other_sessions_only_after_publish(
    spark, warehouse, capsys
):
    def count_published_rows():
        return spark.newSession().table("shop_gold.fact_sales").count()

    warehouse.store("gold/fact_sales", spark.range(3))
    main(["publish", warehouse.root, "--prefix", "shop_"])
    assert capsys.readouterr().out.split() == ["shop_gold.fact_sales"]
    warehouse.store("gold/fact_sales", spark.range(5))
    assert count_published_rows() == 3
    main(["publish", warehouse.root, "--prefix", "shop_"])
    assert count_published_rows() == 5


def test_user_config_overrides_tuning_defaults(spark, configure):
    overridden_key, *other_keys = TUNING_DEFAULTS
    configure({overridden_key: "2"})
    assert build_session().conf.get(overridden_key) == "2"
    assert all(spark.conf.get(key) == TUNING_DEFAULTS[key] for key in other_keys)
