"""Tests that compare sketches with exact results and evaluate models on held-out rows."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean, median

from smeltery.jobs import JOBS
from tests.support.compare import (
    as_rows,
    assert_same_rows,
    select_columns,
    run_job_sql,
    values,
)
from tests.support.tables import read_table, write_tables


def test_buyer_counts_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for order in run_job_sql("silver_orders", folder):
        month = order["order_date"].replace(day=1)
        channel = order["channel"]
        for group in [
            (0, month, channel),
            (1, month, None),
            (2, None, channel),
            (3, None, None),
        ]:
            groups[group] += (
                [order["customer_id"]] if order["customer_id"] is not None else []
            )
    rows = JOBS["approx_distinct_buyers"](spark, folder).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        group for group, buyers in groups.items() if buyers
    )
    for row in rows:
        exact = len(set(groups[row[:3]]))
        assert row.n_rows == len(groups[row[:3]])
        assert row.approx_buyers >= 1 and abs(row.approx_buyers - exact) <= 0.05 * exact


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for sale in run_job_sql("silver_transactions", folder):
        if sale["amount"] is not None:
            groups[sale["currency"], sale["payment_method"]].append(sale["amount"])
    rows = JOBS["approx_amount_quantiles"](spark, folder).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (*group, pct) for group in groups for pct in (1, 25, 50, 75, 99)
    )
    for row in rows:
        amounts, quantile = groups[row[:2]], row.pct / 100
        assert row.n_amounts == len(amounts) and row.approx_amount in amounts
        assert (
            sum(amount < row.approx_amount for amount in amounts)
            <= (quantile + 0.005) * len(amounts) + 1
        )
        assert (
            sum(amount <= row.approx_amount for amount in amounts)
            >= (quantile - 0.005) * len(amounts) - 1
        )


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, folder):
    records = read_table(folder, "raw_transactions")
    placeholders = {
        "customer_id": "UNKNOWN_CUSTID",
        "order_id": "UNKNOWN_Order",
        "sku": "UNKNOWN_SKU",
    }
    exact = Counter(
        (key, (row[key] or "").strip(" ") or placeholders[key])
        for row in records
        for key in placeholders
    )
    rows = JOBS["approx_hot_keys"](spark, folder).collect()
    assert {key for key, count in exact.items() if count >= 0.01 * len(records)} <= {
        row[:2] for row in rows
    }
    for row in rows:
        assert row.total_rows == len(records) and exact[row[:2]] >= 0.005 * len(records)
        assert abs(row.approx_rows - exact[row[:2]]) <= 0.005 * len(records)


def test_one_percent_key_is_detected_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    records = [
        {"customer_id": "hot" if n % 100 == 0 else f"C{n}"} for n in range(200_000)
    ]
    rows = JOBS["approx_hot_keys"](
        spark, write_tables(tmp_path, raw_transactions=records)
    ).collect()
    (hot_key,) = [row for row in rows if row.column_name == "customer_id"]
    assert hot_key.key_value == "hot" and abs(hot_key.approx_rows - 2000) <= 100


def test_every_uncategorized_description_gets_a_known_category(spark, folder):
    categorized = [
        product
        for product in run_job_sql("silver_products", folder)
        if product["category"] is not None
    ]
    skus = {product["sku"] for product in categorized}
    sales = run_job_sql("silver_transactions", folder)
    expected = Counter(sale["description"] for sale in sales if sale["sku"] not in skus)
    del expected["no description"]
    rows = JOBS["predict_product_category"](spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected.items())
    assert {row.predicted_category for row in rows} <= {
        product["category"] for product in categorized
    }
    normalized_predictions = {
        (row.description.lower(), row.predicted_category) for row in rows
    }
    assert len(normalized_predictions) == len(dict(normalized_predictions))


def test_category_predictions_are_accurate_on_held_out_names(
    spark, large_sample_folder
):
    folder = large_sample_folder
    training_names = {
        p["product_name"]
        for p in run_job_sql("silver_products", folder)
        if p["category"]
    }
    ground_truth = {
        (p["product_name"], p["category"])
        for p in read_table(folder, "raw_products")
        if p["category"]
    }
    held_out = dict(ground_truth).keys() - training_names
    predictions = values(
        JOBS["predict_product_category"](spark, folder),
        "description",
        "predicted_category",
    )
    is_correct = [
        prediction in ground_truth
        for prediction in predictions
        if prediction[0] in held_out
    ]
    assert len(is_correct) >= 100 and mean(is_correct) >= 0.7


def test_predicted_category_is_null_without_training_data(spark, tmp_path):
    folder = write_tables(
        tmp_path, raw_transactions=[{"trans_id": "T1", "description": "Kettle"}]
    )
    assert JOBS["predict_product_category"](spark, folder).collect() == [
        ("Kettle", 1, None)
    ]


def test_missing_and_held_out_amounts_get_finite_positive_estimates(spark, folder):
    rows = as_rows(JOBS["estimate_missing_amounts"](spark, folder))
    expected = [
        {**sale, "row_role": "missing" if sale["amount"] is None else "test"}
        for sale in run_job_sql("silver_transactions", folder)
        if sale["quantity"] and sale["unit_price"]
        if sale["amount"] is None
        or (sale["amount"] > 0 and sale["ingested_at"] >= datetime(2024, 11, 1))
    ]
    columns = "transaction_id order_id sku quantity unit_price currency amount ingested_at row_role".split()
    assert_same_rows(
        rows, select_columns(expected, *columns), ignore=["estimated_amount"]
    )
    assert all(0 < row["estimated_amount"] < math.inf for row in rows)


def test_estimates_outperform_median_baseline_on_held_out_sales(spark, sample_folder):
    test_rows = (
        JOBS["estimate_missing_amounts"](spark, sample_folder)
        .filter("row_role = 'test'")
        .collect()
    )
    baseline = median(row.amount for row in test_rows)
    error = mean(abs(math.log(row.estimated_amount / row.amount)) for row in test_rows)
    assert error <= 0.5 * mean(
        abs(math.log(baseline / row.amount)) for row in test_rows
    )


def test_markups_are_learned_per_price_band_from_training_period_only(spark, tmp_path):
    def make_sales(count, price, amount, month):
        sale = {
            "quantity": "2",
            "unit_price": price,
            "amount": amount,
            "ingested_at": datetime(2024, month, 1),
        }
        return [{**sale, "trans_id": f"T{n}"} for n in range(count)]

    records = (
        make_sales(60, "5", "30", 1)
        + make_sales(40, "500", "1100", 1)
        + make_sales(500, "5", "9999", 12)
    )
    records += [
        sale
        for price in ("6", "510", "50", "1e308")
        for sale in make_sales(1, price, None, 6)
    ]
    result = JOBS["estimate_missing_amounts"](
        spark, write_tables(tmp_path, raw_transactions=records)
    )
    estimates = dict(values(result, "unit_price", "estimated_amount"))
    assert {price: round(estimates[price]) for price in (5, 6, 510, 50)} == {
        5: 30,
        6: 36,
        510: 1122,
        50: 300,
    }
    assert math.isfinite(estimates[1e308])
