"""Cleaning rules for payments."""

from pyspark.sql import DataFrame

from smeltery.operators.dedup import Preference
from smeltery.operators.relational import drop_null_keys
from smeltery.sources.feeds import PAYMENTS

SCHEMA = "payment_id string, order_id string, payment_method string, amount double, currency string, status string"
FIRST_PAYMENT = Preference(
    smallest=("payment_id", "payment_method", "amount", "currency", "status")
)


def clean_payments(payments: DataFrame) -> DataFrame:
    """Drop lineage columns and rows with a null payment id. Duplicates are kept, and refunds keep their sign."""
    return drop_null_keys(payments, "payment_id").select(*PAYMENTS.fields)
