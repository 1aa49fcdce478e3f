"""Placeholders for missing values, and data quality flags.

Downstream reports filter on these exact strings, including the misspelled and inconsistent ones.
"""

UNKNOWN_CUSTOMER_NAME = "Unknown"
UNKNOWN_DATE = "1900-01-01"
TRANSACTION_PLACEHOLDERS = {
    "order_id": "UNKNOWN_Order",
    "customer_id": "UNKNOWN_CUSTID",
    "full_name": "UNKNOWN_NAME",
    "email": "ivalid_email",
    "sku": "UNKNOWN_SKU",
    "description": "no description",
}

GENERATED_ID_PREFIX = "TEMP-"
GENERATED_ID_NO_ORDER = "UNK"

AMOUNT_MISSING = "ERROR: Missing Revenue"
AMOUNT_NOT_POSITIVE = "WARNING: Zero or Negative Value"
AMOUNT_OK = "OK"
