"""Client feed definitions. All are declared explicitly; nothing is inferred from the data."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from smeltery.operators.relational import any_of

LINEAGE_SCHEMA = "file_name string, ingested_at timestamp_ntz"


@dataclass(frozen=True)
class Feed:
    """A source feed, defined by its case-sensitive file name suffixes and its ordered fields.

    `numbers` lists the fields stored as doubles; all others are strings. If `reloaded` is set, the feed's own job
    performs a full reload; otherwise it loads new files incrementally.
    """

    name: str
    endings: tuple[str, ...]
    fields: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    reloaded: bool = True

    @property
    def schema(self) -> str:
        """The DDL schema of the feed's raw rows."""
        columns = [
            f"{field} {'double' if field in self.numbers else 'string'}"
            for field in self.fields
        ]
        return ", ".join([*columns, LINEAGE_SCHEMA])


CUSTOMERS_A = Feed(
    "customers_a",
    endings=("Customer.csv",),
    fields=(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "loyalty_tier",
        "signup_source",
        "is_active",
    ),
    reloaded=False,
)
CUSTOMERS_C = Feed(
    "customers_c",
    endings=("Customer.CSV",),
    fields=("customer_id", "customer_name", "email", "segment", "is_active"),
    reloaded=False,
)
ORDERS_A = Feed(
    "orders_a",
    endings=("Orders.csv",),
    fields=("order_id", "customer_id", "order_date", "order_status", "channel"),
)
ORDERS_C = Feed(
    "orders_c",
    endings=("Order.csv",),
    fields=("order_id", "customer_id", "order_date", "order_status"),
)
PRODUCTS = Feed(
    "products",
    endings=("Product.csv", "Products.csv"),
    fields=("sku", "product_name", "category", "unit_price", "currency", "is_active"),
    numbers=("unit_price",),
)
PAYMENTS = Feed(
    "payments",
    endings=("Payments.csv",),
    fields=("payment_id", "order_id", "payment_method", "amount", "currency", "status"),
    numbers=("amount",),
)
TRANSACTIONS = Feed(
    "transactions",
    endings=(".xml", ".txt"),
    fields=(
        "trans_id",
        "order_id",
        "order_date",
        "customer_id",
        "full_name",
        "email",
        "sku",
        "description",
        "quantity",
        "unit_price",
        "currency",
        "payment_method",
        "amount",
    ),
)

CSV_FEEDS = (CUSTOMERS_A, CUSTOMERS_C, ORDERS_A, ORDERS_C, PRODUCTS, PAYMENTS)
ALL_FEEDS = (TRANSACTIONS, *CSV_FEEDS)


def file_name_ends_with(suffixes: tuple[str, ...]) -> Column:
    """Return whether `file_name` ends with any of the suffixes."""
    return any_of(col("file_name").endswith(suffix) for suffix in suffixes)


def csv_feed_name() -> Column:
    """Return the name of the CSV feed that matches `file_name`, or null if none does."""
    return coalesce(
        *[when(file_name_ends_with(feed.endings), feed.name) for feed in CSV_FEEDS]
    )
