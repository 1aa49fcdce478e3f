"""XML paths of the sales record fields. Each path step selects the first matching element; `@` marks an attribute."""

RECORD_TAGS = ("SalesData", "Transaction", "Entry")

ITEM_PATH = "Items/Item"
ITEM_FIELDS = {
    "sku": "SKU",
    "description": "Description",
    "quantity": "Quantity",
    "unit_price": "UnitPrice",
    "currency": "UnitPrice/@currency",
}
RECORD_FIELDS = {
    "trans_id": "TransactionID",
    "order_id": "Order/OrderID",
    "order_date": "Order/OrderDate",
    "customer_id": "Order/Customer/CustomerID",
    "first_name": "Order/Customer/Name/FirstName",
    "last_name": "Order/Customer/Name/LastName",
    "misspelt_last_name": "Order/Customer/Name/LastLastName",
    "email": "Order/Customer/Email",
    **{field: f"{ITEM_PATH}/{path}" for field, path in ITEM_FIELDS.items()},
    "payment_method": "Payment/Method",
    "amount": "Payment/Amount",
}

# Batch-level order fields take precedence over record-level values.
BATCH_FIELDS = ("order_id", "order_date")


def get_parent_tags() -> dict[str, tuple[str, ...]]:
    """Map each known tag to its allowed parent tags."""
    parents = dict.fromkeys(RECORD_TAGS, ("SalesData",))
    for path in RECORD_FIELDS.values():
        tags = [step for step in path.split("/") if not step.startswith("@")]
        parents[tags[0]] = RECORD_TAGS
        parents.update({child: (parent,) for parent, child in zip(tags, tags[1:])})
    return parents
