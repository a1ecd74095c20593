"""Bronze source tables and their grain columns."""

from tallyhouse.plans.tables import BRONZE, Table

ref_codes = Table(BRONZE, "ref_codes", ("code_id",))
pc_products = Table(BRONZE, "pc_products", ("change_id",))
account_records = Table(BRONZE, "account_records", ("record_id",))
ec_orders = Table(BRONZE, "ec_orders", ("order_id",))
pos_transactions = Table(BRONZE, "pos_transactions", ("txn_id",))
order_events = Table(BRONZE, "order_events", ("event_id",))
rr_returns = Table(BRONZE, "rr_returns", ("return_id",))
customer_feedback = Table(BRONZE, "customer_feedback", ("feedback_id",))
inventory_movements = Table(BRONZE, "inventory_movements", ("movement_id", "node_type"))
inventory_snapshots = Table(
    BRONZE, "inventory_snapshots", ("node_id", "sku", "snapshot_date")
)
listings = Table(BRONZE, "listings", ("listing_id",))
web_events = Table(BRONZE, "web_events", ("event_id",))

# These feeds can redeliver rows, so rows with the same grain key are exact duplicates.
TABLES_WITH_DUPLICATES = (
    order_events,
    inventory_movements,
    inventory_snapshots,
    web_events,
)

SOURCE_TABLES = (
    ref_codes,
    pc_products,
    account_records,
    ec_orders,
    pos_transactions,
    order_events,
    rr_returns,
    customer_feedback,
    inventory_movements,
    inventory_snapshots,
    listings,
    web_events,
)
