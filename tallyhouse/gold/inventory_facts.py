"""Inventory fact tables. The snapshots are semi-additive: never sum them across dates."""

from pyspark.sql import DataFrame

from tallyhouse.functions.keys import surrogate_key, surrogate_keys
from tallyhouse.operators.governance import (
    CERTAINTY_COLUMN,
    CLASSIFICATION_COLUMN,
    REASON_COLUMN,
)
from tallyhouse.plans.tables import gold_table
from tallyhouse.silver import inventory


@gold_table(
    reads=[inventory.store_inventory],
    grain=["store_id", "sku", "snapshot_date"],
    dated_by="snapshot_date",
)
def fact_store_inventory_snapshot(stock: DataFrame) -> DataFrame:
    """End-of-day stock per product and store, either observed or reconstructed."""
    return stock.select(
        "store_id",
        "sku",
        "snapshot_date",
        *surrogate_keys(
            date_key="snapshot_date", store_key="store_id", product_key="sku"
        ),
        "physical_qty",
        "sellable_qty",
        "oversell_flag",
        "anomaly_flag",
        REASON_COLUMN,
        "resolution_method",
        CERTAINTY_COLUMN,
    )


@gold_table(
    reads=[inventory.warehouse_inventory],
    grain=["warehouse_id", "sku", "snapshot_date"],
    dated_by="snapshot_date",
)
def fact_warehouse_inventory_snapshot(stock: DataFrame) -> DataFrame:
    """End-of-day stock per product and warehouse, with available-to-promise (ATP) quantities."""
    return stock.select(
        "warehouse_id",
        "sku",
        "snapshot_date",
        *surrogate_keys(
            date_key="snapshot_date",
            warehouse_key="warehouse_id",
            product_key="sku",
            seller_key="owner_seller_id",
        ),
        "physical_qty",
        "sellable_qty",
        "atp_qty",
        "core_atp_qty",
        "third_party_atp_qty",
        REASON_COLUMN,
        "resolution_method",
        CERTAINTY_COLUMN,
    )


@gold_table(
    reads=[inventory.inventory_movements],
    grain=["movement_id", "node_type"],
    dated_by="movement_date",
)
def fact_inventory_transaction(movements: DataFrame) -> DataFrame:
    """One row per signed stock movement.

    ``node_key`` references a store or a warehouse, depending on ``node_type``.
    """
    return movements.select(
        "movement_id",
        "node_type",
        "node_id",
        "sku",
        "movement_date",
        *surrogate_keys(
            date_key="movement_date", product_key="sku", node_key="node_id"
        ),
        surrogate_key(inventory.movement_code_set(), "source_code").alias(
            "movement_type_key"
        ),
        "movement_type",
        "quantity_delta",
        REASON_COLUMN,
        CLASSIFICATION_COLUMN,
        CERTAINTY_COLUMN,
    )
