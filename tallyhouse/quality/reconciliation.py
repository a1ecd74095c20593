"""Reconciliation of store stock snapshots against the movement ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, when

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.plans.warehouse import filter_by_phase_dates
from tallyhouse.policy import Phase

STORE_SKU_KEY = ("store_id", "sku")


def reconcile_inventory(
    stock: DataFrame, movements: DataFrame, phase: Phase, tolerance: int = 0
) -> DataFrame:
    """Return the store and SKU pairs whose stock change differs from the ledger's net movement.

    ``residual`` uses all movements in the phase. Snapshots are taken at the end of the day, so
    ``residual_after_opening`` excludes movements before the first snapshot or after the last.
    If it is 0, the ledger is consistent and the difference comes only from the phase boundaries.
    """
    balances = (
        filter_by_phase_dates(stock, "snapshot_date", phase)
        .groupBy(*STORE_SKU_KEY)
        .agg(
            *alias_columns(
                opened=F.min("snapshot_date"),
                closed=F.max("snapshot_date"),
                opening_qty=min_by("physical_qty", "snapshot_date"),
                closing_qty=max_by("physical_qty", "snapshot_date"),
            )
        )
    )
    daily_movements = (
        filter_by_phase_dates(movements, "movement_date", phase)
        .filter(col("node_type") == "STORE")
        .groupBy(col("node_id").alias("store_id"), "sku", "movement_date")
        .agg(F.sum("quantity_delta").alias("moved"))
    )
    movement_date = col("movement_date")
    moved_between_snapshots = when(
        (movement_date > col("opened")) & (movement_date <= col("closed")), col("moved")
    )
    observed_change = col("closing_qty") - col("opening_qty")
    return (
        balances.join(daily_movements, list(STORE_SKU_KEY), "left")
        .groupBy(*STORE_SKU_KEY, "opening_qty", "closing_qty")
        .agg(
            *alias_columns(
                observed_change=observed_change,
                net_movement=null_to_zero(F.sum("moved")),
                residual=observed_change - null_to_zero(F.sum("moved")),
                residual_after_opening=observed_change
                - null_to_zero(F.sum(moved_between_snapshots)),
            )
        )
        .filter(F.abs("residual") > tolerance)
    )
