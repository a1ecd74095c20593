"""Incremental updates of stored dimensions from change batches.

Batches may arrive out of order and more than once. Each step commits atomically, so an
interrupted batch can safely be retried. Only the hash buckets affected by a batch are read and
rewritten.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import utc_midnight
from tallyhouse.gold.dimensions import (
    dim_customer,
    dim_seller,
    to_seller_dimension_rows,
)
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.history import filter_to_batch_keys, exclude_batch_keys, scd1
from tallyhouse.silver.customers import RECORD_ORDER, customer_records
from tallyhouse.sources.store import TableStore


def split_batches_by_arrival(
    records: DataFrame, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split records into batches by ``received_at``, starting a new batch at each cutoff."""
    cutoff_reached = [
        col("received_at") >= utc_midnight(cutoff) for cutoff in sorted(cutoffs)
    ]
    bounds = zip(
        [lit(True), *cutoff_reached], [*cutoff_reached, lit(False)], strict=True
    )
    return [
        records.filter(start_reached & ~end_reached)
        for start_reached, end_reached in bounds
    ]


def merge_customer_batch(store: TableStore, batch: DataFrame) -> DataFrame:
    """Merge standardised customer records into the stored SCD Type 2 dimension and return it.

    A late-arriving record can turn a subsequent no-op record into a real change. This cannot be
    detected from the stored versions alone, so the history of each affected account is rebuilt
    from all its Silver records.
    """

    def upsert_records(existing: DataFrame | None) -> DataFrame:
        if existing is None:
            return batch
        return exclude_batch_keys(existing, batch, ["record_id"]).unionByName(batch)

    records = store.update(customer_records.path, "account_id", batch, upsert_records)
    if store.location(dim_customer.path) is None:
        records = store.read(customer_records.path)
    else:
        records = filter_to_batch_keys(records, batch, ["account_id"])
    affected_accounts = records.select(col("account_id").alias("customer_id"))

    def rebuild_history(existing: DataFrame | None) -> DataFrame:
        if existing is None:
            return dim_customer(records)
        unaffected = exclude_batch_keys(existing, affected_accounts, ["customer_id"])
        return unaffected.unionByName(dim_customer(records))

    store.update(dim_customer.path, "customer_id", affected_accounts, rebuild_history)
    return store.read(dim_customer.path)


def upsert_seller_batch(store: TableStore, batch: DataFrame) -> DataFrame:
    """Upsert seller records into the stored SCD Type 1 dimension and return it.

    Existing sellers keep the scores stored by a full build; new sellers have null scores.
    """
    updates = to_seller_dimension_rows(batch)

    def upsert(existing: DataFrame | None) -> DataFrame:
        if existing is None:
            empty_scores = create_literal_df(
                store.spark,
                [],
                "seller_id string, seller_risk_score double, trust_tier string",
            )
            existing = dim_seller(batch.limit(0), empty_scores)
        scores = existing.drop(
            *(name for name in updates.columns if name != "seller_id")
        )
        merged = scd1(
            existing.select(*updates.columns), updates, "seller_id", RECORD_ORDER
        )
        return merged.join(scores, "seller_id", "left")

    store.update(dim_seller.path, "seller_id", updates, upsert)
    return store.read(dim_seller.path)
