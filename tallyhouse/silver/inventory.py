"""Silver tables for store and warehouse inventory: end-of-day snapshots and the movement ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    max_by,
    when,
)

from tallyhouse.bronze import tables as bronze
from tallyhouse.functions.columns import first_match
from tallyhouse.functions.text import is_blank, normalise_code
from tallyhouse.functions.times import seconds_between, utc_date
from tallyhouse.operators.frames import distinct_in_bundles
from tallyhouse.operators.governance import (
    CERTAINTY_COLUMN,
    CLASSIFICATION_COLUMN,
    INFERRED,
    Rule,
)
from tallyhouse.operators.snapshots import fill_snapshot_gaps
from tallyhouse.operators.standardise import normalise_codes
from tallyhouse.operators.temporal_joins import nearest_join
from tallyhouse.plans.tables import governed_table, silver_table
from tallyhouse.policy import ONE_DAY, Phase, Policy
from tallyhouse.silver import reasons, sales

QUANTITY_COLUMNS = ("physical_qty", "sellable_qty")
INBOUND_MOVEMENT_TYPES = ("RCVD", "RET")
OUTBOUND_MOVEMENT_TYPES = ("PICK", "DMG")
PROBABLE_MISSING_REF = "PROBABLE_MISSING_REF"

_ZERO_ATP = {"core_atp_qty": 0, "third_party_atp_qty": 0}


def clamp_to_zero(column: str) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return when(col(column) < 0, 0).otherwise(col(column))


def movement_code_set() -> Column:
    """Return the name of the reference code set for a movement's type."""
    return concat("node_type", lit("_MOVEMENT"))


def movement_sign(type_column: str) -> Column:
    """Return 1 for an inbound canonical movement type, -1 for an outbound one, otherwise null."""
    type_code = col(type_column)
    return first_match(
        [
            (type_code.isin(*INBOUND_MOVEMENT_TYPES), 1),
            (type_code.isin(*OUTBOUND_MOVEMENT_TYPES), -1),
        ]
    )


def is_unreferenced_pick() -> Column:
    """Return whether a movement is a pick with no order reference."""
    return (col("movement_type") == "PICK") & is_blank("reference_number")


def _clamp_negative_counts() -> dict[str, Column]:
    return {column: clamp_to_zero(column) for column in QUANTITY_COLUMNS}


def has_negative_count() -> Column:
    """Return whether a snapshot has a negative physical or sellable quantity."""
    return (col("physical_qty") < 0) | (col("sellable_qty") < 0)


def fix_negative_store_stock() -> Rule:
    """Clamp negative quantities in reported store snapshots to zero and flag them as oversold."""
    return Rule(
        reasons.NEGATIVE_STOCK,
        matches=has_negative_count() & ~col("is_reconstructed"),
        method="CORRECTED_ATP_TO_ZERO",
        corrects=_clamp_negative_counts(),
        marks={"oversell_flag": True},
    )


def reconstruct_missing_snapshots() -> Rule:
    """Mark forward-filled snapshots as inferred and clamp their negative quantities to zero."""
    return Rule(
        reasons.MISSING_SNAPSHOT,
        matches=col("is_reconstructed"),
        method="RECONSTRUCTED_SNAPSHOT",
        corrects=_clamp_negative_counts(),
        marks={CERTAINTY_COLUMN: INFERRED},
    )


def fix_phantom_atp() -> Rule:
    """Reset positive available-to-promise (ATP) to zero when there is no physical stock."""
    return Rule(
        reasons.PHANTOM_ATP,
        matches=(col("atp_qty") > 0) & (col("physical_qty") == 0),
        method="CORRECTED_ATP_TO_ZERO",
        corrects={"atp_qty": 0},
        marks=_ZERO_ATP,
    )


def fix_negative_warehouse_stock() -> Rule:
    """Set negative quantities and ATP to zero for oversold warehouse stock."""
    return Rule(
        reasons.NEGATIVE_STOCK,
        matches=has_negative_count(),
        method="CORRECTED_ATP_TO_ZERO",
        corrects={**_clamp_negative_counts(), "atp_qty": 0},
        marks=_ZERO_ATP,
    )


def classify_unreferenced_picks() -> Rule:
    """Classify unreferenced picks as probable sales, not shrinkage, as references arrive late."""
    return Rule(
        reasons.UNREFERENCED_PICK,
        matches=is_unreferenced_pick(),
        method=PROBABLE_MISSING_REF,
        marks={CLASSIFICATION_COLUMN: PROBABLE_MISSING_REF, CERTAINTY_COLUMN: INFERRED},
    )


@silver_table(
    reads=[bronze.inventory_snapshots], grain=["store_id", "sku", "snapshot_date"]
)
def store_counts(snapshots: DataFrame) -> DataFrame:
    """Return deduplicated store snapshots as reported, without gap filling.

    Each store and SKU series has at most one row per date and lands in a single partition, so
    sorting it needs no further shuffle.
    """
    return (
        snapshots.filter(col("node_type") == "STORE")
        .select(
            col("node_id").alias("store_id"), "sku", "snapshot_date", *QUANTITY_COLUMNS
        )
        .transform(distinct_in_bundles, ["store_id", "sku"])
    )


def store_counts_for_window(snapshots: DataFrame, window: Phase) -> DataFrame:
    """Return the minimal :func:`store_counts` rows needed to derive stock within a date window.

    Snapshots on either side of the window collapse to the latest on that side, dated the day
    before or after it. Partial aggregation does this before the shuffle, however long the history.
    """
    snapshot_date = col("snapshot_date")
    clamped_date = least(
        greatest(snapshot_date, lit(window.first - ONE_DAY)), lit(window.last + ONE_DAY)
    )
    return (
        snapshots.filter(col("node_type") == "STORE")
        .groupBy(
            col("node_id").alias("store_id"), "sku", clamped_date.alias("snapshot_date")
        )
        .agg(
            *(
                max_by(column, snapshot_date).alias(column)
                for column in QUANTITY_COLUMNS
            )
        )
    )


@governed_table(
    reads=[store_counts],
    grain=["store_id", "sku", "snapshot_date"],
    rules=[fix_negative_store_stock, reconstruct_missing_snapshots],
)
def store_inventory(counts: DataFrame) -> DataFrame:
    """Forward-fill daily stock for each store and SKU between its first and last snapshots."""
    filled = fill_snapshot_gaps(counts, ["store_id", "sku"], "snapshot_date")
    return filled.drop("previous_date", "next_date").withColumn(
        "oversell_flag", lit(False)
    )


@governed_table(
    reads=[bronze.inventory_snapshots],
    grain=["warehouse_id", "sku", "snapshot_date"],
    rules=[fix_phantom_atp, fix_negative_warehouse_stock],
)
def warehouse_inventory(snapshots: DataFrame) -> DataFrame:
    """Return warehouse stock with third-party ATP split out, as sellers manage their own."""
    is_first_party = col("owner_seller_id").isNull()
    return (
        snapshots.filter(col("node_type") == "WAREHOUSE")
        .withColumnRenamed("node_id", "warehouse_id")
        .select(
            "warehouse_id",
            "sku",
            "snapshot_date",
            *QUANTITY_COLUMNS,
            "atp_qty",
            "owner_seller_id"
        )
        .distinct()
        .withColumns(
            {
                "core_atp_qty": when(is_first_party, col("atp_qty")).otherwise(0),
                "third_party_atp_qty": when(is_first_party, 0).otherwise(
                    col("atp_qty")
                ),
            }
        )
    )


def standardise_movements(movements: DataFrame, codes: DataFrame) -> DataFrame:
    """Normalise movement types and add the movement date and signed quantity delta."""
    quantity_delta = movement_sign("movement_type") * col("quantity")
    return (
        movements.withColumn("source_code", normalise_code("movement_type"))
        .transform(normalise_codes, "movement_type", codes, movement_code_set())
        .withColumns(
            {"movement_date": utc_date("moved_at"), "quantity_delta": quantity_delta}
        )
    )


@silver_table(
    reads=[bronze.inventory_movements, bronze.ref_codes],
    grain=["movement_id", "node_type"],
)
def signed_movements(movements: DataFrame, codes: DataFrame) -> DataFrame:
    """Deduplicate store and warehouse movements and standardise their types and signs."""
    return standardise_movements(movements.drop("received_at").distinct(), codes)


@governed_table(
    reads=[signed_movements],
    grain=["movement_id", "node_type"],
    rules=[classify_unreferenced_picks],
)
def inventory_movements(movements: DataFrame) -> DataFrame:
    """Return the movement ledger with its audit trail."""
    return movements


@silver_table(
    reads=[signed_movements, sales.placed_orders], grain=["movement_id", "node_type"]
)
def pick_matches(movements: DataFrame, orders: DataFrame, policy: Policy) -> DataFrame:
    """Match each unreferenced pick to the order for the same SKU placed nearest in time."""
    picks = movements.filter(is_unreferenced_pick()).select(
        "movement_id", "node_type", "sku", "moved_at"
    )
    candidate_orders = (
        orders.select("order_id", "placed_ts", explode("order_lines.sku").alias("sku"))
        .groupBy("sku", "placed_ts")
        .agg(F.min("order_id").alias("order_id"))
    )
    matched = nearest_join(
        picks,
        candidate_orders,
        ["sku"],
        "moved_at",
        "placed_ts",
        tolerance=policy.pick_match_window,
    )
    return matched.withColumns(
        {
            "offset_seconds": seconds_between("placed_ts", "moved_at"),
            CLASSIFICATION_COLUMN: lit(PROBABLE_MISSING_REF),
        }
    )
