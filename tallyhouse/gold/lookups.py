"""Small lookup dimensions, stored in one combined table and also exposed individually."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index, when

from tallyhouse.functions.columns import (
    ColumnOrName,
    first_match,
    is_true,
    alias_columns,
)
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.plans.tables import gold_table
from tallyhouse.policy import Policy
from tallyhouse.silver import catalogue, fulfilment, inventory

MOVEMENT_CODE_SETS = ("STORE_MOVEMENT", "WAREHOUSE_MOVEMENT")

# Maps each code set to its dimension table.
DIMENSION_BY_CODE_SET = {
    "STORE": "dim_store",
    "WAREHOUSE": "dim_warehouse",
    "PROMOTION": "dim_promotion",
    "CHANNEL": "dim_channel",
    "PAYMENT_METHOD": "dim_payment_method",
    "DELIVERY_METHOD": "dim_delivery_method",
    "CONDITION": "dim_listing_condition",
    "RETURN_REASON": "dim_return_reason",
    "STEP": "dim_step",
    "RISK_TIER": "dim_seller_risk_tier",
    **dict.fromkeys(MOVEMENT_CODE_SETS, "dim_movement_type"),
}


@gold_table(reads=[catalogue.code_lists], grain=["code_set", "code"])
def dim_lookups(codes: DataFrame) -> DataFrame:
    """The members of all lookup dimensions.

    A movement code can mean different things in stores and warehouses, so movement keys include
    the code set.
    """
    code_set = col("code_set")
    dimension = first_match(
        (code_set == name, table) for name, table in DIMENSION_BY_CODE_SET.items()
    )
    movement_key = when(
        code_set.isin(*MOVEMENT_CODE_SETS), surrogate_key("code_set", "code")
    )
    return codes.filter(code_set.isin(*DIMENSION_BY_CODE_SET)).select(
        "code_set",
        "code",
        *alias_columns(
            dimension_name=dimension,
            member_key=movement_key.otherwise(surrogate_key("code")),
        ),
        "canonical_code",
        "code_name",
        "parent_code",
        "sla_min_days",
        "sla_max_days",
    )


def _build_lookup_dimension(
    lookups: DataFrame, entity: str, **attributes: ColumnOrName
) -> DataFrame:
    base_cols = {
        f"{entity}_key": "member_key",
        "code": "code",
        f"{entity}_name": "code_name",
    }
    members = lookups.filter(col("dimension_name") == f"dim_{entity}")
    return members.select(*alias_columns(**base_cols, **attributes))


@gold_table(reads=[dim_lookups], grain=["store_key"])
def dim_store(lookups: DataFrame) -> DataFrame:
    """Stores and their regions."""
    return _build_lookup_dimension(lookups, "store", region="parent_code")


@gold_table(reads=[dim_lookups], grain=["warehouse_key"])
def dim_warehouse(lookups: DataFrame) -> DataFrame:
    """Warehouses and their regions."""
    return _build_lookup_dimension(lookups, "warehouse", region="parent_code")


@gold_table(reads=[dim_lookups], grain=["promotion_key"])
def dim_promotion(lookups: DataFrame) -> DataFrame:
    """Promo codes, and whether each belongs to a campaign."""
    is_campaign = is_true(col("parent_code") == "CAMPAIGN")
    return _build_lookup_dimension(
        lookups, "promotion", promotion_type="parent_code", is_campaign=is_campaign
    )


@gold_table(reads=[dim_lookups], grain=["channel_key"])
def dim_channel(lookups: DataFrame) -> DataFrame:
    """Sales channels, grouped into online, offline and mixed."""
    return _build_lookup_dimension(lookups, "channel", channel_group="parent_code")


@gold_table(reads=[dim_lookups], grain=["payment_method_key"])
def dim_payment_method(lookups: DataFrame) -> DataFrame:
    """POS and gateway payment methods in one taxonomy. Only the gateway confirms each payment."""
    return _build_lookup_dimension(
        lookups,
        "payment_method",
        payment_type="canonical_code",
        payment_system="parent_code",
        is_gateway_confirmed=is_true(col("parent_code") == fulfilment.PAYMENT_GATEWAY),
    )


@gold_table(reads=[dim_lookups], grain=["delivery_method_key"])
def dim_delivery_method(lookups: DataFrame) -> DataFrame:
    """Delivery methods and their minimum and maximum SLA days."""
    return _build_lookup_dimension(
        lookups, "delivery_method", min_days="sla_min_days", max_days="sla_max_days"
    )


@gold_table(reads=[dim_lookups], grain=["listing_condition_key"])
def dim_listing_condition(lookups: DataFrame) -> DataFrame:
    """Item conditions for listings and returns."""
    return _build_lookup_dimension(lookups, "listing_condition")


@gold_table(reads=[dim_lookups], grain=["return_reason_key"])
def dim_return_reason(lookups: DataFrame) -> DataFrame:
    """Return reasons and the party at fault."""
    return _build_lookup_dimension(lookups, "return_reason", fault="parent_code")


@gold_table(reads=[dim_lookups], grain=["step_key"])
def dim_step(lookups: DataFrame) -> DataFrame:
    """Web session steps and their funnel stages."""
    return _build_lookup_dimension(lookups, "step", funnel_stage="parent_code")


@gold_table(reads=[dim_lookups], grain=["seller_risk_tier_key"])
def dim_seller_risk_tier(lookups: DataFrame, policy: Policy) -> DataFrame:
    """Seller risk tiers and their minimum trust scores."""
    min_score = first_match(
        ((col("code") == tier, threshold) for tier, threshold in policy.trust_tiers),
        0.0,
    )
    return _build_lookup_dimension(
        lookups, "seller_risk_tier", min_trust_score=min_score
    )


@gold_table(reads=[dim_lookups], grain=["movement_type_key"])
def dim_movement_type(lookups: DataFrame) -> DataFrame:
    """Store and warehouse movement codes in one taxonomy, with the sign of each stock change."""
    return _build_lookup_dimension(
        lookups,
        "movement_type",
        node_type=substring_index("code_set", "_", 1),
        movement_type="canonical_code",
        direction=inventory.movement_sign("canonical_code"),
    )


LOOKUP_DIMENSIONS = (
    dim_store,
    dim_warehouse,
    dim_promotion,
    dim_channel,
    dim_payment_method,
    dim_delivery_method,
    dim_listing_condition,
    dim_return_reason,
    dim_step,
    dim_seller_risk_tier,
    dim_movement_type,
)
