"""Date, product, customer and seller dimensions. Surrogate keys are hashes of natural keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    format_string,
    lit,
    max_by,
    month,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.keys import surrogate_key, surrogate_keys, version_key
from tallyhouse.functions.times import phase_name
from tallyhouse.operators.history import scd2
from tallyhouse.operators.standardise import with_code_attributes
from tallyhouse.plans.tables import gold_table
from tallyhouse.policy import Policy
from tallyhouse.silver import catalogue, customers, sellers


@gold_table(reads=[], grain=["date_iso"])
def dim_date(spark: SparkSession, policy: Policy) -> DataFrame:
    """Build the role-playing date dimension, with one row per day of the reporting year."""
    calendar = policy.calendar
    dates = explode(sequence(lit(calendar.first_day), lit(calendar.last_day)))
    fiscal_date = add_months("date_iso", 1 - calendar.fiscal_start_month)
    return (
        spark.range(1, numPartitions=1)
        .select(dates.alias("date_iso"))
        .withColumns(
            {
                "date_key": surrogate_key("date_iso"),
                "campaign_phase": phase_name("date_iso", calendar.phases),
                "fiscal_period": format_string(
                    "FY%d-P%02d", year(fiscal_date), month(fiscal_date)
                ),
                "week_start": trunc("date_iso", "week"),
                "month_start": trunc("date_iso", "month"),
            }
        )
    )


@gold_table(
    reads=[catalogue.product_changes, catalogue.code_lists], grain=["sku", "version_no"]
)
def dim_product(changes: DataFrame, codes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product dimension, with cost and a three-level category hierarchy.

    ``product_key`` is stable across versions; sale lines join on ``product_version_key``.
    """
    tracked_columns = ["product_name", "brand", "category_code", "standard_cost"]
    return (
        scd2(changes, "sku", tracked_columns, "changed_at", "change_id")
        .transform(
            with_code_attributes,
            "category_code",
            codes,
            "CATEGORY",
            category_group="parent_code",
        )
        .transform(
            with_code_attributes,
            "category_group",
            codes,
            "CATEGORY",
            department="parent_code",
        )
        .withColumns(
            {
                "product_key": surrogate_key("sku"),
                "product_version_key": version_key("sku", "valid_from"),
            }
        )
    )


@gold_table(reads=[customers.customer_records], grain=["customer_id", "valid_from"])
def dim_customer(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, tracking account name and loyalty tier."""
    tracked_columns = ["account_name", "loyalty_tier"]
    versions = scd2(records, "account_id", tracked_columns, *customers.RECORD_ORDER)
    return versions.withColumnRenamed("account_id", "customer_id").withColumns(
        {
            "customer_key": surrogate_key("customer_id"),
            "customer_version_key": version_key("customer_id", "valid_from"),
        }
    )


@gold_table(
    reads=[
        customers.current_customers,
        customers.customer_master,
        customers.merge_links,
    ],
    grain=["master_id"],
)
def dim_master_customer(
    accounts: DataFrame, master: DataFrame, links: DataFrame
) -> DataFrame:
    """Build one row per person, with best name, latest loyalty tier and identity confidence.

    Confidence is the lowest best-match score among the linked accounts, or 1 for a single account.
    """
    tier_sort_key = when(
        col("loyalty_tier").isNotNull(), struct(*customers.RECORD_ORDER)
    )
    return (
        master.select("account_id", "master_id", "best_name")
        .join(accounts, "account_id")
        .join(customers.select_best_matches(links), "account_id", "left")
        .groupBy("master_id", "best_name")
        .agg(
            *alias_columns(
                account_count=count("*"),
                loyalty_tier=max_by("loyalty_tier", tier_sort_key),
                identity_confidence=coalesce(F.min("score"), lit(1.0)),
            )
        )
        .withColumn("master_customer_key", surrogate_key("master_id"))
    )


@gold_table(reads=[customers.customer_master], grain=["account_id"])
def bridge_account_master(master: DataFrame) -> DataFrame:
    """Map the account-level ``customer_key`` used in facts to its ``master_customer_key``."""
    keys = surrogate_keys(customer_key="account_id", master_customer_key="master_id")
    return master.select("account_id", "master_id", *keys)


def to_seller_dimension_rows(records: DataFrame) -> DataFrame:
    """Convert seller records to the seller dimension schema, excluding the risk columns."""
    return records.select(
        "seller_id",
        *surrogate_keys(seller_key="seller_id"),
        "seller_type",
        "account_name",
        "is_flagged",
        *customers.RECORD_ORDER,
    )


@gold_table(reads=[sellers.current_sellers, sellers.seller_trust], grain=["seller_id"])
def dim_seller(current: DataFrame, trust: DataFrame) -> DataFrame:
    """Build the SCD Type 1 dimension of business and private sellers, with risk score and tier."""
    scores = trust.select(
        "seller_id",
        "seller_risk_score",
        "trust_tier",
        *surrogate_keys(seller_risk_tier_key="trust_tier"),
    )
    return to_seller_dimension_rows(current).join(scores, "seller_id", "left")
