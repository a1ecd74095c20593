"""Cross-channel activity profiles for identity-resolved customers."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import null_to_zero, sum_money_or_zero
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.warehouse import JobOptions, Warehouse
from tallyhouse.silver import (
    classifieds,
    clickstream,
    customers,
    feedback,
    returns,
    sales,
)


def customer_cross_channel_profile(
    spark: SparkSession, source_dir: str, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate sales, visits, returns, incidents and classified ads per master customer.

    Guest web orders, their returns and guest support cases are excluded even though they carry a
    real account's id. That account's own receipts and sessions are still counted.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    master_ids = warehouse[customers.customer_master.flagged].select(
        col("account_id").alias("customer_id"), "master_id"
    )
    cases = warehouse[feedback.support_cases].filter(~sales.is_guest(warehouse.policy))
    incidents = lookup(cases, master_ids, "customer_id", "inner").select(
        "master_id", "canonical_case_id"
    )
    profile_records = union_by_name(
        [
            master_ids.withColumn("is_account", lit(True)),
            lookup(
                _get_customer_activity(warehouse), master_ids, "customer_id", "inner"
            ),
            incidents.distinct(),
        ]
    )
    return profile_records.groupBy("master_id").agg(
        *alias_columns(
            account_count=count_if("is_account"),
            order_count=count_if("is_order"),
            receipt_count=count_if("is_receipt"),
            session_count=count("session_id"),
            web_revenue=sum_money_or_zero("confirmed_revenue_excl_tax"),
            store_revenue=sum_money_or_zero("net_amount"),
            last_sale_ts=F.max("sale_ts"),
            return_count=count("return_id"),
            refund_amount=sum_money_or_zero("refund_amount"),
            incident_count=count("canonical_case_id"),
            listing_count=count("listing_id"),
        )
    )


def _get_customer_activity(warehouse: Warehouse) -> DataFrame:
    """Return one row per sale line, session, return and ad, each with its ``customer_id``."""
    orders = warehouse[sales.coded_orders].filter(~sales.is_guest(warehouse.policy))
    is_first_line = null_to_zero("line_id") <= 1
    seller_to_customer = warehouse[customers.hashed_account_links].select(
        col("account_id").alias("seller_id"), "customer_id"
    )
    activity_dfs = [
        sales.explode_order_lines(orders, keep_empty=True).select(
            "customer_id",
            "confirmed_revenue_excl_tax",
            *alias_columns(is_order=is_first_line, sale_ts="placed_ts"),
        ),
        sales.explode_receipt_lines(
            warehouse[sales.timed_receipts], keep_empty=True
        ).select(
            "customer_id",
            "net_amount",
            *alias_columns(is_receipt=is_first_line, sale_ts="txn_ts"),
        ),
        warehouse[clickstream.sessions].select("customer_id", "session_id"),
        warehouse[returns.returned_sales]
        .filter(~col("is_guest"))
        .select("customer_id", "return_id", "refund_amount"),
        lookup(
            warehouse[classifieds.ads].select("listing_id", "seller_id"),
            seller_to_customer,
            "seller_id",
        ),
    ]
    return union_by_name(activity_dfs)
