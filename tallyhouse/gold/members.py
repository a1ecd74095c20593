"""Product and customer dimension members referenced by sale lines.

Every line has a product and a customer version key, and each key matches exactly one member: the
version valid at the time of sale, or a guest or unknown placeholder. An inner join on those keys
therefore never drops or duplicates a line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from tallyhouse.functions.keys import surrogate_key, version_key
from tallyhouse.gold.dimensions import dim_customer, dim_product
from tallyhouse.operators.frames import create_literal_df, union_by_name
from tallyhouse.operators.temporal_joins import point_in_time_join
from tallyhouse.plans.tables import gold_table

VERSION = "VERSION"
GUEST = "GUEST"
UNKNOWN = "UNKNOWN"


def placeholder_key(entity: str, member_type: str | Column) -> Column:
    """Return the surrogate key of a placeholder member.

    The hash input contains no ``|``, so it cannot match that of a version key.
    """
    return surrogate_key(concat(lit(member_type), lit(f" {entity}")))


def with_version(
    sales: DataFrame,
    versions: DataFrame,
    key: str,
    instant: str,
    *attributes: str | Column,
) -> DataFrame:
    """Join on ``key`` to add attributes of the dimension version valid at each sale's ``instant``."""
    version_attributes = versions.select(key, "valid_from", "version_no", *attributes)
    return point_in_time_join(
        sales, version_attributes, key, instant, "valid_from", "version_no"
    )


def version_start(entity: str) -> Column:
    """Alias ``valid_from`` for :func:`version_keys`. It is one eighth the size of the key itself."""
    return col("valid_from").alias(f"{entity}_since")


def version_keys(is_guest: Column) -> list[Column]:
    """Return the product and customer version keys, using placeholders where no version applies."""
    product = coalesce(
        version_key("sku", "product_since"), placeholder_key("product", UNKNOWN)
    )
    customer = coalesce(
        when(is_guest, placeholder_key("customer", GUEST)),
        version_key("customer_id", "customer_since"),
        placeholder_key("customer", UNKNOWN),
    )
    return [
        product.alias("product_version_key"),
        customer.alias("customer_version_key"),
    ]


def _with_placeholder_members(
    versions: DataFrame, entity: str, *member_types: str
) -> DataFrame:
    type_col = f"{entity}_member"
    placeholders = create_literal_df(
        versions.sparkSession, zip(member_types), f"{type_col} string"
    )
    with_keys = placeholders.withColumn(
        f"{entity}_version_key", placeholder_key(entity, col(type_col))
    )
    return union_by_name([versions.withColumn(type_col, lit(VERSION)), with_keys])


@gold_table(reads=[dim_product], grain=["product_version_key"])
def dim_product_member(versions: DataFrame) -> DataFrame:
    """All product versions, plus an unknown member for sales with no matching version."""
    return _with_placeholder_members(versions, "product", UNKNOWN)


@gold_table(reads=[dim_customer], grain=["customer_version_key"])
def dim_customer_member(versions: DataFrame) -> DataFrame:
    """All customer versions, plus one guest member and an unknown member for unmatched sales."""
    return _with_placeholder_members(versions, "customer", GUEST, UNKNOWN)
