"""Referential integrity checks between fact and dimension tables.

Facts compute their keys by hashing rather than by lookup, so nothing else detects a code that is
missing from its dimension. A dashboard's inner join would silently drop those rows.
"""

import operator
import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, lower, unhex, when

from tallyhouse.functions.columns import is_true, alias_columns
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.gold import dimensions, lookups
from tallyhouse.gold.star import MEMBER_DIMENSIONS, MODEL_FACTS
from tallyhouse.operators.frames import (
    aggregate_into_rows,
    union_by_name,
    union_with_label,
)
from tallyhouse.plans.warehouse import Warehouse

DIMENSION_BY_KEY = {
    "date_key": dimensions.dim_date,
    "product_key": dimensions.dim_product,
    "customer_key": dimensions.dim_customer,
    "seller_key": dimensions.dim_seller,
    **{
        dimension.grain[0]: dimension
        for dimension in (*lookups.LOOKUP_DIMENSIONS, *MEMBER_DIMENSIONS)
    },
}
# Partial aggregation barely reduces these keys, so pack them as binary to shrink the shuffle.
HIGH_CARDINALITY_KEYS = ("customer_key", "customer_version_key", "seller_key")


def key_coverage(
    facts: Mapping[str, DataFrame], dimension_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows, nulls and orphans of each ``*_key`` column in each non-empty fact.

    ``dimension_keys`` maps each key name to its valid values. A role-playing key such as
    ``placed_date_key`` is checked against ``date_key``. Each key column is read and shuffled once.
    """
    foreign_keys = defaultdict(dict)
    for name, fact in facts.items():
        for column in (column for column in fact.columns if column.endswith("_key")):
            foreign_keys[re.sub(".*_date_key", "date_key", column)][name, column] = (
                fact.select(column)
            )
    coverage = union_by_name(
        _dimension_key_coverage(key, foreign_keys[key], dimension_keys.get(key))
        for key in foreign_keys
    )
    return coverage.filter(col("row_count") > 0)


def _dimension_key_coverage(
    key: str,
    foreign_keys: Mapping[tuple[str, str], DataFrame],
    valid_keys: DataFrame | None,
) -> DataFrame:
    """Compute the coverage of all foreign keys to one dimension, by fact and column name.

    To avoid a join, they are unioned with the dimension's keys and counted per value and source.
    """
    foreign_key_by_alias = {
        f"rows_{index}": foreign_key for index, foreign_key in enumerate(foreign_keys)
    }
    sources = (
        [*foreign_keys.values()]
        if valid_keys is None
        else [*foreign_keys.values(), valid_keys]
    )
    values = union_with_label(
        {index: df.toDF("value") for index, df in enumerate(sources)}, "source"
    )
    counts = (
        count_if(col("source") == index).alias(name)
        for index, name in enumerate([*foreign_key_by_alias, "members"])
    )
    group_columns = (
        _pack_hex_key(col("value"))
        if key in HIGH_CARDINALITY_KEYS
        else {"text": col("value")}
    )
    value_counts = values.groupBy(*alias_columns(**group_columns)).agg(*counts)
    is_null = reduce(operator.and_, map(isnull, group_columns))
    is_orphan = ~is_null & (col("members") == 0)
    metrics = (
        alias_columns(
            fact=lit(fact),
            key_column=lit(column),
            row_count=F.sum(count_alias),
            null_rows=null_to_zero(F.sum(when(is_null, col(count_alias)))),
            orphan_rows=null_to_zero(F.sum(when(is_orphan, col(count_alias)))),
            orphan_values=count_if(is_orphan & (col(count_alias) > 0)),
        )
        for count_alias, (fact, column) in foreign_key_by_alias.items()
    )
    return aggregate_into_rows(value_counts, metrics)


def _pack_hex_key(key: Column) -> dict[str, Column]:
    """Pack a hex key into a binary ``digest`` of half the size. Keep other keys as ``text``."""
    text = key.cast("string")
    digest = unhex(text)
    is_hex = is_true(lower(F.hex(digest)) == text)
    return {"digest": when(is_hex, digest), "text": when(~is_hex, text)}


def model_key_coverage(warehouse: Warehouse) -> DataFrame:
    """Run :func:`key_coverage` on all facts.

    ``customer_key`` identifies an account, so guest customers are reported as orphans.
    """
    dimension_keys = {
        key: warehouse[dimension].select(key)
        for key, dimension in DIMENSION_BY_KEY.items()
    }
    node_keys = union_by_name(
        dimension_keys[key].toDF("node_key") for key in ("store_key", "warehouse_key")
    )
    facts = {fact.name: warehouse[fact] for fact in MODEL_FACTS}
    return key_coverage(facts, {**dimension_keys, "node_key": node_keys})
