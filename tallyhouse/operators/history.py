"""Slowly changing dimensions, built from change feeds whose records hold the full entity state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.hot_keys import find_hot_keys
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sequences import with_neighbours


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order``.

    Uses an aggregate instead of a ranking window so that hot keys are reduced before the shuffle.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order)).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def scd1(
    current: DataFrame, updates: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Upsert into a type 1 dimension, ignoring updates older than the stored row."""
    return latest_per_key(current.unionByName(updates), [key], order)


def scd2(
    changes: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    changed_at: str,
    sequence_by: str,
) -> DataFrame:
    """Build a type 2 dimension with a new version whenever ``tracked_columns`` change.

    Timestamp ties are broken by the highest ``sequence_by``. A version is valid from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for the current version.
    """
    hot_keys = find_hot_keys(changes, [key])
    states = changes.groupBy(key, col(changed_at).alias("valid_from")).agg(
        max_by(struct(*tracked_columns), sequence_by).alias("state")
    )
    with_previous = with_neighbours(
        states,
        [key],
        ["valid_from"],
        before={"previous": col("state")},
        hot_keys=hot_keys,
    )
    versions = with_neighbours(
        with_previous.filter(~col("state").eqNullSafe(col("previous"))).drop(
            "previous"
        ),
        [key],
        ["valid_from"],
        after={"valid_to": col("valid_from")},
        position="version_no",
        hot_keys=hot_keys,
    )
    return versions.select(
        key,
        "version_no",
        "state.*",
        "valid_from",
        "valid_to",
        *alias_columns(is_current=col("valid_to").isNull()),
    )


def filter_to_batch_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``batch``."""
    return lookup(df, batch.select(*keys).distinct(), keys, "left_semi")


def exclude_batch_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key does not appear in ``batch``."""
    return lookup(df, batch.select(*keys).distinct(), keys, "left_anti")
