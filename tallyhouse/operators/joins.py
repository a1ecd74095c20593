"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.text import normalise_code


def lookup(
    rows: DataFrame,
    reference: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    scatter_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to a reference table with few rows per key.

    Spark broadcasts the reference if it is small enough. Otherwise adaptive query execution splits
    the skewed partitions of ``rows``, but only if both sides come directly from a shuffle, which a
    reference just grouped on the join key does not. Adding a hash of the key to the join forces
    that shuffle without changing which rows match. ``where`` is an additional join condition.

    Rows with a null key never match, but would all land in one partition. If there may be many,
    set ``scatter_by`` to the columns of ``rows`` to salt them with.
    """
    aliases = {
        key: f"_reference_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    join_hash = _key_hash(aliases.keys())
    if scatter_by:
        join_hash = when(all_not_null(list(aliases)), join_hash).otherwise(
            F.hash(*scatter_by)
        )
    conditions.append(join_hash == _key_hash(aliases.values()))
    if where is not None:
        conditions.append(where)
    joined = rows.join(reference.withColumnsRenamed(aliases), conditions, how)
    return joined.drop(*aliases.values())


def _key_hash(keys: Iterable[str]) -> Column:
    # Cast to string so that equal int and bigint keys produce the same hash.
    return F.hash(*(col(key).cast("string") for key in keys))


def join_on_business_key(
    rows: DataFrame,
    parents: DataFrame,
    reference: str,
    key: str,
    matched: str = "is_matched",
) -> DataFrame:
    """Left join to ``parents`` where ``key`` equals the trimmed, upper-cased ``reference`` string.

    Unmatched rows are kept, with ``matched`` set to false.
    """
    keyed = rows.withColumn(key, normalise_code(col(reference).cast("string")))
    joined = lookup(keyed, parents.withColumn(matched, lit(True)), key)
    return joined.withColumn(matched, col(matched).isNotNull())


def find_orphans(
    children: DataFrame, parents: DataFrame, reference: str, key: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key ``reference`` matches no parent ``key``."""
    parent_keys = parents.select(col(key).alias(reference)).distinct()
    return lookup(
        children.filter(col(reference).isNotNull()), parent_keys, reference, "left_anti"
    )
