"""Row fingerprints and hashed surrogate keys, so facts can reference dimensions without lookups."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    isnull,
    lit,
    regexp_replace,
    sha2,
    unix_micros,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, as_column


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of a natural key, or null if any part is null.

    Dates are hashed as ``yyyy-MM-dd``. The parts of a composite key are joined with ``|``, which
    is escaped in all but the last part so that different keys never produce the same hash input.
    """
    *leading_parts, last_part = (as_column(part).cast("string") for part in parts)
    prefixes = [
        concat(regexp_replace(part, r"[\\|]", r"\\$0"), lit("|"))
        for part in leading_parts
    ]
    return sha2(concat(*prefixes, last_part) if prefixes else last_part, 256)


def surrogate_keys(**natural_keys: ColumnOrName) -> list[Column]:
    """Return a surrogate key for each natural key, aliased to its keyword."""
    return [
        surrogate_key(natural_key).alias(name)
        for name, natural_key in natural_keys.items()
    ]


def version_key(natural_key: ColumnOrName, valid_from: ColumnOrName) -> Column:
    """Return the surrogate key of an SCD Type 2 version from its natural key and start time."""
    return surrogate_key(natural_key, unix_micros(valid_from))


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash, including null flags because ``xxhash64`` alone skips nulls."""
    return xxhash64(*columns, *(isnull(name) for name in columns))
