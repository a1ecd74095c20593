"""Handle data skew by detecting keys too large for one task and routing them to a separate plan."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise

MAX_GROUP_ROWS_SETTING = "spark.tallyhouse.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

_SAMPLED_ROWS_PER_HOT_KEY = 200
# Up to this many hot keys are kept on the driver. Larger sets are materialised as a table.
_MAX_KEYS_TO_LIST = 20

Plan = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """Key columns and their hot values. ``values`` is None if there are no hot keys."""

    keys: Sequence[str]
    values: DataFrame | None

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        if self.values is None:
            return df.limit(0)
        return lookup(df, self.values, self.keys, "left_semi")

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key, including those with a null key."""
        return (
            df
            if self.values is None
            else lookup(df, self.values, self.keys, "left_anti")
        )

    def route(self, df: DataFrame, ordinary: Plan, hot: Plan) -> DataFrame:
        """Apply ``hot`` to hot-key rows and ``ordinary`` to the rest, then union the results.

        Both plans must return the same columns.
        """
        if self.values is None:
            return ordinary(df)
        source = materialise(df)
        return ordinary(self.ordinary_rows(source)).unionByName(
            hot(self.hot_rows(source))
        )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> HotKeys:
    """Find the non-null keys with more than approximately ``max_rows`` rows.

    The limit is capped at ``spark.tallyhouse.maxGroupRows``. For large limits, group sizes are
    estimated from a sample. This is safe because they only select between equivalent plans.
    """
    limit = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    limit = min(limit, max_rows or limit)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / limit)
    sampled = (
        df.select(*keys).filter(all_not_null(keys)).sample(fraction=fraction, seed=0)
    )
    hot_keys = (
        sampled.groupBy(*keys)
        .count()
        .filter(col("count") > limit * fraction)
        .drop("count")
    )
    collected_keys = hot_keys.limit(_MAX_KEYS_TO_LIST + 1).toArrow()
    if collected_keys.num_rows == 0:
        return HotKeys(keys, None)
    if collected_keys.num_rows > _MAX_KEYS_TO_LIST:
        return HotKeys(keys, materialise(hot_keys))
    return HotKeys(
        keys, df.sparkSession.createDataFrame(collected_keys, hot_keys.schema)
    )
