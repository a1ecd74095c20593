"""Deduplication of streaming sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_SALT_BUCKETS = 64


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. State holds only the keys.

    Duplicates are first dropped within salt buckets, so a hot key does not overload a single task.
    """
    salted = stream.withColumn("_lane", spark_partition_id() % _SALT_BUCKETS)
    return (
        salted.dropDuplicates([*keys, "_lane"]).drop("_lane").dropDuplicates(list(keys))
    )
