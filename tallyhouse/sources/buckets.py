"""Hash partitioning of stored tables, so that a batch reads and rewrites only affected buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

BUCKET_COLUMN = "key_bucket"
BUCKET_COUNT = 32


def bucket_for_key(key_col: str) -> Column:
    """Return the hash bucket ID for a key column. Null keys are supported."""
    return pmod(xxhash64(key_col), lit(BUCKET_COUNT)).cast("int")


def collect_bucket_ids(batch_df: DataFrame, key_col: str) -> list[int]:
    """Collect the sorted, distinct bucket IDs of the keys in a batch."""
    return sorted(
        bucket
        for (bucket,) in batch_df.select(bucket_for_key(key_col)).distinct().collect()
    )


def repartition_by_bucket(df: DataFrame, key_col: str) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and rebalance on it to limit the number of files per bucket."""
    return df.withColumn(BUCKET_COLUMN, bucket_for_key(key_col)).hint(
        "rebalance", BUCKET_COLUMN
    )
