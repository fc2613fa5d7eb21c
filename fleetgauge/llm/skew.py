"""Joins between a DataFrame with potentially skewed keys and a lookup table with at most one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.runtime import checkpoint, fits_broadcast, shuffle_partitions

_SLICES_PER_TASK = 2


class SaltedJoin:
    """A reusable salted join of ``df`` on ``key`` that spreads the rows of hot keys across tasks.

    A key is hot if it has more rows than fit in one salt bucket. Its rows are split across buckets, and its lookup
    row is replicated for each. There are fewer hot keys than buckets, so they are safe to broadcast.

    Detecting hot keys takes an extra pass over ``df``, which is skipped if its rows, assumed narrow, fit in one task.
    ``count`` is the row count or an upper bound on it; if omitted, the rows are counted.
    """

    def __init__(self, df: DataFrame, key: str, count: int | None = None) -> None:
        self._rows = df
        self._key = key
        self._crowded = None
        count = df.count() if count is None else count
        if fits_broadcast(count):
            return
        rows_per_bucket = (
            count // (shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK) + 1
        )
        bucket_counts = df.groupBy(key).agg(
            F.ceil(F.count("*") / rows_per_bucket).alias("_slices")
        )
        hot_keys = checkpoint(bucket_counts.filter("_slices > 1").repartition(1))
        self._crowded = None if hot_keys.isEmpty() else F.broadcast(hot_keys)

    def join(self, lookup_table: DataFrame, how: str = "inner") -> DataFrame:
        """Return the same rows as ``df.join(lookup_table, key, how)``. Supports inner joins and all left joins."""
        if self._crowded is None:
            return self._rows.join(lookup_table, self._key, how)
        num_buckets = F.coalesce("_slices", F.lit(1))
        # Hashing the partition id spreads identical rows and, unlike a random salt, is stable across task retries.
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *self._rows.columns), num_buckets
        )
        replicated = self._with_salt(
            lookup_table, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return (
            self._with_salt(self._rows, salt)
            .join(replicated, [self._key, "_salt"], how)
            .drop("_salt")
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self._crowded, self._key, "left")
            .withColumn("_salt", salt)
            .drop("_slices")
        )


def join_lookup_table(
    df: DataFrame, lookup_table: DataFrame, count: int, key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table of ``count`` rows, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(count):
        return df.join(F.broadcast(lookup_table), key, how)
    return SaltedJoin(df, key).join(lookup_table, how)
