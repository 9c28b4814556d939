"""Skew-resistant joins for data in which one key accounts for a large fraction of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from spokeline.execution import get_shuffle_partitions

# Assumes a few integer columns per row, which gives a hash table of tens of megabytes.
BROADCAST_ROWS = 500_000


def hash_bucket(num_buckets: int | Column, *columns: str) -> Column:
    """Hash ``columns`` to a bucket in [0, ``num_buckets``). The result is deterministic, so task retries are safe."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join ``rows`` to a ``lookup`` with one row per ``key``, salting to spread each key across tasks.

    The salt is derived from ``spread_by``, a column that varies within a key. Each lookup row is replicated only
    for the salt values that occur with its key.
    """
    salted_rows = rows.withColumn(
        "salt", hash_bucket(get_shuffle_partitions(rows), spread_by)
    )
    salted_lookup = salted_rows.select(key, "salt").distinct().join(lookup, key)
    return salted_rows.join(salted_lookup, [key, "salt"]).drop("salt")


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame with a few fixed-width columns is small enough to broadcast."""
    return materialized_df.count() <= BROADCAST_ROWS


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame passes :func:`fits_broadcast`. Larger ones fall back to a shuffle join."""
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )
