"""Deterministic, size-bounded sampling for training small models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, row_number, xxhash64

MAX_STRATA = 1000

_HASH_RANGE = 1 << 53


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, stratum: str | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``key``, stratified equally by a non-null string column ``stratum``.

    Strata smaller than their quota are kept in full, and every stratum keeps at least one row. Rows are prefiltered
    during the scan, so little more than the sample itself is shuffled.
    """
    stratum_col = col(stratum) if stratum else lit("all")
    stratum_counts = df.groupBy(stratum_col).count().limit(MAX_STRATA + 1).collect()
    if len(stratum_counts) > MAX_STRATA:
        raise ValueError(f"{stratum} has more than {MAX_STRATA} values")
    if not stratum_counts:
        return df

    quota = max(max_rows // len(stratum_counts), 1)
    strata = lit([name for name, _ in stratum_counts])
    fractions = lit([(1.1 * quota + 30) / count for _, count in stratum_counts])
    uniform_hash = pmod(xxhash64(key), lit(_HASH_RANGE)) / _HASH_RANGE
    filtered = df.filter(uniform_hash < map_from_arrays(strata, fractions)[stratum_col])
    ranked = filtered.withColumn(
        "sample_rank",
        row_number().over(Window.partitionBy(stratum_col).orderBy(uniform_hash)),
    )
    return ranked.filter(col("sample_rank") <= quota).drop("sample_rank")
