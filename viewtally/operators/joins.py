"""Join strategies that handle skewed keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.operators.skew import hot_keys
from viewtally.sources import materialize

BROADCAST_SETTING = "spark.viewtally.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Decoded rows take at least this many times their size in Parquet.
_MIN_EXPANSION_FACTOR = 4

# Per-row overhead of a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 48


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's decoded size is within the broadcast limit.

    Spark's estimate is based on file sizes, and repeated IDs compress so well that millions of rows
    can appear to fit. The estimate is only used to rule out large tables; the rest are measured.
    """
    if _estimate_exceeds_broadcast_limit(df):
        return False
    row_bytes = (
        F.octet_length(F.struct(*df.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    )
    (total_bytes,) = df.select(F.zeroifnull(F.sum(row_bytes))).first()
    return total_bytes <= _get_broadcast_limit(df)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, with a broadcast hint for all its joins if it is small enough.

    Otherwise, adaptive execution can split a skewed join with it, because it is read from files.
    """
    materialized = materialize(df)
    return F.broadcast(materialized) if fits_broadcast(materialized) else materialized


def materialize_for_size_estimate(
    aggregated: DataFrame, *, always: bool = False
) -> DataFrame:
    """Materialize an aggregate so that an inflated size estimate does not prevent a broadcast.

    Spark estimates an aggregate at about its input size until it is materialized. If the estimate
    is already small, it is materialized only when ``always`` is set; otherwise a join computes it
    twice, once for the size check.
    """
    return (
        materialize(aggregated)
        if always or _estimate_exceeds_broadcast_limit(aggregated)
        else aggregated
    )


def join_dimension(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join skewed ``rows`` to a dimension with few rows per key, by broadcast or salting."""
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"a {how} join cannot copy the dimension's rows")
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), list(on), how)
    return _salted_join(rows, dimension, on, how)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in ``keys_df``, if that is possible without a shuffle.

    This is a best-effort optimization: unmatched rows may remain. Key comparison is null-safe.
    """
    hashes = keys_df.select(_hash_join_keys(rows, on).alias("_key"))
    if not fits_broadcast(hashes):
        return rows
    return rows.join(F.broadcast(hashes), F.xxhash64(*on) == F.col("_key"), "left_semi")


def anti_join_by_fingerprint(
    rows: DataFrame, existing: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Null equals null and NaN equals NaN.

    Only a 128-bit fingerprint of each key in ``existing`` is shuffled, regardless of key width.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = [expr for name in on for expr in (F.isnull(name), F.col(name))]
    hash1, hash2 = (F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2))
    fingerprints = existing.select(hash1.alias("_first"), hash2.alias("_second"))
    return rows.join(
        fingerprints,
        (hash1 == F.col("_first")) & (hash2 == F.col("_second")),
        "left_anti",
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def _estimate_exceeds_broadcast_limit(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes * _MIN_EXPANSION_FACTOR > _get_broadcast_limit(df)


def _salted_join(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating only those keys' dimension rows.

    Adaptive execution cannot do this for us: it does not split a join whose input is an aggregate
    on the join keys, and dimensions are nearly always deduplicated that way.
    """
    salt_counts = hot_keys(rows, on)
    if not salt_counts:
        return rows.join(dimension.hint("merge"), list(on), how)

    salt_lookup = pa.table(
        {"_key": list(salt_counts), "_pieces": list(salt_counts.values())}
    )
    salt_lookup = F.broadcast(rows.sparkSession.createDataFrame(salt_lookup))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            salt_lookup, _hash_join_keys(rows, on) == F.col("_key"), "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_pieces", F.lit(1))
    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    salted = with_salt(rows, F.spark_partition_id() % num_salts)
    replicated = with_salt(dimension, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _hash_join_keys(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash join keys cast to their types in ``rows``, since a number's hash depends on its type."""
    return F.xxhash64(*[F.col(name).cast(rows.schema[name].dataType) for name in on])
