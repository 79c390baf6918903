"""Skew-aware joins of per-player aggregates to data where a few players account for most rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.operators.sizing import (
    is_in_scan_order,
    has_row_generator,
    is_broadcastable,
)
from rallyframe.sources.tables import create_small_dataframe
from rallyframe.sources.workspace import materialize

# Hot keys are salted into splits of about a quarter of an average shuffle partition.
_SPLITS_PER_PARTITION = 4
# Maximum number of 64-bit words in the Bloom filter. Each key sets a few bits in a single word.
_FILTER_WORDS = 2**19
_BLOOM_BITS_PER_KEY = 3


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    same_keys: DataFrame | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join skewed data to a lookup table with few rows per key (inner, left, semi or anti).

    The lookup table is broadcast if it `is_broadcastable`. Otherwise, hot keys are salted and their
    lookup rows are replicated for each salt. Salts are derived from row position, so even exact
    duplicates are distributed. Salting must be deterministic across task retries, and row order
    after a shuffle is not, so shuffled input is salted by partition id only.

    Finding hot keys requires a pass over the join keys. When chaining joins, pass the original
    input as ``same_keys`` to avoid recomputing the earlier joins. In a loop, call `find_hot_keys`
    once and pass the result as ``hot``.
    """
    keys = list(keys)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    if is_broadcastable(df):
        # Spark may underestimate the size of exploded input and broadcast it in an inner join.
        force_merge_join = how == "inner" and has_row_generator(df)
        return df.join(
            lookup_df.hint("merge") if force_merge_join else lookup_df, keys, how
        )
    if hot is None:
        hot = find_hot_keys(df if same_keys is None else same_keys, keys)

    def with_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        hashed_df = input_df.withColumn("_key", F.xxhash64(*keys))
        salt_counts_df = hashed_df.join(F.broadcast(hot), "_key", "left").fillna(
            {"_salts": 1}
        )
        return salt_counts_df.withColumn("_salt", F.expr(salt_expr)).drop(
            "_key", "_salts"
        )

    key_casts = {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    position = "monotonically_increasing_id()" if is_in_scan_order(df) else "0"
    salted_df = with_salt(df, f"int((spark_partition_id() + {position}) % _salts)")
    replicated_df = with_salt(
        lookup_df.withColumns(key_casts), "explode(sequence(0, _salts - 1))"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or semi `lookup_join` against a materialized table that few rows match.

    A bounded-size Bloom filter on the lookup keys drops unmatched rows before the shuffle. It has
    no false negatives, and the join itself removes any false positives.
    """
    if is_broadcastable(lookup_df):
        return lookup_join(df, lookup_df, keys, how)
    key_hash = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    bits = [
        f"shiftleft(1L, int(shiftright(_hash, {32 + 6 * n})))"
        for n in range(_BLOOM_BITS_PER_KEY)
    ]
    word_index = f"pmod(_hash, {_FILTER_WORDS}) AS _word"
    mask = f"({' | '.join(bits)})"
    hashed_df = lookup_df.select(key_hash.alias("_hash"))
    bloom_filter = materialize(
        hashed_df.groupBy(F.expr(word_index)).agg(F.expr(f"bit_or({mask}) AS _bits"))
    )
    candidates = (
        df.withColumn("_hash", key_hash)
        .selectExpr("*", word_index)
        .join(F.broadcast(bloom_filter), "_word")
        .filter(f"(_bits & {mask}) = {mask}")
        .drop("_hash", "_word", "_bits")
    )
    return lookup_join(candidates, lookup_df, keys, how)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and required salt count of each key whose rows exceed one split.

    Counts are partially aggregated per partition, then merged across the cluster. There are always
    fewer hot keys than splits, which bounds the data that is collected and broadcast.
    """
    spark = df.sparkSession
    num_splits = _SPLITS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = df.groupBy(F.xxhash64(*keys).alias("_key")).count()
    total_rows = key_counts.select(F.sum("count")).scalar()
    num_salts = (
        F.ceil(num_splits * F.col("count") / total_rows).cast("int").alias("_salts")
    )
    hot_keys = key_counts.select("_key", num_salts).filter("_salts > 1")
    return create_small_dataframe(spark, hot_keys.collect(), "_key bigint, _salts int")
