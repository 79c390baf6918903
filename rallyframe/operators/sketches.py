"""Approximate aggregates from mergeable sketches: one scan, fixed memory, no raw-row shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import to_aliased_columns

QUANTILE_MEASURES = ("age", "ht", "minutes", "ace", "df")
PERCENTILES = (1, 25, 50, 75, 99)

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_REGISTER_BITS = 15
# Names are hashed into this many buckets so that no single task merges every partial sketch.
_LANES = 16


def approx_quantiles_by_season(
    sides: DataFrame,
    measures: Sequence[str] = QUANTILE_MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per season and measure. Every estimate is an observed value."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    struct_exprs = ", ".join(
        f"struct('{measure}' AS measure, count({measure}) AS n, percentile_approx("
        f"double({measure}), array({quantiles}), {math.ceil(1 / rank_error)}) AS estimates)"
        for measure in measures
    )
    return (
        sides.groupBy("annee")
        .agg(*to_aliased_columns(entries=f"array({struct_exprs})"))
        .selectExpr("annee", "inline(entries)")
        .selectExpr(
            "annee", "measure", "n", "posexplode(estimates) AS (place, estimate)"
        )
        .withColumn("percent", F.lit(list(percentiles))[F.col("place")])
        .select("annee", "measure", "percent", "n", "estimate")
    )


def approx_distinct_counts(sides: DataFrame) -> DataFrame:
    """Estimate distinct counts of players and ordered pairs, per season and cumulatively."""
    hash_exprs = {
        "players": "xxhash64(name)",
        "pairs": "IF(advers IS NULL, NULL, xxhash64(name, advers))",
    }
    sketches = {
        name: f"hll_sketch_agg({expr}, {_REGISTER_BITS})"
        for name, expr in hash_exprs.items()
    }
    return (
        sides.groupBy("annee")
        .agg(*to_aliased_columns(sides="count(*)", **sketches))
        .selectExpr(
            "annee",
            "sides",
            *[f"hll_sketch_estimate({name}) AS {name}" for name in hash_exprs],
            *[
                f"hll_sketch_estimate(hll_union_agg({name}) OVER (ORDER BY annee)) "
                f"AS {name}_to_date"
                for name in hash_exprs
            ],
        )
    )


def approx_frequent_players(
    sides: DataFrame, min_share: float = 0.002, max_error: float = 0.001
) -> DataFrame:
    """Return all names with at least ``min_share`` of sides, none below ``min_share - max_error``.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of its row count. It is
    sized for half of ``max_error``, and the threshold is the midpoint of the two shares.
    """
    num_counters = math.ceil(3.5 / (max_error / 2))
    max_candidates = math.ceil(1 / (min_share - max_error))
    return (
        sides.groupBy(*to_aliased_columns(lane=f"pmod(xxhash64(name), {_LANES})"))
        .agg(
            *to_aliased_columns(
                sides="count(name)",
                top=f"approx_top_k(name, {max_candidates}, {num_counters})",
            )
        )
        .agg(
            *to_aliased_columns(
                total_sides="sum(sides)", top="flatten(collect_list(top))"
            )
        )
        .selectExpr("inline(top) AS (name, estimated_sides)", "total_sides")
        .filter(
            F.col("estimated_sides")
            >= (min_share - max_error / 2) * F.col("total_sides")
        )
    )
