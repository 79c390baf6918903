"""Descriptive reports: column profiles, category levels, histograms and grouped summaries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import means, to_aliased_columns
from rallyframe.functions.scalars import all_not_null, count_sets
from rallyframe.operators.ordering import with_exclusive_running_sum
from rallyframe.operators.sides import unpivot_non_null
from rallyframe.sources.tables import create_small_dataframe

CATEGORY_COLUMNS = ("hand", "ioc", "surface", "tourney_level", "round")
# `ln` returns null for non-positive values, so those sides are excluded from `log_ace`.
SERVE_MEASURES = {"df": "df", "log_ace": "ln(ace)"}

# Values within this tolerance below a bin edge are treated as equal to the edge.
_EDGE_TOLERANCE = 1e-9


def profile_columns(
    df: DataFrame, optional_columns: Sequence[str] = ("seed",)
) -> DataFrame:
    """Report column types, non-null counts and complete rows (ignoring ``optional_columns``)."""
    struct_exprs = ", ".join(
        f"struct('{name}' AS column_name, {position} AS position, '{dtype}' AS data_type, "
        f"count(`{name}`) AS non_null)"
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    is_complete = all_not_null(
        name for name in df.columns if name not in optional_columns
    )
    return (
        df.selectExpr(
            f"array({struct_exprs}) AS entries",
            "count(*) AS row_count",
            f"count_if({is_complete}) AS complete_rows",
        )
        .selectExpr("inline(entries)", "row_count", "complete_rows")
        .select(
            "column_name",
            "position",
            "data_type",
            "row_count",
            "non_null",
            "complete_rows",
        )
    )


def count_non_null_by_group(df: DataFrame, key: str) -> DataFrame:
    """Count the non-null values in each non-key column per group."""
    value_columns = [name for name in df.columns if name != key]
    counts = df.groupBy(key).agg(
        *to_aliased_columns(**{name: f"count(`{name}`)" for name in value_columns})
    )
    return counts.unpivot(key, value_columns, "column_name", "non_null")


def category_levels(
    sides: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return each column's distinct values and their frequencies, indexed in code point order."""
    string_exprs = {column: f"string({column})" for column in columns}
    counts = (
        unpivot_non_null(sides, [], string_exprs, "column_name", "level")
        .groupBy("column_name", "level")
        .agg(*to_aliased_columns(sides="count(*)"))
    )
    indexed_df = with_exclusive_running_sum(
        counts, ["column_name"], "level", F.lit(1), "position"
    )
    return indexed_df.selectExpr(
        "column_name", "level", "int(position) AS position", "sides"
    )


def compute_histograms(
    df: DataFrame, measures: Mapping[str, str] = SERVE_MEASURES, bins: int = 10
) -> DataFrame:
    """Count each measure in equal-width bins, keeping empty bins. The last bin is right-closed."""
    long_df = unpivot_non_null(df, [], measures, "measure", "value")
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges = (
        long_df.groupBy("measure")
        .agg(
            *to_aliased_columns(
                low=f"min(value) - {padding}", high=f"max(value) + {padding}"
            )
        )
        .selectExpr("*", f"(high - low) / {bins} AS width")
    )
    bin_expr = f"least({bins}, 1 + floor((value - low + {_EDGE_TOLERANCE}) / width))"
    count_exprs = ", ".join(
        f"count_if(number = {bin_index + 1})" for bin_index in range(bins)
    )
    return (
        long_df.join(F.broadcast(ranges), "measure")
        .withColumn("number", F.expr(bin_expr))
        .groupBy("measure", "low", "high", "width")
        .agg(*to_aliased_columns(counts=f"array({count_exprs})"))
        .selectExpr("*", "posexplode(counts) AS (place, n)")
        .selectExpr(
            "measure",
            "place + 1 AS bin",
            "low + place * width AS lo",
            f"IF(place + 1 = {bins}, high, low + (place + 1) * width) AS hi",
            "n",
        )
    )


def surface_level_summary(sides: DataFrame) -> DataFrame:
    """Summarise serving and duration by surface and tournament level, with subtotals and a total.

    Sides are pre-aggregated per player and category, so the cube only expands aggregated rows.
    """
    measures = ("minutes", "ace", "df")
    player_totals = sides.groupBy("surface", "tourney_level", "name").agg(
        *to_aliased_columns(sides="count(*)"),
        *to_aliased_columns(
            **{
                f"{m}_{agg}": f"{agg}({m})"
                for m in measures
                for agg in ("sum", "count")
            }
        ),
    )
    agg_exprs = {
        "sides": "sum(sides)",
        "players": "count(DISTINCT name)",
        **{f"{m}_mean": f"try_divide(sum({m}_sum), sum({m}_count))" for m in measures},
    }
    scope_expr = "array('both', 'surface', 'level', 'all')[grouping_id()]"
    # Spark's cube emits no grand total for empty input, so add a placeholder row with zero sides.
    placeholder_df = create_small_dataframe(sides.sparkSession, [[0]], "sides bigint")
    return (
        player_totals.unionByName(placeholder_df, allowMissingColumns=True)
        .cube("surface", "tourney_level")
        .agg(*to_aliased_columns(scope=scope_expr, **agg_exprs))
        .filter("sides > 0 OR scope = 'all'")
        .select("scope", "surface", "tourney_level", *agg_exprs)
    )


def set_count_distribution(matches: DataFrame) -> DataFrame:
    """Compute the distribution of set counts per match format, with mean match durations."""
    return (
        matches.groupBy("best_of", *to_aliased_columns(nb_set=count_sets("score")))
        .agg(
            *to_aliased_columns(
                match_count="count(*)", retirements="count_if(contains(score, 'RET'))"
            ),
            *means(["minutes"], "mean"),
        )
        .selectExpr(
            "best_of",
            "nb_set",
            "match_count",
            "match_count / sum(match_count) OVER (PARTITION BY best_of) AS share",
            "retirements",
            "minutes_mean",
        )
    )
