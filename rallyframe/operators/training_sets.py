"""Training tables: prepared rows of frequent players or pairs, with the opponent's cluster.

A row's join partners are the cluster-table rows that match its opponent's name and *its own* age. A
row appears once per partner and is dropped if it has none. See `rallyframe.operators.profiles` for
the variant that joins the two sides of the same match instead.

To avoid a many-to-many join, partners are pre-aggregated per cluster into a ``copies`` count.
`replicate_rows` expands the rows by that count only when a table is written out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.operators.joins import lookup_join, bloom_filter_join
from rallyframe.operators.ordering import with_exclusive_running_sum
from rallyframe.operators.players import MIN_ROWS
from rallyframe.operators.preparation import complete_sides
from rallyframe.schemas import (
    ACE_TRAINING_SCHEMA,
    RIVALRY_TRAINING_SCHEMA,
    WIN_TRAINING_SCHEMA,
)
from rallyframe.sources.workspace import materialize

PARTNER_JOIN_KEY = ("advers", "age")
PAIR_KEY = ("name", "advers")
ROW_COLUMNS = tuple(name for name in ACE_TRAINING_SCHEMA if name != "cluster")

# An unmatched row still counts once toward the minimum row count of its player and pair.
_WEIGHT_EXPR = "coalesce(copies, 1)"
_COPIES_PER_CHUNK = 4_096
_MAX_LOCAL_COPIES = 32
_ROW_ID_ORDER = (
    "tourney_id name advers win ace nb_set age ht surface tourney_level classe minutes cluster"
).split()


def _count_partners(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy(*PARTNER_JOIN_KEY, "cluster").agg(
        *to_aliased_columns(copies="count(*)")
    )


def with_partners(prepared: DataFrame, clusters: DataFrame) -> DataFrame:
    """Left join rows to per-cluster partner counts. Unmatched rows get a null cluster and count."""
    rows = prepared.select(*ROW_COLUMNS)
    return materialize(
        lookup_join(rows, _count_partners(clusters), PARTNER_JOIN_KEY, "left")
    )


def outer_join_clusters(prepared: DataFrame, clusters: DataFrame) -> DataFrame:
    """Full outer join prepared rows to the cluster table, without applying a minimum row count."""
    rows = with_partners(prepared, clusters)
    matched_keys = rows.filter("copies > 0").select(*PARTNER_JOIN_KEY).distinct()
    unmatched_partners = materialize(
        _count_partners(clusters).join(
            matched_keys, list(PARTNER_JOIN_KEY), "left_anti"
        )
    )
    combined = rows.fillna({"copies": 1}).unionByName(
        unmatched_partners, allowMissingColumns=True
    )
    return replicate_rows(combined).select(*ACE_TRAINING_SCHEMA)


def replicate_rows(
    df: DataFrame, run: int = _COPIES_PER_CHUNK, counting_up: str | None = None
) -> DataFrame:
    """Replicate each row ``copies`` times, adding the copy index to the ``counting_up`` column.

    Rows with few copies are exploded without a shuffle. To limit skew, the rest are first split
    into chunks of up to ``run`` copies and repartitioned. The partition count is fixed because
    adaptive execution would base it on the size before the explode. The input is scanned twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_local_copies = min(run, _MAX_LOCAL_COPIES)
    replicated = (
        df.filter(f"copies > {max_local_copies}")
        .selectExpr("*", f"explode(sequence(0, copies - 1, {run})) AS _start")
        .repartition(num_partitions, *df.columns, "_start")
        .union(
            df.filter(f"copies BETWEEN 1 AND {max_local_copies}").selectExpr(
                "*", "0 AS _start"
            )
        )
        .selectExpr(
            "*",
            f"explode(sequence(_start, least(_start + {run}, copies) - 1)) AS _copy",
        )
    )
    if counting_up:
        replicated = replicated.withColumn(
            counting_up, F.col(counting_up) + F.col("_copy")
        )
    return replicated.drop("copies", "_start", "_copy")


def _filter_frequent(
    partnered: DataFrame, keys: tuple[str, ...], weight_expr: str, min_rows: int
) -> DataFrame:
    counts = partnered.groupBy(*keys).agg(
        *to_aliased_columns(count=f"sum({weight_expr})")
    )
    frequent_keys = materialize(counts.filter(F.col("count") >= min_rows))
    return bloom_filter_join(partnered.filter("copies > 0"), frequent_keys, keys)


def ace_training_set(partnered: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return the rows of frequent players, for training the ace and set models."""
    frequent_rows = _filter_frequent(partnered, ("name",), _WEIGHT_EXPR, min_rows)
    return replicate_rows(frequent_rows).select(*ACE_TRAINING_SCHEMA)


def win_training_set(partnered: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return win-model rows for frequent ordered pairs. Such a pair implies a frequent player."""
    return replicate_rows(
        _filter_frequent(partnered, PAIR_KEY, _WEIGHT_EXPR, min_rows)
    ).select(*WIN_TRAINING_SCHEMA)


def rivalry_training_set(partnered: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return the rows of pairs that reach ``min_rows`` without counting unmatched rows."""
    frequent_rows = _filter_frequent(partnered, PAIR_KEY, "copies", min_rows)
    return replicate_rows(frequent_rows).select(*RIVALRY_TRAINING_SCHEMA)


def numbered_rivalry_rows(partnered: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return `rivalry_training_set` with a zero-based ``row_id`` for train/test splits.

    IDs are assigned in order of the row values, so they are deterministic for a given input.
    """
    distinct_rows = materialize(
        _filter_frequent(partnered, PAIR_KEY, "copies", min_rows)
        .groupBy(F.lit(0).alias("table"), F.struct(*_ROW_ID_ORDER).alias("row"))
        .agg(*to_aliased_columns(copies="sum(copies)"))
    )
    numbered = with_exclusive_running_sum(
        distinct_rows, ["table"], "row", F.col("copies"), "row_id"
    )
    replicated = replicate_rows(
        numbered.select("row_id", "row.*", "copies"), counting_up="row_id"
    )
    return replicated.select("row_id", *RIVALRY_TRAINING_SCHEMA)


def partner_join_report(prepared: DataFrame) -> DataFrame:
    """Report matched rows, unmatched rows and fan-out per opponent for the join on name and age."""
    unpivot_roles_expr = (
        "stack(2, advers, 1, 0, name, 0, 1) AS (player, seeking, offered)"
    )
    return (
        prepared.selectExpr("age", unpivot_roles_expr)
        .groupBy("player", "age")
        .agg(*to_aliased_columns(seeking="sum(seeking)", offered="sum(offered)"))
        .groupBy("player")
        .agg(
            *to_aliased_columns(
                matched_rows="sum(IF(offered > 0, seeking, 0))",
                unmatched_rows="sum(IF(offered = 0, seeking, 0))",
                joined_rows="sum(seeking * offered)",
                most_partners="max(IF(seeking > 0, offered, 0))",
                unused_rows="sum(IF(seeking = 0, offered, 0))",
            )
        )
    )


def row_funnel(matches: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Count the rows per season at each stage from matches to the three training tables.

    Clustering is skipped because none of the filters depend on the cluster labels.
    """
    prepared = materialize(complete_sides(matches).select(*PAIR_KEY, "age", "annee"))
    partner_counts = prepared.groupBy(F.col("name").alias("advers"), "age").agg(
        *to_aliased_columns(copies="count(*)")
    )
    pair_season_counts = materialize(
        lookup_join(prepared, partner_counts, PARTNER_JOIN_KEY, "left")
        .groupBy(*PAIR_KEY, "annee")
        .agg(
            *to_aliased_columns(
                sides="count(*)", weight=f"sum({_WEIGHT_EXPR})", copies="sum(copies)"
            )
        )
    )
    player_counts = pair_season_counts.groupBy("name").agg(
        *to_aliased_columns(ace_rows="sum(weight)")
    )
    pair_counts = pair_season_counts.groupBy(*PAIR_KEY).agg(
        *to_aliased_columns(win_rows="sum(weight)", strict_rows="sum(copies)")
    )
    row_count_exprs = {
        column: f"sum(IF({column} >= {min_rows}, copies, 0))"
        for column in ("ace_rows", "win_rows", "strict_rows")
    }
    training_counts = (
        lookup_join(
            lookup_join(pair_season_counts, player_counts, ["name"]),
            pair_counts,
            PAIR_KEY,
            same_keys=pair_season_counts,
        )
        .groupBy("annee")
        .agg(*to_aliased_columns(complete_sides="sum(sides)", **row_count_exprs))
    )
    input_counts = matches.groupBy("annee").agg(
        *to_aliased_columns(
            match_rows="count(*)", named_sides="count(winner_name) + count(loser_name)"
        )
    )
    return input_counts.join(training_counts, "annee", "left").fillna(0)
