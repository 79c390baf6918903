"""Opponent-adjusted player strengths, fitted by logistic regression on head-to-head results."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.functions.arrays import to_matrix, to_vector
from rallyframe.functions.scalars import double
from rallyframe.ml.blocks import Blocks
from rallyframe.ml.solvers.optimize import NotConverged, lbfgs
from rallyframe.ml.weights import WeightArray, choose_weight_space
from rallyframe.operators.joins import lookup_join
from rallyframe.operators.ordering import with_exclusive_running_sum
from rallyframe.sources.workspace import materialize


def _pack_block(table: pa.Table) -> tuple:
    pairs = to_matrix(table, ["winner", "loser"], np.int64).T
    player_indices, local_indices = np.unique(pairs, return_inverse=True)
    return (
        player_indices,
        *local_indices.reshape(pairs.shape),
        to_vector(table, "count"),
    )


def _log_loss_and_gradient(
    block: tuple, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    player_indices, winners, losers, counts = block
    ratings = weights.ravel()
    rating_diffs = ratings[losers] - ratings[winners]
    residuals = counts * (0.5 + 0.5 * np.tanh(rating_diffs / 2))
    gradient = np.bincount(losers, residuals, len(player_indices))
    gradient -= np.bincount(winners, residuals, len(player_indices))
    return counts @ np.logaddexp(0, rating_diffs), gradient.reshape(weights.shape)


def fit_player_strengths(
    matches_df: DataFrame,
    penalty: float = 1.0,
    tolerance: float = 1e-10,
    max_passes: int = 2000,
) -> DataFrame:
    """Fit a Bradley-Terry model and return each player's wins, losses and ``strength``.

    The odds that A beats B are A's strength divided by B's. An L2 term, ``penalty`` times half the
    squared log strengths, makes the solution unique and keeps an unbeaten player's strength finite.
    """
    results_df = materialize(
        matches_df.filter("winner_name != loser_name")
        .groupBy("winner_name", "loser_name")
        .count()
    )
    unpivot_expr = (
        "stack(2, winner_name, count, 0L, loser_name, 0L, count) AS (name, won, lost)"
    )
    records_df = (
        results_df.selectExpr(unpivot_expr)
        .groupBy(F.lit(True).alias("everyone"), "name")
        .agg(*to_aliased_columns(wins="sum(won)", losses="sum(lost)"))
    )
    players_df = materialize(
        with_exclusive_running_sum(records_df, ["everyone"], "name", F.lit(1), "place")
    )
    player_count = players_df.count()
    if not player_count:
        return players_df.selectExpr("name", "wins", "losses", "1D AS strength")

    pairs_df = results_df
    for side in ("winner", "loser"):
        indices_df = players_df.selectExpr(f"name AS {side}_name", f"place AS {side}")
        pairs_df = lookup_join(
            pairs_df, indices_df, [f"{side}_name"], same_keys=results_df
        )
    pairs_df = pairs_df.select("winner", "loser", "count")
    with Blocks(pairs_df, results_df.count(), _pack_block, wide=True) as blocks:
        space = choose_weight_space(blocks, player_count, 1)

        def objective(ratings: WeightArray) -> tuple[np.ndarray, WeightArray]:
            loss, gradient = space.scan(_log_loss_and_gradient, ratings)
            loss = loss + space.sum(lambda r: penalty * np.square(r).sum() / 2, ratings)
            return loss, space.map(lambda g, r: g + penalty * r, gradient, ratings)

        def has_converged(_: list, gradient_norm: np.ndarray) -> np.ndarray:
            return gradient_norm <= tolerance * np.sqrt(player_count)

        # A match between equally rated players adds 1/4 to the Hessian diagonal for both.
        scale_expr = f"array(1 / sqrt({penalty} + (wins + losses) / 4)) AS weights"
        scale = space.from_table(players_df.selectExpr("place", scale_expr), (1, 1))
        initial_ratings = space.map(np.zeros_like, scale)
        ratings, converged = lbfgs(
            space, objective, initial_ratings, scale, max_passes, has_converged
        )
        if not converged:
            raise NotConverged(f"The ratings did not settle within {max_passes} passes")
        # The odds are invariant to shifting all ratings, so only the penalty fixes their mean at zero.
        mean = space.sum(np.sum, ratings) / player_count
        return players_df.join(space.to_table(ratings), "place").selectExpr(
            "name", "wins", "losses", f"exp(weights[0] - {double(mean)}) AS strength"
        )
