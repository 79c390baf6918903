"""Assign players to fixed, manually defined profiles and compute profile matchup statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import means, to_aliased_columns
from rallyframe.functions.scalars import double, is_seeded, squared_distance
from rallyframe.operators.baselines import career_means
from rallyframe.operators.joins import lookup_join
from rallyframe.operators.players import MIN_ROWS
from rallyframe.operators.preparation import complete_matches, prepare_features
from rallyframe.operators.sides import named_sides, player_sides
from rallyframe.operators.training_sets import ROW_COLUMNS
from rallyframe.schemas import ACE_TRAINING_SCHEMA
from rallyframe.sources.tables import collect_bounded, create_small_dataframe
from rallyframe.sources.workspace import materialize

# Unscaled feature columns of a prepared row, and the corresponding columns in the profiles table.
CLUSTER_FEATURES = ("ht", "classe", "age", "ace_car", "df_car", "nb_set_car")
_PROFILE_FEATURES = ("ht", "classe", "age", "ace", "df", "nb_set")
_CAREER_FEATURES = CLUSTER_FEATURES[3:]
_MAX_PROFILES = 1000


@dataclass(frozen=True)
class Profiles:
    """A small set of player profile centroids, sorted by id."""

    ids: list[int]
    centres: np.ndarray

    @classmethod
    def from_table(cls, profiles_df: DataFrame) -> "Profiles":
        centres_df = profiles_df.select("profile_id", *_PROFILE_FEATURES)
        rows = sorted(collect_bounded(centres_df, _MAX_PROFILES, "profiles"))
        if not rows:
            raise ValueError("At least one profile is needed")
        return cls([row[0] for row in rows], np.array([row[1:] for row in rows], float))

    def assign(
        self,
        df: DataFrame,
        features: Sequence[str] = CLUSTER_FEATURES,
        name: str = "profile_id",
    ) -> DataFrame:
        """Add the nearest profile's id, breaking ties by lowest id. Expects non-null features."""
        # Non-nullable coordinates keep the generated code small enough to compile.
        coordinates = {
            f"_x{i}": f"coalesce(double({feature}), 0D)"
            for i, feature in enumerate(features)
        }
        distance_exprs = ", ".join(
            squared_distance(coordinates, map(double, centre))
            for centre in self.centres
        )
        id_literals = ", ".join(f"{profile_id}L" for profile_id in self.ids)
        nearest_id = f"array({id_literals})[array_position(_distances, array_min(_distances)) - 1]"
        return (
            df.select("*", *to_aliased_columns(**coordinates))
            .selectExpr(*df.columns, f"array({distance_exprs}) AS _distances")
            .selectExpr(*df.columns, f"{nearest_id} AS {name}")
        )


def describe_profiles(prepared_df: DataFrame, profiles: Profiles) -> DataFrame:
    """Return each profile's size, means and most frequent player, including empty profiles."""
    mean_columns = {
        "ht_mean": "ht",
        "age_mean": "age",
        "ace_mean": "ace",
        "win_rate": "win",
    }
    summary_df = (
        profiles.assign(prepared_df.select("name", "ace", "win", *CLUSTER_FEATURES))
        .groupBy("profile_id", "name")
        .agg(
            *to_aliased_columns(
                n="count(*)",
                **{column: f"sum({column})" for column in mean_columns.values()},
            )
        )
        .groupBy("profile_id")
        .agg(
            *to_aliased_columns(
                row_count="sum(n)",
                players="count(*)",
                **{
                    name: f"sum({column}) / sum(n)"
                    for name, column in mean_columns.items()
                },
                top_name="min_by(name, struct(-n, name))",
            )
        )
    )
    ids_df = create_small_dataframe(
        prepared_df.sparkSession, zip(profiles.ids), "profile_id bigint"
    )
    return ids_df.join(summary_df, "profile_id", "left").fillna(
        0, ["row_count", "players"]
    )


def _paired_sides(matches: DataFrame) -> DataFrame:
    """Return prepared sides with opponent features, for matches where both sides are complete."""
    opponent_columns = {
        "opponent_ht": ("loser_ht", "winner_ht"),
        "opponent_classe": (is_seeded("loser_seed"), is_seeded("winner_seed")),
        "opponent_age": ("loser_age", "winner_age"),
    }
    sides = prepare_features(
        player_sides(complete_matches(matches), own=opponent_columns)
    )
    return sides.select(*ROW_COLUMNS, *opponent_columns)


def _with_opponent_profile(
    paired_df: DataFrame, careers: DataFrame, profiles: Profiles, name: str
) -> DataFrame:
    opponent_careers = careers.selectExpr(
        "name AS advers", *[f"{c} AS opponent_{c}" for c in _CAREER_FEATURES]
    )
    features = [f"opponent_{feature}" for feature in CLUSTER_FEATURES]
    return profiles.assign(
        lookup_join(paired_df, opponent_careers, ["advers"]), features, name
    ).drop(*features)


def same_match_training_set(
    matches: DataFrame, profiles: Profiles, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Build the ace training set using the opponent's profile in the same match."""
    paired_df = materialize(_paired_sides(matches))
    frequent_names = (
        paired_df.groupBy("name")
        .count()
        .filter(F.col("count") >= min_rows)
        .select("name")
    )
    assigned_df = _with_opponent_profile(
        paired_df, career_means(named_sides(matches)), profiles, "cluster"
    )
    training_df = lookup_join(
        assigned_df, frequent_names, ["name"], "left_semi", same_keys=paired_df
    )
    return training_df.select(*ACE_TRAINING_SCHEMA)


def profile_matchups(matches: DataFrame, profiles: Profiles) -> DataFrame:
    """Aggregate sides, wins, aces and minutes by player profile and opponent profile."""
    sides = named_sides(matches)
    careers = materialize(career_means(sides).select("name", *_CAREER_FEATURES))
    assigned_df = _with_opponent_profile(
        _paired_sides(matches), careers, profiles, "opponent_profile_id"
    )
    return (
        profiles.assign(lookup_join(assigned_df, careers, ["name"], same_keys=sides))
        .groupBy("profile_id", "opponent_profile_id")
        .agg(
            *to_aliased_columns(sides="count(*)", wins="count_if(win = 1)"),
            *means(["ace", "minutes"], "mean"),
        )
    )
