"""K-means over player-match points, fitting many values of k in the same passes.

MLlib's k-means fits one k at a time, cannot start from given centres, and its result depends on
how the rows are partitioned. Here points are deduplicated first and initial centres are sampled by
hash, so the same rows always give the same clusters.
"""

import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.functions.arrays import to_matrix, to_vector
from rallyframe.ml.blocks import Blocks
from rallyframe.operators.profiles import CLUSTER_FEATURES, Profiles
from rallyframe.sources.tables import create_small_dataframe
from rallyframe.sources.workspace import materialize

DEFAULT_K = 20
MAX_ITERATIONS = 300
TOLERANCE = 0.0001

_CENTRE_SCHEMA = ", ".join(f"{name} double" for name in CLUSTER_FEATURES)
_INIT_PASSES = 5
_SAMPLES_PER_PASS = 128
_TRIALS_PER_CENTRE = 5
_CANDIDATE_ITERATIONS = 20
_POINTS_PER_STEP = 1024
# Any factor below 2 still lowers the inertia in every iteration.
_OVER_RELAXATION = 1.7
# Distance penalty per centre index, so that ties go to the first centre.
_TIE_TOLERANCE = 1e-11


@dataclass
class Clustering:
    """Cluster centres, with each cluster's point count and sum of squared distances."""

    centres: np.ndarray
    counts: np.ndarray
    inertias: np.ndarray
    rounds: int = 0
    has_settled: bool = False


class _Points(NamedTuple):
    """Points stored as offsets from a nearby ``origin``, for numerically stable dot products.

    ``extended`` has a row per coordinate and a row of ones. ``amounts`` has the point weights
    (duplicate counts), the weighted squared norms and the weighted coordinates.
    """

    origin: np.ndarray
    extended: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, weights: np.ndarray) -> "_Points":
        origin = points.mean(axis=0).round()
        offsets = (points - origin).T
        ones = np.ones(len(points))
        weighted_stats = weights * np.vstack(
            [ones, np.square(offsets).sum(axis=0), offsets]
        )
        return cls(origin, np.vstack([offsets, ones]), weighted_stats)

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        offsets = centres - self.origin
        squared_norms = np.square(offsets).sum(axis=1) + _TIE_TOLERANCE * np.arange(
            len(centres)
        )
        coefficients = np.vstack([-2 * offsets.T, squared_norms])
        split_indices = range(
            _POINTS_PER_STEP, self.extended.shape[1], _POINTS_PER_STEP
        )
        batches = np.split(self.extended.T, split_indices)
        return np.concatenate(
            [(batch @ coefficients).argmin(axis=1) for batch in batches]
        )


def _cluster_sums(points: _Points, centres: np.ndarray) -> np.ndarray:
    """Return each cluster's point count, summed squared distances and summed offsets per axis."""
    labels = points.nearest(centres)
    centre_offsets = centres - points.origin
    counts, squared_norms, *totals = [
        np.bincount(labels, stat, len(centres)) for stat in points.amounts
    ]
    totals = np.transpose(totals)
    offsets = totals - counts[:, None] * centre_offsets
    inertias = np.maximum(
        squared_norms - (centre_offsets * (totals + offsets)).sum(axis=1), 0
    )
    return np.column_stack([counts, inertias, offsets])


def _all_cluster_sums(centre_sets: list[np.ndarray], block: tuple) -> tuple:
    points = _Points.of(*block)
    return tuple(_cluster_sums(points, centres) for centres in centre_sets)


def _centre_shifts(sums: np.ndarray) -> np.ndarray:
    return sums[:, 2:] / np.where(sums[:, :1] > 0, sums[:, :1], 1)


def _find_farthest_point(
    centres: np.ndarray, block: tuple
) -> tuple[float, list[float]]:
    points = _Points.of(*block)
    coordinates = points.extended[:-1].T + points.origin
    distances = np.square(coordinates - centres[points.nearest(centres)]).sum(axis=1)
    return distances.max(), coordinates[distances.argmax()].tolist()


def _pack_points(table: pa.Table) -> tuple:
    """Extract only points and weights: recomputing the rest costs less than reading it per pass."""
    return to_matrix(table, CLUSTER_FEATURES), to_vector(table, "copies")


def _init_kmeans_plus_plus(
    candidates: _Points, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres by greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few distant points and keeps the one that lowers the inertia most. Any
    prefix of the result is a valid initialization for a smaller k.
    """
    coordinates = candidates.extended[:-1]
    weights = candidates.amounts[0]
    centre_indices = []
    distances = np.full(len(weights), np.inf)
    for _ in range(k):
        sampling_weights = (
            weights * distances if centre_indices and distances.any() else weights
        )
        trials = rng.choice(
            len(sampling_weights),
            _TRIALS_PER_CENTRE,
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_distances = np.minimum(
            distances, sum(np.square(x - x[trials, None]) for x in coordinates)
        )
        best = (trial_distances @ weights).argmin()
        centre_indices.append(trials[best])
        distances = trial_distances[best]
    return coordinates.T[centre_indices] + candidates.origin


def _refine_centres(candidates: _Points, centres: np.ndarray) -> np.ndarray:
    for _ in range(_CANDIDATE_ITERATIONS):
        shifts = _centre_shifts(_cluster_sums(candidates, centres))
        centres = centres + shifts
        if np.abs(shifts).max() < _TIE_TOLERANCE:
            break
    return centres


def _compute_inertias(centre_sets: list[np.ndarray], block: tuple) -> tuple[np.ndarray]:
    points, inertias = _Points.of(*block), []
    for centres in centre_sets:
        offsets = centres - points.origin
        coefficients = np.column_stack([-2 * offsets, np.square(offsets).sum(axis=1)])
        inertias.append(
            (coefficients @ points.extended).min(axis=0) @ points.amounts[0]
        )
    return (np.array(inertias) + points.amounts[1].sum(),)


def _sample_candidates(
    centres: np.ndarray, seed: list[int], block: tuple
) -> np.ndarray:
    """Sample points by weight times squared distance, with their priority as the first column."""
    points = _Points.of(*block)
    coordinates = points.extended[:-1].T + points.origin
    sampling_weights = points.amounts[0]
    if len(centres):
        sampling_weights = sampling_weights * np.square(
            coordinates - centres[points.nearest(centres)]
        ).sum(axis=1)
    rng = np.random.default_rng([*seed, zlib.crc32(coordinates[0].astype(np.float32))])
    priorities = sampling_weights / rng.exponential(size=len(sampling_weights))
    return _top_by_priority(
        np.column_stack([priorities, coordinates])[sampling_weights > 0]
    )


def _top_by_priority(*draws: np.ndarray) -> np.ndarray:
    samples = np.concatenate(draws)
    return samples[np.argsort(-samples[:, 0])[:_SAMPLES_PER_PASS]]


class PointCloud:
    """The distinct points of the prepared rows, each weighted by its row count.

    Use as a context manager to release them.
    """

    def __init__(self, prepared_df: DataFrame):
        coordinates = to_aliased_columns(
            **{name: f"double({name})" for name in CLUSTER_FEATURES}
        )
        points_df = materialize(
            prepared_df.groupBy(*coordinates).agg(
                *to_aliased_columns(copies="count(*)")
            )
        )
        self.size = points_df.count()
        self._blocks = Blocks(points_df, self.size, _pack_points)

    def __enter__(self) -> "PointCloud":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.__exit__(*exc_info)

    def starts(
        self, k_values: Sequence[int], seed: int, attempts: int
    ) -> list[np.ndarray]:
        """For each k, return the initialization with the lowest inertia out of ``attempts`` tries.

        Candidates come from k-means|| (Bahmani et al., 2012). Each pass samples all points by their
        distance from the candidates so far, so a distant cluster is found however small it is.
        """
        if not k_values:
            return []
        samples = np.zeros((0, len(CLUSTER_FEATURES)))
        for pass_index in range(_INIT_PASSES):
            new_samples = self._blocks.reduce(
                partial(_sample_candidates, samples, [seed, pass_index]),
                _top_by_priority,
            )
            samples = np.concatenate([samples, new_samples[:, 1:]])
        (sums,) = self._blocks.reduce(partial(_all_cluster_sums, [samples]))
        candidates = _Points.of(samples + _centre_shifts(sums), sums[:, 0])
        rng = np.random.default_rng(seed)
        initializations = [
            _init_kmeans_plus_plus(candidates, max(k_values), rng)
            for _ in range(attempts)
        ]
        centre_sets = [
            _refine_centres(candidates, centres[:k])
            for k in k_values
            for centres in initializations
        ]
        (inertias,) = self._blocks.reduce(partial(_compute_inertias, centre_sets))
        best_attempts = inertias.reshape(len(k_values), attempts).argmin(axis=1)
        return [
            centre_sets[k_index * attempts + attempt]
            for k_index, attempt in enumerate(best_attempts)
        ]

    def refine(
        self, initial_centres: Sequence[np.ndarray], plain: bool = False
    ) -> list[Clustering]:
        """Run Lloyd's algorithm from each initialization, sharing one pass per iteration.

        A fit stops after the iteration whose squared shifts sum to at most `TOLERANCE` times the
        mean variance of the coordinates. With ``plain``, each centre moves to its cluster's mean
        and an empty cluster's centre stays in place. Otherwise updates are over-relaxed until
        convergence, which saves iterations, and an empty cluster is relocated to the point that is
        farthest from its assigned centre.
        """
        fits = [
            Clustering(centres.copy(), *np.zeros((2, len(centres))))
            for centres in initial_centres
        ]
        if not self.size:
            return fits
        active_fits, blocks = fits, self._blocks
        while active_fits:
            compute_sums = partial(
                _all_cluster_sums, [fit.centres for fit in active_fits]
            )
            fits_with_sums = zip(active_fits, blocks.reduce(compute_sums))
            active_fits = [
                fit
                for fit, sums in fits_with_sums
                if _update_centres(fit, sums, blocks, plain)
            ]
        return fits


def _update_centres(
    fit: Clustering, sums: np.ndarray, blocks: Blocks, plain: bool
) -> bool:
    """Record one pass's statistics, then move the centres and return True unless they are final."""
    fit.counts, fit.inertias = sums[:, 0], sums[:, 1]
    needs_relocation = not (plain or fit.counts.all())
    shifts = _centre_shifts(sums)
    is_converged = (
        np.square(shifts).sum() <= TOLERANCE * _mean_variance(fit, shifts)
        and not needs_relocation
    )
    # A heavily weighted point that changes cluster in the last iteration can undo convergence.
    if fit.rounds == MAX_ITERATIONS or (fit.has_settled and (plain or is_converged)):
        return False
    fit.centres = fit.centres + shifts * (
        1 if plain or is_converged else _OVER_RELAXATION
    )
    fit.has_settled, fit.rounds = is_converged, fit.rounds + 1
    if needs_relocation:
        _, fit.centres[fit.counts.argmin()] = blocks.reduce(
            partial(_find_farthest_point, fit.centres), max
        )
    return True


def _mean_variance(fit: Clustering, shifts: np.ndarray) -> float:
    """Return the coordinates' mean population variance, from within- and between-cluster sums."""
    means = fit.centres + shifts
    overall_mean = fit.counts @ means / fit.counts.sum()
    within = fit.inertias.sum() - fit.counts @ np.square(shifts).sum(axis=1)
    between = fit.counts @ np.square(means - overall_mean).sum(axis=1)
    return max(within + between, 0) / fit.counts.sum() / len(CLUSTER_FEATURES)


def cluster_players(
    prepared_df: DataFrame, k: int = DEFAULT_K, seed: int = 0, attempts: int = 10
) -> DataFrame:
    """Return each prepared row's name (as ``advers``), features and assigned ``cluster``.

    Rows are weighted equally, so players with more matches count more. The input is read twice, so
    materialize it first.
    """
    centres = np.zeros((1, len(CLUSTER_FEATURES)))
    with PointCloud(prepared_df) as cloud:
        if cloud.size:
            (fit,) = cloud.refine(cloud.starts([min(k, cloud.size)], seed, attempts))
            centres = fit.centres
    labelled_df = Profiles(list(range(len(centres))), centres).assign(
        prepared_df.select("name", *CLUSTER_FEATURES)
    )
    return labelled_df.selectExpr(
        "name AS advers",
        "age",
        "ht",
        "classe",
        *CLUSTER_FEATURES[3:],
        "int(profile_id) AS cluster",
    )


def elbow_curve(
    prepared_df: DataFrame,
    k_values: Iterable[int] = range(1, 50),
    seed: int = 0,
    attempts: int = 10,
) -> DataFrame:
    """Return the centres and inertia for each k, up to the number of distinct points."""
    with PointCloud(prepared_df) as cloud:
        fits = cloud.refine(
            cloud.starts([k for k in k_values if k <= cloud.size], seed, attempts)
        )
    records = [
        (
            len(fit.centres),
            cluster_id,
            *centre,
            round(fit.counts.sum()),
            fit.inertias.sum(),
        )
        for fit in fits
        for cluster_id, centre in enumerate(fit.centres)
    ]
    schema = f"k int, cluster int, {_CENTRE_SCHEMA}, point_count bigint, inertia double"
    return create_small_dataframe(prepared_df.sparkSession, records, schema)


def refine_profiles(prepared_df: DataFrame, profiles: Profiles) -> DataFrame:
    """Run k-means from the manually defined profiles, so that cluster IDs keep their meaning."""
    with PointCloud(prepared_df) as cloud:
        (fit,) = cloud.refine([profiles.centres], plain=True)
    clusters = zip(profiles.ids, fit.centres, fit.counts, fit.inertias)
    records = [
        (profile_id, *centre, round(count), inertia, fit.rounds)
        for profile_id, centre, count, inertia in clusters
    ]
    schema = f"profile_id bigint, {_CENTRE_SCHEMA}, row_count bigint, inertia double, rounds int"
    return create_small_dataframe(prepared_df.sparkSession, records, schema)
