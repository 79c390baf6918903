"""In-memory reference implementations of the models, and synthetic data with a known signal."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd

from rallyframe.queries.experiments_sql import TRAIN_TEST_SPLIT
from rallyframe.queries.features_sql import PREPARED_ROWS
from tests.support import run_sql


def load_prepared_rows(data_dir: str) -> pd.DataFrame:
    return run_sql(PREPARED_ROWS, data_dir).to_pandas()


def load_split_rows(data_dir: str) -> pd.DataFrame:
    sql = f"FROM rivalry_rows JOIN ({TRAIN_TEST_SPLIT}) USING (row_id) ORDER BY row_id"
    return run_sql(sql, data_dir).to_pandas()


def generate_synthetic_rows(
    num_rows: int, circuits: int = 3, players: int = 5, seed: int = 0
) -> pd.DataFrame:
    """Generate within-circuit matches with a noisy label and one opponent shared by all circuits."""
    rng = np.random.default_rng(seed)
    circuit_ids = rng.integers(circuits, size=num_rows)
    player_ids, opponent_ids = rng.integers(players, size=(2, num_rows))
    df = pd.DataFrame(
        {
            "row_id": np.arange(num_rows),
            "age": rng.uniform(18, 38, num_rows).round(1),
            "minutes": rng.integers(50, 200, num_rows).astype(float),
            "ht": rng.choice([175.0, 180.0, 188.0, 196.0], num_rows),
            "name": [f"P{c}-{n}" for c, n in zip(circuit_ids, player_ids)],
            "advers": [f"P{c}-{n}" for c, n in zip(circuit_ids, opponent_ids)],
            "surface": rng.choice(["Clay", "Grass", "Hard"], num_rows),
            "fold": np.arange(num_rows, dtype=np.int32) % 3 + 1,
        }
    )
    df.loc[df.row_id % 4 == 0, "advers"] = "Star"
    df.loc[num_rows - 1, "name"] = "Newcomer"
    signal = (
        2 * np.tanh((df.minutes - 120) / 15) + player_ids / 2 + (df.surface == "Grass")
    )
    df["y"] = (signal + rng.normal(0, 0.2, num_rows)).round(2)
    df.iloc[1:6, 1:] = df.iloc[0, 1:]
    return df


def inputs(
    train_df: pd.DataFrame, df: pd.DataFrame, categorical_cols: Sequence[str]
) -> np.ndarray:
    """Return standardized polynomial and one-hot features for ``df``, fitted on ``train_df``."""

    def expand_polynomial(source_df: pd.DataFrame) -> np.ndarray:
        raw = [source_df[col].to_numpy(float) for col in ("age", "minutes", "ht")]
        return np.column_stack(
            [*raw, *[a * b for a, b in combinations_with_replacement(raw, 2)]]
        )

    train_features = expand_polynomial(train_df)
    stddevs = np.where(
        np.ptp(train_features, axis=0) > 0, train_features.std(axis=0), np.inf
    )
    one_hot = [
        df[col] == level
        for col in categorical_cols
        for level in sorted(set(train_df[col]))
    ]
    return np.column_stack(
        [(expand_polynomial(df) - train_features.mean(axis=0)) / stddevs, *one_hot]
    )


def fit_predict_ridge(
    x: np.ndarray, y: np.ndarray, alpha: float, new_x: np.ndarray
) -> np.ndarray:
    """Fit a ridge regression with an unpenalized intercept and predict on ``new_x``."""
    centred = x - x.mean(axis=0)
    augmented = np.vstack([centred, np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        augmented, np.append(y - y.mean(), np.zeros(x.shape[1])), 1e-10
    )[0]
    return (new_x - x.mean(axis=0)) @ weights + y.mean()


def predict_ridge_from_rows(
    train_df: pd.DataFrame,
    df: pd.DataFrame,
    label_col: str,
    categorical_cols: Sequence[str],
    alpha: float,
) -> np.ndarray:
    x = inputs(train_df, train_df, categorical_cols)
    new_x = inputs(train_df, df, categorical_cols)
    return fit_predict_ridge(x, train_df[label_col].to_numpy(float), alpha, new_x)


def compute_squared_distances(
    candidates_df: pd.DataFrame,
    queries_df: pd.DataFrame,
    categorical_cols: Sequence[str],
) -> np.ndarray:
    """Return the squared Euclidean distance from each query to each candidate."""
    points = inputs(candidates_df, candidates_df, categorical_cols)
    return np.array(
        [
            np.square(points - query).sum(axis=1)
            for query in inputs(candidates_df, queries_df, categorical_cols)
        ]
    )


def compute_ols_mse(df: pd.DataFrame, label_col: str, *feature_cols: str) -> float:
    """Return the mean squared error of an OLS fit on the given numeric columns."""
    x = df[list(feature_cols)].to_numpy(float)
    y = df[label_col].to_numpy(float)
    return float(np.mean((fit_predict_ridge(x, y, 0, x) - y) ** 2))


def compute_mse(
    df: pd.DataFrame, label_col: str, prediction_col: str = "prediction"
) -> float:
    """Return the mean squared error of a prediction column."""
    return float(np.mean((df[label_col] - df[prediction_col]) ** 2))
