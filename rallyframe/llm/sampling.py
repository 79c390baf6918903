"""Bounded, deterministic sampling of labelled rows for training small classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyframe.sources.tables import collect_bounded, create_small_dataframe

_MAX_LABELS = 4096
_HASH_RANGE = 2**53
_HOLDOUT_INTERVAL = 5


def _with_expected_rank(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Add ``turn``, each row's expected rank within its label, and keep only sample candidates.

    Taking rows in ``turn`` order samples all labels equally until the rarer ones are exhausted.
    """
    counts = collect_bounded(df.groupBy("label").count(), _MAX_LABELS, "labels")
    schema = f"label {dict(df.dtypes)['label']}, count bigint"
    counted_df = df.join(
        F.broadcast(create_small_dataframe(df.sparkSession, counts, schema)), "label"
    )
    uniform_hash = F.pmod(F.xxhash64(key, "label"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    return counted_df.select(
        *df.columns, (uniform_hash * F.col("count")).alias("turn")
    ).filter(F.col("turn") <= 2 * max_rows)


def sample_ids(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a label-balanced sample of at most ``max_rows`` rows.

    The input must consist of distinct ``(doc_id, label)`` rows.
    """
    ranked_df = _with_expected_rank(labels, F.col("doc_id"), max_rows)
    sample_df = (
        ranked_df.orderBy("turn", "doc_id").limit(max_rows).select("doc_id", "label")
    )
    return labels.sparkSession.createDataFrame(sample_df.toArrow(), sample_df.schema)


def sample_texts(examples: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Return a label-balanced sample of distinct ``(text, label)`` rows in random order.

    The sample holds at most ``max_rows`` untruncated texts totalling at most ``max_bytes``. Rows
    with a null label are excluded, as is any text larger than a quarter of ``max_bytes``.
    """
    size = F.octet_length("text")
    labelled_df = examples.filter(F.col("label").isNotNull())
    ranked_df = _with_expected_rank(labelled_df, F.col("text"), max_rows).filter(
        size <= max_bytes // 4
    )
    top_df = (
        ranked_df.select("turn", size.alias("size"))
        .distinct()
        .orderBy("turn")
        .limit(max_rows)
    )
    ranks, sizes = (column.to_numpy() for column in top_df.toArrow().columns)
    max_rank = float(ranks[np.cumsum(sizes) <= max_bytes].max(initial=-1))
    sample_df = ranked_df.filter(F.col("turn") <= max_rank).distinct()
    return sample_df.toArrow().sort_by("turn").select(["text", "label"])


def holdout_mask(classes: np.ndarray) -> np.ndarray:
    """Hold out every fifth example of each class to calibrate a model trained on the rest."""
    is_holdout = np.zeros(len(classes), bool)
    for label in np.unique(classes):
        class_indices = np.flatnonzero(classes == label)
        is_holdout[class_indices[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL]] = True
    return is_holdout
