"""Approximate nearest neighbour search by inner product, over learned partitions.

Vector tables have a ``vec_id`` and an ``embedding`` column. A row is dropped if its id is null or
its vector is null, empty, zero or has a null or non-finite component. Rows are deduplicated by id,
keeping the smallest vector. Shorter vectors are zero-padded. Other columns are ignored.
"""

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallyframe.llm import ragged
from rallyframe.llm.corpus import stored
from rallyframe.llm.routing import Router, RoutingTree, fit_router
from rallyframe.llm.text import with_computed_columns

_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_CELL_KEYS = ("partition", "shard", "batch")
_MAX_SCORES_PER_BATCH = 2**20


@dataclass(frozen=True)
class VectorIndex:
    """The indexed vectors with their ``partition``, and the row count of each partition."""

    rows: DataFrame
    router: RoutingTree
    sizes: np.ndarray
    dimension: int


def build_index(
    vectors: DataFrame,
    parts: int = 64,
    partition_rows: int = 8_192,
    max_sample: int = 8_192,
    seed: int = 0,
) -> VectorIndex:
    """Build a partitioned vector index whose partition count grows with the row count.

    A top-level router splits the space into at most ``parts`` partitions. Each one with more than
    ``partition_rows`` rows is split again, to at most about that size, by a subrouter fitted in its
    own task. Every router is trained on at most ``max_sample`` vectors and has at most one partition
    per 32 of them. This bounds the router size, and caps the partition count at 16,384 by default.
    """
    valid_vectors = stored(_filter_valid_vectors(vectors))
    row_count, max_length = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    dimension = max_length or 1
    sample = _to_embedding_matrix(
        _sample_vectors(valid_vectors, row_count, max_sample, seed)["embedding"],
        dimension,
    )
    root_router = fit_router(sample, parts, seed)
    index = _assign_partitions(valid_vectors, RoutingTree(root_router, {}), dimension)
    if index.sizes.max() <= partition_rows:
        return index
    subrouters = _fit_subrouters(index, partition_rows, max_sample, seed)
    return _assign_partitions(
        valid_vectors, RoutingTree(root_router, subrouters), dimension
    )


def _assign_partitions(
    valid_vectors: DataFrame, router: RoutingTree, dimension: int
) -> VectorIndex:
    def assign(embeddings: pa.ListArray) -> dict:
        return {"partition": router.assign(_to_embedding_matrix(embeddings, dimension))}

    rows = stored(
        with_computed_columns(
            valid_vectors, assign, "partition int", F.col("embedding")
        )
    )
    return VectorIndex(
        rows, router, _count_partition_rows(rows, router.partitions), dimension
    )


def _fit_subrouters(
    index: VectorIndex, partition_rows: int, max_sample: int, seed: int
) -> dict[int, Router]:
    sizes, dimension = index.sizes, index.dimension

    def fit_subrouter(group: pa.Table) -> pa.Table:
        partition = group["partition"][0].as_py()
        sample = group.sort_by([("draw", "ascending"), ("vec_id", "ascending")])[
            :max_sample
        ]
        num_splits = 1 << int((sizes[partition] - 1) // partition_rows).bit_length()
        router = fit_router(
            _to_embedding_matrix(sample["embedding"], dimension), num_splits, seed
        )
        return pa.table({"part": [partition], "weights": [pickle.dumps(vars(router))]})

    oversized = _join_partition_stats(index.rows, size=sizes).filter(
        F.col("size") > partition_rows
    )
    sampled = oversized.withColumn("draw", _hash_bucket(F.col("size"), seed)).filter(
        F.col("draw") < max_sample
    )
    fitted = sampled.groupBy("partition").applyInArrow(
        fit_subrouter, "part bigint, weights binary"
    )
    return {
        partition: Router(**pickle.loads(weights))
        for partition, weights in fitted.collect()
    }


def recall_by_probes(
    index: VectorIndex, k: int, max_queries: int = 400, seed: int = 1
) -> np.ndarray:
    """Return recall@k for each number of probes, starting from one.

    The ground truth is a brute-force search of all rows for at most ``max_queries`` indexed vectors.
    """
    queries = _sample_vectors(index.rows, int(index.sizes.sum()), max_queries, seed)
    dimension = index.dimension
    query_ids = queries["vec_id"].to_numpy()

    def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neighbours, indices = _find_nearest(queries, batch, dimension, k)
            yield neighbours.append_column(
                "partition", batch["partition"].take(indices)
            )

    ground_truth = _top_k_per_query(
        index.rows.mapInArrow(search_exact, f"{_NEIGHBOURS_SCHEMA}, partition int"), k
    ).toArrow()
    if not len(ground_truth):
        return np.ones(index.router.partitions)
    probe_ranks = np.argsort(
        index.router.ranking(_to_embedding_matrix(queries["embedding"], dimension)),
        axis=1,
    )
    hit_ranks = probe_ranks[
        np.searchsorted(query_ids, ground_truth["query_id"]), ground_truth["partition"]
    ]
    return np.cumsum(np.bincount(hit_ranks, minlength=index.router.partitions)) / len(
        hit_ranks
    )


def probes_for_recall(index: VectorIndex, k: int, recall: float = 0.95) -> int:
    """Return the minimum number of probes for which `recall_by_probes` reaches ``recall``."""
    return int(np.searchsorted(recall_by_probes(index, k), recall)) + 1


def search(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, block_rows: int = 8_192
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in its top-ranked partitions, excluding its own id.

    The columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in
    double precision. Ties go to the smaller id. A query probes further partitions if the first
    ``probes`` hold too few rows, so it gets fewer than ``k`` results only if the index has no more.

    A large partition is split into shards, and the queries that probe it into batches, both of
    about ``block_rows`` rows. A task compares one shard with one batch and emits only its top
    matches. An indexed row is therefore shuffled once per query batch of its partition, and not at
    all if no query probes that partition.
    """
    router = index.router
    sizes = index.sizes
    dimension = index.dimension

    def route(embeddings: pa.ListArray) -> dict:
        ranking = router.ranking(_to_embedding_matrix(embeddings, dimension))
        rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
        probed = (np.arange(router.partitions) < probes) | (rows_before <= k)
        return {
            "probed": ragged.to_lists(
                ranking[probed], ragged.lengths_to_offsets(probed.sum(axis=1))
            )
        }

    def rerank(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.table(_find_nearest(query_batch, shard, dimension, k)[0])

    chunk_size = dimension * max(1, _MAX_SCORES_PER_BATCH // router.partitions)
    routed = stored(
        with_computed_columns(
            _filter_valid_vectors(queries),
            route,
            "probed array<int>",
            F.col("embedding"),
            chunk_size,
        )
    )
    query_probes = routed.selectExpr(
        "vec_id", "embedding", "explode(probed) AS partition"
    )
    query_groups, index_groups = (
        df.groupBy(*_CELL_KEYS)
        for df in replicate_to_cells(index, query_probes, block_rows)
    )
    ranked = _top_k_per_query(
        query_groups.cogroup(index_groups).applyInArrow(rerank, _NEIGHBOURS_SCHEMA), k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def replicate_to_cells(
    index: VectorIndex, query_probes: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the query probes and indexed rows, and replicate them to the cells that need them.

    A probe is paired with each row of its partition in exactly one (partition, shard, batch) cell.
    """
    probe_counts = _count_partition_rows(query_probes, index.router.partitions)
    salt_counts = {
        "shard": -(-index.sizes // block_rows),
        "batch": -(-probe_counts // block_rows),
    }

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replicate_col: str
    ) -> DataFrame:
        matched = _join_partition_stats(rows, **salt_counts).filter(
            "shard > 0 AND batch > 0"
        )
        return matched.selectExpr(
            *("vec_id", "embedding", "partition"),
            f"pmod(xxhash64(vec_id), {salt_col}) AS {salt_col}",
            f"explode(sequence(0L, {replicate_col} - 1)) AS {replicate_col}",
        )

    return salt_and_replicate(query_probes, "batch", "shard"), salt_and_replicate(
        index.rows, "shard", "batch"
    )


def _count_partition_rows(rows: DataFrame, num_partitions: int) -> np.ndarray:
    counts = np.zeros(num_partitions, int)
    for partition, count in rows.groupBy("partition").count().collect():
        counts[partition] = count
    return counts


def _join_partition_stats(rows: DataFrame, **stats: np.ndarray) -> DataFrame:
    """Broadcast-join per-partition statistics. `build_index` bounds the number of partitions."""
    table = pa.table(stats)
    table = table.append_column("partition", [np.arange(len(table), dtype=np.int32)])
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(table)), "partition")


def _hash_bucket(num_buckets: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(seed)), num_buckets)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        vectors.select(F.col("vec_id").cast("bigint"), "embedding")
        .filter(
            f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(rows: DataFrame, row_count: int, limit: int, seed: int) -> pa.Table:
    """Collect a hash-based sample of at most ``limit`` of the ``row_count`` rows, sorted by id."""
    bucket = _hash_bucket(F.lit(max(row_count, 1)), seed)
    sampled = rows.filter(bucket < 1.25 * limit).orderBy(bucket, "vec_id").limit(limit)
    return sampled.toArrow().sort_by("vec_id")


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per query. Spark also applies this limit before the shuffle."""
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(score_window)).filter(
        F.col("rank") <= k
    )


def _to_embedding_matrix(
    embeddings: pa.ListArray | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = np.diff(ragged.list_offsets(embeddings))
    matrix = np.zeros((len(embeddings), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimension]


def _find_nearest(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, dimension: int, k: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each query's top ``k`` matches in ``rows``, and the row indices of those matches.

    Rounding in a matrix product varies by position, so identical vectors could get different scores.
    The product only selects candidates, which are then rescored by summing in coordinate order.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    query_matrix = _to_embedding_matrix(queries["embedding"], dimension)
    row_matrix = _to_embedding_matrix(rows["embedding"], dimension)
    max_abs = np.abs(row_matrix).max(initial=0)
    effective_k = min(k, len(ids))
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for chunk in ragged.slice_by_size(
        np.full(len(query_matrix) if effective_k else 0, len(ids)),
        _MAX_SCORES_PER_BATCH,
    ):
        not_self = query_ids[chunk, None] != ids
        approx_scores = np.where(not_self, query_matrix[chunk] @ row_matrix.T, -np.inf)
        tolerance = (
            4
            * dimension
            * np.finfo(float).eps
            * max_abs
            * np.abs(query_matrix[chunk]).sum(axis=1)
        )
        threshold = (
            np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
            - tolerance
        )
        query_idx, row_idx = np.nonzero(
            not_self & (approx_scores >= threshold[:, None])
        )
        query_idx, scores = query_idx + chunk.start, np.zeros(len(query_idx))
        for coordinate in range(dimension):
            scores += (
                query_matrix[query_idx, coordinate] * row_matrix[row_idx, coordinate]
            )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append((query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results, strict=True))
    return (
        pa.record_batch(
            {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": scores}
        ),
        row_idx,
    )
