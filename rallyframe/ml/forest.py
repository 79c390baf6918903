"""A random forest of fully grown trees, for features with a one-hot indicator per player.

MLlib's forest stores every indicator of every row, stops at depth 30 and holds all nodes in one
process, whereas full trees grow with the data. Here every tree draws its own bootstrap sample, and
the unit of work is one node of one tree. The model is two tables:

* ``cuts``, the splits of the nodes that are too large for a task, chosen from merged histograms;
* ``branches``, the whole subtree below each smaller node, trained in a single task.

Both use the same split rule, so task size affects the execution plan but never the model. There are
only a few splits per task's worth of rows, so the splits are shipped to every task. Rows are then
shuffled once per tree, serialized as one message for each subtree that a chunk of rows reaches.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rallyframe.functions.arrays import chunks, from_lists, to_vector
from rallyframe.functions.scalars import all_not_null, double
from rallyframe.ml.base import DesignRegressor, FittedModel
from rallyframe.ml.design import Design
from rallyframe.ml.encoding import NUMERIC_COLUMNS, TERMS, Encoder
from rallyframe.ml.large_nodes import (
    CHUNK_ROWS,
    SPLITS_SCHEMA,
    NODE_KEYS,
    TopTrees,
    FeatureSpec,
    NodeKey,
    best_cuts,
    build_span_histograms,
    compute_span_boundaries,
)
from rallyframe.ml.slivers import ChunkedSplitSearch
from rallyframe.ml.trees import TrainingBlock, Trees
from rallyframe.operators.sizing import ensure_min_parallelism
from rallyframe.sources.tables import create_small_dataframe
from rallyframe.sources.workspace import checkpoint, materialize, scratch_scope

# Gains are computed from labels quantized to this many bits of their range.
_LABEL_BITS = 20
# Above this duplicate count, a row's Poisson weight is drawn from the normal approximation.
_SMALL_COUNT_THRESHOLD = 32
# Nearly all rows have at most this many copies, so their weights skip the array search.
_USUAL_COPIES = 4
# Trees that are a single subtree each are scored in this many groups, to shuffle rows less often.
_NUM_TREE_GROUPS = 8
_MAX_TASKS = 100_000
_TASKS_PER_CORE = 4
# Up to this many trees without large nodes share one copy of the rows, which is ranked once.
_TREES_PER_SLOT = 8
# Approximate cap on the partial scores that the tree groups return for one chunk of rows.
_MAX_TOTALS_PER_CHUNK = 2**22

_SUBTREES_SCHEMA = "tree int, node string, feature binary, value binary, left binary"
_NODE_DTYPES = {"feature": np.int8, "value": np.float64, "left": np.int32}
_SAMPLE_DTYPES = {"label": np.float64, "units": np.int64, "weight": np.int64}
_SAMPLE_MESSAGE_SCHEMA = (
    "slot bigint, inputs binary, label binary, units binary, weight binary"
)
_CHUNKS_SCHEMA = "chunk bigint, inputs binary, members binary, copies binary"
_SCORING_REQUEST_SCHEMA = (
    "lane bigint, node string, chunk bigint, size bigint, at binary, inputs binary"
)
_PARTIAL_SCORES_SCHEMA = "chunk bigint, at binary, totals binary, trees bigint"


def _build_feature_spec(encoder: Encoder) -> FeatureSpec:
    return FeatureSpec(
        [*TERMS, *encoder.vocabulary.place_columns], encoder.vocabulary.width
    )


def _by_slot(parcels: DataFrame, slots: int, loads: float) -> GroupedData:
    """Group by ``slot``, with enough partitions for the cores and ``loads`` full tasks of rows."""
    num_cores = parcels.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(slots, max(_TASKS_PER_CORE * num_cores, math.ceil(4 * loads)), _MAX_TASKS),
    )
    assigned_df = parcels.withColumn("task", F.expr(f"int(slot % {num_tasks})"))
    return assigned_df.repartitionById(num_tasks, "task").groupBy("task", "slot")


def _to_single_precision(rows: DataFrame) -> DataFrame:
    """Cast the terms to float, as their last digits depend on how their means were summed."""
    return rows.withColumns({term: F.col(term).cast("float") for term in TERMS})


def _poisson_cdf(mean: int) -> list[float]:
    """Return the Poisson CDF at 0, 1, 2 and so on, truncated just below 1."""
    pmf = (math.exp(-mean) * mean**n / math.factorial(n) for n in count())
    return list(takewhile(lambda probability: probability < 1 - 1e-7, accumulate(pmf)))


def _poisson_weight_sql(mean: int) -> str:
    """Build a short-circuiting CASE that maps the uniform draw ``chance`` to a Poisson weight."""
    cdf = _poisson_cdf(mean)
    when_clauses = " ".join(
        f"WHEN chance <= {threshold!r}D THEN {n}L" for n, threshold in enumerate(cdf)
    )
    return f"CASE {when_clauses} ELSE {len(cdf)}L END"


def bootstrap(design: Design, trees: int, seed: int) -> DataFrame:
    """Return each tree's bootstrap sample, with a Poisson ``weight`` of mean ``copies``."""
    return _explode_by_tree(
        _with_bootstrap_weights(
            ensure_min_parallelism(design.rows), design, trees, seed
        )
    )


def _explode_by_tree(samples_df: DataFrame) -> DataFrame:
    exploded_df = samples_df.selectExpr(
        "* EXCEPT (weights)", "posexplode(weights) AS (tree, weight)"
    )
    return exploded_df.filter("weight > 0")


def _with_bootstrap_weights(
    rows: DataFrame, design: Design, trees: int, seed: int
) -> DataFrame:
    """Add the quantized label (``units``) and per-tree bootstrap ``weights`` to a design's rows.

    Random numbers are hashes of the seed, tree and row key, so rows are sampled independently.
    """
    first_uniform, second_uniform = (
        f"((shiftrightunsigned(xxhash64({seed}L, tree, key, {draw}), 11) + 1) / {2**53}D)"
        for draw in range(2)
    )
    cdf_tables = [_poisson_cdf(mean) for mean in range(1, _SMALL_COUNT_THRESHOLD + 1)]
    cdf_sql = f"from_json('{cdf_tables}', 'array<array<double>>')[copies - 1]"
    normal_sql = f"sqrt(-2 * ln(chance)) * cos(2 * pi() * {second_uniform})"
    common_cases = [
        f"WHEN copies = {n} THEN {_poisson_weight_sql(n)}"
        for n in range(1, _USUAL_COPIES + 1)
    ]
    weight_sql = f"""CASE {" ".join(common_cases)}
        WHEN copies <= {_SMALL_COUNT_THRESHOLD} THEN size(filter({cdf_sql}, limit -> limit < chance))
        ELSE bigint(rint(copies + sqrt(copies) * {normal_sql})) END"""
    min_label, max_label = design.label_range
    label_step = 2.0 ** (math.frexp(max_label - min_label)[1] - _LABEL_BITS)
    uniforms_sql = f"transform(sequence(0, {trees - 1}), tree -> {first_uniform})"
    return _to_single_precision(rows).selectExpr(
        "* EXCEPT (key, copies, fold)",
        f"bigint(rint((label - {double(min_label)}) / {double(label_step)})) AS units",
        f"transform({uniforms_sql}, (chance, tree) -> {weight_sql}) AS weights",
    )


def _to_record_batch(**fields: object) -> pa.RecordBatch:
    """Build a single-row record batch, serializing NumPy arrays to bytes."""
    columns = [
        [value.tobytes() if isinstance(value, np.ndarray) else value]
        for value in fields.values()
    ]
    return pa.record_batch(columns, list(fields))


def _concat_binary_column(parcels: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(parcels[column].to_pylist()), dtype)


def _serialize_subtree(node: NodeKey, subtree: Trees) -> tuple:
    return *node, *[getattr(subtree, name).tobytes() for name in _NODE_DTYPES]


def _route_samples_to_subtrees(
    inputs: FeatureSpec,
    crown: TopTrees,
    slots: Mapping[NodeKey, int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in crown.chunks(batches):
        features = inputs.of(table)
        labels = to_vector(table, "label")
        quantized_labels = to_vector(table, "units", np.int64)
        for node, rows, weights in crown.deal_drawn(
            TrainingBlock(features, len(TERMS)), table, slots
        ):
            payload = {
                "label": labels.take(rows),
                "units": quantized_labels.take(rows),
                "weight": weights,
            }
            yield _to_record_batch(
                slot=slots[node], inputs=features.take(rows, axis=0), **payload
            )


def _route_samples_to_roots(
    inputs: FeatureSpec,
    crown: TopTrees,
    slots: list[list[NodeKey]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Like `_route_samples_to_subtrees`, for slots of whole trees. Rows have a weight per tree."""
    for table in crown.chunks(batches):
        features = inputs.of(table)
        labels = to_vector(table, "label")
        quantized_labels = to_vector(table, "units", np.int64)
        weights = from_lists(table, "weights", (crown.trees,))
        for slot, roots in enumerate(slots):
            slot_weights = weights.take([tree for tree, _ in roots], axis=1).astype(
                np.int64
            )
            if len(rows := np.flatnonzero((slot_weights > 0).any(axis=1))):
                payload = {
                    "label": labels.take(rows),
                    "units": quantized_labels.take(rows),
                    "weight": slot_weights[rows],
                }
                yield _to_record_batch(
                    slot=slot, inputs=features.take(rows, axis=0), **payload
                )


def _pack_chunks(
    inputs: FeatureSpec, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and serialize each chunk. Adjacent rows are often equal and are scored once."""
    for table in chunks(batches, size):
        deduplicated = table.group_by(inputs.columns, use_threads=False).aggregate(
            [("_row", "list")]
        )
        row_ids = deduplicated.column("_row_list").combine_chunks()
        yield _to_record_batch(
            chunk=table["_row"][0].as_py(),
            inputs=inputs.of(deduplicated),
            members=row_ids.flatten().to_numpy(),
            copies=row_ids.value_lengths().to_numpy(),
        )


def _emit_scoring_requests(
    inputs: FeatureSpec,
    crown: TopTrees,
    is_filled: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a request per subtree a chunk reaches, with only its row count unless ``is_filled``."""
    for batch in batches:
        for chunk_id, serialized in zip(batch["chunk"].to_pylist(), batch["inputs"]):
            features = inputs.from_bytes([serialized.as_py()])
            block = TrainingBlock(features, len(TERMS))
            for tree_group in range(crown.trees):
                for (_, node), rows in crown.deal(
                    block, tree_group, np.arange(len(features))
                ):
                    indices = (rows if is_filled else rows[:0]).astype(np.int32)
                    payload = {
                        "size": len(rows),
                        "at": indices,
                        "inputs": features.take(indices, axis=0),
                    }
                    yield _to_record_batch(
                        lane=tree_group, node=node, chunk=chunk_id, **payload
                    )


def _score_tree_group(
    inputs: FeatureSpec, parcels: pa.Table, branches: pa.Table
) -> pa.Table:
    features = inputs.from_bytes(parcels["inputs"].to_pylist())
    block = TrainingBlock(features, len(TERMS))
    totals = np.zeros(len(features))
    for index in to_vector(branches, "tree").argsort():
        subtree = branches.slice(index, 1)
        node_arrays = [
            _concat_binary_column(subtree, name, dtype)
            for name, dtype in _NODE_DTYPES.items()
        ]
        totals += block.total_prediction(Trees(1, *node_arrays))
    request_totals = np.split(totals, to_vector(parcels, "size", np.int64).cumsum())[
        :-1
    ]
    score_columns = {
        "totals": pa.array([part.tobytes() for part in request_totals], pa.binary()),
        "trees": np.full(len(request_totals), branches.num_rows, np.int64),
    }
    return pa.table({"chunk": parcels["chunk"], "at": parcels["at"]} | score_columns)


def _sum_partial_scores(
    num_groups: int, chunk: pa.Table, partial_scores: pa.Table
) -> pa.Table:
    copies = _concat_binary_column(chunk, "copies", np.int32)
    totals, (score_counts, tree_counts) = np.zeros((len(copies), num_groups)), np.zeros(
        (2, len(copies)), np.int64
    )
    for record in partial_scores.to_pylist():
        indices = np.frombuffer(record["at"], np.int32).astype(np.intp)
        totals[indices, score_counts[indices]] = np.frombuffer(record["totals"])
        score_counts[indices] += 1
        tree_counts[indices] += record["trees"]
    # Sum in sorted order, so that equal inputs give exactly equal predictions.
    totals.sort(axis=1)
    sums = {"total": sum(totals.T).repeat(copies), "trees": tree_counts.repeat(copies)}
    return pa.table({"_row": _concat_binary_column(chunk, "members", np.int64)} | sums)


class ForestModel(FittedModel):
    """Scores rows by routing them through each tree's top-level splits to the subtree below."""

    kind = "forest"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        min_label, max_label = map(double, self.settings["label_range"])
        prediction_sql = f"least({max_label}, greatest({min_label}, try_divide(total, trees))) AS prediction"
        indexed_df = materialize(
            dataset.withColumn("_row", F.monotonically_increasing_id())
        )
        chunks_df = self._chunks(indexed_df)
        num_groups = self._lanes
        members_by_chunk = chunks_df.selectExpr(
            "chunk AS number", "members", "copies"
        ).groupBy("number")
        totals_df = members_by_chunk.cogroup(
            self._lane_totals(chunks_df).groupBy("chunk")
        ).applyInArrow(
            lambda chunk, partial_scores: _sum_partial_scores(
                num_groups, chunk, partial_scores
            ),
            "_row bigint, total double, trees bigint",
        )
        predictions_df = totals_df.selectExpr("_row", prediction_sql)
        return indexed_df.join(predictions_df.hint("merge"), "_row", "left").drop(
            "_row"
        )

    @property
    def _lanes(self) -> int:
        num_trees = self.settings["trees"]
        return (
            num_trees
            if self.settings["cut_depth"]
            else min(_NUM_TREE_GROUPS, num_trees)
        )

    def _chunks(self, indexed_df: DataFrame) -> DataFrame:
        """Encode and serialize the rows that have no null features. Unseen levels get index -1."""
        vocabulary = self.encoder.vocabulary
        feature_spec = _build_feature_spec(self.encoder)
        input_columns = [*NUMERIC_COLUMNS, *vocabulary.categories]
        encoded_df = self.encoder.transform(
            indexed_df.select("_row", *input_columns).filter(
                all_not_null(input_columns)
            )
        )
        encoded_df = _to_single_precision(encoded_df).fillna(
            -1, vocabulary.place_columns
        )
        pack = partial(
            _pack_chunks,
            feature_spec,
            max(1, min(CHUNK_ROWS, _MAX_TOTALS_PER_CHUNK // self._lanes)),
        )
        return checkpoint(
            encoded_df.select("_row", *feature_spec.columns).mapInArrow(
                pack, _CHUNKS_SCHEMA
            )
        )

    def _lane_totals(self, chunks_df: DataFrame) -> DataFrame:
        """Sum each chunk's predictions per tree group. Subtrees score in slots of bounded size."""
        spark = chunks_df.sparkSession
        feature_spec = _build_feature_spec(self.encoder)
        num_groups = self._lanes
        top_trees = TopTrees(num_groups, self.tables["cuts"].collect())
        join_keys = ["lane", "node"]
        features_df = chunks_df.select("chunk", "inputs")
        emit_requests = partial(_emit_scoring_requests, feature_spec, top_trees)
        row_offset_sql = (
            "sum(size) OVER (PARTITION BY lane, node ORDER BY chunk) - size"
        )
        request_sizes_df = features_df.mapInArrow(
            partial(emit_requests, False), _SCORING_REQUEST_SCHEMA
        ).selectExpr(
            *join_keys,
            "chunk",
            "size",
            f"({row_offset_sql}) div {self.settings['node_rows']} AS piece",
        )
        chunk_ranges_df = request_sizes_df.groupBy(*join_keys, "piece").agg(
            F.sum("size"), F.min("chunk"), F.max("chunk")
        )
        chunk_ranges = sorted(chunk_ranges_df.collect(), key=lambda row: -row[3])
        slots_df = create_small_dataframe(
            spark,
            [(slot, *row[:2], *row[4:]) for slot, row in enumerate(chunk_ranges)],
            "slot bigint, lane bigint, node string, first bigint, last bigint",
        )
        requests_df = features_df.mapInArrow(
            partial(emit_requests, True), _SCORING_REQUEST_SCHEMA
        )
        requests_df = requests_df.join(F.broadcast(slots_df), join_keys).filter(
            "chunk BETWEEN first AND last"
        )
        subtrees_df = self.tables["branches"].withColumn(
            "lane", F.col("tree") % num_groups
        )
        # The two sides of a cogroup must not share column references, so re-alias them here.
        subtrees_df = subtrees_df.join(
            F.broadcast(slots_df.toDF(*slots_df.columns)), join_keys
        )
        task_loads = sum(row[3] for row in chunk_ranges) / max(
            CHUNK_ROWS, self.settings["node_rows"]
        )
        group_by_slot = partial(_by_slot, slots=len(chunk_ranges), loads=task_loads)
        cogrouped = group_by_slot(requests_df).cogroup(group_by_slot(subtrees_df))
        return cogrouped.applyInArrow(
            lambda left, right: _score_tree_group(feature_spec, left, right),
            _PARTIAL_SCORES_SCHEMA,
        )


@dataclass(eq=False)
class RandomForest(DesignRegressor):
    """Bagged regression trees that consider every feature at each split.

    A leaf holds at least ``min_leaf`` sampled rows. No task is given a node with more than
    ``node_rows`` distinct rows.
    """

    trees: int = 20
    max_depth: int = 100
    seed: int = 0
    min_leaf: int = 1
    node_rows: int = 2**19

    def fit_design(self, design: Design) -> ForestModel:
        spark = design.rows.sparkSession
        feature_spec = _build_feature_spec(design.encoder)
        if design.distinct_rows <= self.node_rows:
            samples_df = _with_bootstrap_weights(
                ensure_min_parallelism(design.rows), design, self.trees, self.seed
            )
            node_sizes = {
                (tree, ""): design.distinct_rows for tree in range(self.trees)
            }
            splits, subtrees_df = [], materialize(
                self._grow_branches(samples_df, feature_spec, [], node_sizes)
            )
        else:
            with scratch_scope(spark) as keep:
                samples_df = self._stored_with_weights(design)
                splits, leaves, node_sizes = self._split_large_nodes(
                    samples_df, feature_spec, design.distinct_rows
                )
                trained_df = self._grow_branches(
                    samples_df, feature_spec, splits, node_sizes
                )
                subtrees_df = keep(
                    trained_df.union(
                        create_small_dataframe(spark, leaves, _SUBTREES_SCHEMA)
                    )
                )
        settings = {
            "trees": self.trees,
            "node_rows": self.node_rows,
            "cut_depth": max((len(node) + 1 for _, node, *_ in splits), default=0),
            "label_range": design.label_range,
        }
        tables = {
            "cuts": create_small_dataframe(spark, splits, SPLITS_SCHEMA),
            "branches": subtrees_df,
        }
        return ForestModel(
            self.label, design.encoder, design.fits[0].row_count, settings, tables
        )

    def _stored_with_weights(self, design: Design) -> DataFrame:
        """Materialize weighted rows, range-partitioned by level to keep chunk histograms small."""
        num_cores = design.rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(max(num_cores, design.distinct_rows // CHUNK_ROWS), _MAX_TASKS)
        partitioned_df = design.rows.repartitionByRange(
            num_tasks, *design.place_columns, "key"
        )
        return materialize(
            _with_bootstrap_weights(partitioned_df, design, self.trees, self.seed)
        )

    def _split_large_nodes(
        self, samples_df: DataFrame, inputs: FeatureSpec, row_count: int
    ) -> tuple[list[tuple], list[tuple], dict[NodeKey, int]]:
        """Return the splits, the serialized large leaf nodes, and the sizes of the small nodes."""
        boundaries = compute_span_boundaries(samples_df, inputs, row_count)
        splits = []
        leaves = []
        root_counts = _explode_by_tree(samples_df).groupBy("tree").count().collect()
        node_sizes = {(tree, ""): size for tree, size in root_counts}
        split_search = ChunkedSplitSearch(
            inputs, self.node_rows, self.max_depth, self.min_leaf
        )
        while large_nodes := {
            node: size for node, size in node_sizes.items() if size > self.node_rows
        }:
            top_trees = TopTrees(self.trees, splits)
            with scratch_scope(samples_df.sparkSession):
                histograms_df, new_splits = (
                    build_span_histograms(
                        samples_df, inputs, top_trees, large_nodes, boundaries
                    ),
                    [],
                )
                for best in best_cuts(histograms_df, self.min_leaf).collect():
                    if best.can_split and len(best.node) < self.max_depth:
                        new_splits.append(best)
                    else:
                        del node_sizes[best.tree, best.node]
                        leaves.append(
                            _serialize_subtree(
                                (best.tree, best.node), Trees.leaf(best.mean)
                            )
                        )
                new_splits += split_search.further_cuts(
                    samples_df, top_trees, histograms_df, new_splits, node_sizes
                )
            for split in new_splits:
                tree, path = node = split.tree, split.node
                splits.append((*node, split.feature, split.value))
                node_sizes[tree, f"{path}L"] = split.left_size
                node_sizes[tree, f"{path}R"] = node_sizes.pop(node) - split.left_size
        return splits, leaves, node_sizes

    def _grow_branches(
        self,
        samples_df: DataFrame,
        inputs: FeatureSpec,
        cuts: list[tuple],
        sizes: Mapping[NodeKey, int],
    ) -> DataFrame:
        max_depth = self.max_depth
        min_leaf = self.min_leaf
        nodes = sorted(sizes, key=lambda node: (-sizes[node], node))
        num_cores = samples_df.sparkSession.sparkContext.defaultParallelism
        top_trees = TopTrees(self.trees, cuts)
        if cuts:
            slots = [[node] for node in nodes]
            route_samples = partial(
                _route_samples_to_subtrees,
                inputs,
                top_trees,
                {node: n for n, node in enumerate(nodes)},
            )
        else:
            num_slots = min(
                len(nodes),
                num_cores * math.ceil(len(nodes) / num_cores / _TREES_PER_SLOT),
            )
            slots = [nodes[offset::num_slots] for offset in range(num_slots)]
            route_samples = partial(_route_samples_to_roots, inputs, top_trees, slots)

        def train_subtrees(parcels: pa.Table) -> pa.Table:
            slot_nodes = slots[parcels["slot"][0].as_py()]
            subtrees = []
            labels, quantized_labels, weights = (
                _concat_binary_column(parcels, *field)
                for field in _SAMPLE_DTYPES.items()
            )
            block = TrainingBlock(
                inputs.from_bytes(parcels["inputs"].to_pylist()), len(TERMS)
            )
            for (tree, path), tree_weights in zip(
                slot_nodes, weights.reshape(-1, len(slot_nodes)).T.clip(0)
            ):
                if tree_weights.any():
                    subtree = block.grow(
                        labels,
                        quantized_labels,
                        tree_weights[None],
                        max_depth - len(path),
                        min_leaf,
                    )
                    subtrees.append(_serialize_subtree((np.int32(tree), path), subtree))
            return pa.table(
                [list(field) for field in zip(*subtrees)], [*NODE_KEYS, *_NODE_DTYPES]
            )

        messages_df = samples_df.mapInArrow(route_samples, _SAMPLE_MESSAGE_SCHEMA)
        task_loads = sum(sizes.values()) / max(CHUNK_ROWS, self.node_rows)
        return _by_slot(messages_df, len(slots), task_loads).applyInArrow(
            train_subtrees, _SUBTREES_SCHEMA
        )
