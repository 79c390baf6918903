"""Helpers based on a DataFrame's query plan and size estimates. None triggers a Spark job."""

from pyspark.sql import DataFrame

# Spark's minimum scan split size, and the minimum input size worth a task for expensive work.
_MIN_SCAN_BYTES = 4 * 2**20
_COSTLY_TASK_BYTES = 256 * 2**10


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _get_optimized_plan(df).stats().sizeInBytes() <= threshold


def has_row_generator(df: DataFrame) -> bool:
    """Return whether the plan has a generator such as ``explode``, which size estimates ignore."""
    return "Generate " in _get_optimized_plan(df).treeString()


def is_in_scan_order(df: DataFrame) -> bool:
    """Return whether rows come directly from a scan, so their order is stable on task retries."""
    node = _get_optimized_plan(df)
    while node.nodeName() in ("Project", "Filter", "Generate"):
        node = node.child()
    return node.nodeName() in ("LogicalRelation", "Range")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before expensive work if the input is so small that most cores would be idle."""
    leaves = _get_optimized_plan(df).collectLeaves()
    max_leaf_bytes = max(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    num_tasks = min(
        max_leaf_bytes // _COSTLY_TASK_BYTES,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 + 2 * max_leaf_bytes // _MIN_SCAN_BYTES
        else df
    )
