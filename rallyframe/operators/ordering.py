"""Running sums and top-N selection for groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallyframe.operators.sizing import is_broadcastable
from rallyframe.sources.workspace import materialize


def with_exclusive_running_sum(
    df: DataFrame, keys: Sequence[str], order_by: str, value: Column, output_column: str
) -> DataFrame:
    """Apply `with_exclusive_running_sums` to a single value."""
    return with_exclusive_running_sums(df, keys, order_by, {output_column: value})


def with_exclusive_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: str, values: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group running sum column for each entry in ``values``, excluding the current row.

    Keys must be non-null and ``order_by`` must be unique within a group. Large inputs are
    range-partitioned; each partition sums locally, then adds the totals of preceding partitions.
    """

    def sum_preceding(
        column: Column, partition_keys: Sequence[str], sort_key: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(sort_key)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    if is_broadcastable(df):
        return df.withColumns(
            {
                name: sum_preceding(value, keys, order_by)
                for name, value in values.items()
            }
        )
    range_keys = [*keys, "_range"]
    partitioned_df = materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offsets = (
        partitioned_df.groupBy(*range_keys)
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            *range_keys,
            *[
                sum_preceding(F.col(name), keys, "_range").alias(name)
                for name in values
            ],
        )
    )
    totals = {
        name: F.col(name) + sum_preceding(value, range_keys, order_by)
        for name, value in values.items()
    }
    return (
        partitioned_df.join(offsets, range_keys)
        .withColumns(totals)
        .select(*df.columns, *values)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows per group. Spark limits even skewed groups before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")
