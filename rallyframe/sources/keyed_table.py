"""A primary-key table that supports numbered batches of upserts and deletes."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.schemas import to_ddl
from rallyframe.sources.files import CommitLog


class KeyedTable:
    """A merge-on-read table: a Parquet snapshot plus change batches, tracked in a commit log.

    An upsert writes only the changed rows, so its cost scales with batch size, not table size.
    Changes are compacted into a new snapshot every ``compact_after`` batches. A batch whose ID is
    not greater than the last committed ID is skipped, which makes job and micro-batch retries
    idempotent. Keys must not be null.

    Snapshots are partitioned by the given columns and by a hash bucket of the key, with one bucket
    per shuffle partition, so a small batch reads only a small part of the snapshot. Change batches
    are too small for a file per bucket, so they are sorted by bucket for Parquet data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        keys: Sequence[str],
        compact_after: int = 16,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = table_dir
        self._keys = list(keys)
        self._compact_after = compact_after
        self._partition_by = list(partition_by)
        self._journal = CommitLog(spark, f"{table_dir}/_journal")

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def has_batch(self, batch: int) -> bool:
        commit = self._journal.latest()
        return commit is not None and batch <= commit["batch"]

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return all rows, or only those whose keys appear in ``keys_of``."""
        commit = self._journal.latest()
        if commit is None:
            raise FileNotFoundError(f"No table has been stored in {self._folder}")
        if keys_of is None:
            return self._rows(commit, F.lit(True))
        bucket_ids = keys_of.agg(
            F.collect_set(self._bucket(commit["buckets"]))
        ).first()[0]
        pruned_df = self._rows(commit, F.col("_bucket").isin(bucket_ids))
        return pruned_df.join(keys_of, self._keys, "left_semi")

    def _bucket(self, num_buckets: int) -> Column:
        string_keys = [F.col(key).cast("string") for key in self._keys]
        return F.pmod(F.xxhash64(*string_keys), F.lit(num_buckets)).cast("int")

    def _rows(self, commit: dict, bucket_filter: Column) -> DataFrame:
        """Read the selected buckets from the snapshot and merge in their changes."""

        def scan(dir_names: list[str], **metadata_cols: str) -> DataFrame:
            reader = self._spark.read.schema(
                to_ddl({**commit["layout"], **metadata_cols, "_bucket": "int"})
            )
            df = reader.parquet(
                *[f"{self._folder}/{dir_name}" for dir_name in dir_names]
            )
            return df.filter(bucket_filter).select(*commit["layout"], *metadata_cols)

        snapshot_df = scan([commit["snapshot"]])
        if not commit["changes"]:
            return snapshot_df
        changes_df = scan(commit["changes"], _batch="bigint", _deleted="boolean")
        recency_window = Window.partitionBy(*self._keys).orderBy(F.desc("_batch"))
        latest_df = (
            changes_df.withColumn("_age", F.row_number().over(recency_window))
            .filter("_age = 1 AND NOT _deleted")
            .drop("_age", "_batch", "_deleted")
        )
        return latest_df.unionByName(
            snapshot_df.join(changes_df, self._keys, "left_anti")
        )

    def upsert(self, df: DataFrame, batch: int, delete_where: str = "false") -> None:
        """Upsert rows by key. Rows matching ``delete_where`` delete their key instead."""
        if self.has_batch(batch):
            return
        commit = self._journal.latest()
        if commit is None:
            self._start_from(df.filter(f"NOT ({delete_where})"), batch)
            return
        dir_name = f"changes-{batch}-{uuid.uuid4().hex}"
        changes_df = df.selectExpr(
            "*", f"{batch}L AS _batch", f"{delete_where} AS _deleted"
        )
        bucketed_df = changes_df.withColumn("_bucket", self._bucket(commit["buckets"]))
        bucketed_df.sortWithinPartitions("_bucket").write.parquet(
            f"{self._folder}/{dir_name}"
        )
        change_dirs = [*commit["changes"], dir_name]
        self._journal.append({**commit, "batch": batch, "changes": change_dirs})
        if len(change_dirs) >= self._compact_after:
            self._start_from(self.read(), batch)

    def accumulate(
        self, df: DataFrame, batch: int, merge_exprs: Mapping[str, str] | None = None
    ) -> None:
        """Aggregate new and existing rows by key, summing any column not in ``merge_exprs``."""
        if self.exists():
            existing_df = self.read(keys_of=df)
            sum_exprs = {
                name: f"sum({name})" for name in df.columns if name not in self._keys
            }
            agg_cols = to_aliased_columns(**{**sum_exprs, **(merge_exprs or {})})
            df = df.unionByName(existing_df).groupBy(*self._keys).agg(*agg_cols)
        self.upsert(df, batch)

    def _start_from(self, df: DataFrame, batch: int) -> None:
        dir_name = f"snapshot-{batch}-{uuid.uuid4().hex}"
        num_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        partition_cols = [*self._partition_by, "_bucket"]
        bucketed_df = df.withColumn("_bucket", self._bucket(num_buckets)).repartition(
            num_buckets, *partition_cols
        )
        bucketed_df.write.parquet(
            f"{self._folder}/{dir_name}", partitionBy=partition_cols
        )
        metadata = {
            "layout": dict(df.dtypes),
            "snapshot": dir_name,
            "buckets": num_buckets,
        }
        self._journal.append({"batch": batch, **metadata, "changes": []})
