"""A table partitioned by season that supports atomic partition overwrites."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rallyframe.schemas import to_ddl
from rallyframe.sources.files import HadoopFileSystem, CommitLog
from rallyframe.sources.tables import create_small_dataframe


class SeasonTable:
    """Parquet files under ``version=<id>/annee=<year>``, with a commit log of active partitions.

    Overwriting partitions in place loses rows if the job fails midway, and cannot truncate a
    partition. Instead, each write adds new directories that become visible only once committed.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._spark = spark
        self._folder = table_dir
        self._journal = CommitLog(spark, f"{table_dir}/_journal")

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def read(self) -> DataFrame:
        commit = self._current()
        if not commit["partitions"]:
            return create_small_dataframe(self._spark, [], to_ddl(commit["layout"]))
        paths = [
            f"{self._folder}/{version}/{partition}"
            for partition, version in commit["partitions"].items()
        ]
        reader = self._spark.read.schema(to_ddl(commit["layout"])).option(
            "basePath", self._folder
        )
        return reader.parquet(*paths).selectExpr(*commit["layout"])

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._commit(df, kept={})

    def replace_seasons(self, df: DataFrame, seasons: Iterable[int]) -> None:
        """Overwrite the given seasons' partitions with ``df``. Other seasons are not rewritten."""
        replaced_partitions = {f"annee={season}" for season in seasons}
        partitions = self._current()["partitions"]
        self._commit(
            df,
            {
                name: version
                for name, version in partitions.items()
                if name not in replaced_partitions
            },
        )

    def _current(self) -> dict:
        commit = self._journal.latest()
        if commit is None:
            raise FileNotFoundError(f"No table has been stored in {self._folder}")
        return commit

    def _commit(self, df: DataFrame, kept: dict[str, str]) -> None:
        version = f"version=v{uuid.uuid4().hex}"
        writer = df.hint("rebalance", "annee").write.partitionBy("annee")
        writer.parquet(f"{self._folder}/{version}")
        names = HadoopFileSystem(self._spark).names(f"{self._folder}/{version}")
        new_partitions = {name: version for name in names if name.startswith("annee=")}
        if unexpected_partitions := sorted(new_partitions.keys() & kept.keys()):
            raise ValueError(
                f"Rows lie outside the seasons being replaced: {unexpected_partitions}"
            )
        self._journal.append(
            {"layout": dict(df.dtypes), "partitions": {**kept, **new_partitions}}
        )
