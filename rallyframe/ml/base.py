"""Base classes for regression models: MLlib's ``fit`` and ``transform``, and persistence."""

import uuid
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from rallyframe.ml.design import Design
from rallyframe.ml.encoding import Encoder
from rallyframe.schemas import to_ddl
from rallyframe.sources.files import CommitLog


@dataclass(eq=False)
class FittedModel(Model):
    """A fitted model with its preprocessing. ``transform`` adds a ``prediction`` column.

    The prediction is null if any input is null. Unseen category levels get no one-hot indicator.
    State that grows with the data is stored in ``tables``; ``settings`` is a small JSON value.
    """

    kind: ClassVar[str]

    label: str
    encoder: Encoder
    row_count: int
    settings: dict[str, Any]
    tables: dict[str, DataFrame]

    def __post_init__(self) -> None:
        Model.__init__(self)

    def save(self, folder: str, version: str | None = None) -> None:
        """Save a new model version. The previous one stays current until this one is committed.

        Passing an existing ``version`` overwrites it in place, so it must have no active readers.
        """
        version = version or uuid.uuid4().hex
        self.encoder.save(f"{folder}/{version}")
        for name, table in self.tables.items():
            table.write.mode("overwrite").parquet(f"{folder}/{version}/{name}")
        metadata = {
            "kind": self.kind,
            "label": self.label,
            "row_count": self.row_count,
            "settings": self.settings,
            "version": version,
            "tables": {
                name: to_ddl(dict(table.dtypes)) for name, table in self.tables.items()
            },
        }
        open_model_journal(self.encoder.vocabulary.levels.sparkSession, folder).append(
            metadata
        )


def open_model_journal(spark: SparkSession, folder: str) -> CommitLog:
    """Return the commit log of the model versions saved in ``folder``."""
    return CommitLog(spark, f"{folder}/_journal")


@dataclass(eq=False)
class Regressor(Estimator):
    """Predicts ``label`` from ``categories`` and a quadratic in age, minutes and height."""

    label: str
    categories: Sequence[str]

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class DesignRegressor(Regressor):
    """A regressor that needs only the deduplicated, encoded rows of a `Design`."""

    def _fit(self, dataset: DataFrame) -> FittedModel:
        return self.fit_design(Design.build(dataset, self.label, self.categories))

    @abstractmethod
    def fit_design(self, design: Design) -> FittedModel:
        """Fit on pre-encoded rows, so that several models can share the encoding step."""
