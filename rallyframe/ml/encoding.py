"""Feature encoding: nine standardized numeric terms, plus one-hot encoded categories.

Every player is a category level, so the vocabulary is a table joined to the rows rather than an
in-memory list as in MLlib's ``StringIndexer``. A one-hot vector is stored as the index of its 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import variance
from rallyframe.functions.scalars import double
from rallyframe.operators.joins import lookup_join
from rallyframe.operators.ordering import with_exclusive_running_sum
from rallyframe.operators.sides import unpivot_non_null
from rallyframe.session import run_concurrently
from rallyframe.sources.files import HadoopFileSystem
from rallyframe.sources.tables import store
from rallyframe.sources.workspace import materialize

NUMERIC_COLUMNS = ("age", "minutes", "ht")
_FACTORS = [*zip(NUMERIC_COLUMNS), *combinations_with_replacement(NUMERIC_COLUMNS, 2)]
# Degree-two polynomial expansion: maps each standardized column name to the raw term's SQL.
TERMS = {"_".join([*factors, "z"]): " * ".join(factors) for factors in _FACTORS}

# A category within both limits is broadcast, regardless of the other categories' cardinality.
_MAX_SMALL_VOCAB_LEVELS = 1000
_MAX_SMALL_VOCAB_BYTES = 2**20


@dataclass(frozen=True)
class Scaling:
    """Each term's mean and population standard deviation over the training rows."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaling":
        mean_exprs = ", ".join(f"coalesce(avg({term}), 0D)" for term in TERMS.values())
        stddev_exprs = ", ".join(f"sqrt({variance(term)})" for term in TERMS.values())
        return cls(
            *df.selectExpr(f"array({mean_exprs})", f"array({stddev_exprs})").first()
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the standardized `TERMS` columns. Nulls propagate, and constant terms become 0."""
        columns = [
            (
                f"({term} - {double(mean)}) / {double(stddev)} AS {name}"
                if stddev > 0
                else f"nvl2({term}, 0D, NULL) AS {name}"
            )
            for (name, term), mean, stddev in zip(
                TERMS.items(), self.means, self.deviations
            )
        ]
        return df.selectExpr("*", *columns)


@dataclass(frozen=True)
class Vocabulary:
    """Category levels, indexed from 0 across all categories, in code point order within each."""

    levels: DataFrame
    sizes: dict[str, int]
    narrow: list[str]

    @classmethod
    def fit(cls, df: DataFrame, categories: Sequence[str]) -> "Vocabulary":
        string_exprs = {category: f"string({category})" for category in categories}
        distinct_levels = unpivot_non_null(
            df, [], string_exprs, "category", "level"
        ).distinct()
        return cls.of_levels(distinct_levels, categories)

    @classmethod
    def of_levels(
        cls, distinct_levels: DataFrame, categories: Sequence[str]
    ) -> "Vocabulary":
        """Build a vocabulary by indexing distinct ``(category, level)`` pairs."""
        ranked = materialize(
            with_exclusive_running_sum(
                distinct_levels, ["category"], "level", F.lit(1), "rank"
            )
        )
        category_stats = ranked.groupBy("category").agg(
            F.count("*"), F.expr("sum(octet_length(level))")
        )
        sizes = dict.fromkeys(categories, 0)
        broadcast_categories = []
        for category, size, text_bytes in category_stats.collect():
            sizes[category] = size
            if size <= _MAX_SMALL_VOCAB_LEVELS and text_bytes <= _MAX_SMALL_VOCAB_BYTES:
                broadcast_categories.append(category)
        offsets = zip(categories, accumulate(sizes.values(), initial=0))
        offset_cases = " ".join(
            f"WHEN '{category}' THEN {offset}L" for category, offset in offsets
        )
        index_expr = f"rank + CASE category {offset_cases} END AS place"
        return cls(
            ranked.selectExpr("category", "level", index_expr),
            sizes,
            broadcast_categories,
        )

    @property
    def categories(self) -> list[str]:
        return list(self.sizes)

    @property
    def width(self) -> int:
        return sum(self.sizes.values())

    @property
    def place_columns(self) -> list[str]:
        return [f"{category}_pos" for category in self.sizes]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``<category>_pos`` index column per category, null for null or unseen values."""
        return self.look_up(df, self.levels.withColumnRenamed("place", "pos"), "pos")

    def look_up(
        self, df: DataFrame, lookup_df: DataFrame, value_column: str
    ) -> DataFrame:
        """Add ``<category>_<value_column>`` by left-joining a lookup table with one row per level."""
        input_df = df
        for category in sorted(self.sizes, key=self.narrow.__contains__):
            join_key_expr = f"string({category}) AS _level"
            keyed = df.selectExpr("*", join_key_expr)
            category_lookup = lookup_df.filter(f"category = '{category}'").selectExpr(
                "level AS _level", f"{value_column} AS {category}_{value_column}"
            )
            if category in self.narrow:
                df = keyed.join(F.broadcast(category_lookup), "_level", "left")
            else:
                df = lookup_join(
                    keyed,
                    category_lookup,
                    ["_level"],
                    "left",
                    input_df.selectExpr(join_key_expr),
                )
            df = df.drop("_level")
        added_columns = [f"{category}_{value_column}" for category in self.sizes]
        return df.selectExpr(
            *[f"`{column}`" for column in input_df.columns], *added_columns
        )

    def unseen_values(self, value_column: str = "pos") -> str:
        """Return a SQL expression that counts a row's unseen values, for use after `look_up`."""
        return " + ".join(
            f"int({c} IS NOT NULL AND {c}_{value_column} IS NULL)" for c in self.sizes
        )


@dataclass(frozen=True)
class Encoder:
    """The scaling and vocabulary fitted on one set of rows with no missing values."""

    scaling: Scaling
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, df: DataFrame, categories: Sequence[str]) -> "Encoder":
        fit_jobs = {
            "scaling": lambda: Scaling.fit(df),
            "vocabulary": lambda: Vocabulary.fit(df, categories),
        }
        return cls(**run_concurrently(df.sparkSession, fit_jobs))

    def transform(self, df: DataFrame) -> DataFrame:
        return self.scaling.transform(self.vocabulary.transform(df))

    def save(self, folder: str) -> None:
        levels = store(self.vocabulary.levels, f"{folder}/levels")
        metadata = {
            "means": self.scaling.means,
            "deviations": self.scaling.deviations,
            "sizes": self.vocabulary.sizes,
            "narrow": self.vocabulary.narrow,
        }
        HadoopFileSystem(levels.sparkSession).write_json(
            f"{folder}/encoder.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoder":
        metadata = HadoopFileSystem(spark).read_json(f"{folder}/encoder.json")
        reader = spark.read.schema("category string, level string, place bigint")
        return cls(
            Scaling(metadata["means"], metadata["deviations"]),
            Vocabulary(
                reader.parquet(f"{folder}/levels"),
                metadata["sizes"],
                metadata["narrow"],
            ),
        )
