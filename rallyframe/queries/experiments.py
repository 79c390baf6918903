"""Queries for preprocessing, model evaluation and model comparison on the labelled rivalry rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.ml import evaluation
from rallyframe.ml.design import Design
from rallyframe.ml.encoding import TERMS, Encoder, Scaling, Vocabulary
from rallyframe.ml.linear import cross_validate_ridge
from rallyframe.ml.splits import split_rows
from rallyframe.plans import models
from rallyframe.plans.experiments import (
    evaluate_and_refit,
    labelled_split,
    run_experiments,
)
from rallyframe.plans.season_comparison import compare_models_from_season_files
from rallyframe.plans.tuning import tune_and_save
from rallyframe.queries import inputs
from rallyframe.sources.workspace import materialize, generate_output_path

# Fraction of the bounding radius covered by the approximate nearest neighbour search.
_APPROX_RADIUS_FACTOR = 0.6


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_split(inputs.load_labelled_rows(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each labelled row to an exact 10% holdout or one of five folds."""
    return split_rows(inputs.load_labelled_rows(spark, data_dir).select("row_id"))


def scaled_polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and standardize the nine degree-2 polynomial features of age, minutes and height."""
    rows = inputs.load_labelled_rows(spark, data_dir)
    return Scaling.fit(rows).transform(rows).select("row_id", *TERMS)


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero indices of each row's one-hot encoded category vector."""
    rows = inputs.load_labelled_rows(spark, data_dir)
    vocabulary = Vocabulary.fit(rows, models.OPPONENT_CATEGORIES)
    return vocabulary.transform(rows).selectExpr(
        "row_id", *vocabulary.place_columns, f"{vocabulary.width}L AS width"
    )


def preprocess_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoder on the labelled rows, then reload it and apply it to requests."""
    encoder_dir = generate_output_path(spark, "encoder")
    Encoder.fit(
        inputs.load_labelled_rows(spark, data_dir), models.OPPONENT_CATEGORIES
    ).save(encoder_dir)
    encoder = Encoder.load(spark, encoder_dir)
    requests = inputs.load_requests(spark, data_dir).dropDuplicates(["request_id"])
    return encoder.transform(requests).selectExpr(
        "request_id",
        *TERMS,
        *encoder.vocabulary.place_columns,
        f"{encoder.vocabulary.unseen_values()} AS unseen_values",
    )


def linear_refit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear set-count model on all rows and return its fitted values and R-squared."""
    rows = inputs.load_labelled_rows(spark, data_dir)
    model = models.SET_COUNT_MODELS["linear"].fit(rows)
    predictions = materialize(
        model.transform(rows).select("row_id", "nb_set", "prediction")
    )
    r2 = evaluation.regression_metrics(predictions, "nb_set").first().r2
    return predictions.withColumn("r2", F.lit(r2).cast("double"))


def ridge_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each set-count ridge penalty by leave-one-out error and on the holdout."""
    return evaluation.compare_penalties(
        _split(spark, data_dir), models.SET_COUNT_MODELS["ridge"]
    )


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate ridge regression for aces over five folds and three penalties."""
    training = evaluation.training_rows(_split(spark, data_dir))
    return cross_validate_ridge(
        Design.build(training, "ace", models.ACE_CATEGORIES, fold="fold")
    )


def knn_set_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout row's set count using exact k-NN (k=4) over the training rows."""
    split = _split(spark, data_dir)
    holdout = evaluation.holdout_rows(split)
    model = models.SET_COUNT_MODELS["knn"].fit(evaluation.training_rows(split))
    predictions = (
        model.nearest(holdout, "row_id")
        .groupBy("row_id")
        .agg(
            *to_aliased_columns(
                prediction="avg(label)", farthest_distance="max(distance)"
            )
        )
    )
    return holdout.select("row_id", "nb_set").join(predictions, "row_id", "left")


def approx_nearest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find four approximate nearest neighbours among past matches for each complete request."""
    model = models.SET_COUNT_MODELS["knn"].fit(
        inputs.load_labelled_rows(spark, data_dir)
    )
    requests = (
        inputs.load_requests(spark, data_dir).dropna().dropDuplicates(["request_id"])
    )
    return model.nearest(
        requests, "request_id", reach=_APPROX_RADIUS_FACTOR
    ).selectExpr(
        "request_id",
        "row_number() OVER (PARTITION BY request_id ORDER BY distance, neighbour) AS place",
        "neighbour AS row_id",
        "label AS nb_set",
        "distance",
    )


def ace_forest_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the opponent-aware ace random forest on the holdout, then refit and save it."""
    output_dir = generate_output_path(spark, "ace-experiment")
    return evaluate_and_refit(
        _split(spark, data_dir), models.ACE_EXPERIMENT, output_dir
    )


def set_forest_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 200-tree set-count random forest on the holdout, then refit and save it."""
    output_dir = generate_output_path(spark, "set-experiment")
    return evaluate_and_refit(
        _split(spark, data_dir), models.SET_EXPERIMENT, output_dir
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six set-count models on the same holdout."""
    return evaluation.compare_models(
        _split(spark, data_dir), "nb_set", models.SET_COUNT_MODELS
    )


def randomized_network_search(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Tune the set-count network by cross-validated random search and evaluate the best model."""
    network = models.SET_COUNT_MODELS["network"]
    return evaluation.randomized_search(_split(spark, data_dir), network, seed=seed)


def model_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full experiment job and summarize its eight stages."""
    matches = inputs.load_matches(spark, data_dir)
    labelled = inputs.load_labelled_rows(spark, data_dir)
    return run_experiments(
        matches, labelled, generate_output_path(spark, "experiments")
    )


def tune_and_save_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune three set-count model types, then evaluate, refit and save the best of each."""
    output_dir = generate_output_path(spark, "tuning")
    return tune_and_save(
        _split(spark, data_dir), "nb_set", models.SET_COUNT_CANDIDATES, output_dir
    )


def season_files_to_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rivalry table with row IDs from season files and compare six models on it."""
    input_dir = inputs.unpack_archive(spark, data_dir, "season_lines")
    return compare_models_from_season_files(
        spark, input_dir, generate_output_path(spark, "comparison")
    )
