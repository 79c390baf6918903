"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rallyframe.ml.persistence import load_model
from rallyframe.operators.baselines import player_history
from rallyframe.plans import cleaning, maintenance
from rallyframe.plans.experiments import labelled_split, run_experiments
from rallyframe.plans.exploration import run_exploration
from rallyframe.plans.models import SET_COUNT_CANDIDATES, SET_COUNT_MODELS
from rallyframe.plans.refresh import ModelRefresh
from rallyframe.plans.scoring import score_requests
from rallyframe.plans.season_comparison import compare_models_from_season_files
from rallyframe.plans.tuning import tune_and_save
from rallyframe.queries.catalogue import named_queries
from rallyframe.schemas import (
    FEED_SCHEMA,
    LABELLED_ROWS_SCHEMA,
    MATCHES_SCHEMA,
    REQUESTS_SCHEMA,
    SEASONS,
    to_ddl,
)
from rallyframe.session import build_session
from rallyframe.sources.season_files import Convention
from rallyframe.sources.season_table import SeasonTable
from rallyframe.sources.tables import read_parquet, store
from rallyframe.streaming import feed, models, rivalries, season_files
from rallyframe.streaming.replay import read_parquet_stream

_FEED_JOBS = {
    "matches": feed.upsert_matches,
    "season-means": feed.track_season_means,
    "weeks": feed.count_by_week,
}


def _season_range(text: str) -> range:
    start, _, end = text.partition("-")
    return range(int(start), int(end or start) + 1)


# Command parameters exposed as optional flags rather than positional path arguments.
_OPTIONS = {
    "seasons": {"type": _season_range, "default": SEASONS, "help": "such as 2000-2021"},
    "seed": {"type": int, "default": 0},
    "resume": {"action": "store_true", "help": "keep what a stopped run has finished"},
    "interval": {
        "help": "such as '1 minute'; without it the job stops once it has caught up"
    },
    "keep": {
        "choices": list(_FEED_JOBS),
        "default": "matches",
        "help": "the table to maintain",
    },
}


def _read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read matches from a table maintained by `merge`, falling back to plain Parquet."""
    table = SeasonTable(spark, path)
    return table.read() if table.exists() else read_parquet(spark, path)


def audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seasons: range,
    convention: Convention,
) -> DataFrame:
    """Report what a load would make of each delivered file."""
    audit_df = cleaning.audit_season_files(spark, input_dir, seasons, convention)
    return store(audit_df, f"{output_dir}/audit")


def load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seasons: range,
    convention: Convention,
) -> None:
    """Load season files into a match table."""
    cleaning.load_season_files(spark, input_dir, output_dir, seasons, convention)


def clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seasons: range,
    convention: Convention,
) -> None:
    """Build the semicolon-separated feature table from season files."""
    cleaning.build_features(spark, input_dir, output_dir, seasons, convention)


def import_labelled(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Load indexed, semicolon-separated exports of labelled rows."""
    store(cleaning.read_exports(spark, input_dir, output_dir), f"{output_dir}/labelled")


def import_features(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Load an indexed, semicolon-separated export of the feature table."""
    cleaning.import_features(spark, input_dir, output_dir)


def validate(spark: SparkSession, matches: str, output_dir: str) -> DataFrame:
    """Split a match table into clean and failing rows."""
    return cleaning.validate_matches(_read_matches(spark, matches), output_dir)


def merge(spark: SparkSession, matches: str, messages: str, output_dir: str) -> None:
    """Apply feed messages to the merged table, which starts as a copy of the matches."""
    table = SeasonTable(spark, f"{output_dir}/merged")
    if not table.exists():
        table.overwrite(_read_matches(spark, matches))
    maintenance.merge_feed(table, read_parquet(spark, messages), output_dir)


def report(spark: SparkSession, matches: str, output_dir: str) -> DataFrame:
    """Profile, correlate, bin and regress the players' rows."""
    return run_exploration(_read_matches(spark, matches), output_dir)


def history(spark: SparkSession, matches: str, name: str, output_dir: str) -> DataFrame:
    """Give one player's matches, each compared with their season and career."""
    return store(
        player_history(_read_matches(spark, matches), name), f"{output_dir}/history"
    )


def refresh(
    spark: SparkSession,
    features: str,
    data_dir: str,
    model_dir: str,
    seed: int,
    resume: bool,
) -> DataFrame:
    """Cluster the players, then fit and publish the ace, win and set models."""
    return ModelRefresh(spark, features, data_dir, model_dir, seed, resume).run()


def score(
    spark: SparkSession, requests: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score a table of match-ups with the published models."""
    return score_requests(read_parquet(spark, requests), model_dir, output_dir)


def experiment(
    spark: SparkSession, matches: str, labelled: str, output_dir: str, seed: int
) -> DataFrame:
    """Evaluate, compare and tune models."""
    labelled_df = read_parquet(spark, labelled)
    return run_experiments(_read_matches(spark, matches), labelled_df, output_dir, seed)


def compare(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seasons: range,
    convention: Convention,
) -> DataFrame:
    """Go from season files to a numbered rivalry table and a comparison of six models."""
    return compare_models_from_season_files(
        spark, input_dir, output_dir, seasons, convention
    )


def tune(spark: SparkSession, labelled: str, output_dir: str) -> DataFrame:
    """Tune three kinds of model for sets, and save the best of each."""
    split = labelled_split(read_parquet(spark, labelled))
    return tune_and_save(split, "nb_set", SET_COUNT_CANDIDATES, output_dir)


def query(spark: SparkSession, name: str, data_dir: str, output_dir: str) -> DataFrame:
    """Run a named query on a folder of Parquet tables and store its result."""
    queries = named_queries()
    if name not in queries:
        raise SystemExit(
            f"Unknown query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    return store(queries[name](spark, data_dir), f"{output_dir}/{name}")


def watch_files(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    seasons: range,
    convention: Convention,
    interval: str | None,
) -> None:
    """Append the player rows of arriving season files."""
    streaming_query = season_files.ingest_season_files(
        spark, inbox, output_dir, seasons, convention, interval
    )
    streaming_query.awaitTermination()


def watch_feed(
    spark: SparkSession, inbox: str, output_dir: str, keep: str, interval: str | None
) -> None:
    """Keep current matches, season means or weekly totals from arriving feed messages."""
    messages = read_parquet_stream(spark, inbox, to_ddl(FEED_SCHEMA))
    _FEED_JOBS[keep](messages, output_dir, interval=interval).awaitTermination()


def watch_results(
    spark: SparkSession,
    inbox: str,
    career_means: str,
    output_dir: str,
    interval: str | None,
) -> None:
    """Compare arriving results with stored career means."""
    messages = read_parquet_stream(spark, inbox, to_ddl(FEED_SCHEMA))
    career_means_df = read_parquet(spark, career_means)
    feed.compare_with_careers(
        messages, career_means_df, output_dir, interval
    ).awaitTermination()


def watch_rivalries(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None
) -> None:
    """Keep the table of rivalries from arriving matches."""
    matches = read_parquet_stream(spark, inbox, to_ddl(MATCHES_SCHEMA))
    rivalries.track_rivalries(matches, output_dir, interval=interval).awaitTermination()


def watch_requests(
    spark: SparkSession, inbox: str, model: str, output_dir: str, interval: str | None
) -> None:
    """Answer arriving match-ups with a saved linear model or network."""
    requests = read_parquet_stream(spark, inbox, to_ddl(REQUESTS_SCHEMA))
    loaded_model = load_model(spark, model)
    models.answer_requests(
        requests, loaded_model, output_dir, interval
    ).awaitTermination()


def watch_labels(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None
) -> None:
    """Keep the gradient-descent model for sets current from arriving labelled rows."""
    labelled_df = read_parquet_stream(spark, inbox, to_ddl(LABELLED_ROWS_SCHEMA))
    sgd = SET_COUNT_MODELS["sgd"]
    models.keep_model_current(labelled_df, sgd, output_dir, interval).awaitTermination()


COMMANDS: tuple[Callable, ...] = (
    audit,
    load,
    clean,
    import_labelled,
    import_features,
    validate,
    merge,
    report,
    history,
    refresh,
    score,
    experiment,
    compare,
    tune,
    query,
    watch_files,
    watch_feed,
    watch_results,
    watch_rivalries,
    watch_requests,
    watch_labels,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rallyframe", description="Tennis match analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            if parameter == "convention":
                subparser.add_argument(
                    "--prefix", default=Convention.prefix, help="such as atp_"
                )
                subparser.add_argument(
                    "--exact-header", action="store_true", help="refuse capitals"
                )
            elif parameter in _OPTIONS:
                subparser.add_argument(f"--{parameter}", **_OPTIONS[parameter])
            else:
                subparser.add_argument(parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its summary DataFrame, if it returns one."""
    options = vars(build_parser().parse_args(argv))
    if "prefix" in options:
        options["convention"] = Convention(
            options.pop("prefix"), not options.pop("exact_header")
        )
    summary_df = options.pop("command")(build_session(), **options)
    if summary_df is not None:
        summary_df.show(truncate=False)
