"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous stage, with the columns ``doc_id``, ``text``, ``lang``,
``source`` and ``n_chars``. Every stage except the last preserves its input columns, including any
extra ones, and updates ``n_chars`` when the text changes. All stages accept nulls in any column,
duplicate rows and empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.llm.jaccard import find_near_duplicates
from rallyframe.llm.language import fit_language_model, identify_languages
from rallyframe.llm.packing import pack_documents
from rallyframe.llm.pii import find_pii, fit_pii_model
from rallyframe.llm.queries import default_tokenizer
from rallyframe.llm.substrings import remove_repeated_passages
from rallyframe.sources.workspace import scratch_scope

PASSAGE_WORDS = 50
END_OF_DOCUMENT_ID = 1

_STAGE_INPUT_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents rejected by a language ID model trained on their ``lang`` labels.

    Null texts and texts with no letters are always dropped. A null ``lang`` alone does not cause a
    document to be dropped.
    """
    aliased_df = _alias_passthrough_columns(docs)
    identified_df = identify_languages(aliased_df, fit_language_model(aliased_df))
    return _restore_input_columns(identified_df.filter("NOT rejected"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each group of near duplicates.

    Identical rows are reduced to one. Texts with no words are never treated as duplicates.
    """
    return _restore_input_columns(
        find_near_duplicates(
            _alias_passthrough_columns(docs), width=5, percent=80
        ).filter("is_first"),
        docs,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller ``doc_id``.

    Documents that lose all their words are dropped. Null, empty and short texts are unchanged.
    """
    deduped_df = remove_repeated_passages(
        _alias_passthrough_columns(docs), width=PASSAGE_WORDS
    )
    remaining_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return _restore_input_columns(
        _replace_text(remaining_df, F.col("text"), F.col("n_removed") > 0), docs
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. No rows are dropped, and null texts stay null."""
    aliased_df = _alias_passthrough_columns(docs)
    pii_df = find_pii(aliased_df, fit_pii_model(aliased_df))
    return _restore_input_columns(
        _replace_text(pii_df, F.col("masked"), F.size("spans") > 0), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, one per row.

    A null or empty text contributes only the end-of-document token.
    """
    return pack_documents(docs, default_tokenizer(), END_OF_DOCUMENT_ID)


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        with scratch_scope(spark) as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so that a stage's output columns cannot overwrite them."""
    indexed_columns = enumerate(docs.columns)
    return docs.toDF(
        *[
            name if name in _STAGE_INPUT_COLUMNS else f"given_{i}"
            for i, name in indexed_columns
        ]
    )


def _restore_input_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*_alias_passthrough_columns(docs).columns).toDF(*docs.columns)


def _replace_text(df: DataFrame, new_text: Column, is_changed: Column) -> DataFrame:
    df = df.withColumn("text", new_text)
    if "n_chars" not in df.columns:
        return df
    return df.withColumn(
        "n_chars", F.when(is_changed, F.length("text")).otherwise(df.n_chars)
    )
