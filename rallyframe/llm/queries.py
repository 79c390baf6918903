"""Queries that run each corpus operator on a full table, with the signature (spark, data_dir).

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and ``embeddings``
(vec_id, embedding). Large values, such as texts and token ids, are returned as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.llm import neighbours, quality
from rallyframe.llm.bpe import encode_texts
from rallyframe.llm.jaccard import find_near_duplicates
from rallyframe.llm.language import fit_language_model, identify_languages
from rallyframe.llm.packing import pack_documents
from rallyframe.llm.pii import find_pii, fit_pii_model
from rallyframe.llm.pii_spans import BASE_KINDS
from rallyframe.llm.substrings import remove_repeated_passages
from rallyframe.llm.text import WORD_PATTERN
from rallyframe.llm.token_files import read_token_files, write_token_files
from rallyframe.llm.toxicity import fit_toxicity_model, score_toxicity
from rallyframe.operators.sizing import ensure_min_parallelism
from rallyframe.sources.workspace import generate_output_path


def default_tokenizer() -> str:
    """Return the path to the lowercasing word tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a third of the labels held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out)
    )
    scored_df = score_toxicity(ensure_min_parallelism(docs), model, threshold=0.7)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = ensure_min_parallelism(_read_documents(spark, data_dir))
    return encode_texts(docs, default_tokenizer(), decode=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 80% Jaccard similarity on 5-word shingles."""
    components_df = find_near_duplicates(
        _read_documents(spark, data_dir), width=5, percent=80
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and standard policy result."""
    results_df = quality.apply_policy(
        quality.build_quality_table(_read_documents(spark, data_dir))
    )
    return results_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE.keeps(F.col("failures"))).alias("base_failed"),
        *("kept", "failures", "policy"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th vector, with probes tuned for 0.95 recall."""
    vectors_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index = neighbours.build_index(vectors_df)
    probes = neighbours.probes_for_recall(index, k=20, recall=0.95)
    return neighbours.search(
        index, vectors_df.filter("vec_id % 20 = 0"), k=20, probes=probes
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts and digest, plus all spans as kind:start:end."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"concat_ws(',', transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    docs = ensure_min_parallelism(_read_documents(spark, data_dir))
    return find_pii(docs, fit_pii_model(docs)).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(spans, s -> s.kind = '{kind.name}'))) AS n_{kind.name}"
            for kind in BASE_KINDS
        ],
        f"sha2({format_spans_sql('filter(spans, s -> s.is_base)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each piece's position."""
    return explode_pieces(
        pack_documents(_read_documents(spark, data_dir), default_tokenizer(), end_id=1)
    )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with a checksum of its token ids."""
    piece_ids_sql = (
        "substring(token_ids, int(4 * piece.offset + 1), int(4 * piece.length))"
    )
    checksums_sql = f"transform(pieces, piece -> struct(piece, crc32({piece_ids_sql})))"
    return sequences_df.selectExpr(
        "*", f"inline({checksums_sql}) (piece, ids_crc32)"
    ).select(
        *(
            "piece.doc_id",
            "piece.start",
            "piece.length",
            "ids_crc32",
            "piece.doc_tokens",
        ),
        *("sequence_id", "piece.offset", "window", "step_id", "rank"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and a digest of the rest."""
    deduped_df = remove_repeated_passages(_read_documents(spark, data_dir), width=13)
    remaining_text = F.concat_ws(
        " ", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    output_dir = generate_output_path(spark, "token-files")
    write_token_files(
        _read_documents(spark, data_dir), output_dir, default_tokenizer(), end_id=2
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with a quarter of them held out."""
    is_held_out = _is_in_fold(2, of=4)
    model = fit_language_model(
        _read_documents(spark, data_dir, "lang").filter(~is_held_out)
    )
    predictions_df = identify_languages(
        ensure_min_parallelism(_read_documents(spark, data_dir)), model
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", *extra_cols
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether ``crc32(doc_id) % of`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
