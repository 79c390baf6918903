"""Validate corpus queries on full tables against SQL, the tokenizers library and held-out labels."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rallyframe.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.support import encode_with_reference_tokenizer, get_tokenizer_path
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts(larger_tables) -> dict[int, str]:
    columns = (
        pq.read_table(f"{larger_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    return dict(zip(texts, encode_with_reference_tokenizer(list(texts.values()))))


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["near_duplicate_components", "quality_verdicts", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, larger_tables, query, sql):
    assert_same_rows(query(spark, larger_tables), run_sql(sql, larger_tables))


def test_bpe_digests_match_reference_tokenizer(spark, larger_tables, token_ids):
    decode = Tokenizer.from_file(get_tokenizer_path()).decode
    expected = {
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decode(ids, False)))
        for doc_id, ids in token_ids.items()
    }
    assert (
        set(collect_sorted_tuples(queries.bpe_round_trip(spark, larger_tables)))
        == expected
    )


def test_token_file_round_trip_matches_reference_ids(spark, larger_tables, token_ids):
    expected, start = set(), 0
    for doc_id, ids in token_ids.items():
        expected.add((doc_id, start, len(ids) + 1, crc32([*ids, 2])))
        start += len(ids) + 1
    assert (
        set(collect_sorted_tuples(queries.token_file_round_trip(spark, larger_tables)))
        == expected
    )


def test_packed_pieces_have_valid_checksums_and_low_padding(
    spark, larger_tables, token_ids
):
    pieces = queries.packed_pieces(spark, larger_tables).toPandas()
    for piece in pieces.itertuples():
        ids = [*token_ids[piece.doc_id], 1]
        assert piece.ids_crc32 == crc32(ids[piece.start : piece.start + piece.length])
    lengths = pieces.groupby("sequence_id").length.sum()
    padded_lengths = np.where(lengths & (lengths - 1), 2048, lengths)
    assert (
        lengths.sum()
        == sum(len(ids) + 1 for ids in token_ids.values())
        > 0.995 * padded_lengths.sum()
    )


def test_base_pii_spans_match_brute_force(spark, larger_tables, texts):
    rows = queries.personal_data_spans(spark, larger_tables).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, actual_spans in rows:
        spans = brute_force.find_base_spans(texts[doc_id])
        serialized_spans, pii_types = [":".join(map(str, span)) for span in spans], [
            span[0] for span in spans
        ]
        assert counts == [
            pii_types.count(pii_type) for pii_type in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(serialized_spans))
        assert [
            span for span in actual_spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, larger_tables):
    table = pq.read_table(f"{larger_tables}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    embeddings = np.array(table["embedding"].to_pylist())
    scores = embeddings @ embeddings.T
    np.fill_diagonal(scores, -np.inf)
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[i], ids[j]) for i in query_indices for j in np.argsort(-scores[i])[:20]
    }
    actual = collect_sorted_tuples(
        queries.nearest_embeddings(spark, larger_tables), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_predicts_toxicity_on_held_out_docs(spark, larger_tables):
    labels_df = spark.read.parquet(f"{larger_tables}/labels.parquet")
    predictions = (
        queries.toxicity_scores(spark, larger_tables)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions.doc_id
    ]
    positive_rates = predictions[predictions.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.7


def test_predicts_language_on_held_out_docs(spark, larger_tables):
    docs_df = spark.read.parquet(f"{larger_tables}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, larger_tables)
        .join(docs_df, "doc_id")
        .toPandas()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.95
    assert predictions.rejected.mean() < 0.02


def test_standard_policy_agrees_with_quality_labels(spark, larger_tables):
    labels_df = spark.read.parquet(f"{larger_tables}/labels.parquet")
    results = (
        queries.quality_verdicts(spark, larger_tables)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    retention_rates = results[~results.base_failed].groupby("quality").kept.mean()
    assert retention_rates[0] < 0.3 and retention_rates[1] > 0.97
