"""Tests for the corpus pipeline stages, individually and end to end. All PII is synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from rallyframe.sources.tables import create_small_dataframe
from rallyframe.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_DOCS,
    replace_random_words,
    encode_with_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SHARED_PASSAGE = generate_text(50, 60)
CLEAN_TEXTS = {doc_id: generate_text(100 + doc_id, 80) for doc_id in range(20)}
DIRTY_TEXTS = {
    20: "12345 67890",
    21: CLEAN_TEXTS[0],
    22: replace_random_words(CLEAN_TEXTS[1], 0, 1),
    23: f"{generate_text(51, 80)}\n{SHARED_PASSAGE}",
    24: f"{SHARED_PASSAGE}\n{generate_text(52, 80)}",
    25: SHARED_PASSAGE,
    26: f"{generate_text(53, 80)} ann@example.com",
}
EXPECTED_TEXTS = CLEAN_TEXTS | {
    23: DIRTY_TEXTS[23],
    24: generate_text(52, 80),
    26: f"{generate_text(53, 80)} [EMAIL]",
}


def table(spark, docs):
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, text and len(text) or 0)
        for doc_id, text in docs
    ]
    return create_small_dataframe(spark, rows, DOCS_SCHEMA)


def test_packed_sequences_contain_only_cleaned_texts(spark, tmp_path):
    table(spark, (CLEAN_TEXTS | DIRTY_TEXTS).items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = sorted(
        (piece.doc_id, piece.start, ids[piece.offset : piece.offset + piece.length])
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
        for ids in [np.frombuffer(row.token_ids, "<u4").tolist()]
        for piece in row.pieces
    )
    tokens_by_doc = {}
    for doc_id, _, ids in pieces:
        tokens_by_doc.setdefault(doc_id, []).extend(ids)
    assert tokens_by_doc == {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(
            EXPECTED_TEXTS, encode_with_reference_tokenizer(EXPECTED_TEXTS.values())
        )
    }


@pytest.mark.parametrize(
    "name, lost",
    [("language_id", 5), ("jaccard_join", 6), ("substring_dedup", 3), ("pii", 0)],
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, name, lost):
    rows = [*(CLEAN_TEXTS | DIRTY_TEXTS).items(), *EDGE_CASE_DOCS]
    extra_columns = (
        "rejected",
        "score",
        "is_first",
        "n_removed",
        "spans",
        "masked",
        "given_0",
    )
    docs_df = with_conflicting_columns(table(spark, rows), *extra_columns)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    assert result_df.dtypes == docs_df.dtypes
    actual = result_df.collect()
    assert len(actual) == len(rows) - lost
    assert all(row[column] == column for row in actual for column in extra_columns)
    assert all(row.n_chars == len(row.text or "") for row in actual)


def test_all_stages_handle_empty_input(spark):
    docs_df = table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
    assert docs_df.count() == 0 and "token_ids" in docs_df.columns
