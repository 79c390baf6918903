"""Tests that the pair-index encoder and the decoder match the tokenizers library."""

import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from rallyframe.llm.bpe import PairIndexEncoder, decode_ids, encode_texts
from rallyframe.llm.tokenizing import Encoder
from rallyframe.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_docs_df,
    to_sorted_tuples,
    get_tokenizer_path,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [*" \n\t  \x85\x1ćéßΣİ'sa1.", "  ", "'ll", "<|endoftext|>", "the"]


def encode(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@cache
def loaded(kind: type, name: str) -> tuple[Encoder, Tokenizer]:
    return kind(Path(get_tokenizer_path(name)).read_text()), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    path = get_tokenizer_path(name)
    docs_df = with_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_DOCS), "token_ids", "decoded"
    )
    rows = decode_ids(encode_texts(docs_df, path), path).collect()
    reference = Tokenizer.from_file(path)
    assert len(rows) == len(EDGE_CASE_DOCS)
    assert to_sorted_tuples(
        encode_texts(docs_df, path, decode=True).collect()
    ) == to_sorted_tuples(rows)
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("kind", [PairIndexEncoder, Encoder])
@settings(deadline=None, max_examples=150)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)), min_size=1))
def test_encode_matches_reference_on_arbitrary_text(kind, name, fragments):
    texts, (encoder, reference) = ["".join(parts) for parts in fragments], loaded(
        kind, name
    )
    assert encode(encoder, texts) == [reference.encode(text).ids for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_encode_matches_reference_with_shuffled_merges(seed):
    rng, tokens, merges = random.Random(seed), ["a", "b"], []
    for _ in range(12):
        merges.append((rng.choice(tokens), rng.choice(tokens[:4])))
        tokens = list(dict.fromkeys([*tokens, "".join(merges[-1])]))
    rng.shuffle(merges)
    reference = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    texts = ["".join(rng.choices("ab?", [9, 5, 1], k=length)) for length in range(60)]
    expected = [reference.encode(text).ids for text in texts]
    assert encode(PairIndexEncoder(reference.to_str()), texts) == expected


def test_ignores_truncation_and_padding_config():
    reference = Tokenizer.from_file(get_tokenizer_path())
    expected = reference.encode("one two three four").ids
    reference.enable_truncation(2)
    reference.enable_padding(length=9)
    for encoder_cls in (Encoder, PairIndexEncoder):
        assert encode(encoder_cls(reference.to_str()), ["one two three four"]) == [
            expected
        ]


def test_rejects_unsupported_model_option():
    config = json.loads(Path(get_tokenizer_path()).read_text())
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        PairIndexEncoder(json.dumps(config))


def test_null_and_unknown_ids_are_skipped(spark):
    rows = [(0, None), (1, []), (2, [320, None, -5, 10**6, 321])]
    decoded_df = decode_ids(
        create_small_dataframe(spark, rows, "id int, token_ids array<int>"),
        get_tokenizer_path(),
    )
    assert [row.decoded for row in decoded_df.orderBy("id").collect()] == [
        "",
        "",
        "a</w> b</w>",
    ]


def test_empty_input_returns_no_rows(spark):
    assert encode_texts(create_docs_df(spark, []), get_tokenizer_path()).collect() == []
