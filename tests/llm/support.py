"""Helpers for building small test corpora. All text in these tests is synthetic."""

import os
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from rallyframe.sources.tables import create_small_dataframe

Doc = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(
    text: str, seed: int, num_edits: int, vocabulary: int = 10**9
) -> str:
    """Return the text after ``num_edits`` random word replacements."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(vocabulary)}"
    return " ".join(words)


# Edge cases: empty text, unusual whitespace, combining characters and two very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  words\n",
    "no break here\x1f\x85   but\x0bthere",
    "İSTANBUL ΟΔΟΣ é ́a \U0001f3be\U0001f3be 日本語 \x00",
    "it's 1,234 <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>'ll",
    "a" * 30_001,
    generate_text(-1, 30_000),
]
EDGE_CASE_DOCS: list[Doc] = [
    *enumerate(EDGE_CASE_TEXTS, start=9_000),
    *[(9_100, generate_text(-2, 60))] * 3,
    (9_101, generate_text(-3, 60)),
    (9_101, generate_text(-4, 60)),
    (None, generate_text(-3, 60)),
    (None, generate_text(-5, 60)),
    (None, None),
    (-(2**63), generate_text(-6, 60)),
    (2**63 - 1, generate_text(-6, 60)),
]


def create_docs_df(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    return create_small_dataframe(
        spark, docs, "doc_id bigint, text string"
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns that collide with the operators' internal columns, each set to its own name."""
    names = "row block others size count label turn words lines bytes origin partition".split()
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in (*names, "a.b", *extra_cols)]
    )


def get_tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_with_reference_tokenizer(
    texts: Sequence[str | None], path: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path or get_tokenizer_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
