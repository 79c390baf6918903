"""Rule-based quality filtering: compute metrics once per document, then filter on a bitmask.

Scanning the text dominates the cost, so `build_quality_table` stores the metrics and a bitmask of
failed rules. Any policy version or rule ablation can then be evaluated from that bitmask.
Everything here is Spark SQL; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyframe.llm.text import WORD_PATTERN, text_or_empty
from rallyframe.sources.workspace import materialize

REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

# Failure condition for each rule. Order determines the bit position, so append new rules.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "few_lettered_words": "100 * n_letterless_words > 30 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
}


def build_rule_mask(*rules: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no ``fatal`` rules and at most ``tolerated`` ``minor`` rules."""

    version: str
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        minor_failures = F.bit_count(failures.bitwiseAND(self.minor))
        return (failures.bitwiseAND(self.fatal) == 0) & (
            minor_failures <= self.tolerated
        )


BASE = QualityPolicy("1-base", build_rule_mask("too_few_words", "repeated_windows"))
STANDARD = QualityPolicy(
    "2-standard",
    fatal=BASE.fatal
    | build_rule_mask("many_symbols", "few_lettered_words", "shouting"),
    minor=build_rule_mask("repeated_lines", "short_words", "long_words"),
    tolerated=1,
)
STRICT = QualityPolicy("3-strict", build_rule_mask(*RULES))
POLICIES = (BASE, STANDARD, STRICT)


def build_quality_table(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return a table of each row's ``doc_id``, metrics and ``failures`` bitmask.

    The result is written to a new Parquet table at ``path``, or to a scratch table by default.
    Null or empty text has all-zero metrics and fails ``too_few_words``. Every input row produces
    one output row, including duplicates and regardless of id. Only ``doc_id`` and ``text`` are read.
    """
    failures_sql = " + ".join(
        f"IF({condition}, {build_rule_mask(rule)}L, 0L)"
        for rule, condition in RULES.items()
    )
    quality_df = _compute_metrics(docs).withColumn("failures", F.expr(failures_sql))
    if path is None:
        return materialize(quality_df)
    quality_df.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(ledger: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and ``failed_rules`` to the quality table."""
    failures = F.col("failures")
    return ledger.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": policy.keeps(failures),
            "failed_rules": _decode_rule_mask(failures),
        }
    )


def ablate(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Report the effect of removing each rule from each policy.

    ``n_failed`` counts the documents that fail the rule, and ``always_with`` lists the other rules
    that all of them also fail. ``n_kept`` counts the documents the policy keeps. ``n_regained`` and
    ``words_regained`` count the additional documents and words it would keep without the rule.
    The quality table is first aggregated by bitmask, so later steps do not scale with corpus size.
    """
    failures = F.col("failures")
    mask_counts_df = ledger.groupBy(failures).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            (failures.bitwiseAND(build_rule_mask(rule)) != 0).alias("failed"),
            failures.bitwiseAND(~build_rule_mask(rule)).alias("others"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~build_rule_mask(rule))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in RULES
    ]
    return (
        mask_counts_df.select("docs", "words", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            F.expr("sum(IF(failed, docs, 0)) AS n_failed"),
            _decode_rule_mask(F.expr("bit_and(others) FILTER (WHERE failed)")).alias(
                "always_with"
            ),
            F.expr("sum(IF(kept, docs, 0)) AS n_kept"),
            F.expr("sum(IF(kept_without AND NOT kept, docs, 0)) AS n_regained"),
            F.expr("sum(IF(kept_without AND NOT kept, words, 0)) AS words_regained"),
        )
    )


def _decode_rule_mask(mask: Column) -> Column:
    rule_names = [
        F.when(mask.bitwiseAND(build_rule_mask(rule)) != 0, rule) for rule in RULES
    ]
    return F.array_compact(F.array(*rule_names))


def _compute_metrics(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_cols = {
        "text": text,
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.expr(_repeated_word_count_sql("words", REPEAT_WINDOW)),
        "n_lines": F.size(lines),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    metric_cols = {name: metric.cast("bigint") for name, metric in metrics.items()}
    return _add_columns_with_barrier(
        _add_columns_with_barrier(texts_df, tokenized_cols), metric_cols
    )


def _add_columns_with_barrier(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Select ``doc_id`` and ``columns`` via a one-row generator to prevent expression inlining."""
    fields = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("doc_id", F.inline_outer(F.array(fields)))


def _repeated_word_count_sql(words_col: str, width: int) -> str:
    """Build SQL that counts the words covered by a repeated n-gram of ``width`` words.

    Most texts have no duplicate n-gram hashes and short-circuit to 0. For the rest, the n-gram
    strings are sorted so that duplicates are adjacent.
    """

    def let(name: str, value: str, body: str) -> str:
        return f"transform(array({value}), {name} -> {body})[0]"

    starts = f"sequence(0, size({words_col}) - {width})"
    ngram_hash = (
        f"xxhash64({', '.join(f'hashed[i + {offset}]' for offset in range(width))})"
    )
    distinct_hash_count = let(
        "hashed",
        f"transform({words_col}, word -> xxhash64(word))",
        f"size(array_distinct(transform({starts}, i -> {ngram_hash})))",
    )
    ngram_struct = f"named_struct('spelled', concat_ws(' ', slice({words_col}, i + 1, {width})), 'at', i)"
    is_duplicate = (
        "w.spelled IN (get(sorted, i - 1).spelled, get(sorted, i + 1).spelled)"
    )
    repeated_starts = let(
        "sorted",
        f"sort_array(transform({starts}, i -> {ngram_struct}))",
        f"sort_array(transform(filter(sorted, (w, i) -> {is_duplicate}), w -> w.at))",
    )
    covered_lengths = (
        f"transform(found, (at, i) -> least({width}, get(found, i + 1) - at))"
    )
    covered_count = let(
        "found", repeated_starts, f"aggregate({covered_lengths}, 0, (a, b) -> a + b)"
    )
    return f"""CASE
        WHEN size({words_col}) <= {width} THEN 0
        WHEN {distinct_hash_count} = size({words_col}) - {width - 1} THEN 0
        ELSE {covered_count} END"""
