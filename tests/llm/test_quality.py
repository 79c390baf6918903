"""Tests for quality metrics, policies over the rule failure bitmask, and rule ablations."""

import pytest

from rallyframe.llm.quality import (
    BASE,
    POLICIES,
    RULES,
    STANDARD,
    STRICT,
    ablate,
    apply_policy,
    build_quality_table,
    build_rule_mask,
)
from rallyframe.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_docs_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = generate_text(0, 100)
# Synthetic low-quality texts, each failing exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(0, 19),
    "repeated_windows": f"{CLEAN_TEXT} {generate_text(0, 20)}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_lettered_words": CLEAN_TEXT.replace(" ", " 1999 "),
    "shouting": CLEAN_TEXT.replace("w", "SHOUT"),
    "repeated_lines": f"{CLEAN_TEXT}\nmenu\nmenu",
    "short_words": generate_text(0, 100, vocabulary=10),
    "long_words": CLEAN_TEXT.replace("w", "w" * 12),
}


def test_quality_metrics_match_brute_force(spark):
    texts = [generate_text(seed, seed, vocabulary=2) for seed in range(70)]
    texts += ["x " * 8, "x " * 9, "a\n \n \na\r\na\n\na", *LOW_QUALITY_TEXTS.values()]
    docs = [*enumerate(texts), *EDGE_CASE_DOCS]
    quality_df = build_quality_table(
        with_conflicting_columns(create_docs_df(spark, docs), "failures", "n_words")
    )
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in docs
    ]
    assert to_sorted_tuples(
        quality_df.select("doc_id", *METRIC_COLUMNS).collect()
    ) == to_sorted_tuples(expected)


def test_all_policy_versions_apply_to_same_stored_quality_table(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        *LOW_QUALITY_TEXTS.values(),
        LOW_QUALITY_TEXTS["long_words"] + "\nmenu\nmenu",
        None,
    ]
    build_quality_table(
        create_docs_df(spark, enumerate(texts)), str(tmp_path / "ledger")
    )
    quality_df = spark.read.parquet(str(tmp_path / "ledger")).orderBy("doc_id")

    def get_kept_ids(policy):
        return [
            row.doc_id
            for row in apply_policy(quality_df, policy).filter("kept").collect()
        ]

    failed_rules = [row.failed_rules for row in apply_policy(quality_df).collect()]
    assert failed_rules[:-2] == [[], *[[rule] for rule in RULES]]
    assert failed_rules[-2:] == [["repeated_lines", "long_words"], ["too_few_words"]]
    assert get_kept_ids(BASE) == [0, 3, 4, 5, 6, 7, 8, 9]
    assert get_kept_ids(STANDARD) == [0, 6, 7, 8]
    assert get_kept_ids(STRICT) == [0]


def test_ablation_matches_reapplying_policy_without_rule(spark):
    records = [
        (failures, failures + offset)
        for failures in range(256)
        if failures % 4 != 2
        for offset in range(2)
    ]
    report = ablate(
        create_small_dataframe(spark, records, "failures bigint, n_words bigint")
    ).collect()
    assert len(report) == len(POLICIES) * len(RULES)
    for row in report:
        (policy,) = [
            candidate for candidate in POLICIES if candidate.version == row.policy
        ]
        rule_mask = build_rule_mask(row.rule)

        def passes_policy(failures, policy=policy):
            return (
                not failures & policy.fatal
                and (failures & policy.minor).bit_count() <= policy.tolerated
            )

        regained = [
            n_words
            for failures, n_words in records
            if passes_policy(failures & ~rule_mask) and not passes_policy(failures)
        ]
        assert row.n_failed == sum(
            bool(failures & rule_mask) for failures, _ in records
        )
        assert row.n_kept == sum(passes_policy(failures) for failures, _ in records)
        assert (row.n_regained, row.words_regained) == (len(regained), sum(regained))
        assert row.always_with == (
            ["too_few_words"] if row.rule == "repeated_windows" else []
        )


@pytest.mark.parametrize("report", [apply_policy, ablate])
def test_empty_input_produces_empty_reports(spark, report):
    assert report(build_quality_table(create_docs_df(spark, []))).collect() == []
