import random

import pytest

from logweir.llm import queries
from logweir.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    Policy,
    Rule,
    ablations,
    apply_policy,
    mask_of,
    evaluate_rules,
    with_failures,
)
from tests.comparing import assert_rows_equal, records, read_table_records
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    generate_prose,
    with_conflicting_columns,
)

_BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_metrics_match_brute_force_on_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(200_000, 1),
        "a b c d",
        "e f g h a b c d",
        "e f g h",
        "<#> $5 & a|b*%",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(80)))
        for _ in range(200)
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    metrics_df = evaluate_rules(
        with_conflicting_columns(make_documents_df(spark, rows), "n_words", "failures")
    )
    assert_rows_equal(
        metrics_df.select("doc_id", *_BASE_COLUMNS),
        [(doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows],
    )


@pytest.fixture(scope="module")
def ledger(spark):
    # Synthetic texts, deliberately corrupted to fail specific rules.
    clean_text = generate_prose(100, 0)
    texts = [
        clean_text,
        clean_text.upper(),
        clean_text.replace(" ", " | "),
        "TOO SHORT",
        f"{clean_text} {clean_text}",
        None,
    ]
    return evaluate_rules(documents(spark, texts)).cache()


def test_each_failed_rule_sets_its_bit(ledger):
    failed_rules = [
        [],
        ["shouting"],
        ["symbol_heavy", "few_letters", "one_word_dominates"],
    ]
    failed_rules += [
        ["too_few_words", "shouting", "one_word_dominates"],
        ["repeated_passages"],
        ["too_few_words"],
    ]
    assert_rows_equal(
        ledger.select("doc_id", "failures"), enumerate(map(mask_of, failed_rules))
    )


def test_policies_and_new_rules_need_only_precomputed_metrics(ledger):
    def get_retained_ids(df):
        return sorted(row.doc_id for row in df.filter("kept").collect())

    assert get_retained_ids(apply_policy(ledger)) == [0]
    assert get_retained_ids(apply_policy(ledger, BASE_POLICY)) == [0, 1, 2]
    assert get_retained_ids(
        apply_policy(
            ledger, Policy(3, (), tuple(rule.name for rule in RULES), tolerated=1)
        )
    ) == [0, 1, 4, 5]
    rules = (*RULES, Rule(62, "too_long", "n_words > 150"))
    assert get_retained_ids(
        apply_policy(with_failures(ledger, rules), Policy(4, ("too_long",)), rules)
    ) == [0, 1, 3, 5]
    with pytest.raises(ValueError, match="unknown rules"):
        apply_policy(ledger, Policy(5, ("no_such_rule",)))


def test_ablations_count_documents_rejected_by_a_single_rule(ledger):
    stats_by_rule = {row.pop("rule"): row for row in records(ablations(ledger))}
    assert stats_by_rule["shouting"] == {
        "failing_docs": 2,
        "regained_docs": 1,
        "regained_words": 100,
        "always_with": mask_of(["shouting"]),
        "ever_with": mask_of(["too_few_words", "shouting", "one_word_dominates"]),
    }
    assert (
        stats_by_rule["symbol_heavy"]["failing_docs"],
        stats_by_rule["symbol_heavy"]["regained_docs"],
    ) == (1, 0)
    assert stats_by_rule["odd_word_length"]["ever_with"] is None


def test_empty_input_returns_no_rows(spark):
    empty_df = evaluate_rules(documents(spark, []))
    assert apply_policy(empty_df).count() == ablations(empty_df).count() == 0


def test_query_matches_brute_force_and_labels(spark, sample_dir, sample_texts):
    results_by_id = {
        row["doc_id"]: row for row in records(queries.rule_verdicts(spark, sample_dir))
    }
    assert results_by_id.keys() == sample_texts.keys()
    for doc_id, row in results_by_id.items():
        assert tuple(
            row[name] for name in _BASE_COLUMNS
        ) == brute_force.compute_quality_metrics(sample_texts[doc_id])
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    labelled_results = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in read_table_records(sample_dir, "labels")
    ]
    label_matches = [
        row["kept"] == bool(quality)
        for row, quality in labelled_results
        if not row["base_failed"]
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
