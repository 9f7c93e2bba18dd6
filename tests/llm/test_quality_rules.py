import random
from collections import Counter

import numpy as np

from tallyglass.llm.quality_rules import (
    DecisionList,
    fit_decision_list,
    learn_quality_rules,
    add_text_statistics,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents_table,
    junk,
    labels_table,
    prose,
    split_words,
)

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def statistics_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(10)
    fragments = [
        "a b c d ",
        "a b c D ",
        "é|<",
        "\n",
        "\r\n",
        "\u00a0",
        "x" * 17 + " ",
        "x" * 16 + "y ",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                *texts[:9],
                prose(rng, 120_000) * 2,
                "z" * 2_000_000,
            ]
        )
    )
    result_df = add_text_statistics(
        documents_table(spark, rows).selectExpr("*", "'old' AS n_words")
    )
    expected = [(doc_id, *statistics_by_brute_force(text)) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", *BASE_STAT_COLUMNS).collect(), expected)


def test_base_rule_threshold_boundaries(spark):
    def make_text(num_repeated, num_unique):
        return " ".join(["same"] * num_repeated + [f"w{n}" for n in range(num_unique)])

    texts = [
        None,
        make_text(0, 19),
        make_text(0, 20),
        make_text(9, 21),
        make_text(9, 20),
    ]
    result_df = DecisionList().judge(documents_table(spark, list(enumerate(texts))))
    assert [row[-1] for row in collect_rows(result_df, "doc_id")] == [
        False,
        False,
        True,
        True,
        False,
    ]


def test_sequential_covering_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {
        name: rng.random(3000)
        for name in ("digit_share", "capital_share", "word_count")
    }
    digit_share, capital_share, word_count = features.values()
    is_low_quality = ((digit_share > 0.6) & (capital_share <= 0.5)) | (word_count > 0.9)
    rules = fit_decision_list(
        features, is_low_quality ^ (rng.random(3000) < 0.02)
    ).rules
    actual = [
        {(cond.measure, cond.above, round(cond.threshold, 1)) for cond in rule}
        for rule in rules
    ]
    assert sorted(actual, key=len) == [
        {("word_count", True, 0.9)},
        {("digit_share", True, 0.6), ("capital_share", False, 0.5)},
    ]


def test_learned_rules_reject_held_out_low_quality_text_with_reason(spark):
    rng = random.Random(3)
    rows = [
        (n, (prose if n % 4 else junk)(rng, rng.randrange(30, 200))) for n in range(500)
    ]
    labels_df = labels_table(
        spark, "quality", [(n, min(n % 4, 1)) for n in range(300)] * 2
    )
    rules = learn_quality_rules(
        documents_table(spark, [*rows, (None, None)]), labels_df
    )
    predictions = rules.judge(documents_table(spark, rows[300:])).collect()
    assert all(row.kept == bool(row.doc_id % 4) for row in predictions)
    assert any(" > " in (row.rejected_by or "") for row in predictions)


def test_empty_input_returns_no_rules_or_rows(spark):
    rules = learn_quality_rules(
        documents_table(spark, []), labels_table(spark, "quality", [])
    )
    assert (
        rules == DecisionList() and rules.judge(documents_table(spark, [])).count() == 0
    )
