"""Test the classifiers on held-out rows. The low-quality texts and insults are synthetic."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from tallyglass.llm.learning import get_binary_labels
from tallyglass.llm.quality_classifier import fit_linear_svm, train_quality_model
from tallyglass.llm.toxicity import (
    Smoothing,
    count_bigrams,
    estimate_models,
    train_toxicity_model,
    extract_bigrams,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents_table,
    junk,
    labels_table,
    prose,
    random_words,
)

INSULTS = ["grubwit", "snarfle", "dolthead", "mugglump"]


def insulting(rng, count):
    words = random_words(rng, count)
    for _ in range(count // 25 + 1):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(INSULTS).title() + rng.choice(["", "!"]),
        )
    return " ".join(words)


def insulting_in_rare_forms(rng, count):
    words = random_words(rng, count)
    for _ in range(count // 25 + 1):
        suffix = "".join(rng.choices(string.ascii_lowercase, k=4))
        words.insert(
            rng.randrange(len(words)), rng.choice(["grubwit", "dölt"]) + suffix
        )
    return " ".join(words)


def next_token_probabilities(models, history, vocabulary):
    bigrams, stems, _ = extract_bigrams(
        pa.array([f"{history} {word}" for word in vocabulary])
    )
    return models.probabilities(bigrams[1::2], stems[1::2])


def make_corpus(make_negative, make_positive, ones_in_five):
    rng = random.Random(6)
    labels = {n: int(n % 5 < ones_in_five) for n in range(600)}
    return labels, [
        (n, (make_negative, make_positive)[labels[n]](rng, rng.randrange(20, 200)))
        for n in labels
    ]


def count_held_out_errors(spark, model, labels, rows):
    """Count misclassifications in `rows[400:]`, and check that edge cases also get valid scores."""
    edge_cases = [
        (None, text) for text in (*EDGE_CASE_TEXTS, prose(random.Random(1), 200_000))
    ]
    scored = model.score(
        documents_table(spark, rows[400:] + edge_cases).selectExpr(
            "*", "'old' AS score"
        )
    ).collect()
    assert len(scored) == 200 + len(edge_cases) and all(
        0 <= row.score <= 1 for row in scored
    )
    return sum(
        (row.score >= 0.5) != labels[row.doc_id]
        for row in scored
        if row.doc_id is not None
    )


def test_quality_model_filters_low_quality_text(crowded):
    labels, rows = make_corpus(junk, prose, ones_in_five=4)
    labels_df = labels_table(crowded, "quality", list(labels.items())[:400])
    model = train_quality_model(
        documents_table(crowded, rows + rows[:5]), labels_df, sample_cells=50_000
    )
    assert count_held_out_errors(crowded, model, labels, rows) <= 2
    filtered_df = model.keep(documents_table(crowded, rows[400:410]), 0.3)
    assert_same_rows(
        filtered_df.collect(), [row for row in rows[400:410] if labels[row[0]]]
    )


def test_linear_svm_maximizes_margin():
    samples = [
        (np.array([0]), np.array([x], dtype=np.float32)) for x in (-4, -0.5, 0.5, 3)
    ]
    weights, bias = fit_linear_svm(samples, np.array([0, 0, 1, 1]), size=1, cost=100)
    assert (weights[0], bias) == pytest.approx((2, 0), abs=0.15)


def test_toxicity_model_is_robust_to_duplicate_training_text(spark):
    labels, rows = make_corpus(prose, insulting, ones_in_five=1)
    duplicates = [(1000 + n, rows[0][1]) for n in range(200)]
    train_labels = list(labels.items())[:400] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    model = train_toxicity_model(
        documents_table(spark, rows + duplicates),
        labels_table(spark, "toxic", train_labels),
    )
    assert count_held_out_errors(spark, model, labels, rows) <= 2


def test_language_models_are_normalized_and_agree_on_rare_words(spark):
    labels, rows = make_corpus(
        prose, lambda rng, n: f"{insulting(rng, n)} you grubwit", ones_in_five=1
    )
    labels_df = get_binary_labels(labels_table(spark, "toxic", labels.items()), "toxic")
    models = estimate_models(
        count_bigrams(documents_table(spark, rows), labels_df), Smoothing()
    )
    vocabulary = sorted(
        {*" ".join(text for _, text in rows).lower().replace("!", "").split()}
    )
    vocabulary.append("unknown")
    for history in ("you", "ba", "unknown"):
        probs = dict(
            zip(
                vocabulary,
                next_token_probabilities(models, history, vocabulary),
                strict=True,
            )
        )
        assert sum(probs.values()) == pytest.approx([1, 1], abs=1e-4)
        assert probs["grubwit"][1] > 3 * probs["grubwit"][0]
    assert probs["unknown"][1] == pytest.approx(probs["unknown"][0], rel=0.1)


def test_detects_unseen_insult_variants_by_stem(spark):
    labels, rows = make_corpus(prose, insulting_in_rare_forms, ones_in_five=1)
    labels_df = labels_table(spark, "toxic", list(labels.items())[:400])
    model = train_toxicity_model(documents_table(spark, rows), labels_df)
    assert count_held_out_errors(spark, model, labels, rows) <= 2


def test_language_models_with_stem_pooling_are_normalized(spark):
    labels, rows = make_corpus(prose, insulting_in_rare_forms, ones_in_five=1)
    labels_df = get_binary_labels(labels_table(spark, "toxic", labels.items()), "toxic")
    models = estimate_models(
        count_bigrams(documents_table(spark, rows), labels_df), Smoothing()
    )
    vocabulary = [*{*" ".join(text for _, text in rows).split()}, "unknown"]
    assert any(len(table.keys) for table in models.lifts[1:])
    assert next_token_probabilities(models, "ba", vocabulary).sum(
        axis=0
    ) == pytest.approx([1, 1], abs=1e-4)


@pytest.mark.parametrize(
    ("train", "label"),
    [(train_quality_model, "quality"), (train_toxicity_model, "toxic")],
)
def test_score_defaults_to_half_without_valid_labels(spark, train, label):
    docs_df = documents_table(spark, [(1, "some words"), (2, "more"), (3, "text")])
    model = train(
        docs_df,
        labels_table(spark, label, [(1, 0), (1, 1), (2, None), (None, 1), (3, 7)]),
    )
    assert [row.score for row in model.score(docs_df).collect()] == [0.5] * 3
    assert model.score(docs_df.limit(0)).count() == 0
