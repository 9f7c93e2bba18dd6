import random

import pytest

from tallyglass.llm.components import connected_components
from tallyglass.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents_table,
    replace_random_words,
    prose,
    shingle_set,
    random_words,
)
from tests.sessions import table


def classes_by_brute_force(rows, threshold_pct, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    neighbors = {
        a: [
            b
            for b, y in shingles.items()
            if a != b and x and 100 * len(x & y) >= threshold_pct * len(x | y)
        ]
        for a, x in shingles.items()
    }
    components = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbors[node]
    return [(a, len(shingles[a]), components[a], len(neighbors[a])) for a in shingles]


def make_mixed_rows(seed):
    rng = random.Random(seed)
    base_text = prose(rng, 150)
    long_text = prose(rng, 9000)
    passage = prose(rng, 120)
    chain_words = random_words(rng, 200)
    numbered_words = [f"w{n}" for n in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords",
        " ".join(numbered_words),
        " ".join(numbered_words[:-1]),
        *(replace_random_words(rng, base_text, rng.randrange(7)) for _ in range(60)),
        *(
            replace_random_words(rng, long_text, num_edits)
            for num_edits in (0, 100, 400)
        ),
        *(f"{passage} {prose(rng, rng.randrange(40))}" for _ in range(40)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)),
        *(prose(rng, rng.randrange(60)) for _ in range(30)),
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts, strict=True))


def test_classes_and_link_counts_match_brute_force(spark):
    rows = make_mixed_rows(1)
    result_df = similarity_classes(
        documents_table(spark, [*rows, *rows[15:30], (None, "one")]), 0.9, 3
    )
    assert_same_rows(result_df.collect(), classes_by_brute_force(rows, 90, 3))


def test_classes_match_brute_force_with_small_groups_and_no_broadcast(crowded):
    rows = make_mixed_rows(2)
    result_df = similarity_classes(documents_table(crowded, rows), group_size=7)
    assert_same_rows(result_df.collect(), classes_by_brute_force(rows, 80, 5))


def test_keeps_one_document_per_class_and_preserves_columns(spark):
    rows = [
        (3, "a b c", "x"),
        (2, "A  b c", None),
        (5, None, "y"),
        (6, None, "z"),
        (None, "a b c", ""),
    ]
    deduped_df = drop_near_duplicates(
        table(spark, "doc_id int, text string, component_id string", rows)
    )
    assert_same_rows(deduped_df.collect(), rows[1:])


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(documents_table(spark, [])).count() == 0


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        similarity_classes(documents_table(spark, []), min_jaccard=80)


def test_long_path_forms_single_component(spark):
    path = random.Random(3).sample(range(24), 24)
    edges = [*zip(path, path[1:], strict=False), (101, 100), (100, 101), (200, 200)]
    result_df = connected_components(table(spark, "a long, b long", edges))
    assert_same_rows(
        result_df.collect(), [*((node, 0) for node in range(1, 24)), (101, 100)]
    )
