import random

import pytest

from tallyglass.llm.decontamination import (
    decontaminate,
    find_contamination,
    signature_bits,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents_table,
    replace_random_words,
    prose,
    shingle_set,
)
from tests.sessions import table


def items_table(spark, rows):
    return table(spark, "item_id long, text string", rows)


@pytest.mark.parametrize(
    ("percent", "width", "block_bytes"), [(80, 5, 1 << 20), (50, 3, 9000)]
)
def test_finds_contamination_across_item_and_document_sizes(
    spark, percent, width, block_bytes
):
    rng = random.Random(percent)
    texts = [prose(rng, size) for size in (2, 5, 6, 9, 14, 24, 60, 300, 1500)]
    items = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    contaminated_texts = [
        f"{prose(rng, padding)} {variant} {prose(rng, padding // 9)}"
        for text in texts
        for variant in (
            text.upper(),
            text,
            replace_random_words(rng, text, 1),
            text[: len(text) * 6 // 7],
        )
        for padding in (0, 40, 8000)
    ]
    docs = list(enumerate([*contaminated_texts, *EDGE_CASE_TEXTS]))
    shingles_by_doc = {doc_id: shingle_set(text, width) for doc_id, text in docs}
    expected = []
    for item_id, text in items:
        item_shingles = shingle_set(text, width)
        for doc_id, doc_shingles in shingles_by_doc.items():
            if item_shingles and 100 * (
                overlap := len(doc_shingles & item_shingles)
            ) >= percent * len(item_shingles):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        overlap,
                        len(item_shingles),
                        overlap / len(item_shingles),
                    )
                )

    input_dfs = documents_table(
        spark, [*docs, *docs[:9], (None, texts[4])]
    ), items_table(spark, items * 2)
    result_df = find_contamination(
        *input_dfs, percent / 100, width, block_bytes=block_bytes
    )

    assert_same_rows(result_df.collect(), expected)


def test_decontaminate_preserves_clean_documents_and_columns(spark):
    rows = [
        (1, "so a b c d e f", 7),
        (2, "a b c d", None),
        (3, None, 7),
        (None, "a b c d e", 7),
    ]
    docs_df = table(spark, "doc_id int, text string, item_id int", rows)
    assert_same_rows(
        decontaminate(docs_df, items_table(spark, [(None, "A b c d e")])).collect(),
        rows[1:],
    )


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_input_returns_no_matches(spark, docs, items):
    assert (
        find_contamination(
            documents_table(spark, docs), items_table(spark, items)
        ).count()
        == 0
    )


def test_larger_documents_and_smaller_items_need_longer_signatures():
    baseline_bits = signature_bits(
        shared=50, union=1000, min_collisions=1, miss_rate=1e-9
    )
    assert 2**baseline_bits < 1000
    assert signature_bits(50, 64_000, 1, 1e-9) == baseline_bits + 6
    assert signature_bits(5, 1000, 1, 1e-9) > baseline_bits
