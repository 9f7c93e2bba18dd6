"""Tests for joining documents with annotation tables that are too large to broadcast."""

import pytest

from tallyglass.llm.tables import annotate, split_by_bloom_filter
from tallyglass.settings import BROADCAST_ROWS
from tests.comparing import assert_same_rows
from tests.sessions import LOW_THRESHOLD_CONF, create_session, table


@pytest.fixture
def narrow(spark):
    return create_session(spark, LOW_THRESHOLD_CONF | {BROADCAST_ROWS.key: "100"})


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(narrow):
    keys_df = narrow.range(0, 80_000, 100)
    candidates_df, unmatched_df = split_by_bloom_filter(narrow.range(80_000), keys_df)
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert (
        candidate_ids >= set(range(0, 80_000, 100))
        and len(candidate_ids) < 800 + 0.05 * 80_000
    )
    assert unmatched_df.count() == 80_000 - len(candidate_ids)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_bloom_filter_preserves_join_results(narrow, how):
    rows = [(f"text {n}", n) for n in [*range(-300, 300), 3, 4, None]]
    verdicts = {n: f"verdict {n}" for n in range(-600, 600, 3)}
    docs_df = table(narrow, "`a.b` string, doc_id int", rows).selectExpr(
        "*", "0 AS verdict"
    )
    annotations_df = table(
        narrow, "doc_id long, verdict string", [*verdicts.items(), (None, "none")]
    )
    expected = {
        "left": [(*row, verdicts.get(row[1])) for row in rows],
        "inner": [(*row, verdicts[row[1]]) for row in rows if row[1] in verdicts],
        "left_semi": [row for row in rows if row[1] in verdicts],
        "left_anti": [row for row in rows if row[1] not in verdicts],
    }
    assert_same_rows(annotate(docs_df, annotations_df, how).collect(), expected[how])
