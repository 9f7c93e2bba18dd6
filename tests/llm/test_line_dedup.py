import random
from collections import defaultdict

from tallyglass.llm.line_dedup import (
    LineIndex,
    dedup_lines,
    drop_common_lines,
    extract_keyed_lines,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents_table, prose


def dedup_by_brute_force(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        owners = [
            max(ids) if len(ids := doc_ids_by_line[normalize(line)]) >= 5 else doc_id
            for line in lines
        ]
        retained = [
            line
            for line, owner in zip(lines, owners, strict=True)
            if doc_id in (owner, None)
        ]
        yield doc_id, text and "\n".join(retained), len(lines), len(lines) - len(
            retained
        )


def test_keeps_common_lines_only_in_document_with_highest_id(crowded):
    rng = random.Random(4)
    shared_lines = [prose(rng, 9) for _ in range(40)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        " " * 50,
    ]
    formatters = [str, str, str.upper, "\t {} \r".format, "\u00a0{}".format]

    def make_text():
        lines = (
            rng.choice([*shared_lines, prose(rng, 9)]) for _ in range(rng.randrange(12))
        )
        return "\n".join(rng.choice(formatters)(line) for line in lines)

    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text() for _ in range(80)),
        "\n".join(shared_lines * 500),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    rows += [*rows[10:20] * 5, (None, "\n".join(shared_lines))]
    docs_df = documents_table(crowded, rows).selectExpr("*", "'replaced' AS n_lines")
    assert_same_rows(dedup_lines(docs_df).collect(), dedup_by_brute_force(rows))


def test_index_updates_incrementally_and_recovers_after_restart(spark, tmp_path):
    levels = []
    for batch_id in (0, 1, 1, 2, 3):
        docs_df = documents_table(
            spark, [(batch_id, f"everywhere\nonly in {batch_id}\npair {batch_id // 2}")]
        )
        index, lines_df = LineIndex(
            spark, str(tmp_path), 2, runs_per_level=2
        ), extract_keyed_lines(docs_df, 1)
        index.add_batch(lines_df, batch_id)
        levels.append([run.level for run in index.runs()])
    (tmp_path / f"batches-4-4.level-0.buckets-2.{'0' * 32}").mkdir()

    assert levels == [[0], [1], [1], [1, 0], [2]]
    shared_lines_df = index.lines().filter("n_docs > 1").drop("line_hash")
    assert collect_rows(shared_lines_df, "n_docs", "owner") == [(2, 0), (2, 2), (4, 0)]
    assert collect_rows(drop_common_lines(docs_df, lines_df, index, min_docs=2)) == [
        (3, "only in 3", 3, 2)
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents_table(spark, []), batches=2).count() == 0
