"""Test the built-in queries and the corpus pipeline against the sample tables."""

import hashlib
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyglass.llm import queries, queries_sql
from tallyglass.llm.sentence_pieces import PieceModel
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import shingle_set
from tests.llm.test_line_dedup import dedup_by_brute_force
from tests.llm.test_quality_rules import statistics_by_brute_force
from tests.llm.test_substrings import spans_by_brute_force
from tests.sessions import table

EXACT_QUERIES = {
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS,
    queries.similar_documents: queries_sql.SIMILARITY_CLASSES,
    queries.common_lines: queries_sql.LINES_KEPT,
}
OTHER_QUERIES = [
    queries.repeated_passages,
    queries.document_shards,
    queries.quality_scores,
    queries.document_tokens,
    queries.rule_verdicts,
]


def decoded_pipeline(spark, data_dir):
    return PieceModel().decode(corpus_pipeline.run(spark, data_dir))


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Yield a lookup from query to rows. Queries run concurrently as planning dominates runtime."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            query: pool.submit(
                lambda query=query: query(spark.newSession(), data_dir).collect()
            )
            for query in (decoded_pipeline, *EXACT_QUERIES, *OTHER_QUERIES)
        }
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(data_dir):
    return column_by_id(data_dir, "documents", "text")


def column_by_id(data_dir, table_name, column):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


@pytest.mark.parametrize("query", EXACT_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    columns, rows = run_sql(data_dir, EXACT_QUERIES[query])
    assert list(results(query)[0].asDict()) == columns
    assert_same_rows(results(query), rows)


def test_repeated_passages_match_brute_force(results, texts):
    spans = defaultdict(list)
    for doc_id, *span in spans_by_brute_force(texts.items(), 100):
        spans[doc_id].append(span)
    expected = []
    for doc_id, text in texts.items():
        size = len(text.encode())
        deduped_bytes = bytearray(text.encode())
        for start, end in reversed(spans[doc_id]):
            del deduped_bytes[start:end]
        digest = hashlib.sha256(deduped_bytes).hexdigest()
        expected.append(
            (doc_id, size, size - len(deduped_bytes), len(spans[doc_id]), digest)
        )
    assert_same_rows(results(queries.repeated_passages), expected)


def test_shards_are_balanced_and_colocate_duplicates(results, texts):
    rows = results(queries.document_shards)
    shard_sizes = Counter()
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) < 1.2 * shard_sizes.total() / 24
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def held_out_recalls(rows, data_dir, label_col):
    """Return the recall for class 0 and class 1 on the held-out rows."""
    labels = column_by_id(data_dir, "labels", label_col)
    assert sorted(row.doc_id for row in rows) == sorted(
        column_by_id(data_dir, "documents", "lang")
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    return [
        confusion[label, label] / (confusion[label, 0] + confusion[label, 1])
        for label in (0, 1)
    ]


def test_quality_recall_on_held_out_rows(results, data_dir):
    assert (
        min(held_out_recalls(results(queries.quality_scores), data_dir, "quality"))
        >= 0.9
    )


@pytest.mark.parametrize(("scale", "min_recall"), [("sf0.01", 16 / 18), ("sf0.1", 0.9)])
def test_toxicity_recall_on_held_out_rows(spark, data_dir, scale, min_recall):
    """At sf0.01, 2 of the 18 held-out texts labelled toxic contain no insult."""
    scale_dir = str(Path(data_dir).with_name(scale))
    non_toxic_recall, toxic_recall = held_out_recalls(
        queries.toxicity_scores(spark, scale_dir).collect(), scale_dir, "toxic"
    )
    assert non_toxic_recall >= 0.995 and toxic_recall >= min_recall


def test_rules_have_exact_statistics_and_match_labels(results, data_dir, texts):
    rows = results(queries.rule_verdicts)
    labels = column_by_id(data_dir, "labels", "quality")
    expected = [
        (doc_id, *statistics_by_brute_force(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_tokenization_round_trips_every_document(results, texts):
    assert sorted(
        row.doc_id for row in results(queries.document_tokens) if row.round_trip
    ) == sorted(texts)


def test_pipeline_applies_stages_in_sequence(results, data_dir, texts):
    high_quality_docs = [
        (row.doc_id, texts[row.doc_id])
        for row in results(queries.quality_scores)
        if row.predicted
    ]
    deduped_texts = {
        doc_id: text for doc_id, text, *_ in dedup_by_brute_force(high_quality_docs)
    }
    shingles = {doc_id: shingle_set(text, 5) for doc_id, text in deduped_texts.items()}
    unvisited, canonical_ids = set(shingles), []
    while unvisited:
        canonical_ids.append(min(unvisited))
        stack = [canonical_ids[-1]]
        while stack:
            unvisited.difference_update(stack)
            current = shingles[stack.pop()]
            stack += [
                n
                for n in unvisited
                if current
                and 9 * len(current & shingles[n])
                >= 4 * (len(current) + len(shingles[n]))
            ]
    items = [
        shingle_set(text, 5)
        for text in column_by_id(data_dir, "benchmark", "text").values()
    ]
    clean_ids = [
        n
        for n in canonical_ids
        if all(5 * len(shingles[n] & item) < 4 * len(item) for item in items)
    ]
    actual = [(row.doc_id, row.text, row.n_chars) for row in results(decoded_pipeline)]
    assert_same_rows(
        actual, [(n, deduped_texts[n], len(deduped_texts[n])) for n in clean_ids]
    )


@pytest.mark.parametrize("count", [0, 6], ids=["no rows", "odd rows"])
def test_stages_preserve_edge_case_rows_and_conflicting_columns(spark, tmp_path, count):
    table(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, "item_id long, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, "long " * 300_000),
    ]
    rows = [(*row, None, "a", "b", "c", "d") for row in docs[:count]]
    extra_schema = (
        "n_chars long, score string, n_lines string, component_id string, `row` string"
    )

    def run_stage(stage):
        docs_df = table(
            spark.newSession(), f"doc_id long, text string, {extra_schema}", rows
        )
        return stage(docs_df.sparkSession, docs_df, str(tmp_path)).collect()

    with ThreadPoolExecutor() as pool:
        *filter_outputs, encoded_rows = pool.map(
            run_stage, (stage for _, stage in corpus_pipeline.STAGES)
        )
    for output_rows in filter_outputs:
        assert_same_rows(output_rows, rows)
    assert [row.round_trip for row in encoded_rows] == [True] * count
