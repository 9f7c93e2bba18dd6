import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from tallyglass.llm.substrings import first_ranks, grams, screen
from tallyglass.llm.substrings.dedup import remove_repeats, repeated_spans
from tallyglass.llm.tasks import PAYLOAD_SCHEMA, unpack_arrays
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents_table,
    replace_random_words,
    prose,
)
from tests.sessions import table


def spans_by_brute_force(rows, length):
    seen, spans = set(), []
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                covered[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        end = 0
        for is_covered, run in itertools.groupby(covered):
            start, end = end, end + len(list(run))
            spans += [(doc_id, start, end)] * is_covered
    return spans


def test_spans_match_brute_force_for_duplicate_and_periodic_text(spark):
    rng = random.Random(1)
    base, passage = prose(rng, 400), prose(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        *(replace_random_words(rng, base, rng.randint(1, 25)) for _ in range(30)),
        *(
            f"{prose(rng, 30)} {passage[rng.randrange(300) :]} {prose(rng, 9)}"
            for _ in range(30)
        ),
        *("x" * size for size in (99, 100, 101, 350)),
        "äb" * 90,
        *(prose(rng, 80) for _ in range(20)),
        prose(rng, 30_000) + passage,
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))
    spans_df = repeated_spans(documents_table(spark, rows + rows[9:14]))
    assert_same_rows(spans_df.collect(), spans_by_brute_force(rows, 100))


@pytest.mark.parametrize("length", [3, 13])
def test_spans_match_brute_force_for_small_alphabet_across_blocks(
    crowded, monkeypatch, length
):
    """Most possible n-grams occur in this input, so nearly every rank depends on sorting pairs."""
    monkeypatch.setattr(screen, "_SLICE_STRIDE", 50)
    monkeypatch.setattr(first_ranks, "_SLICE_STRIDE", 70)
    monkeypatch.setattr(first_ranks, "_BLOCK_BITS", 10)
    monkeypatch.setattr(first_ranks, "_BLOCK_FILL", 512)
    rng = random.Random(length)
    alphabet = "ab" if length > 3 else "abcdefghijklmnopqrs"
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(300)))) for n in range(40)
    ]
    spans_df = repeated_spans(documents_table(crowded, rows), length)
    assert_same_rows(spans_df.collect(), spans_by_brute_force(rows, length))


def test_shuffle_payload_count_scales_linearly_with_text_size(spark, monkeypatch):
    monkeypatch.setattr(first_ranks, "_SLICE_STRIDE", 300)
    monkeypatch.setattr(first_ranks, "_BLOCK_BITS", 12)
    monkeypatch.setattr(first_ranks, "_BLOCK_FILL", 2048)
    apply_in_arrow = GroupedData.applyInArrow
    payload_count = spark.sparkContext.accumulator(0)

    def spy_apply_in_arrow(grouped, func, schema):
        def counting_wrapper(rows):
            payloads = func(rows)
            payload_count.add(len(payloads))
            return payloads

        return apply_in_arrow(
            grouped, counting_wrapper if schema == PAYLOAD_SCHEMA else func, schema
        )

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)

    def count_payloads(num_texts):
        rng = random.Random(num_texts)
        texts = [rng.randbytes(500).hex() for _ in range(num_texts)] * 2
        rows = list(enumerate(rng.sample(texts, len(texts))))
        initial_count = payload_count.value
        spans_df = repeated_spans(documents_table(spark, rows), 24)
        assert_same_rows(spans_df.collect(), spans_by_brute_force(rows, 24))
        return payload_count.value - initial_count

    assert count_payloads(240) < 5 * count_payloads(60)


def test_fingerprint_payloads_are_batched_across_chunks_without_data_loss(monkeypatch):
    rng = random.Random(2)
    batches = [
        pa.record_batch({"doc_id": [n], "start": [0], "text": [rng.randbytes(5_000)]})
        for n in range(40)
    ]

    def get_payload_count_and_records():
        payloads = pa.Table.from_batches(
            screen._build_fingerprint_payloads(iter(batches), 100, 50)
        )
        fields = unpack_arrays(
            payloads["parcel"].to_pylist(), screen._FINGERPRINT_DTYPES
        )
        return len(payloads), sorted(zip(*fields, strict=True))

    default_count, default_records = get_payload_count_and_records()
    monkeypatch.setattr(screen, "_MOST_HELD_BACK", 500)
    small_buffer_count, small_buffer_records = get_payload_count_and_records()
    assert default_count == 50 < small_buffer_count
    assert default_records == small_buffer_records
    assert {record[1] for record in default_records} == set(range(40))


@pytest.mark.parametrize("length", [1, 3, 7, 8, 25])
@pytest.mark.parametrize(
    "factor", [grams.GOLDEN, np.uint64(0)], ids=["sound", "colliding"]
)
def test_ngram_matching_is_exact_despite_hash_collisions(monkeypatch, length, factor):
    monkeypatch.setattr(grams, "GOLDEN", factor)
    rng = random.Random(length)
    text = bytes(rng.choices(b"ab", weights=[12, 1], k=3_000))
    starts = rng.sample(range(len(text) - length + 1), 2_000)
    seen = {}
    expected = [
        seen.setdefault(text[start : start + length], n)
        for n, start in enumerate(starts)
    ]
    data = np.frombuffer(text, np.uint8)
    assert (
        grams.find_first_equal_ngrams(data, np.array(starts), length).tolist()
        == expected
    )
    assert grams.find_first_equal_ngrams(data, np.arange(0), length).tolist() == []


def test_removes_repeated_spans_and_preserves_other_columns(spark):
    rows = [
        (1, "abcdefgé", "first"),
        (2, "--abcdefgè--", "cut through a character"),
        (3, "abcdefgé", "copy"),
        (4, None, "null"),
        (None, "abcdefgé", "no id"),
    ]
    docs_df = table(spark, "doc_id int, text string, start string", rows).selectExpr(
        "*", "1 AS kept_bytes"
    )
    cleaned_df = remove_repeats(docs_df, 8).selectExpr(
        "start", "text", "kept_bytes", "size(removed_spans)"
    )
    assert collect_rows(cleaned_df, "start") == [
        ("copy", "", b"", 1),
        ("cut through a character", "--\ufffd--", b"--\xa8--", 1),
        ("first", "abcdefgé", "abcdefgé".encode(), 0),
        ("no id", "abcdefgé", "abcdefgé".encode(), 0),
        ("null", None, b"", 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents_table(spark, [])).count() == 0
