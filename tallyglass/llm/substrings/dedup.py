"""Find and remove duplicate substrings in documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallyglass.functions.basics import bind
from tallyglass.llm.substrings.doubling import extend_ranks_by_doubling
from tallyglass.llm.substrings.first_ranks import (
    MAX_REPEAT_LENGTH,
    position_to_block,
    compute_initial_ranks,
    build_positioned_slices,
)
from tallyglass.llm.substrings.screen import find_candidate_spans
from tallyglass.llm.substrings.spans import SPAN_SCHEMA, merge_spans, text_bytes
from tallyglass.llm.tables import (
    annotate,
    select_docs_with_id,
    keeps_only_its_result,
    store,
)


@keeps_only_its_result
def repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return the `doc_id, start, end` spans covered by `min_bytes`-byte substrings seen earlier.

    Texts are compared as UTF-8, and substrings never cross document boundaries. Earlier means in a
    smaller `doc_id`, or at a smaller offset in the same text, where the occurrences may overlap.
    Null, empty and shorter texts have no spans. Duplicate rows count as one document, and rows
    with a null id are ignored.
    """
    if not 1 <= min_bytes <= MAX_REPEAT_LENGTH:
        raise ValueError(
            f"a repeat has 1 to {MAX_REPEAT_LENGTH} bytes, not {min_bytes}"
        )
    docs = select_docs_with_id(docs)
    slices = store(
        build_positioned_slices(docs, find_candidate_spans(docs, min_bytes), min_bytes),
        "slices",
    )
    seed_length = -(-min_bytes // 4)
    runs = extend_ranks_by_doubling(
        store(compute_initial_ranks(slices, seed_length), "ranks"),
        seed_length,
        min_bytes,
    )
    return merge_spans(_runs_to_document_spans(runs, slices, min_bytes))


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the `repeated_spans` from each row's text and list them in `removed_spans`.

    `kept_bytes` holds the exact remaining bytes. `text` is replaced with the same content, except
    that partial characters at span boundaries become U+FFFD. A text without spans is left
    unchanged, even if it is null.
    """
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias(
        "removed_spans"
    )
    spans_by_doc = store(
        repeated_spans(docs, min_bytes).groupBy("doc_id").agg(sorted_spans), "repeats"
    )
    spans = col("removed_spans")

    def split_around_spans(data: Column) -> Column:
        def get_segment(start: Column, end: Column) -> Column:
            return substring(data, start + 1, end - start).cast("string")

        starts, ends = (spans[field].cast("array<int>") for field in ("start", "end"))
        return zip_with(
            array_prepend(ends, 0), array_append(starts, F.length(data)), get_segment
        )

    segments = bind(text_bytes(), split_around_spans)
    kept_bytes = array_join(segments, "").cast("binary")
    kept_text = array_join(transform(segments, make_valid_utf8), "")
    output_columns = {
        "text": when(spans.isNull(), col("text")).otherwise(kept_text),
        "kept_bytes": when(spans.isNull(), text_bytes()).otherwise(kept_bytes),
        "removed_spans": coalesce(spans, array()),
    }
    return annotate(docs, spans_by_doc).withColumns(output_columns)


def _runs_to_document_spans(
    runs: DataFrame, slices: DataFrame, length: int
) -> DataFrame:
    """Map runs of global positions to the document spans their `length`-byte substrings cover."""

    def map_to_spans(block_slices: pa.Table, block_runs: pa.Table) -> pa.Table:
        block_slices = block_slices.sort_by("position")
        positions = block_slices["position"].to_numpy()
        run_starts = block_runs["start"].to_numpy()
        indices = np.searchsorted(positions, run_starts, "right") - 1
        starts = (
            block_slices["start"].to_numpy()[indices] + run_starts - positions[indices]
        )
        ends = starts + block_runs["size"].to_numpy() + length - 1
        return pa.table(
            {
                "doc_id": block_slices["doc_id"].take(indices),
                "start": starts,
                "end": ends,
            }
        )

    slices_by_block = slices.select(
        position_to_block("position"), "position", "doc_id", "start"
    ).groupBy("block")
    runs_by_block = runs.select(position_to_block("start"), "*").groupBy("block")
    return slices_by_block.cogroup(runs_by_block).applyInArrow(
        map_to_spans, SPAN_SCHEMA
    )
