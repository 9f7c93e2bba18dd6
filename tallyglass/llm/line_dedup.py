"""Deduplicate lines shared by many documents, using an index built incrementally in batches.

The index consists of a few runs: tables of line hashes with identical bucketing and sort order.
Each new batch is repartitioned to match and compared with every run using a sort-merge anti-join,
which avoids shuffling the runs. Unmatched lines are new and are owned by the batch's documents.
The batch is then written as a level 0 run, with its document counts for all its lines. When a level
is full, its runs are compacted into one run at the next level, keeping the run count logarithmic.
"""

import contextlib
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyglass.filesystem import SUCCESS_MARKER, SUCCESS_MARKER_OPTIONS, Folder
from tallyglass.functions.basics import bind
from tallyglass.llm.tables import (
    annotate,
    select_docs_with_id,
    keeps_only_its_result,
    skew_aware_join,
    store,
)
from tallyglass.llm.words import WHITE_SPACE, lower_ascii
from tallyglass.operators.ordering import split_by_range
from tallyglass.settings import shuffle_partitions
from tallyglass.workspace import scratch_path

_RUN_SCHEMA = "line_hash binary, n_docs long, owner long"
_RUN_NAME = re.compile(r"batches-(\d+)-(\d+)\.level-(\d+)\.buckets-(\d+)\.[0-9a-f]{32}")
_TEXT_HASH = "lines__text_hash"
_DROPPED = "lines__dropped"


class IndexRun(NamedTuple):
    first_batch: int
    last_batch: int
    level: int
    buckets: int
    path: str


class LineIndex:
    """An index of the document count and owning document of every line seen so far.

    A line's owner is the highest `doc_id` that contains it in the first batch where it appears.
    Each document must appear in only one batch. A run becomes visible only once fully written, so
    an interrupted job leaves the index unchanged. Concurrent writers are not supported.

    `buckets` applies only to a new index and defaults to the number of shuffle partitions.
    `runs_per_level` is the number of runs that triggers compaction of a level.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise ValueError(
                f"a level must hold at least two runs, not {runs_per_level}"
            )
        self._spark = spark
        self._path = path
        self._runs_per_level = runs_per_level
        existing = self.runs()
        self._buckets = (
            existing[0].buckets if existing else buckets or shuffle_partitions(spark)
        )

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first. Any other index directory is safe to archive."""
        matches = filter(
            None, map(_RUN_NAME.fullmatch, Folder(self._spark, self._path).names())
        )
        all_runs = [
            IndexRun(*map(int, match.groups()), f"{self._path}/{match[0]}")
            for match in matches
        ]
        active_runs = []
        for run in sorted(all_runs, key=lambda run: (run.first_batch, -run.last_batch)):
            is_compacted = active_runs and run.last_batch <= active_runs[-1].last_batch
            if not is_compacted and Folder(self._spark, run.path).holds(SUCCESS_MARKER):
                active_runs.append(run)
        return active_runs

    def add_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Add `extract_keyed_lines` output. Batch ids increase from 0; replays are idempotent."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last_batch:
            aggregates = count_distinct("doc_id").alias("n_docs"), F.max(
                "doc_id"
            ).alias("owner")
            counts = self._bucketed(lines.groupBy("line_hash").agg(*aggregates))
            unseen = counts
            for run in runs:
                unseen = unseen.join(
                    self._read(run).hint("merge"), "line_hash", "left_anti"
                )
            df = counts.drop("owner").join(
                unseen.drop("n_docs").hint("merge"), "line_hash", "left"
            )
            self._write(df, batch_id, batch_id, level=0)
        self._compact()

    def lines(self) -> DataFrame:
        """Return `line_hash, n_docs, owner` for every line in the index."""
        return self._merged(self.runs())

    def _compact(self) -> None:
        while (
            len(recent_runs := self.runs()[-self._runs_per_level :])
            == self._runs_per_level
        ):
            oldest, latest = recent_runs[0], recent_runs[-1]
            if oldest.level != latest.level:
                return
            self._write(
                self._merged(recent_runs),
                oldest.first_batch,
                latest.last_batch,
                oldest.level + 1,
            )

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        # Avoid a union of bucketed scans: Spark 4.1 treats it as bucketed and computes wrong sums.
        df = self._spark.read.schema(_RUN_SCHEMA).parquet(*(run.path for run in runs))
        by_line = self._bucketed(df).groupBy("line_hash")
        return by_line.agg(
            F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner")
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._buckets, "line_hash")

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> None:
        name = (
            f"batches-{first_batch}-{last_batch}.level-{level}.buckets-{self._buckets}"
        )
        path = f"{self._path}/{name}.{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as table:
            writer.saveAsTable(table, "parquet", path=path, **SUCCESS_MARKER_OPTIONS)

    def _read(self, run: IndexRun) -> DataFrame:
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextlib.contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark only supports bucketing through the catalog.

        The catalog entry is dropped on exit, but the data files are kept.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def extract_keyed_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Materialise one row for each line whose key has at least `min_chars` code points.

    The key is the line with ASCII whitespace trimmed and A-Z lowercased.
    """
    hashed = select_docs_with_id(docs).select(
        "doc_id", xxhash64("text").alias(_TEXT_HASH), "text"
    )
    lines = hashed.select(
        "doc_id", _TEXT_HASH, posexplode(_lines()).alias("line_no", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    keyed = lines.withColumn("line_hash", unhex(md5(lower_ascii(stripped))))
    return store(keyed.filter(length(stripped) >= min_chars).drop("line"), "lines")


def drop_common_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex, min_docs: int = 5
) -> DataFrame:
    """Drop lines indexed in at least `min_docs` documents from every document but their owner.

    `lines` is the output of `extract_keyed_lines` for `docs`. See `dedup_lines` for the result.
    """
    return _remove_lines(
        docs, store(_find_duplicate_lines(lines, index, min_docs), "surplus-lines")
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4
) -> DataFrame:
    """Drop lines found in at least `min_docs` documents from all but the highest `doc_id`.

    Lines are split on line feeds and compared by the keys from `extract_keyed_lines`. Replaces
    `text`, and adds `n_lines` (the original count) and `n_dropped`. The document that keeps a line
    keeps every occurrence of it. A null or empty text counts as one empty line and is unchanged.
    Duplicate rows count as one document. Rows without an id are neither counted nor changed.

    The corpus is loaded into a scratch index in `batches` id ranges, in descending order. The
    number of batches does not affect the result.
    """
    return _remove_lines(
        docs, _find_corpus_duplicate_lines(docs, min_chars, min_docs, batches)
    )


@keeps_only_its_result
def _find_corpus_duplicate_lines(
    docs: DataFrame, min_chars: int, min_docs: int, batches: int
) -> DataFrame:
    spark = docs.sparkSession
    lines = extract_keyed_lines(docs, min_chars)
    index = LineIndex(spark, scratch_path(spark, "line-index"))
    for batch_id, batch in enumerate(
        reversed(split_by_range(lines, "doc_id", batches))
    ):
        index.add_batch(batch, batch_id)
    return _find_duplicate_lines(lines, index, min_docs)


def _find_duplicate_lines(
    lines: DataFrame, index: LineIndex, min_docs: int
) -> DataFrame:
    """Return the line numbers to drop from each affected text."""
    common = store(
        index.lines().filter(col("n_docs") >= min_docs).drop("n_docs"), "common-lines"
    )
    duplicates = skew_aware_join(lines, common, ["line_hash"]).filter("doc_id != owner")
    return duplicates.groupBy("doc_id", _TEXT_HASH).agg(
        collect_set("line_no").alias(_DROPPED)
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    hashed = docs.withColumn(_TEXT_HASH, xxhash64("text"))
    annotated = annotate(hashed, duplicates, on=["doc_id", _TEXT_HASH])

    def rebuild_text(all_lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), size(all_lines) - 1), _DROPPED)
        return array_join(
            transform(kept_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    is_unchanged = col(_DROPPED).isNull()
    output_columns = {
        "n_lines": size(_lines()).cast("long"),
        "n_dropped": when(is_unchanged, 0).otherwise(size(_DROPPED)).cast("long"),
        "text": when(is_unchanged, col("text")).otherwise(bind(_lines(), rebuild_text)),
    }
    return annotated.withColumns(output_columns).drop(_TEXT_HASH, _DROPPED)


def _lines() -> Column:
    return split(coalesce("text", lit("")), "\n")
