"""Read text files of any size as numbered records.

A small file is read whole into one row and split into numbered records. A large file is read
line by line across tasks, and `csv_lines` reassembles the lines into records. Both paths split
records with the same regex, so file size only affects how the work is distributed.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)

from tallyglass.functions.csv_text import Dialect, PerRowDialect, strip_byte_order_mark
from tallyglass.settings import SPLIT_FILE_BYTES, target_parallelism
from tallyglass.sources.csv_lines import assemble_records, records_of

# Spark packs at most a few dozen files into a task, so task overhead dominates for small files.
_BYTES_PER_TASK = 32 << 20
_FILES_PER_TASK = 256

# Maximum number of blocks for large files, not counting two extra blocks per input split.
_MAX_BLOCKS = 1 << 15
_MIN_SPLIT_BYTES = 4 << 20
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

_HEAD_LINES = 100

_PATH = "_metadata.file_path"
_SIZE = "_metadata.file_size"


class NoCsvDataError(FileNotFoundError):
    """Raised when the input is missing or none of its files contains a header."""


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class TextFiles:
    """Reader for UTF-8 files at one or more paths. `file_key` maps a path to the `file` column."""

    spark: SparkSession
    path: str | Sequence[str]
    file_key: Callable[[Column], Column]

    def records(
        self,
        dialect: Dialect | PerRowDialect,
        with_separator: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return `file`, zero-based `record_no` and `record_text` without materializing any data.

        With a per-row dialect, `with_separator` adds a `separator` column to a DataFrame that has
        a `file` column, and the output retains it. A file with several separators is parsed once
        per separator.
        """
        small_files = self._whole_texts.filter(col(_SIZE) <= self._split_bytes)
        texts = small_files.select(
            self._file(), strip_byte_order_mark(col("value")).alias("text")
        )
        exploded = with_separator(texts.coalesce(self._tasks)).select(
            "*", records_of(dialect)
        )
        records = exploded.drop("text").withColumn(
            "record_no", col("record_no").cast("bigint")
        )
        if not self._sizes["large_files"]:
            return records
        lines, max_blocks = self._lines_of_large_files()
        num_dialects = (
            len(dialect.dialects) if isinstance(dialect, PerRowDialect) else 1
        )
        assembled = assemble_records(
            with_separator(lines), dialect, num_dialects * max_blocks
        )
        return records.unionByName(assembled.select(records.columns))

    def first_record(self, dialect: Dialect) -> DataFrame:
        """Return the first `record_text` of the first non-empty file, or an empty DataFrame.

        A full scan is avoided when a second record starts within the first file's leading lines.
        """
        first_file_lines = self._lines.filter(col(_PATH) == self._sizes["first_path"])
        head_lines = first_file_lines.filter("_metadata.file_block_start = 0").take(
            _HEAD_LINES
        )
        head_text = "\n".join(line["value"] for line in head_lines)
        head_df = self.spark.sql("VALUES (0)").select(lit(head_text).alias("text"))
        head_records = head_df.select(records_of(dialect)).take(2)
        if len(head_records) == 2:
            return head_df.select(
                lit(head_records[0]["record_text"]).alias("record_text")
            )
        return self.records(dialect).filter("record_no = 0").orderBy("file").limit(1)

    def of_first_lines(
        self, metric_fn: Callable[[Column], Column], name: str
    ) -> DataFrame:
        """Apply `metric_fn` to the first LF-delimited line of each `file`, as column `name`."""
        lines = self._lines.filter("_metadata.file_block_start = 0").select(
            self._file(), monotonically_increasing_id().alias("line_no"), "value"
        )
        by_file = lines.coalesce(self._tasks).groupBy("file")
        return by_file.agg(min_by(metric_fn(col("value")), "line_no").alias(name))

    def listing(self) -> DataFrame:
        """Return `file` and `path` for every file, including zero-byte files that scans skip."""
        jvm = self.spark._jvm
        # The listing is already in the driver JVM, so build the DataFrame there, not in Python.
        input_files = jvm.scala.Predef.genericWrapArray(
            self._whole_texts._jdf.inputFiles()
        ).toSeq()
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        jdf = self.spark._jsparkSession.createDataset(
            input_files, string_encoder
        ).toDF()
        paths = DataFrame(jdf, self.spark)
        normalized_path = regexp_replace("value", r"^(\w+):///", "$1:/")
        return paths.select(
            self.file_key(normalized_path).alias("file"), normalized_path.alias("path")
        )

    @cached_property
    def _whole_texts(self) -> DataFrame:
        return self._read(wholetext=True)

    @cached_property
    def _lines(self) -> DataFrame:
        return self._read(lineSep="\n")

    @cached_property
    def _split_bytes(self) -> int:
        return SPLIT_FILE_BYTES.get(self.spark)

    @cached_property
    def _tasks(self) -> int:
        num_files = self._sizes["files"]
        total_bytes = self._sizes["bytes"]
        return max(
            target_parallelism(self.spark),
            total_bytes // _BYTES_PER_TASK,
            num_files // _FILES_PER_TASK,
        )

    @cached_property
    def _sizes(self) -> Row:
        """The first file's path, file counts and byte totals, computed without opening files."""
        size = col(_SIZE)
        is_large = col(_SIZE) > self._split_bytes
        metadata = (
            self._read("binaryFile")
            .select("_metadata")
            .coalesce(target_parallelism(self.spark))
        )
        return metadata.agg(
            min_by(_PATH, self.file_key(col(_PATH))).alias("first_path"),
            count("*").alias("files"),
            coalesce(F.sum(size), lit(0)).alias("bytes"),
            count_if(is_large).alias("large_files"),
            F.sum(when(is_large, size)).alias("large_bytes"),
        ).first()

    def _read(self, file_format: str = "text", **options: bool | str) -> DataFrame:
        paths = [self.path] if isinstance(self.path, str) else list(self.path)
        try:
            return self.spark.read.load(
                paths, file_format, recursiveFileLookup=True, **options
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise NoCsvDataError(f"nothing exists at {self.path}") from error

    def _file(self) -> Column:
        return self.file_key(col(_PATH)).alias("file")

    def _lines_of_large_files(self) -> tuple[DataFrame, int]:
        """Return large-file lines for `assemble_records` and an upper bound on the block count."""
        # The lines are scanned twice, and input splits must match even if the executor count changes.
        if self.spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
            self.spark.conf.set(
                _MIN_PARTITIONS_SETTING, self.spark.sparkContext.defaultParallelism
            )
        large_bytes = self._sizes["large_bytes"]
        lines = self._lines.filter(col(_SIZE) > self._split_bytes).select(
            self._file(),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line_no"),
            col("value").alias("line_text"),
            col(_SIZE).alias("file_bytes"),
        )
        sub_block = expr(f"line_no DIV {large_bytes // _MAX_BLOCKS + 1} AS part")
        max_splits = large_bytes // _MIN_SPLIT_BYTES + self._sizes["large_files"]
        return (
            lines.withColumn("block", struct("block", sub_block)),
            _MAX_BLOCKS + 2 * max_splits,
        )
