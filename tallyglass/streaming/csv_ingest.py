"""Streaming ingestion of CSV files into a typed Parquet table."""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyglass.plans.csv_tables import (
    SOURCE_FILE_COL,
    SOURCE_ROW_COL,
    cast_cells_to_schema,
)
from tallyglass.sources.commits import CommitLog
from tallyglass.sources.csv_files import CsvFiles
from tallyglass.sources.text_files import escape_glob
from tallyglass.streaming.job import StreamJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class CsvIngestJob(StreamJob):
    """Watches a directory and ingests each file exactly once using a declared schema.

    Every record is kept, with its source file and row number. Cells that fail to cast become null.
    The stream is only used for file discovery. Files go through the batch reader, so the rows
    match a batch job's and large files are split across tasks.
    """

    def __init__(self, files: CsvFiles, schema: StructType, path: str):
        self._files = files
        self._schema = schema
        table_schema = f"{schema.toDDL()}, {SOURCE_FILE_COL} {files.key_type()}, {SOURCE_ROW_COL} bigint"
        table = CommitLog(files.spark, f"{path}/table", table_schema)
        super().__init__(files.spark, path, table)

    def arrivals(self) -> DataFrame:
        """Return a stream of new file paths to pass to `start` or `catch_up`."""
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        return reader.load(self._files.path, "binaryFile", _BINARY_FILE_SCHEMA).select(
            "path"
        )

    def publish(self, batch: DataFrame, tag: str) -> None:
        # Safe to collect: the driver already holds this file list from planning the batch.
        paths = [escape_glob(row["path"]) for row in batch.collect()]
        if not paths:
            return
        files = dataclasses.replace(self._files, spark=batch.sparkSession, path=paths)
        source_cols = col("file").alias(SOURCE_FILE_COL), col("row_num").alias(
            SOURCE_ROW_COL
        )
        rows = files.records(len(self._schema)).select(
            *cast_cells_to_schema(self._schema), *source_cols
        )
        self.published.add(rows, tag)
        self.published.merge_recent()
