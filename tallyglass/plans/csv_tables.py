"""Jobs that load CSV data into typed Parquet tables and profile them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    expr,
    get,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyglass.functions.basics import named, quoted
from tallyglass.functions.cell_types import (
    CELL_TYPES,
    cast_to_declared_type,
    fitting_types,
    narrowest_type,
)
from tallyglass.functions.csv_text import (
    PAIRED_QUOTES,
    Dialect,
    split_fields,
    unquote_all,
    strip_byte_order_mark,
)
from tallyglass.operators.columns import sanitize_column_names
from tallyglass.operators.preview import preview_page
from tallyglass.operators.profile import chart_columns
from tallyglass.plans.report import table_report
from tallyglass.rules import DEFAULT_RULES, PAGE_SIZE, ChartRules
from tallyglass.sources.csv_files import CsvFiles, cell_names, with_cells
from tallyglass.sources.csv_lines import assemble_records, cut_into_blocks
from tallyglass.sources.parquet import SKIPPED, plan_write, store_table
from tallyglass.sources.text_files import NoCsvDataError
from tallyglass.workspace import materialize, scratch_scope

# Row lineage columns. Sanitized names never contain a double underscore, so these cannot collide.
SOURCE_FILE_COL = "source__file"
SOURCE_ROW_COL = "source__row"


@dataclass(frozen=True)
class CsvProfile:
    """The profile of a CSV dataset. All outputs read the stored table, so they are consistent."""

    stored: DataFrame
    rules: ChartRules = DEFAULT_RULES

    @property
    def table(self) -> DataFrame:
        """The typed table with sanitized column names and no lineage columns."""
        return self.stored.drop(SOURCE_FILE_COL, SOURCE_ROW_COL)

    def charts(self) -> DataFrame:
        """Return one row per column, with its profile and its chart's `bars` array."""
        return chart_columns(self.table, rules=self.rules)

    def preview(self, page: int = 0, size: int = PAGE_SIZE) -> DataFrame:
        """Return a page of formatted rows, ordered by source file and row number."""
        # Safe to prefilter: a row's position in the table is at least its position in its file.
        candidates = self.stored.filter(col(SOURCE_ROW_COL) <= (page + 1) * size)
        return preview_page(
            candidates,
            [SOURCE_FILE_COL, SOURCE_ROW_COL],
            page,
            size,
            self.table.columns,
        )

    def report(self) -> DataFrame:
        """Return a single-row report with the `graphs` and `data` lists."""
        return table_report(self.charts(), self.preview())


@dataclass(frozen=True)
class ValidatedLoad:
    """The two tables written by `load_with_schema`. Every record is in exactly one."""

    schema: StructType
    accepted: DataFrame
    quarantined: DataFrame

    def all_rows(self) -> DataFrame:
        """Union both tables, casting quarantined cells to the schema where possible."""
        typed_cols = (
            cast_to_declared_type(get("cells", ordinal), field.dataType).alias(
                field.name
            )
            for ordinal, field in enumerate(self.schema)
        )
        metadata_cols = [SOURCE_FILE_COL, SOURCE_ROW_COL, "problem", "bad_column"]
        recovered = self.quarantined.select(*metadata_cols, *typed_cols)
        return recovered.unionByName(self.accepted, allowMissingColumns=True)


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each string column to the narrowest type fitting all values, inferred in one pass."""
    cells = df.select(posexplode(array(*map(quoted, columns))).alias("place", "cell"))
    inferred_types = cells.groupBy("place").agg(
        narrowest_type(bit_and(fitting_types("cell")))
    )
    return df.withColumns(
        {
            columns[index]: named(columns[index]).cast(
                CELL_TYPES[type_name].simpleString()
            )
            for index, type_name in inferred_types.collect()
        }
    )


def read_typed(files: CsvFiles) -> DataFrame:
    """Read the files as one table with inferred types, sanitized names and lineage columns.

    Type inference scans the cells before they are cast, so they are materialized to avoid
    parsing the CSV twice.
    """
    names = sanitize_column_names(files.spark, files.header())
    records = files.records(len(names)).select(
        *cell_names(len(names)), "file", "row_num"
    )
    cells = materialize(records, "cells").toDF(*names, SOURCE_FILE_COL, SOURCE_ROW_COL)
    return with_inferred_types(cells, names)


def csv_to_parquet(files: CsvFiles, target: str, mode: str = "ignore") -> DataFrame:
    """Write `read_typed(files)` and return the stored table. A skipped write reads no CSV."""
    if plan_write(files.spark, target, mode) == SKIPPED:
        return files.spark.read.parquet(target)
    with scratch_scope(files.spark):
        return store_table(read_typed(files), target, mode)


def profile_csv(
    files: CsvFiles,
    target: str,
    mode: str = "errorifexists",
    rules: ChartRules = DEFAULT_RULES,
) -> CsvProfile:
    """Read the files, infer types, sanitize column names, write the table and profile it.

    The CSV is parsed once, regardless of the number of columns.

    Raises:
        NoCsvDataError: The input is missing or completely empty.
        TableExistsError: `target` already exists and `mode` does not allow the write.
    """
    return CsvProfile(csv_to_parquet(files, target, mode), rules)


def cast_cells_to_schema(schema: StructType) -> list[Column]:
    """Return expressions that cast a record's cells to `schema`. Invalid values become null."""
    return [
        cast_to_declared_type(col(cell), field.dataType).alias(field.name)
        for cell, field in zip(cell_names(len(schema)), schema, strict=True)
    ]


def load_with_schema(
    files: CsvFiles,
    schema: StructType,
    target: str,
    quarantine: str,
    mode: str = "errorifexists",
) -> ValidatedLoad:
    """Write records that conform to `schema` to `target`, and the rest to `quarantine`.

    With schema inference, one invalid value would turn a whole column into strings. A quarantined
    record keeps its raw `cells`. Its `problem` is `short`, `long` or `bad_value`, and `bad_column`
    names the first column that fails to cast.
    """
    for path in (target, quarantine):
        plan_write(files.spark, path, mode)
    with scratch_scope(files.spark):
        validated = materialize(
            _validate_records(files.records(len(schema)), schema), "checked"
        )
        accepted = validated.filter("problem IS NULL").select(
            "typed.*", SOURCE_FILE_COL, SOURCE_ROW_COL
        )
        rejected = validated.filter("problem IS NOT NULL").drop("typed")
        return ValidatedLoad(
            schema,
            store_table(accepted, target, mode),
            store_table(rejected, quarantine, mode),
        )


def lines_to_parquet(
    lines: DataFrame,
    target: str,
    names: list[str] | None = None,
    dialect: Dialect = PAIRED_QUOTES,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write the lines of one large CSV file to Parquet and return the stored table.

    `lines` has `line_no` and `line_text`. Each output record has a 1-based `row_num`, `first_line`
    and `line_count`. Its fields are strings, named by `names` or else by the sanitized header.
    """
    spark = lines.sparkSession
    if plan_write(spark, target, mode) == SKIPPED:
        return spark.read.parquet(target)
    position_cols = ["row_num", "first_line", "line_count"]
    blocks, block_count = cut_into_blocks(lines)
    records = assemble_records(blocks, dialect, block_count)
    if names is None:
        records = materialize(records, "records")
        fields = split_fields(strip_byte_order_mark(col("record_text")), dialect)
        header = (
            records.filter("record_no = 0").select(unquote_all(fields, dialect)).first()
        )
        if header is None:
            raise NoCsvDataError("the lines hold no header")
        names = sanitize_column_names(spark, header[0], taken=position_cols)
    rows = with_cells(records.filter("record_no > 0"), len(names), dialect)
    rows = rows.select("record_no", "first_line", "line_count", *cell_names(len(names)))
    return store_table(
        rows.toDF(*position_cols, *names).sortWithinPartitions("row_num"), target, mode
    )


def _validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Return each record's `typed` values and `problem`. Only invalid records keep raw `cells`."""
    num_fields = len(schema)
    cell_cols = cell_names(num_fields)
    cast_failures = (
        when(expr(f"{cell} IS NOT NULL AND typed.{quoted(name)} IS NULL"), name)
        for cell, name in zip(cell_cols, schema.names, strict=True)
    )
    problem_sql = f"""CASE WHEN field_count < {num_fields} THEN 'short'
                       WHEN field_count > {num_fields} THEN 'long'
                       WHEN bad_column IS NOT NULL THEN 'bad_value' END"""
    raw_cells = when(
        col("problem").isNotNull(), coalesce("ragged_cells", array(*cell_cols))
    )
    return (
        records.withColumn("typed", struct(*cast_cells_to_schema(schema)))
        .withColumn("bad_column", coalesce(*cast_failures))
        .withColumn("problem", expr(problem_sql))
        .withColumnsRenamed({"file": SOURCE_FILE_COL, "row_num": SOURCE_ROW_COL})
        .select(
            SOURCE_FILE_COL,
            SOURCE_ROW_COL,
            "problem",
            "bad_column",
            "typed",
            raw_cells.alias("cells"),
        )
    )
