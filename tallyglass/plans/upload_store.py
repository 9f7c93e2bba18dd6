"""A Parquet store that holds one table per uploaded file name."""

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    lit,
    max_by,
    posexplode,
    row_number,
    struct,
    when,
)

from tallyglass.functions.cell_types import (
    cell_text,
    narrowest_type,
    type_mask_from_name,
)
from tallyglass.functions.csv_text import unquote_all
from tallyglass.functions.values import null_to_empty
from tallyglass.operators.ordering import collect_list_ordered, add_row_numbers
from tallyglass.operators.placement import (
    ColocatedPartitioning,
    PartitionStrategy,
    attach,
)
from tallyglass.plans.cell_tables import cell_page, typed_table
from tallyglass.plans.upload_history import UPLOAD_ORDER
from tallyglass.plans.upload_profiles import column_types
from tallyglass.rules import PAGE_SIZE
from tallyglass.sources.commits import CommitLog
from tallyglass.sources.parquet import SKIPPED, WRITTEN
from tallyglass.sources.uploads import (
    COLUMN_KEYS,
    Uploads,
    filter_by_jobs,
    parse_valid_headers,
    filter_named_uploads,
)
from tallyglass.workspace import materialize, scratch_scope

_ROWS_SCHEMA = "job_id bigint, row_num bigint, cells array<string>"
_LEDGER_SCHEMA = """
    job_id bigint, file_name string, uploaded_at timestamp_ntz,
    rows_commit bigint, columns array<struct<column_name: string, inferred_type: string>>
"""


class UploadStore:
    """Stores uploaded tables, keyed by file name.

    File names are stored as ledger values and never used as paths. This prevents path traversal
    and avoids creating a directory for every small upload.

    A load commits its rows first, then the ledger entries that make them visible. An interrupted
    load leaves the existing tables unchanged and is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._rows = CommitLog(spark, f"{path}/rows", _ROWS_SCHEMA)
        self._ledger = CommitLog(spark, f"{path}/ledger", _LEDGER_SCHEMA)

    def add_new_names(self, uploads: DataFrame, records: DataFrame) -> None:
        """Insert the earliest upload of each file name not yet stored, and skip all others."""
        with scratch_scope(self._spark):
            self._load(uploads, records, replace=False)

    def replace_with_latest(self, uploads: DataFrame, records: DataFrame) -> None:
        """Upsert the latest upload of each file name, unless the stored one is newer."""
        with scratch_scope(self._spark):
            self._load(uploads, records, replace=True)

    def compact(self) -> None:
        """Rewrite the store, dropping the unreachable rows of replaced tables.

        All earlier commits are then superseded and can be archived.
        """
        current = self._current().select("job_id", "columns")
        live_rows = attach(
            self._visible_rows(), current.select("job_id"), ["job_id"], "left_semi"
        )
        commit = self._rows.add(live_rows.sortWithinPartitions("job_id", "row_num"))
        entries = current.withColumn("rows_commit", lit(commit.number))
        known_uploads = self._ledger.read().select("file_name", *UPLOAD_ORDER)
        self._ledger.replace(known_uploads.join(entries, "job_id", "left"), commit.tag)

    def table(self, file_name: str) -> DataFrame:
        """Return the table for `file_name`, with cleaned column names and inferred types.

        Raises:
            KeyError: No table is stored for `file_name`.
        """
        return typed_table(*self._stored_under(file_name))

    def page(self, file_name: str, page: int = 0, size: int = PAGE_SIZE) -> DataFrame:
        """Return one page of the table for `file_name` as display strings, in source order.

        Row numbers are precomputed, so every page is equally cheap to read.
        """
        return cell_page(*self._stored_under(file_name), page, size)

    def all_pages(self, size: int = PAGE_SIZE) -> DataFrame:
        """Return all tables' cells as display strings, with `page` and page-relative `row_num`."""
        tables = materialize(
            self._current().select("job_id", "file_name", "columns"), "tables"
        )
        rows = attach(
            self._visible_rows(), tables, ["job_id"], lookup_rows=tables.count()
        )
        pairs = posexplode(arrays_zip("cells", "columns")).alias("ordinal", "pair")
        cells = rows.select("file_name", "job_id", "row_num", pairs)
        return cells.withColumn(
            "types", type_mask_from_name(col("pair.columns.inferred_type"))
        ).select(
            "file_name",
            "job_id",
            expr(f"(row_num - 1) DIV {size} AS page"),
            expr(f"(row_num - 1) % {size} + 1 AS row_num"),
            "ordinal",
            "pair.columns.column_name",
            null_to_empty(cell_text(col("pair.cells"), col("types"))).alias("cell"),
        )

    def contents(self) -> DataFrame:
        """Return one row per file name with its stored `job_id`, table size and upload count."""
        table_stats = (
            self._visible_rows()
            .groupBy("job_id")
            .agg(
                count("*").alias("stored_rows"),
                expr("sum(size(cells) - size(array_compact(cells))) AS null_cells"),
            )
        )
        return (
            self._current()
            .join(table_stats, "job_id", "left")
            .fillna(0, ["stored_rows", "null_cells"])
            .select(
                "file_name",
                "job_id",
                "upload_count",
                F.size("columns").alias("stored_columns"),
                "stored_rows",
                "null_cells",
            )
        )

    def outcomes(self, uploads: DataFrame) -> DataFrame:
        """Return each upload's `action` and a summary of the table stored for its file name.

        The action is `written` if the table came from this upload, `skipped` if it came from
        another, and `failed` if the upload had no file name or no valid header.
        """
        tables = self.contents().selectExpr(
            "file_name", "job_id AS stored_job_id", "stored_columns", "stored_rows"
        )
        accepted = attach(
            self._ledger.read().select("job_id", "file_name"), tables, ["file_name"]
        )
        stored_job_id = col("stored_job_id")
        action = (
            when(stored_job_id.isNull(), "failed")
            .when(stored_job_id == col("job_id"), WRITTEN)
            .otherwise(SKIPPED)
        )
        return uploads.join(accepted.drop("file_name"), "job_id", "left").select(
            "job_id",
            "file_name",
            action.alias("action"),
            stored_job_id,
            "stored_columns",
            "stored_rows",
        )

    def _stored_under(self, file_name: str) -> tuple[DataFrame, list[Row]]:
        entry = self._current().filter(col("file_name") == file_name).first()
        if entry is None:
            raise KeyError(file_name)
        commits = [
            commit
            for commit in self._rows.commits()
            if commit.number == entry.rows_commit
        ]
        return (
            self._rows.read(commits).filter(col("job_id") == entry.job_id),
            entry.columns,
        )

    def _current(self) -> DataFrame:
        """Return the ledger entry with the latest `rows_commit` for each file name."""
        latest_entry = max_by(
            struct(*UPLOAD_ORDER, "rows_commit", "columns"), "rows_commit"
        )
        grouped = self._ledger.read().groupBy("file_name")
        return grouped.agg(
            latest_entry.alias("entry"), count("*").alias("upload_count")
        ).select("file_name", "entry.*", "upload_count")

    def _visible_rows(self) -> DataFrame:
        live_tags = {commit.tag for commit in self._ledger.live_commits()}
        return self._rows.read(
            [commit for commit in self._rows.commits() if commit.tag in live_tags]
        )

    def _load(self, uploads: DataFrame, records: DataFrame, replace: bool) -> None:
        unprocessed = filter_named_uploads(uploads).join(
            self._ledger.read(), "job_id", "left_anti"
        )
        valid_uploads = unprocessed.join(
            parse_valid_headers(records), "job_id", "left_semi"
        )
        new_uploads = materialize(
            valid_uploads.select("file_name", *UPLOAD_ORDER), "arrivals"
        )
        if new_uploads.isEmpty():
            return
        selected_jobs = materialize(self._winners(new_uploads, replace), "winners")
        selected_uploads = Uploads(filter_by_jobs(records, selected_jobs))
        commit = self._rows.add(selected_uploads.map_rows(_prepare_rows_for_storage))
        schemas = _infer_schemas(selected_uploads, self._rows.read([commit]))
        entries = schemas.withColumn("rows_commit", lit(commit.number))
        self._ledger.add(new_uploads.join(entries, "job_id", "left"), commit.tag)

    def _winners(self, new_uploads: DataFrame, replace: bool) -> DataFrame:
        sort_key = struct(*UPLOAD_ORDER)
        candidates = new_uploads.groupBy("file_name").agg(
            (F.max if replace else F.min)(sort_key).alias("new")
        )
        existing = self._current().select("file_name", sort_key.alias("held"))
        should_write = col("held").isNull() | (
            lit(replace) & (col("new") > col("held"))
        )
        return (
            candidates.join(existing, "file_name", "left")
            .filter(should_write)
            .select("new.job_id")
        )


def _prepare_rows_for_storage(
    rows: DataFrame, partitioning: PartitionStrategy
) -> DataFrame:
    """Number rows consecutively and sort them so page lookups can prune on Parquet statistics."""
    cells = rows.select(
        "job_id", "record_no", unquote_all(col("fields")).alias("cells")
    )
    if isinstance(partitioning, ColocatedPartitioning):
        row_index = (
            row_number().over(Window.partitionBy("job_id").orderBy("record_no")) - 1
        )
        numbered = cells.withColumn("row_num", row_index.cast("bigint"))
    else:
        numbered = add_row_numbers(cells, ["record_no"], "row_num", by=["job_id"])
    return numbered.filter("row_num > 0").sortWithinPartitions("job_id", "record_no")


def _infer_schemas(uploads: Uploads, stored_rows: DataFrame) -> DataFrame:
    cells = stored_rows.select("job_id", posexplode("cells").alias("ordinal", "cell"))
    return (
        uploads.columns()
        .join(column_types(cells), COLUMN_KEYS, "left")
        .withColumn("inferred_type", narrowest_type(col("types")))
        .groupBy("job_id")
        .agg(
            collect_list_ordered(
                struct("column_name", "inferred_type"), "ordinal"
            ).alias("columns")
        )
    )
