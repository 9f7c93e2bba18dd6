"""Compare uploads that share a file name.

`uploads` has the columns `job_id`, `file_name` and `uploaded_at`. `file_name` can be heavily
skewed, so this module never sorts or joins all uploads of one name in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    count,
    explode,
    expr,
    lower,
    map_from_entries,
    map_keys,
    struct,
    when,
)

from tallyglass.operators.charts import PROFILE_COLUMNS, graph_type, summarize
from tallyglass.operators.columns import union_all
from tallyglass.operators.ordering import collect_list_ordered, add_row_numbers
from tallyglass.operators.placement import (
    PartitionStrategy,
    attach,
    split_by_skew,
    sum_counts,
)
from tallyglass.operators.tally import count_text_values
from tallyglass.plans.upload_profiles import infer_schemas
from tallyglass.rules import DEFAULT_RULES, ChartRules
from tallyglass.sources.uploads import Uploads, filter_named_uploads
from tallyglass.workspace import materialize

UPLOAD_ORDER = ("uploaded_at", "job_id")


def detect_schema_drift(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Return columns `added`, `removed` or `retyped` since the previous upload of a file name.

    Columns are matched by cleaned, lowercased name, regardless of position.
    """
    files = Uploads(records)
    schema_entry = struct(lower("column_name"), "inferred_type")
    schemas = (
        files.with_column_names(infer_schemas(files))
        .groupBy("job_id")
        .agg(map_from_entries(collect_list(schema_entry)).alias("new_types"))
        .join(filter_named_uploads(uploads), "job_id")
    )
    numbered = add_row_numbers(schemas, ["file_name", *UPLOAD_ORDER], "place")
    previous = numbered.selectExpr(
        "file_name",
        "place + 1 AS place",
        "job_id AS previous_job_id",
        "new_types AS old_types",
    )
    all_column_names = explode(
        array_union(map_keys("old_types"), map_keys("new_types"))
    )
    old_type, new_type = (
        col(types)[col("column_name")] for types in ("old_types", "new_types")
    )
    change = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        numbered.join(previous, ["file_name", "place"])
        .withColumn("column_name", all_column_names)
        .filter(~old_type.eqNullSafe(new_type))
        .select(
            "job_id",
            "column_name",
            "file_name",
            "previous_job_id",
            change.alias("change"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
        )
    )


def detect_stale_tables(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Diff each later upload against the stored table, which is the first upload of its file name.

    Rows are compared as multisets of raw record text. The join matches only the rows that a later
    upload shares with the stored one; added and removed counts are derived from the two row
    counts. This avoids replicating the stored rows for every later upload.
    """
    files = Uploads(records)
    named_uploads = materialize(
        filter_named_uploads(uploads).join(files.headers(), "job_id"), "named-uploads"
    )
    pairs = materialize(_join_first_upload(named_uploads), "upload-pairs")

    def count_records(rows: DataFrame, partitioning: PartitionStrategy) -> DataFrame:
        counts = rows.filter("record_no > 0").groupBy("job_id", "record_text").count()
        return partitioning.attach(
            counts, pairs.select("job_id", "stored_job_id"), ["job_id"]
        )

    record_counts = materialize(files.map_rows(count_records), "row-texts")
    is_later = col("job_id") != col("stored_job_id")
    join_keys = ["stored_job_id", "record_text"]
    stored = record_counts.filter(~is_later).select(
        *join_keys, col("count").alias("stored_count")
    )
    overlap = (
        attach(record_counts.filter(is_later), stored, join_keys, "left")
        .groupBy("job_id")
        .agg(
            F.sum("count").alias("own_rows"),
            expr("sum(least(count, coalesce(stored_count, 0))) AS shared_rows"),
        )
    )
    stored_totals = stored.groupBy("stored_job_id").agg(
        F.sum("stored_count").alias("stored_rows")
    )
    return (
        attach(pairs.filter(is_later), stored_totals, ["stored_job_id"], "left")
        .join(overlap, "job_id", "left")
        .fillna(0, ["own_rows", "shared_rows", "stored_rows"])
        .selectExpr(
            "job_id",
            "file_name",
            "stored_job_id",
            "same_header",
            "own_rows - shared_rows AS rows_added",
            "stored_rows - shared_rows AS rows_removed",
        )
        .withColumn(
            "stale", expr("NOT same_header OR rows_added > 0 OR rows_removed > 0")
        )
    )


def profile_by_file_name(
    uploads: DataFrame, records: DataFrame, rules: ChartRules = DEFAULT_RULES
) -> DataFrame:
    """Profile all uploads of a file name as one table, matching columns by lowercased name.

    Types are re-inferred from the combined cells. Columns missing from an upload count as null
    for its rows; the counts are adjusted for these nulls without materializing them.
    """
    keys = ["file_name", "column_name"]
    value_counts = materialize(
        _count_texts_by_file_name(uploads, Uploads(records)), "stacked-texts"
    )
    profiles = union_all(
        summarize(
            count_text_values(
                partitioning.place(value_counts), keys, partitioning, rules
            ),
            keys,
            rules,
        )
        for partitioning in split_by_skew(value_counts, keys)
    )
    # Each upload has one null-cell row per column, and every data row has a cell at ordinal 0.
    upload_counts = (
        value_counts.filter("cell IS NULL")
        .groupBy(*keys)
        .agg(count("*").alias("upload_count"))
    )
    row_counts = (
        value_counts.filter("ordinal = 0")
        .groupBy("file_name")
        .agg(F.sum("cnt").alias("all_rows"))
    )
    null_adjustment = expr("null_count = 0 AND row_count < all_rows").cast("int")
    return (
        attach(upload_counts, row_counts, ["file_name"])
        .join(profiles, keys)
        .withColumns(
            {
                "distinct_count": col("distinct_count") + null_adjustment,
                "row_count": col("all_rows"),
            }
        )
        .withColumn("graph_type", graph_type(rules))
        .select(*keys, "upload_count", *PROFILE_COLUMNS)
    )


def _join_first_upload(uploads: DataFrame) -> DataFrame:
    first_upload = F.min(struct(*UPLOAD_ORDER, "header_text")).alias("first")
    return attach(
        uploads, uploads.groupBy("file_name").agg(first_upload), ["file_name"]
    ).selectExpr(
        "job_id",
        "file_name",
        "first.job_id AS stored_job_id",
        "header_text = first.header_text AS same_header",
    )


def _count_texts_by_file_name(uploads: DataFrame, files: Uploads) -> DataFrame:
    """Count each upload's `cell` values as `cnt`, by `file_name`, `column_name` and `ordinal`."""
    column_names = (
        files.columns()
        .groupBy("job_id")
        .agg(collect_list_ordered(lower("column_name"), "ordinal").alias("names"))
        .join(filter_named_uploads(uploads).select("job_id", "file_name"), "job_id")
    )

    def count_values(cells: DataFrame, partitioning: PartitionStrategy) -> DataFrame:
        return partitioning.attach(
            sum_counts(cells.drop("record_no")), column_names, ["job_id"]
        )

    return files.map_cells(count_values).selectExpr(
        "file_name", "names[ordinal] AS column_name", "ordinal", "cell", "cnt"
    )
