"""Streaming profiler for uploads whose records are still arriving.

A late cell can change a column's inferred type, and therefore which earlier cells are equal: 7
and 007 are the same integer but different strings. Each cell is counted under every candidate
*representation*, and the inferred type only selects which count is reported. Spark's state store
tracks whether a value is new, so uploads are never rescanned, regardless of their size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bool_or,
    coalesce,
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    regexp_replace,
    when,
)

from tallyglass.functions.basics import built_once
from tallyglass.functions.cell_types import (
    CELL_TYPES,
    fitting_types,
    includes_type,
    infer_type_class,
)
from tallyglass.functions.csv_text import is_well_formed, split_fields, unquote
from tallyglass.functions.values import as_label
from tallyglass.operators.charts import PROFILE_SCHEMA, graph_type
from tallyglass.rules import DEFAULT_RULES, STRING, ChartRules
from tallyglass.sources.commits import CommitLog, KeyedTable
from tallyglass.sources.uploads import COLUMN_KEYS, parse_header_columns, filter_by_jobs
from tallyglass.streaming.job import StreamJob

# A cell as raw text, as an integer, and as a double, timestamp or boolean.
_REPRESENTATIONS = ("as_text", "as_whole", "as_widest")

# Sentinel ordinals of the three pseudo-columns that hold upload-level metadata.
_HEADER = -1
_RECORD_NUMBERS = -2
_FIELD_COUNTS = -3

_COUNTS_SCHEMA = """
    job_id bigint, ordinal int, as_text bigint, as_whole bigint, as_widest bigint,
    types int, has_null boolean, fewest_fields int, header_text string
"""


class UploadProfileJob(StreamJob):
    """Incrementally maintains the result of `profile_uploads`.

    All state consists of sets of values, so duplicate records have no effect.
    """

    output_mode = "update"
    needs_rising_time = True

    def __init__(
        self, spark: SparkSession, path: str, rules: ChartRules = DEFAULT_RULES
    ):
        schema = f"job_id bigint, {PROFILE_SCHEMA}"
        super().__init__(
            spark, path, KeyedTable(spark, f"{path}/profiles", "job_id", schema)
        )
        self._counts = CommitLog(spark, f"{path}/counts", _COUNTS_SCHEMA)
        self._rules = rules

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit each batch's values, flagging per representation those new to their column."""
        is_new_flags = (
            expr(
                f"min(if(value = {name}, batch_time, NULL)) = max(batch_time) AS {name}"
            )
            for name in _REPRESENTATIONS
        )
        return (
            _parse_cell_representations(stream)
            .withColumn("batch_time", current_timestamp())
            .withColumn("value", explode(_distinct_representations()))
            .groupBy(*COLUMN_KEYS, "value")
            .agg(*is_new_flags)
        )

    def publish(self, batch: DataFrame, tag: str) -> None:
        increments = self.keep(
            self._counts, _merged(batch.select(*_count_increment_exprs())), tag
        )
        self._counts.merge_recent(
            lambda counts: _merged(counts).sortWithinPartitions("job_id")
        )
        affected_counts = filter_by_jobs(
            self._counts.read(), increments.select("job_id").distinct()
        )
        self.published.upsert(_profiles(affected_counts, self._rules), tag)


def _parse_cell_representations(records: DataFrame) -> DataFrame:
    """Parse each field's representations, ignoring header width as the header may arrive later."""
    text = col("record_text")
    rows = records.filter((col("record_no") > 0) & (text != "") & is_well_formed(text))
    rows = rows.withColumn("fields", split_fields(text))
    cells = (
        rows.selectExpr("job_id", "posexplode(fields) AS (ordinal, field)")
        .withColumn("as_text", unquote(col("field")))
        .withColumn("types", fitting_types("as_text"))
        .select(*COLUMN_KEYS, "as_text", *_typed_representations())
    )
    row_metadata = rows.selectExpr(
        "job_id",
        f"""stack(2, {_RECORD_NUMBERS}, string(record_no), {_FIELD_COUNTS}, string(size(fields)))
            AS (ordinal, as_text)""",
    )
    headers = records.filter("record_no = 0").selectExpr(
        "job_id", f"{_HEADER} AS ordinal", "record_text AS as_text"
    )
    return cells.unionByName(
        row_metadata.unionByName(headers), allowMissingColumns=True
    )


@built_once
def _typed_representations() -> tuple[Column, Column]:
    cell, types = col("as_text"), col("types")

    def normalize_as(type_name: str) -> Column:
        return as_label(cell.try_cast(CELL_TYPES[type_name]), CELL_TYPES[type_name])

    def coalesce_casts(*type_names: str) -> Column:
        return coalesce(
            *(
                when(includes_type(types, name), normalize_as(name))
                for name in type_names
            )
        )

    widest = coalesce_casts("double", "timestamp", "boolean")
    # Strip these suffixes so that most representations equal the raw text and share its state row.
    widest = regexp_replace(widest, r"(\.0| 00:00:00)\z", "")
    return coalesce_casts("bigint", "decimal").alias("as_whole"), widest.alias(
        "as_widest"
    )


def _distinct_representations() -> Column:
    """Return an array of a cell's representations, which contains null only for a null cell."""
    return expr(
        """if(coalesce(as_whole, as_text) <=> as_text AND coalesce(as_widest, as_text) <=> as_text,
              array(as_text), array(as_text, coalesce(as_whole, as_text), as_widest))"""
    )


@built_once
def _count_increment_exprs() -> tuple[Column | str, ...]:
    """Return expressions for each batch value's contribution to its column's counts."""
    return (
        *COLUMN_KEYS,
        *(expr(f"if({name}, 1L, 0L) AS {name}") for name in _REPRESENTATIONS),
        when(col("as_text"), fitting_types("value")).alias("types"),
        expr("value IS NULL AS has_null"),
        expr(f"int(if(ordinal = {_FIELD_COUNTS}, value, NULL)) AS fewest_fields"),
        expr(f"if(ordinal = {_HEADER}, value, NULL) AS header_text"),
    )


def _merged(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*COLUMN_KEYS, "header_text").agg(
        *(F.sum(name).alias(name) for name in _REPRESENTATIONS),
        bit_and("types").alias("types"),
        bool_or("has_null").alias("has_null"),
        F.min("fewest_fields").alias("fewest_fields"),
    )


def _profiles(counts: DataFrame, rules: ChartRules) -> DataFrame:
    """Build profiles for the uploads in `counts` that have received a valid header."""
    headers = counts.filter(f"ordinal = {_HEADER}").selectExpr(
        "job_id", "0 AS record_no", "header_text AS record_text"
    )
    sizes = (
        counts.filter("ordinal < 0")
        .groupBy("job_id")
        .agg(
            expr(f"sum(if(ordinal = {_RECORD_NUMBERS}, as_text, 0)) AS row_count"),
            F.min("fewest_fields").alias("padded_from"),
        )
    )
    types = col("types")
    distinct_non_null = (
        when(includes_type(types, "decimal"), col("as_whole"))
        .when(infer_type_class(types, DEFAULT_RULES) != STRING, col("as_widest"))
        .otherwise(coalesce("as_text", lit(0)))
    )
    null_indicator = expr("if(has_null OR ordinal >= padded_from, 1, 0)")
    return (
        parse_header_columns(headers)
        .join(sizes, "job_id")
        .join(_merged(counts), COLUMN_KEYS, "left")
        .withColumns(
            {
                "data_type": infer_type_class(types, rules),
                "distinct_count": distinct_non_null + null_indicator,
            }
        )
        .withColumn("graph_type", graph_type(rules))
    )
