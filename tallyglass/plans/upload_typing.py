"""Type inference diagnostics for uploads: values that block inference, and lossy conversions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    btrim,
    coalesce,
    col,
    count,
    least,
    length,
    lit,
    regexp_replace,
    struct,
    when,
)

from tallyglass.functions.cell_types import fitting_types, includes_type, narrowest_type
from tallyglass.operators.placement import PartitionStrategy
from tallyglass.rules import BOOLEAN, DATE, NUMBER
from tallyglass.sources.uploads import COLUMN_KEYS, Uploads

# Widest inferred type per category. A value belongs to a category if it parses as that type.
_WIDEST_TYPES = {NUMBER: "double", DATE: "timestamp", BOOLEAN: "boolean"}

# Number of significant decimal digits that a double is guaranteed to preserve.
_DOUBLE_DIGITS = 15


def find_type_blockers(uploads: Uploads, min_percent: int = 90) -> DataFrame:
    """Find values that do not match their column's dominant type category.

    A category is dominant if at least `min_percent` of the non-null cells match it. A single
    mismatch causes the column to be inferred as text. Each value is returned with the column's
    `likely_type`, its `cnt` and the `first_record` containing it, so the uploader can fix it.
    """
    if not 50 < min_percent <= 100:
        raise ValueError(
            "min_percent must be above 50, so that only one class can reach it"
        )
    type_checks = {
        name: includes_type(col("types"), widest)
        for name, widest in _WIDEST_TYPES.items()
    }
    match_counts = {
        name: F.sum(when(is_match, col("cnt")))
        for name, is_match in type_checks.items()
    }
    blocked_type = coalesce(
        *(
            when(~is_match & (col(name) * 100 >= col("filled") * min_percent), name)
            for name, is_match in type_checks.items()
        )
    )

    def find_blockers(cells: DataFrame, partitioning: PartitionStrategy) -> DataFrame:
        value_counts = (
            cells.filter("cell IS NOT NULL")
            .groupBy(*COLUMN_KEYS, "cell")
            .agg(count("*").alias("cnt"), F.min("record_no").alias("first_record"))
            .withColumn("types", fitting_types("cell"))
        )
        return (
            partitioning.annotate(
                value_counts, COLUMN_KEYS, {"filled": F.sum("cnt"), **match_counts}
            )
            .select(
                *COLUMN_KEYS,
                "cell",
                blocked_type.alias("likely_type"),
                "cnt",
                "first_record",
            )
            .filter("likely_type IS NOT NULL")
        )

    return uploads.map_cells(find_blockers)


def find_lossy_types(uploads: Uploads) -> DataFrame:
    """Find numeric columns that lose information when cast to their `inferred_type`.

    `padded_cells` counts values that lose leading zeros, such as postal codes. `overlong_cells`
    counts values beyond a double's guaranteed precision, such as long IDs mixed with fractions.
    These columns are better declared as text; `first_record` points to an example.
    """
    cell, types = col("cell"), col("types")
    has_leading_zero = cell.rlike(r"\A[+-]?0[0-9]")
    digits = btrim(regexp_replace(cell, r"[eE].*|[^0-9]", ""), lit("0"))
    exceeds_precision = (length(cell) > _DOUBLE_DIGITS) & (
        length(digits) > _DOUBLE_DIGITS
    )

    def count_lossy_cells(cells: DataFrame, _: PartitionStrategy) -> DataFrame:
        flagged = cells.withColumns(
            {
                "padded": when(has_leading_zero, col("record_no")),
                "overlong": when(exceeds_precision, col("record_no")),
            }
        )
        return flagged.groupBy(*COLUMN_KEYS).agg(
            bit_and(fitting_types("cell")).alias("types"),
            *(
                struct(count(name).alias("cells"), F.min(name).alias("first")).alias(
                    name
                )
                for name in ("padded", "overlong")
            ),
        )

    return (
        uploads.map_cells(count_lossy_cells)
        .filter(includes_type(types, "double"))
        .withColumn("overlong", when(~includes_type(types, "decimal"), col("overlong")))
        .select(
            *COLUMN_KEYS,
            narrowest_type(types).alias("inferred_type"),
            col("padded.cells").alias("padded_cells"),
            coalesce("overlong.cells", lit(0)).alias("overlong_cells"),
            least("padded.first", "overlong.first").alias("first_record"),
        )
        .filter("first_record IS NOT NULL")
    )
