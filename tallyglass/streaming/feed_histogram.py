"""Exact streaming histogram whose bins adapt as the value range changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tallyglass.functions.axes import bin_label, fitted_axis
from tallyglass.functions.basics import named
from tallyglass.functions.values import as_number, finite_or_null
from tallyglass.operators.histogram import (
    count_bins,
    fill_empty_bins,
    resolve_binnable_fields,
)
from tallyglass.operators.placement import sum_counts
from tallyglass.rules import DATE, DEFAULT_RULES, NUMBER, ChartRules
from tallyglass.sources.commits import CommitLog
from tallyglass.streaming.copies import deduplicate_stream
from tallyglass.streaming.job import StreamJob

_BOUNDS_COLUMNS = ["data_type", "min_value", "max_value"]
_VALUE_COUNTS_SCHEMA = "data_type string, number double, cnt bigint"
_BINS_SCHEMA = """
    data_type string, min_value double, max_value double, position int, label string, cnt bigint
"""


class HistogramJob(StreamJob):
    """Maintains the histogram of a numeric or date column, deduplicating rows by `key`.

    Each batch's value counts are stored and periodically compacted. Batches are added to the
    published bins incrementally. All stored counts are rebinned only when a batch changes the
    bin edges, which becomes less frequent over time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        column: str,
        rules: ChartRules = DEFAULT_RULES,
    ):
        self._key = key
        self._column = column
        self._rules = rules
        self._values = CommitLog(spark, f"{path}/values", _VALUE_COUNTS_SCHEMA)
        bins = CommitLog(spark, f"{path}/bins", _BINS_SCHEMA)
        super().__init__(spark, path, bins)

    def prepare(self, stream: DataFrame) -> DataFrame:
        (field,) = resolve_binnable_fields(stream, [self._column], NUMBER, DATE)
        values = stream.select(
            named(self._key).alias("key"),
            lit(DEFAULT_RULES.type_class(field.data_type)).alias("data_type"),
            finite_or_null(as_number(field.value, field.data_type)).alias("number"),
            lit(1).alias("cnt"),
        )
        return deduplicate_stream(values.filter("number IS NOT NULL"), "key").drop(
            "key"
        )

    def publish(self, batch: DataFrame, tag: str) -> None:
        value_counts = self.keep(self._values, sum_counts(batch), tag)
        previous = self.published.read()
        batch_bounds = value_counts.selectExpr(
            "data_type", "number AS min_value", "number AS max_value"
        )
        bounds = (
            batch_bounds.unionByName(previous.select(*_BOUNDS_COLUMNS))
            .groupBy("data_type")
            .agg(
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
            )
        )
        axis = fitted_axis(self._rules)
        edge_cols = ["axis.lo", "axis.width"]
        axes = bounds.withColumn("axis", axis)
        if (
            axes.select(edge_cols).first()
            != previous.withColumn("axis", axis).select(edge_cols).first()
        ):
            value_counts = self._values.read()
            previous = previous.limit(0)

        # Safe to broadcast: there is at most one axis.
        values_with_axis = value_counts.join(broadcast(axes), "data_type")
        previous_bins = previous.select("data_type", "position", "cnt").join(
            broadcast(axes), "data_type"
        )
        bins = fill_empty_bins(
            sum_counts(
                count_bins(values_with_axis, _BOUNDS_COLUMNS).unionByName(previous_bins)
            ),
            _BOUNDS_COLUMNS,
        )
        label = bin_label(col("position"))
        self.published.replace(bins.withColumn("label", label), tag)
        self._values.merge_recent(sum_counts)

    def result(self) -> DataFrame:
        return self.published.read().select("position", "label", "cnt")
