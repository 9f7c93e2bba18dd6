"""Exact profiles of a stream of typed rows.

Rows are deduplicated by `key`. Spark's state store keeps a running count of every value and
emits only the counts that a batch changed. Each job merges these into its previous result, so
the cost of a batch depends on its own size rather than on the stream's full history.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    get,
    inline,
    lit,
    make_dt_interval,
    when,
)

from tallyglass.functions.axes import days_to_date
from tallyglass.functions.basics import array_literal, named, percent
from tallyglass.functions.values import as_number, is_non_blank
from tallyglass.operators.charts import (
    PROFILE_SCHEMA,
    make_bar,
    graph_type,
    one_row_per_bar,
    append_other_bar,
)
from tallyglass.operators.columns import Field, resolve_fields, union_all
from tallyglass.operators.ordering import top_n_per_group, collect_list_ordered
from tallyglass.operators.placement import sum_counts
from tallyglass.operators.tally import field_label
from tallyglass.rules import DEFAULT_RULES, ChartRules
from tallyglass.sources.commits import CommitLog, KeyedTable
from tallyglass.streaming.copies import deduplicate_stream
from tallyglass.streaming.job import StreamJob
from tallyglass.workspace import materialize

_COLUMN_KEYS = ["ordinal", "column_name", "data_type"]
_DAILY_SCHEMA = (
    f"event_day date, {PROFILE_SCHEMA}, late_count bigint, null_count bigint"
)
_BARS_SCHEMA = """
    column_name string, position int, label string, cnt bigint, is_other boolean, share double
"""


class _ValueCountJob(StreamJob):
    """Base class for jobs whose batches contain updated value counts.

    A batch has `ordinal`, `column_name`, `data_type`, `label`, the running `cnt` and `is_new`.
    An extra row per column, with `is_total` set and a null label, holds the total row count.
    """

    output_mode = "update"
    needs_rising_time = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        published: CommitLog | KeyedTable,
        key: str,
        columns: Sequence[str] | None,
        rules: ChartRules,
    ):
        super().__init__(spark, path, published)
        self._key = key
        self._columns = columns
        self._rules = rules
        self._fields: list[Field] = []

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._running_counts(stream, groups={}, flags={})

    def _running_counts(
        self,
        stream: DataFrame,
        groups: Mapping[str, Column],
        flags: Mapping[str, Column],
    ) -> DataFrame:
        """Count values within `groups`, with a conditional count for each of `flags`."""
        self._fields = resolve_fields(stream, self._columns)
        # The trailing null is a sentinel used to compute the total row count.
        labels = array(*map(field_label, self._fields), lit(None))
        is_total = col("place") == len(self._fields)
        rows = stream.select(
            named(self._key).alias("key"),
            labels.alias("labels"),
            *(expr.alias(name) for name, expr in {**groups, **flags}.items()),
        )
        counts = (
            deduplicate_stream(rows, "key")
            # In a stream this is the batch timestamp, which is stable across replays.
            .withColumn("batch_time", current_timestamp())
            .selectExpr("*", "posexplode(labels) AS (place, label)")
            .groupBy(*groups, "place", "label")
            .agg(
                count("*").alias("cnt"),
                F.expr("min(batch_time) = max(batch_time) AS is_new"),
                *(count_if(name).alias(name) for name in flags),
            )
        )
        source_column = array(get(self._all_columns(), "place"))
        columns = when(is_total, self._all_columns()).otherwise(source_column)
        return counts.select("*", is_total.alias("is_total"), inline(columns)).drop(
            "place"
        )

    def _all_columns(self) -> Column:
        columns = [
            dict(
                zip(
                    _COLUMN_KEYS,
                    (ordinal, name, self._rules.type_class(data_type)),
                    strict=True,
                )
            )
            for ordinal, name, data_type in self._fields
        ]
        return array_literal(
            columns, "array<struct<ordinal:int, column_name:string, data_type:string>>"
        )

    def _advance(
        self,
        previous: DataFrame,
        updated_counts: DataFrame,
        keys: Sequence[str],
        **totals: str,
    ) -> DataFrame:
        """Merge a batch into the profiles: count new distinct values and keep the max totals."""
        totals["row_count"] = "if(is_total, cnt, 0)"
        updates = updated_counts.selectExpr(
            *keys,
            *(f"{expr} AS {name}" for name, expr in totals.items()),
            "if(is_new AND NOT is_total, 1L, 0L) AS distinct_count",
        )
        return (
            updates.unionByName(previous.select(updates.columns))
            .groupBy(*keys)
            .agg(
                *(F.max(name).alias(name) for name in totals),
                F.sum("distinct_count").alias("distinct_count"),
            )
            .fillna(0, [*totals, "distinct_count"])
            .withColumn("graph_type", graph_type(self._rules))
        )


class ProfileJob(_ValueCountJob):
    """Incrementally maintains the result of `profile_columns`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        columns: Sequence[str] | None = None,
        rules: ChartRules = DEFAULT_RULES,
    ):
        profile = CommitLog(spark, f"{path}/profile", PROFILE_SCHEMA)
        super().__init__(spark, path, profile, key, columns, rules)

    def publish(self, batch: DataFrame, tag: str) -> None:
        all_columns = self.spark.range(1, numPartitions=1).select(
            inline(self._all_columns())
        )
        previous = self.result().unionByName(all_columns, allowMissingColumns=True)
        self.published.replace(self._advance(previous, batch, _COLUMN_KEYS), tag)


class DailyProfileJob(_ValueCountJob):
    """Maintains a profile per event date, to detect columns that become empty or constant.

    Late rows update the profile for their event date, and only changed days are written. A row
    counts toward `late_count` if it arrived more than `late_after_hours` after its event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        columns: Sequence[str],
        event_time: str,
        arrival_time: str,
        late_after_hours: int = 24,
        rules: ChartRules = DEFAULT_RULES,
    ):
        daily_profiles = KeyedTable(spark, f"{path}/days", "event_day", _DAILY_SCHEMA)
        super().__init__(spark, path, daily_profiles, key, columns, rules)
        self._times = [event_time, arrival_time]
        self._late_after_hours = late_after_hours

    def prepare(self, stream: DataFrame) -> DataFrame:
        event, arrival = resolve_fields(stream, self._times)
        event_day = days_to_date(as_number(event.value, event.data_type))
        late_threshold = make_dt_interval(hours=lit(self._late_after_hours))
        is_late = arrival.value - event.value > late_threshold
        with_event_time = stream.filter(event.value.isNotNull())
        return self._running_counts(
            with_event_time, {"event_day": event_day}, {"late": is_late}
        )

    def publish(self, batch: DataFrame, tag: str) -> None:
        updated_counts = materialize(batch, "changed-values")
        daily_profiles = self._advance(
            self.published.read(updated_counts.select("event_day").distinct()),
            updated_counts,
            ["event_day", *_COLUMN_KEYS],
            late_count="if(is_total, late, 0)",
            null_count="if(label IS NULL AND NOT is_total, cnt, 0)",
        )
        self.published.upsert(daily_profiles, tag)


class TopValuesJob(_ValueCountJob):
    """Incrementally maintains the result of `top_k_share`.

    Counts never decrease, so the new top k must come from the previous top k or updated values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        columns: Sequence[str],
        rules: ChartRules = DEFAULT_RULES,
    ):
        bars = CommitLog(spark, f"{path}/bars", _BARS_SCHEMA)
        super().__init__(spark, path, bars, key, columns, rules)

    def publish(self, batch: DataFrame, tag: str) -> None:
        label, cnt = col("label"), col("cnt")
        value_cols = ["column_name", "label", "cnt"]
        previous = self.result()
        candidates = [
            batch.filter(col("is_total") | is_non_blank(label)).select(value_cols),
            previous.filter("NOT is_other").select(value_cols),
            sum_counts(previous.select(value_cols).withColumn("label", lit(None))),
        ]
        counts = (
            union_all(candidates)
            .groupBy("column_name", "label")
            .agg(F.max(cnt).alias("cnt"))
        )
        # No count exceeds the total, so the total row ranks first, followed by the top values.
        charts = (
            top_n_per_group(
                counts,
                ["column_name"],
                [cnt.desc(), label],
                self._rules.top + 1,
                "rank",
            )
            .groupBy("column_name")
            .agg(
                collect_list_ordered(make_bar(label, {"cnt": cnt}), "rank").alias(
                    "ranked"
                )
            )
            .selectExpr(
                "column_name",
                "ranked[0].cnt AS total",
                "slice(ranked, 2, size(ranked)) AS bars",
            )
            .withColumn("bars", append_other_bar(col("bars"), {"cnt": col("total")}))
        )
        share = percent(cnt, col("total"))
        self.published.replace(one_row_per_bar(charts).withColumn("share", share), tag)
