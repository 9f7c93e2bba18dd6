"""Incrementally maintain an exact table profile without rereading earlier loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyglass.operators.charts import PROFILE_SCHEMA, build_charts, summarize
from tallyglass.operators.columns import resolve_fields, column_name
from tallyglass.operators.placement import SaltedPartitioning, sum_counts
from tallyglass.operators.tally import count_table_values
from tallyglass.rules import DEFAULT_RULES, ChartRules
from tallyglass.sources.commits import Commit, CommitLog

_STATE_SCHEMA = """
    ordinal int, column_name string, data_type string, label string, number double, cnt bigint
"""
_TAG_PREFIX = "load-"


class IncrementalProfile:
    """Stores cumulative value counts and a profile snapshot for each load.

    Each load's value counts are merged into the stored state. All loads must have the same columns.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: ChartRules = DEFAULT_RULES
    ):
        self._tally = CommitLog(spark, f"{path}/tally", _STATE_SCHEMA)
        self._profiles = CommitLog(
            spark, f"{path}/profiles", f"load_no int, {PROFILE_SCHEMA}"
        )
        self._rules = rules

    def merge(self, load_no: int, df: DataFrame) -> None:
        """Merge a load into the state. Idempotent per `load_no`, even after an interrupted run."""
        self._publish()
        load_counts = count_table_values(
            df, resolve_fields(df, None), rules=self._rules
        )
        merged = sum_counts(
            load_counts.select("*", column_name(df)).unionByName(self._tally.read())
        )
        self._tally.replace(merged, f"{_TAG_PREFIX}{load_no}")
        self._publish()

    def current(self) -> DataFrame:
        """Return the profile as of the latest load."""
        latest_load_nos = map(_parse_load_number, self._tally.live_commits())
        return (
            self.history().filter(col("load_no").isin(*latest_load_nos)).drop("load_no")
        )

    def history(self) -> DataFrame:
        """Return all profile snapshots, keyed by `load_no`."""
        return self._profiles.read()

    def charts(self) -> DataFrame:
        """Return the `chart_columns` result for all loaded rows, using only the stored counts."""
        partitioning = SaltedPartitioning(self.current().count(), stages_rows=False)
        return build_charts(self._tally.read(), ["ordinal"], partitioning, self._rules)

    def _publish(self) -> None:
        """Write a profile snapshot for the current state if one does not exist yet."""
        for commit in self._tally.live_commits():
            if not self._profiles.has(commit.tag):
                self._profiles.add(self._profile_after(commit), commit.tag)
                self._profiles.merge_recent()

    def _profile_after(self, commit: Commit) -> DataFrame:
        profile = summarize(
            self._tally.read([commit]), ["ordinal", "column_name"], self._rules
        )
        return profile.withColumn("load_no", lit(_parse_load_number(commit)))


def _parse_load_number(commit: Commit) -> int:
    return int(commit.tag.removeprefix(_TAG_PREFIX))
