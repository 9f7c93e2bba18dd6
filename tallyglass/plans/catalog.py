"""A catalog of column profiles across multiple tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyglass.operators.charts import PROFILE_SCHEMA
from tallyglass.operators.columns import union_all
from tallyglass.operators.profile import profile_columns
from tallyglass.rules import DEFAULT_RULES, ChartRules
from tallyglass.sources.commits import KeyedTable


class ProfileCatalog:
    """A persistent catalog with one row per table and column, refreshed per table."""

    def __init__(
        self, spark: SparkSession, path: str, rules: ChartRules = DEFAULT_RULES
    ):
        schema = f"table_name string, {PROFILE_SCHEMA}"
        self._entries = KeyedTable(spark, path, "table_name", schema)
        self._rules = rules

    def refresh(self, tables: Mapping[str, DataFrame]) -> None:
        """Profile `tables` in one job and upsert by table name, leaving other entries unchanged."""
        if not tables:
            return
        profiles = (
            profile_columns(table, rules=self._rules).withColumn(
                "table_name", lit(name)
            )
            for name, table in tables.items()
        )
        self._entries.upsert(union_all(profiles))

    def entries(self) -> DataFrame:
        return self._entries.read()
