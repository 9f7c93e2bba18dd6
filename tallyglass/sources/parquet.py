"""Read, query and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.filesystem import SUCCESS_MARKER, SUCCESS_MARKER_OPTIONS, Folder

# Behavior when the target table already exists: fail, skip the write or overwrite the table.
WRITE_MODES = ("errorifexists", "ignore", "overwrite")

WRITTEN = "written"
SKIPPED = "skipped"
REPLACED = "replaced"

# This library's marker or Spark's in the target indicates an in-progress or interrupted write.
_WRITING_MARKER = "_writing"
_INCOMPLETE_MARKERS = {_WRITING_MARKER, "_temporary"}
_DATA_FILE_PREFIX = "part-"
_HIDDEN_PREFIXES = ("_", ".")


class TableExistsError(FileExistsError):
    """Raised when a write is rejected because the target path already contains data."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from a directory containing one `<name>.parquet` per table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def query_table(spark: SparkSession, path: str, sql: str) -> DataFrame:
    """Run `sql` against the table at `path`, referenced in the query as `{table}`.

    No fixed view name is registered, so jobs sharing a session never see each other's tables.
    """
    return spark.sql(sql, table=spark.read.parquet(path))


def plan_write(spark: SparkSession, path: str, mode: str) -> str:
    """Return the outcome `write_table` would have, so a job can skip or fail before reading."""
    if mode not in WRITE_MODES:
        raise ValueError(f"the write mode must be one of {WRITE_MODES}, not {mode!r}")
    names = Folder(spark, path).names()
    if SUCCESS_MARKER not in names:
        if not all(
            name.startswith((_DATA_FILE_PREFIX, *_HIDDEN_PREFIXES)) for name in names
        ):
            raise TableExistsError(
                f"{path} holds other files than a table's; no mode replaces them"
            )
        if _INCOMPLETE_MARKERS.intersection(names) or all(
            name.startswith(_HIDDEN_PREFIXES) for name in names
        ):
            return WRITTEN
    if mode == "errorifexists":
        raise TableExistsError(f"{path} already holds a table")
    return REPLACED if mode == "overwrite" else SKIPPED


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write `df` as unpartitioned Parquet and return `written`, `skipped` or `replaced`.

    Partial output from an interrupted write does not count as an existing table, whereas Spark's
    own save modes would skip the write on every retry. A table is replaced only after the new one
    is fully staged. Nothing is deleted: the previous contents of `path` are moved to a hidden
    sibling directory, `_<name>.replaced-<id>`.

    Raises:
        TableExistsError: The contents of `path` conflict with `mode`. Nothing was modified.
    """
    outcome = plan_write(df.sparkSession, path, mode)
    if outcome == SKIPPED:
        return outcome
    target = Folder(df.sparkSession, path)
    if outcome == WRITTEN and not _INCOMPLETE_MARKERS.intersection(target.names()):
        _write_with_marker(df, path)
        return outcome
    staging_dir = target.sibling("staged")
    _write_with_marker(df, staging_dir.path)
    target.move_to(target.sibling(REPLACED))
    staging_dir.move_to(target)
    return outcome


def store_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write `df` with `write_table` and read back the stored table."""
    spark = df.sparkSession
    if write_table(df, path, mode) == SKIPPED:
        return spark.read.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_by_key(
    df: DataFrame, path: str, key: str, mode: str = "errorifexists"
) -> DataFrame:
    """Like `store_table`, but sort each file by `key` so lookups can skip most Parquet pages."""
    return store_table(df.sortWithinPartitions(key), path, mode)


def _write_with_marker(df: DataFrame, path: str) -> None:
    marker = Folder(df.sparkSession, f"{path}/{_WRITING_MARKER}")
    marker.create()
    df.write.options(**SUCCESS_MARKER_OPTIONS).mode("append").parquet(path)
    marker.remove()
