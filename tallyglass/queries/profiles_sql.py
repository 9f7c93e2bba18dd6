"""DuckDB reference SQL for the queries in `profiles`."""

from tallyglass.queries.profiles import CATALOG_TABLES, ROW_COUNT_TABLES, KEY_CANDIDATES
from tallyglass.queries.sql_parts import (
    COLUMN_TYPES,
    DISTINCT_LABEL_COUNT,
    GRAPH_TYPE,
    NARROW_CLASSES,
    PROFILE_COLUMNS,
    WIDE_CLASSES,
    chart_bars,
    profile_sql,
    unpivot_sql,
    table_columns,
    top_values,
)


def profile_ctes(
    table: str, source: str = "", classes: dict[str, str] = WIDE_CLASSES
) -> str:
    """Build the `cells`, `declared` and `profiles` CTEs for a table."""
    return f"""
        cells AS ({unpivot_sql(table, source=source)}),
        declared AS ({table_columns(table, classes)}),
        profiles AS (
            SELECT ordinal, column_name, {PROFILE_COLUMNS}
            FROM ({profile_sql("declared", "cells", "column_name")})
        )"""


ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows"""
    for table in ROW_COUNT_TABLES
)

SIGNUP_DISTINCT_COUNTS = f"""
    WITH {profile_ctes("signups")}
    SELECT ordinal, column_name, distinct_count,
           ordinal IN (SELECT ordinal FROM cells WHERE label IS NULL) AS has_null
    FROM profiles"""

GRADE_PROFILE = f"WITH {profile_ctes('grades')} SELECT * FROM profiles"

GRADE_CHARTS = f"""
    WITH {profile_ctes("grades")}
    SELECT * FROM ({chart_bars("profiles", "cells", "column_name")})"""

NARROW_GRADE_PROFILE = f"""
    WITH {profile_ctes("grades", classes=NARROW_CLASSES)}
    SELECT profiles.*, label AS top_label, cnt AS top_cnt
    FROM profiles
    LEFT JOIN ({top_values("cells", "column_name")}) AS top
        ON top.column_name = profiles.column_name AND position = 0 AND graph_type = 'TOP4'"""

ANSWER_CHARTS = f"""
    WITH {profile_ctes("survey_answers")}
    SELECT * FROM profiles
    LEFT JOIN ({chart_bars("profiles", "cells", "ordinal")}) USING (ordinal)"""

_SCHOOL_PROFILE_COLUMNS = [
    name for name in COLUMN_TYPES["grades"] if name != "school_id"
]

PROFILES_BY_SCHOOL = f"""
    SELECT school_id, ordinal, column_name, data_type, {GRAPH_TYPE} AS graph_type,
           row_count, distinct_count
    FROM (
        SELECT school_id, ordinal, column_name, data_type, count(*) AS row_count,
               {DISTINCT_LABEL_COUNT} AS distinct_count
        FROM ({unpivot_sql("grades", _SCHOOL_PROFILE_COLUMNS, "school_id")}) GROUP BY ALL
    )"""

CATALOG_ENTRIES = " UNION ALL ".join(
    f"(WITH {profile_ctes(table)} SELECT '{table}' AS table_name, * FROM profiles)"
    for table in CATALOG_TABLES
)

PROFILES_AFTER_LOADS = " UNION ALL ".join(
    f"""(WITH so_far AS (FROM signups WHERE {predicate}), {profile_ctes("signups", "so_far")}
         SELECT {load_no} AS load_no, * FROM profiles)"""
    for load_no, predicate in enumerate(
        ("received_at < '2024-03-01'", "received_at < '2024-05-01'", "true"), start=1
    )
)

GRADE_COMPLETENESS = f"""
    WITH {profile_ctes("grades")}
    SELECT *, row_count - null_count - blank_count - non_finite_count AS usable_count
    FROM (
        SELECT ordinal, column_name, row_count, row_count - count(label) AS null_count,
               count(*) FILTER (replace(label, ' ', '') = '') AS blank_count,
               count(*) FILTER (NOT isfinite(number)) AS non_finite_count
        FROM profiles LEFT JOIN cells USING (ordinal, column_name)
        GROUP BY ordinal, column_name, row_count
    )"""

NEAR_UNIQUE_DUPLICATES = f"""
    WITH {profile_ctes("signups")}
    SELECT column_name, coalesce(cells.label, '') AS label, cells.label IS NULL AS is_null,
           count(*) AS cnt
    FROM cells JOIN profiles USING (column_name)
    WHERE distinct_count * 10 >= row_count * 9
    GROUP BY ALL HAVING count(*) > 1"""

_KEY_COLUMN_EXPRS = ", ".join(
    f"if(grouping({name}) = 0, '{name}', NULL)" for name in KEY_CANDIDATES
)

NEAR_KEYS = f"""
    WITH near_keys AS (
        SELECT column_names, string_split(column_names, ',') AS members,
               (SELECT count(*) FROM grades) AS row_count, count(*) AS distinct_count
        FROM (
            SELECT concat_ws(',', {_KEY_COLUMN_EXPRS}) AS column_names
            FROM grades GROUP BY CUBE ({", ".join(KEY_CANDIDATES)})
        )
        WHERE column_names != ''
        GROUP BY column_names HAVING count(*) * 100 >= (SELECT count(*) FROM grades) * 99
    )
    SELECT column_names, len(members)::INT AS column_count, row_count, distinct_count,
           distinct_count = row_count AS is_unique
    FROM near_keys AS whole
    WHERE NOT EXISTS (
        FROM near_keys AS smaller
        WHERE len(smaller.members) < len(whole.members)
          AND list_has_all(whole.members, smaller.members)
    )"""
