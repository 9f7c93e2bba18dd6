"""DuckDB reference SQL for the queries in `frequencies`."""

from tallyglass.queries.frequencies import (
    GRADE_FREQUENCY_COLUMNS,
    GRADE_TEXT_COLUMNS,
    SIGNUP_TEXT_COLUMNS,
)
from tallyglass.queries.sql_parts import (
    COLUMN_TYPES,
    DISTINCT_LABEL_COUNT,
    SHARE_EXPR,
    unpivot_sql,
    top_bars,
    top_values,
    value_counts,
)

_SURVEY_TEXT_COLUMNS = [
    name
    for name, column_type in COLUMN_TYPES["survey_answers"].items()
    if column_type == "string"
]

GRADE_VALUE_COUNTS = f"""
    WITH cells AS ({unpivot_sql("grades", GRADE_FREQUENCY_COLUMNS)})
    {value_counts("cells", "column_name")}"""

TOP_SIGNUP_VALUES = f"""
    WITH cells AS ({unpivot_sql("signups", SIGNUP_TEXT_COLUMNS)})
    {top_values("cells", "column_name")}"""

TOP_GRADE_TEXTS = f"""
    WITH cells AS ({unpivot_sql("grades", GRADE_TEXT_COLUMNS)}),
    declared AS (SELECT unnest({GRADE_TEXT_COLUMNS}) AS column_name)
    SELECT * EXCLUDE (total) FROM ({top_bars("cells", "column_name", "declared")})"""

ANSWER_SHARES = f"""
    WITH cells AS ({unpivot_sql("survey_answers", _SURVEY_TEXT_COLUMNS)}),
    declared AS (SELECT unnest({_SURVEY_TEXT_COLUMNS}) AS column_name)
    SELECT * EXCLUDE (total), {SHARE_EXPR} AS share
    FROM ({top_bars("cells", "column_name", "declared")})"""

CLUB_SHARES_BY_SCHOOL = f"""
    WITH cells AS ({unpivot_sql("grades", ["club"], "school_id")})
    SELECT * EXCLUDE (total), {SHARE_EXPR} AS share FROM ({top_bars("cells", "school_id")})"""

TOP_NESTED_VALUES = f"""
    WITH cells AS (
        SELECT 'tags' AS column_name,
               '[' || if(len(tags) = 0, '', array_to_string(
                   list_transform(tags, lambda tag: coalesce(tag, 'null')), ', ')) || ']' AS label
        FROM survey_answers
        UNION ALL
        SELECT 'device',
               if(device IS NULL, NULL, '{{' || coalesce(device.kind, 'null') || ', '
                                        || coalesce(device.major::VARCHAR, 'null') || '}}')
        FROM survey_answers
    ),
    declared AS (SELECT unnest(['tags', 'device']) AS column_name)
    SELECT column_name, coalesce(forms, 0) AS distinct_count, position, label, cnt, is_other
    FROM ({top_bars("cells", "column_name", "declared")})
    LEFT JOIN (SELECT column_name, {DISTINCT_LABEL_COUNT} AS forms FROM cells GROUP BY ALL)
        USING (column_name)"""
