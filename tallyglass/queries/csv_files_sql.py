"""DuckDB reference SQL for the `csv_files` queries."""

from tallyglass.queries.csv_files import GRADE_SCHEMA, TICKET_COLUMNS
from tallyglass.queries.sql_parts import (
    FIELD_PATTERN,
    PROFILE_COLUMNS,
    chart_bars,
    split_fields_sql,
    header_names,
    profile_sql,
    typed_cells,
    typed_columns,
)

# Maps each declared type to its validation regex and DuckDB type name.
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CAST_RULES = {
    "bigint": ("[+-]?[0-9]+", "BIGINT"),
    "int": ("[+-]?[0-9]+", "INT"),
    "double": (
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Inf(inity)?",
        "DOUBLE",
    ),
    "boolean": ("(?i)true|false", "BOOLEAN"),
    "date": (_DATE_PATTERN, "DATE"),
    "timestamp_ntz": (
        f"{_DATE_PATTERN} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
        "TIMESTAMP",
    ),
    "string": ("(?s).*", "VARCHAR"),
}


def _cast_field_sql(position: int, type_name: str) -> str:
    pattern, duckdb_type = _CAST_RULES[type_name]
    cell = f"fields[{position}]"
    return f"try_cast(if(regexp_full_match({cell}, '{pattern}'), {cell}, NULL) AS {duckdb_type})"


_FIELD_POSITIONS = list(enumerate(GRADE_SCHEMA.names, start=1))

_PARSED_CTES = rf"""
    files AS (
        SELECT file_id, list_filter(
                   regexp_extract_all(
                       if(starts_with(csv_text, chr(65279)), csv_text[2:], csv_text) || chr(10),
                       '(?s)({FIELD_PATTERN}(?:,{FIELD_PATTERN})*)\r?\n', 1),
                   lambda record: record != '') AS found
        FROM grade_files
    ),
    records AS (
        SELECT file_id, row_num, {split_fields_sql("record_text")} AS fields
        FROM (
            SELECT file_id, generate_subscripts(found, 1) - 1 AS row_num,
                   unnest(found) AS record_text
            FROM files
        )
    ),
    data_rows AS (FROM records WHERE row_num > 0)"""

# CTEs that build the charts for one CSV table from its `names` and `texts` relations.
_CHART_CTES = f"""
    typed AS ({typed_columns("names", "texts", "ordinal")}),
    cells AS ({typed_cells("texts", "typed", "ordinal")}),
    profiles AS ({profile_sql("typed", "cells", "ordinal")}),
    bars AS ({chart_bars("profiles", "cells", "ordinal")})"""
_CHART_SELECT = f"""
    SELECT ordinal, column_name, {PROFILE_COLUMNS}, position, label, cnt, is_other
    FROM profiles LEFT JOIN bars USING (ordinal)"""

_PROFILE_CTES = f"""{_PARSED_CTES},
    header AS (SELECT 0 AS job_id, fields FROM records ORDER BY file_id, row_num LIMIT 1),
    names AS ({header_names("header")}),
    texts AS (
        SELECT file_id, row_num, ordinal, fields[ordinal + 1] AS cell
        FROM (
            SELECT *, unnest(range((SELECT count(*) FROM names)))::INT AS ordinal FROM data_rows
        )
    ),
    {_CHART_CTES},
    shown AS (
        SELECT file_id, row_num, list(coalesce(text, '') ORDER BY ordinal) AS fields
        FROM cells GROUP BY file_id, row_num
    )"""

_NAMED_FIELDS = ", ".join(
    f"fields[{position}] AS {name}" for position, name in _FIELD_POSITIONS
)
_TYPED_FIELDS = ", ".join(
    f"{_cast_field_sql(position, GRADE_SCHEMA[name].dataType.simpleString())} AS {name}"
    for position, name in _FIELD_POSITIONS
)
_CAST_FAILURE_CASES = " ".join(
    f"WHEN fields[{position}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for position, name in _FIELD_POSITIONS
)

RESULT_RECORDS = (
    f"WITH {_PARSED_CTES} SELECT file_id, row_num, {_NAMED_FIELDS} FROM data_rows"
)

CHECKED_RESULTS = f"""
    WITH {_PARSED_CTES},
    converted AS (SELECT *, {_TYPED_FIELDS} FROM data_rows)
    SELECT file_id, row_num,
           CASE WHEN len(fields) < {len(_FIELD_POSITIONS)} THEN 'short'
                WHEN len(fields) > {len(_FIELD_POSITIONS)} THEN 'long'
                WHEN bad_column IS NOT NULL THEN 'bad_value' END AS problem,
           bad_column, {", ".join(GRADE_SCHEMA.names)}
    FROM (SELECT *, CASE {_CAST_FAILURE_CASES} END AS bad_column FROM converted)"""

TYPED_RESULTS_AS_TEXT = f"WITH {_PROFILE_CTES} SELECT {_NAMED_FIELDS} FROM shown"

RESULT_CHARTS = f"WITH {_PROFILE_CTES} {_CHART_SELECT}"

REPORT_ELEMENTS = f"""
    WITH {_PROFILE_CTES},
    charts AS (
        SELECT ordinal,
               list({{'label': label, 'cnt': cnt, 'isOther': is_other}} ORDER BY position) AS chart
        FROM bars GROUP BY ordinal
    )
    SELECT 'graphs' AS section, ordinal AS position,
           to_json({{'columnName': column_name, 'distinctCount': distinct_count,
                    'dataType': data_type, 'graphType': graph_type, 'rowSize': row_count,
                    'graphData': chart}})::VARCHAR AS element
    FROM profiles LEFT JOIN charts USING (ordinal)
    UNION ALL
    SELECT 'data', (row_number() OVER (ORDER BY file_id, row_num) - 1)::INT AS position,
           to_json(fields)::VARCHAR
    FROM shown QUALIFY position < 100"""

_TICKET_FIELDS = ", ".join(
    f"fields[{position}] AS {name}"
    for position, name in enumerate(TICKET_COLUMNS, start=1)
)

TICKET_RECORDS = f"""
    WITH counted AS (
        SELECT *, length(line_text) - length(replace(line_text, '"', '')) AS quotes
        FROM export_lines
    ),
    marked AS (
        SELECT *, (sum(quotes) OVER (ORDER BY line_no) - quotes) % 2 = 0 AS starts FROM counted
    ),
    records AS (
        SELECT first_line, count(*) AS line_count,
               string_agg(line_text, chr(10) ORDER BY line_no) AS record_text
        FROM (
            SELECT *, max(if(starts, line_no, NULL)) OVER (ORDER BY line_no) AS first_line
            FROM marked
        )
        GROUP BY first_line
    )
    SELECT row_num, first_line, line_count, {_TICKET_FIELDS}
    FROM (
        SELECT *, row_number() OVER (ORDER BY first_line) - 1 AS row_num,
               list_transform(
                   regexp_extract_all(',' || record_text, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1),
                   lambda field: nullif(
                       if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
               ) AS fields
        FROM records WHERE record_text != ''
    )
    WHERE row_num > 0"""

TICKET_CHARTS = f"""
    WITH names AS (
        SELECT unnest(range({len(TICKET_COLUMNS)}))::INT AS ordinal,
               unnest({TICKET_COLUMNS}) AS column_name
    ),
    texts AS (
        SELECT unnest(range({len(TICKET_COLUMNS)}))::INT AS ordinal,
               unnest([{", ".join(TICKET_COLUMNS)}]) AS cell
        FROM ({TICKET_RECORDS})
    ),
    {_CHART_CTES} {_CHART_SELECT}"""
