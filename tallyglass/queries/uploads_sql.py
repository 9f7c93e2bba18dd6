"""DuckDB SQL equivalents of the `uploads` queries."""

from tallyglass.plans.upload_quality import SEPARATORS
from tallyglass.queries.sql_parts import (
    FIELD_PATTERN,
    PROFILE_COLUMNS,
    chart_bars,
    split_fields_sql,
    header_names,
    inferred_types,
    profile_sql,
    typed_cells,
    typed_columns,
)

_COLUMN_KEYS = "job_id, ordinal"

_PARSED_CTES = f"""
    records AS (
        SELECT *, regexp_full_match(record_text, '(?s){FIELD_PATTERN}(,{FIELD_PATTERN})*') AS sound,
               {split_fields_sql("record_text")} AS fields
        FROM (
            SELECT job_id, record_no, count(*) AS copies,
                   if(record_no = 0 AND starts_with(sent.record_text, chr(65279)),
                      sent.record_text[2:], sent.record_text) AS record_text
            FROM upload_records AS sent GROUP BY ALL
        )
    ),
    headers AS (
        SELECT job_id, record_text AS header_text, fields, len(fields)::INT AS width
        FROM records WHERE record_no = 0 AND sound AND record_text != ''
    ),
    data_rows AS (
        SELECT records.*, width FROM records JOIN headers USING (job_id)
        WHERE record_no > 0 AND sound AND record_text != ''
    ),
    texts AS (
        SELECT job_id, record_no, unnest(range(width))::INT AS ordinal,
               unnest(list_resize(fields, width)) AS cell
        FROM data_rows
    ),
    sizes AS (
        SELECT job_id, headers.width, count(record_no) AS row_total
        FROM headers LEFT JOIN data_rows USING (job_id) GROUP BY ALL
    ),
    named AS (FROM uploads JOIN headers USING (job_id) WHERE file_name != '')"""

_TYPED_CTES = f"""{_PARSED_CTES},
    names AS ({header_names("headers")}),
    typed AS ({typed_columns("names", "texts", _COLUMN_KEYS)})"""

_PROFILE_CTES = f"""{_TYPED_CTES},
    cells AS ({typed_cells("texts", "typed", _COLUMN_KEYS)}),
    profiles AS ({profile_sql("typed", "cells", _COLUMN_KEYS)})"""

UPLOAD_CELLS = f"WITH {_PARSED_CTES} SELECT * FROM texts"

INFERRED_TYPES = f"WITH {_TYPED_CTES} SELECT {_COLUMN_KEYS}, inferred_type, non_null_count FROM typed"

CLEAN_NAMES = (
    f"WITH {_TYPED_CTES} SELECT {_COLUMN_KEYS}, raw_name, clean_name FROM names"
)

UNIQUE_NAMES = f"""
    WITH {_TYPED_CTES} SELECT {_COLUMN_KEYS}, column_name, column_name != clean_name AS suffixed FROM names"""

UPLOAD_PROFILES = f"WITH {_PROFILE_CTES} SELECT {_COLUMN_KEYS}, column_name, {PROFILE_COLUMNS} FROM profiles"

UPLOAD_CHARTS = f"WITH {_PROFILE_CTES} SELECT * FROM ({chart_bars('profiles', 'cells', _COLUMN_KEYS)})"

UPLOAD_PREVIEWS = f"""
    WITH {_PROFILE_CTES}
    SELECT job_id, dense_rank() OVER (PARTITION BY job_id ORDER BY record_no) AS row_num,
           ordinal, coalesce(text, '') AS cell
    FROM cells QUALIFY row_num <= 100"""

JOB_OUTCOMES = f"""
    WITH {_PROFILE_CTES},
    bar_counts AS (
        SELECT job_id, count(*) AS bars
        FROM ({chart_bars("profiles", "cells", _COLUMN_KEYS)}) GROUP BY ALL
    )
    SELECT job_id, width IS NOT NULL AS success,
           CASE WHEN job_id NOT IN (SELECT job_id FROM upload_records) THEN 'no_records'
                WHEN width IS NULL THEN 'bad_header' END AS error,
           width AS column_count, row_total AS row_count,
           if(row_total > 100, 100, row_total)::INT AS preview_rows,
           if(width IS NULL, NULL, coalesce(bars, 0)) AS bar_count
    FROM uploads LEFT JOIN sizes USING (job_id) LEFT JOIN bar_counts USING (job_id)"""

FIRST_UPLOAD_TABLES = f"""
    WITH {_PARSED_CTES},
    kept AS (
        SELECT job_id, first_value(job_id) OVER (
                   PARTITION BY file_name ORDER BY uploaded_at, job_id) AS stored_job_id
        FROM named
    )
    SELECT uploads.job_id, file_name,
           CASE WHEN stored_job_id IS NULL THEN 'failed'
                WHEN stored_job_id = uploads.job_id THEN 'written' ELSE 'skipped' END AS action,
           stored_job_id, width AS stored_columns, row_total AS stored_rows
    FROM uploads
    LEFT JOIN kept ON kept.job_id = uploads.job_id
    LEFT JOIN sizes ON sizes.job_id = stored_job_id"""

LATEST_TABLES = f"""
    WITH {_PARSED_CTES}
    SELECT file_name, job_id, count(*) OVER (PARTITION BY file_name) AS upload_count,
           sizes.width AS stored_columns, row_total AS stored_rows,
           coalesce(empty_cells, 0) AS null_cells
    FROM named
    JOIN sizes USING (job_id)
    LEFT JOIN (SELECT job_id, count(*) - count(cell) AS empty_cells FROM texts GROUP BY ALL)
        USING (job_id)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, job_id DESC) = 1"""

RECORD_AUDIT = f"""
    WITH {_PARSED_CTES},
    judged AS (
        SELECT records.*, width, record_no > 0 AND sound AND record_text != '' AS is_data
        FROM records LEFT JOIN headers USING (job_id)
    )
    SELECT job_id, sum(copies)::BIGINT AS delivered, (sum(copies) - count(*))::BIGINT AS resent,
           max(record_no) + 1 - count(*) AS missing, width AS header_fields,
           count(*) FILTER (record_no > 0 AND record_text = '') AS empty_records,
           count(*) FILTER (record_no > 0 AND NOT sound) AS broken_records,
           count(*) FILTER (is_data) AS data_rows,
           if(width IS NULL, NULL, count(*) FILTER (is_data AND len(fields) < width)) AS short_rows,
           if(width IS NULL, NULL, count(*) FILTER (is_data AND len(fields) > width)) AS long_rows
    FROM judged GROUP BY job_id, width"""

TYPE_BLOCKERS = f"""
    WITH {_PARSED_CTES},
    looks AS (
        SELECT *, CASE WHEN inferred_type IN ('date', 'timestamp') THEN 'DATE'
                       WHEN inferred_type = 'boolean' THEN 'BOOLEAN'
                       WHEN inferred_type != 'string' THEN 'NUMBER' END AS look
        FROM texts JOIN ({inferred_types("texts", "cell")}) USING (cell)
    ),
    likely AS (
        SELECT {_COLUMN_KEYS}, look AS likely_type FROM looks GROUP BY {_COLUMN_KEYS}, look
        QUALIFY count(*) * 10 >= 9 * sum(count(*)) OVER (PARTITION BY {_COLUMN_KEYS})
    )
    SELECT {_COLUMN_KEYS}, cell, likely_type, count(*) AS cnt, min(record_no) AS first_record
    FROM looks JOIN likely USING ({_COLUMN_KEYS})
    WHERE likely_type IS NOT NULL AND look IS DISTINCT FROM likely_type
    GROUP BY ALL"""

LOSSY_TYPES = f"""
    WITH {_TYPED_CTES},
    judged AS (
        SELECT *, regexp_matches(cell, '^[+-]?0[0-9]') AS padded,
               inferred_type = 'double' AND length(
                   trim(translate(split_part(lower(cell), 'e', 1), '+-.', ''), '0')
               ) > 15 AS overlong
        FROM texts JOIN typed USING ({_COLUMN_KEYS}) WHERE data_type = 'NUMBER'
    )
    SELECT {_COLUMN_KEYS}, inferred_type, count(*) FILTER (padded) AS padded_cells,
           count(*) FILTER (overlong) AS overlong_cells, min(record_no) AS first_record
    FROM judged WHERE padded OR overlong GROUP BY ALL"""

DUPLICATE_ROWS = f"""
    WITH {_PARSED_CTES},
    unmarked AS (
        SELECT *, if(starts_with(record_text, chr(65279)), record_text[2:], record_text) AS rest
        FROM data_rows
    ),
    parsed AS (
        SELECT job_id, record_no, list_resize(fields, width) AS cells,
               list_resize({split_fields_sql("rest")}, width) AS as_header
        FROM unmarked
    )
    SELECT job_id, count(record_no) AS data_rows, count(DISTINCT cells) AS distinct_rows,
           count(repeat_no) AS header_repeats, min(repeat_no) AS first_header_repeat
    FROM (
        SELECT *, if(as_header IS NOT DISTINCT FROM fields, record_no, NULL) AS repeat_no
        FROM headers LEFT JOIN parsed USING (job_id)
    )
    GROUP BY job_id"""

STORED_PAGES = f"""
    WITH {_PROFILE_CTES},
    kept AS (
        SELECT file_name, job_id FROM named
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at, job_id) = 1
    ),
    placed AS (
        SELECT {_COLUMN_KEYS}, text,
               dense_rank() OVER (PARTITION BY job_id ORDER BY record_no) - 1 AS at_row
        FROM cells
    )
    SELECT file_name, job_id, at_row // 100 AS page, at_row % 100 + 1 AS row_num, ordinal,
           column_name, coalesce(text, '') AS cell
    FROM kept JOIN placed USING (job_id) JOIN names USING ({_COLUMN_KEYS})"""


def _field_count_sql(priority: int, separator: str) -> str:
    """Build SQL that counts each record's fields after swapping `separator` with the comma."""
    return f"""
        SELECT job_id, record_no, {priority} AS place, '{separator}' AS separator,
               len({split_fields_sql("swapped")})::INT AS column_count
        FROM (
            SELECT *, translate(record_text, ',{separator}', '{separator},') AS swapped FROM records
        )
        WHERE regexp_full_match(swapped, '(?s){FIELD_PATTERN}(,{FIELD_PATTERN})*')"""


LIKELY_SEPARATORS = f"""
    WITH {_PARSED_CTES},
    splits AS ({" UNION ALL ".join(_field_count_sql(*candidate) for candidate in enumerate(SEPARATORS))})
    SELECT job_id, separator, column_count, count(later.record_no) AS matching_rows
    FROM (FROM splits WHERE record_no = 0 AND column_count > 1)
    LEFT JOIN (FROM splits WHERE record_no > 0) AS later
        USING (job_id, place, separator, column_count)
    GROUP BY job_id, place, separator, column_count
    QUALIFY row_number() OVER (
        PARTITION BY job_id ORDER BY matching_rows DESC, column_count DESC, place) = 1"""

SCHEMA_CHANGES = f"""
    WITH {_TYPED_CTES},
    pairs AS (
        SELECT job_id, file_name, lag(job_id) OVER (
                   PARTITION BY file_name ORDER BY uploaded_at, job_id) AS previous_job_id
        FROM named QUALIFY previous_job_id IS NOT NULL
    ),
    sides AS (
        SELECT pairs.*, lower(column_name) AS column_name, NULL AS was, inferred_type AS became
        FROM pairs JOIN typed ON typed.job_id = pairs.job_id
        UNION ALL
        SELECT pairs.*, lower(column_name), inferred_type, NULL
        FROM pairs JOIN typed ON typed.job_id = previous_job_id
    )
    SELECT job_id, column_name, file_name, previous_job_id,
           CASE WHEN max(was) IS NULL THEN 'added' WHEN max(became) IS NULL THEN 'removed'
                ELSE 'retyped' END AS change,
           max(was) AS old_type, max(became) AS new_type
    FROM sides GROUP BY job_id, column_name, file_name, previous_job_id
    HAVING max(was) IS DISTINCT FROM max(became)"""

STALE_TABLES = f"""
    WITH {_PARSED_CTES},
    pairs AS (
        SELECT job_id, file_name, first_value(job_id) OVER by_age AS stored_job_id,
               header_text = first_value(header_text) OVER by_age AS same_header
        FROM named
        WINDOW by_age AS (PARTITION BY file_name ORDER BY uploaded_at, job_id)
        QUALIFY stored_job_id != job_id
    ),
    balances AS (
        SELECT job_id, record_text, sum(side) AS balance
        FROM (
            SELECT job_id, record_text, 1 AS side FROM data_rows
            UNION ALL
            SELECT pairs.job_id, record_text, -1
            FROM pairs JOIN data_rows ON data_rows.job_id = stored_job_id
        )
        GROUP BY ALL
    )
    SELECT *, NOT same_header OR rows_added + rows_removed > 0 AS stale
    FROM (
        SELECT pairs.*, sum(greatest(balance, 0))::BIGINT AS rows_added,
               sum(greatest(-balance, 0))::BIGINT AS rows_removed
        FROM pairs LEFT JOIN balances USING (job_id) GROUP BY ALL
    )"""

_FILE_COLUMN_KEYS = "file_name, column_name"

PROFILES_BY_FILE_NAME = f"""
    WITH {_PARSED_CTES},
    members AS (
        SELECT job_id, ordinal, file_name, lower(column_name) AS column_name
        FROM ({header_names("headers")}) JOIN named USING (job_id)
    ),
    stacked_columns AS (SELECT {_FILE_COLUMN_KEYS}, count(*) AS upload_count FROM members GROUP BY ALL),
    stacked AS (
        SELECT {_FILE_COLUMN_KEYS}, cell
        FROM (SELECT job_id, record_no, file_name FROM data_rows JOIN named USING (job_id))
        JOIN stacked_columns USING (file_name)
        LEFT JOIN (FROM texts JOIN members USING ({_COLUMN_KEYS}))
            USING (job_id, record_no, {_FILE_COLUMN_KEYS})
    ),
    typed AS ({typed_columns("stacked_columns", "stacked", _FILE_COLUMN_KEYS)}),
    cells AS ({typed_cells("stacked", "typed", _FILE_COLUMN_KEYS)})
    SELECT {_FILE_COLUMN_KEYS}, upload_count, {PROFILE_COLUMNS}
    FROM ({profile_sql("typed", "cells", _FILE_COLUMN_KEYS)})"""
