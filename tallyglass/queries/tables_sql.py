"""DuckDB SQL equivalents of the `tables` queries."""

from tallyglass.queries.sql_parts import COLUMN_TYPES, text_sql

_GRADE_TEXT_EXPRS = ", ".join(
    f"coalesce({text_sql(f'grades.{name}', column_type)}, '') AS {name}"
    for name, column_type in COLUMN_TYPES["grades"].items()
)

WRITE_MODE_OUTCOMES = """
    SELECT write_mode, attempt, outcome, count(signup_id) AS stored_rows,
           min(signup_id) AS min_id, max(signup_id) AS max_id
    FROM (
        VALUES ('errorifexists', 1, 'written'), ('errorifexists', 2, 'refused'),
               ('ignore', 1, 'written'), ('ignore', 2, 'skipped'),
               ('overwrite', 1, 'written'), ('overwrite', 2, 'replaced')
    ) AS attempts(write_mode, attempt, outcome)
    LEFT JOIN signups ON (received_at >= TIMESTAMP '2024-04-01') = (outcome = 'replaced')
    GROUP BY ALL"""

SELECTED_GRADE_COLUMNS = """
    SELECT result_id, barcode, passed, score, fee_balance, exam_date, graded_at, remark, legacy_code
    FROM grades"""

NON_BLANK_REMARKS = (
    "SELECT result_id, remark FROM grades WHERE replace(remark, ' ', '') != ''"
)

GRADES_AS_TEXT = f"SELECT {_GRADE_TEXT_EXPRS} FROM grades"

THIRD_PAGE = f"""
    SELECT row_number() OVER (ORDER BY grades.result_id) - 200 AS row_num, {_GRADE_TEXT_EXPRS}
    FROM grades QUALIFY row_num BETWEEN 1 AND 100"""

PAGE_POSITIONS = """
    SELECT result_id, place // 100 AS page, place % 100 + 1 AS row_num
    FROM (
        SELECT result_id, row_number() OVER (ORDER BY exam_date NULLS FIRST, result_id) - 1 AS place
        FROM grades
    )"""
