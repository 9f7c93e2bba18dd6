"""DuckDB SQL equivalents of the final results of the `streams` queries."""

from tallyglass.queries.csv_files import GRADE_SCHEMA
from tallyglass.queries.csv_files_sql import CHECKED_RESULTS
from tallyglass.queries.frequencies import SIGNUP_TEXT_COLUMNS
from tallyglass.queries.profiles_sql import profile_ctes
from tallyglass.queries.sql_parts import (
    DISTINCT_LABEL_COUNT,
    GRAPH_TYPE,
    SHARE_EXPR,
    histogram_sql,
    unpivot_sql,
    top_bars,
)

_FEED_CTE = "feed AS (SELECT DISTINCT * FROM signups)"
_NULL_COUNT_EXPR = " + ".join(f"({name} IS NULL)::INT" for name in GRADE_SCHEMA.names)
_EVENT_TIME_EXPRS = """signed_up_at::DATE AS event_day,
            received_at > signed_up_at + INTERVAL 24 HOUR AS is_late"""


def _feed_histogram(column: str) -> str:
    return f"""
        WITH {_FEED_CTE}, cells AS ({unpivot_sql("signups", [column], source="feed")})
        SELECT position, label, cnt FROM ({histogram_sql("cells", "column_name")})"""


INGESTED_FILES = f"""
    SELECT file_id, count(*) AS row_count, sum({_NULL_COUNT_EXPR})::BIGINT AS null_cells,
           min(exam_date) AS first_exam, max(exam_date) AS last_exam,
           sum(points)::BIGINT AS points_total
    FROM ({CHECKED_RESULTS}) GROUP BY file_id"""

UPLOAD_PROGRESS = """
    SELECT job_id, count(*) AS record_count, max(record_no) AS last_record,
           max(sent_at) AS last_sent_at, min(place) FILTER (place != record_no) AS first_missing,
           bool_and(place = record_no) AS gapless
    FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY record_no) - 1 AS place
        FROM (SELECT DISTINCT job_id, record_no, sent_at FROM upload_records)
    )
    GROUP BY job_id"""

FEED_PROFILE = (
    f"WITH {_FEED_CTE}, {profile_ctes('signups', 'feed')} SELECT * FROM profiles"
)

FEED_SHARES = f"""
    WITH {_FEED_CTE}, cells AS ({unpivot_sql("signups", ["channel", "town"], source="feed")})
    SELECT * EXCLUDE (total), {SHARE_EXPR} AS share FROM ({top_bars("cells", "column_name")})"""

FEED_AMOUNT_HISTOGRAM = _feed_histogram("amount")

FEED_DAY_HISTOGRAM = _feed_histogram("signed_up_at")

DAILY_PROFILES = f"""
    WITH {_FEED_CTE}
    SELECT * EXCLUDE (data_type), {GRAPH_TYPE} AS graph_type
    FROM (
        SELECT event_day, column_name, data_type, count(*) AS row_count,
               count(*) FILTER (is_late) AS late_count, count(*) - count(label) AS null_count,
               {DISTINCT_LABEL_COUNT} AS distinct_count
        FROM ({unpivot_sql("signups", SIGNUP_TEXT_COLUMNS, _EVENT_TIME_EXPRS, "feed")})
        WHERE event_day IS NOT NULL GROUP BY ALL
    )"""
