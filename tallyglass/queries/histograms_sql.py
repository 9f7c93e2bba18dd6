"""DuckDB reference SQL for the queries in `histograms`."""

from tallyglass.queries.histograms import GRADE_MEASURE_COLUMNS, SIGNUP_DATE_COLUMNS
from tallyglass.queries.sql_parts import (
    assign_bins_sql,
    epoch_day_to_date_sql,
    histogram_sql,
    unpivot_sql,
    top_bars,
)

_NUMBER_RANGE_COLUMNS = ["grade_level", "cnt", *GRADE_MEASURE_COLUMNS]
_DATE_RANGE_COLUMNS = ["received_at", *SIGNUP_DATE_COLUMNS]

NUMBER_RANGES = f"""
    WITH cells AS ({unpivot_sql("grades", _NUMBER_RANGE_COLUMNS)})
    SELECT column_name, count(number) AS finite_count,
           if(min_value = 0, 0, min_value) AS min_value,
           if(max_value = 0, 0, max_value) AS max_value,
           if(lo = 0, 0, lo) AS lo, if(hi = 0, 0, hi) AS hi, width
    FROM (SELECT unnest({_NUMBER_RANGE_COLUMNS}) AS column_name)
    LEFT JOIN ({assign_bins_sql("cells", "column_name")}) USING (column_name)
    GROUP BY ALL"""

DATE_RANGES = f"""
    WITH cells AS ({unpivot_sql("signups", _DATE_RANGE_COLUMNS)})
    SELECT DISTINCT column_name, {epoch_day_to_date_sql("lo")} AS first_date, {epoch_day_to_date_sql("hi")} AS last_date,
           (hi - lo)::INT AS span_days, width::INT AS width_days, last_bin + 1 AS bin_count
    FROM (SELECT unnest({_DATE_RANGE_COLUMNS}) AS column_name)
    LEFT JOIN ({assign_bins_sql("cells", "column_name")}) USING (column_name)"""

SCORE_AND_FEE_BINS = f"""
    WITH cells AS ({unpivot_sql("grades", ["score", "fee_balance"], "result_id")}),
    placed AS (SELECT *, lo + position * width AS edge FROM ({assign_bins_sql("cells", "column_name")}))
    SELECT result_id, scores.position AS score_bin, scores.edge AS score_edge,
           fees.position AS fee_bin, fees.edge AS fee_edge
    FROM grades
    LEFT JOIN (FROM placed WHERE column_name = 'score') AS scores USING (result_id)
    LEFT JOIN (FROM placed WHERE column_name = 'fee_balance') AS fees USING (result_id)"""

EXAM_PERIODS = f"""
    WITH cells AS ({unpivot_sql("grades", ["exam_date"], "result_id")})
    SELECT result_id, exam_date, position AS bin_index,
           {epoch_day_to_date_sql("lo + position * width")} AS bin_start
    FROM grades LEFT JOIN ({assign_bins_sql("cells", "column_name")}) USING (result_id)"""

NUMBER_HISTOGRAMS = f"""
    WITH cells AS ({unpivot_sql("grades", ["cnt", *GRADE_MEASURE_COLUMNS])})
    SELECT column_name, position, label, cnt FROM ({histogram_sql("cells", "column_name")})"""

DATE_HISTOGRAMS = f"""
    WITH cells AS ({unpivot_sql("signups", SIGNUP_DATE_COLUMNS)})
    SELECT column_name, position, label, cnt FROM ({histogram_sql("cells", "column_name")})"""

SCORES_BY_SCHOOL = f"""
    WITH cells AS ({unpivot_sql("grades", ["score"], "school_id")}),
    placed AS ({assign_bins_sql("cells", "column_name")}),
    slots AS (
        SELECT school_id, unnest(range(11))::INT AS position
        FROM (SELECT DISTINCT school_id FROM grades)
    )
    SELECT slots.school_id, slots.position, bins.edge, count(placed.number) AS cnt
    FROM slots
    JOIN ({histogram_sql("cells", "column_name")}) AS bins USING (position)
    LEFT JOIN placed ON placed.position = slots.position
                    AND placed.school_id IS NOT DISTINCT FROM slots.school_id
    GROUP BY ALL"""

GRADING_DAYS_BY_SCHOOL = f"""
    WITH cells AS ({unpivot_sql("grades", ["graded_at"], "school_id")})
    SELECT school_id, position, width::INT AS width_days, {epoch_day_to_date_sql("edge")} AS bin_start, cnt
    FROM ({histogram_sql("cells", "school_id")})"""

SCORES_OVER_TIME = f"""
    WITH usable AS (FROM grades WHERE exam_date IS NOT NULL AND isfinite(score)),
    days AS ({unpivot_sql("grades", ["exam_date"], "result_id", "usable")}),
    scores AS ({unpivot_sql("grades", ["score"], "result_id", "usable")}),
    squares AS (
        SELECT placed_days.position AS date_bin, placed_scores.position AS score_bin,
               count(*) AS filled
        FROM ({assign_bins_sql("days", "column_name")}) AS placed_days
        JOIN ({assign_bins_sql("scores", "column_name")}) AS placed_scores USING (result_id)
        GROUP BY ALL
    )
    SELECT date_bin, score_bin, bin_start, edge, coalesce(filled, 0) AS cnt
    FROM (
        SELECT position AS date_bin, {epoch_day_to_date_sql("edge")} AS bin_start,
               unnest(range(11))::INT AS score_bin
        FROM ({histogram_sql("days", "column_name")})
    )
    JOIN (SELECT position AS score_bin, edge FROM ({histogram_sql("scores", "column_name")}))
        USING (score_bin)
    LEFT JOIN squares USING (date_bin, score_bin)"""

ZOOMED_HISTOGRAMS = f"""
    WITH RECURSIVE levels(column_name, data_type, depth, number) AS (
        SELECT column_name, data_type, 0, number FROM ({unpivot_sql("grades", GRADE_MEASURE_COLUMNS)})
        UNION ALL
        SELECT column_name, data_type, depth + 1, number
        FROM ({assign_bins_sql("levels", "column_name")})
        QUALIFY width > 1 AND 2 * count(*) OVER (PARTITION BY column_name, position)
                              > count(*) OVER (PARTITION BY column_name)
    )
    SELECT column_name, depth, position, edge, cnt,
           width > 1 AND 2 * cnt > sum(cnt) OVER (PARTITION BY column_name, depth) AS zoomed
    FROM ({histogram_sql("levels", "column_name, depth")})"""

_PERIOD_EXPR = "exam_date < DATE '2023-01-01' AS is_before"

DRIFT_BETWEEN_YEARS = f"""
    WITH dated AS (FROM grades WHERE exam_date IS NOT NULL),
    numbers AS ({unpivot_sql("grades", ["score", "fee_balance"], _PERIOD_EXPR, "dated")}),
    texts AS ({unpivot_sql("grades", ["subject", "club"], _PERIOD_EXPR, "dated")}),
    text_columns AS (SELECT unnest(['subject', 'club']) AS column_name),
    text_bars AS ({top_bars("texts", "column_name", "text_columns")}),
    bars AS (
        SELECT column_name, position, label, is_other FROM text_bars
        UNION ALL
        SELECT column_name, position, label, false FROM ({histogram_sql("numbers", "column_name")})
    ),
    placed AS (
        SELECT column_name, position, is_before FROM ({assign_bins_sql("numbers", "column_name")})
        UNION ALL
        SELECT texts.column_name, coalesce(own.position, rest.position), is_before
        FROM texts
        JOIN text_bars AS rest ON rest.column_name = texts.column_name AND rest.is_other
        LEFT JOIN text_bars AS own
            ON own.column_name = texts.column_name AND own.label = texts.label AND NOT own.is_other
    ),
    periods AS (SELECT {_PERIOD_EXPR} FROM dated)
    SELECT *,
           100e0 * cnt_before / (SELECT nullif(count(*), 0) FROM periods WHERE is_before)
               AS share_before,
           100e0 * cnt_after / (SELECT nullif(count(*), 0) FROM periods WHERE NOT is_before)
               AS share_after
    FROM (
        SELECT column_name, position, label, is_other,
               count(*) FILTER (is_before) AS cnt_before,
               count(*) FILTER (NOT is_before) AS cnt_after
        FROM bars LEFT JOIN placed USING (column_name, position)
        GROUP BY ALL
    )"""
