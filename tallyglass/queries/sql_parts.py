"""Shared parts of the DuckDB statements that the tests compare the queries with.

The statements are written for plainness, not for scale. Most start from *cells*: a relation with
one row per cell and the columns `ordinal`, `column_name`, `data_type`, `label` and `number`.
"""

from collections.abc import Iterable

# The columns of the tables, in order, with their types.
_SCHEMAS = {
    "grades": """result_id bigint, barcode bigint, student_id bigint, school_id bigint,
        programme string, term string, subject string, passed boolean, grade_level int, cnt int,
        score double, attendance double, fee_balance decimal, seconds_spent int, exam_date date,
        graded_at timestamp, club string, remark string, legacy_code string""",
    "signups": """signup_id bigint, received_at timestamp, signed_up_at timestamp, email string,
        channel string, tier string, town string, newsletter boolean, amount double,
        birth_date date, intro_date date, start_date date""",
    "customer": """c_custkey bigint, c_name string, c_nationkey int, c_acctbal double,
        c_mktsegment string""",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": """p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp, o_orderpriority string""",
    "lineitem": """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp""",
    "events": """event_id bigint, ts timestamp, user_id bigint, event_type string, value double,
        props string""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}
_ANSWER_TYPES = ("int", "string", "boolean", "double", "date", "bigint")
COLUMN_TYPES = {
    table: dict(column.split() for column in schema.split(","))
    for table, schema in _SCHEMAS.items()
} | {
    "survey_answers": {"response_id": "bigint"}
    | {f"q{place + 1:03d}": _ANSWER_TYPES[place % 6] for place in range(120)}
}

NARROW_CLASSES = {
    "int": "NUMBER",
    "double": "NUMBER",
    "date": "DATE",
    "boolean": "BOOLEAN",
}
WIDE_CLASSES = NARROW_CLASSES | {
    "bigint": "NUMBER",
    "decimal": "NUMBER",
    "timestamp": "DATE",
}

GRAPH_TYPE = """
    CASE WHEN distinct_count = row_count THEN 'ALL_UNIQUE'
         WHEN distinct_count = 1 THEN 'ALL_SAME'
         WHEN distinct_count <= 3 THEN 'PIE'
         WHEN data_type IN ('NUMBER', 'DATE') THEN 'COLUMN'
         ELSE 'TOP4' END"""
DISTINCT_LABEL_COUNT = "count(DISTINCT label) + (count(*) > count(label))::INT"
PROFILE_COLUMNS = "data_type, graph_type, row_count, distinct_count"
SHARE_EXPR = "((2000 * cnt + total) // nullif(2 * total, 0))::DOUBLE / 10"

# A CSV field whose quotes are escaped by backslashes.
FIELD_PATTERN = r'(?:"(?:[^"\\]|\\.)*"|(?:[^",\r\n][^,\r\n]*)?)'


def text_sql(value: str, column_type: str) -> str:
    """A value as display text."""
    if column_type != "double":
        return f"({value})::VARCHAR"
    forms = (f"printf('%.{digits}e', {value})" for digits in range(1, 17))
    shortest = " ".join(f"WHEN {form}::DOUBLE = {value} THEN {form}" for form in forms)
    return rf"""
        CASE WHEN isnan({value}) THEN 'NaN'
             WHEN isinf({value}) THEN if({value} > 0, 'Infinity', '-Infinity')
             WHEN {value} = 0 OR (abs({value}) >= 0.001 AND abs({value}) < 1e7)
                 THEN ({value})::VARCHAR
             ELSE regexp_replace(CASE {shortest} END, 'e\+?(-?)0*', 'E\1') END"""


def label_sql(value: str, column_type: str) -> str:
    """A value as the text that stands for it in a chart."""
    text = text_sql(value, column_type)
    return f"if({value} = 0, '0.0', {text})" if column_type == "double" else text


def number_sql(value: str, column_type: str) -> str:
    """A value's place on an axis; for dates, in days since 1970."""
    if column_type in ("date", "timestamp"):
        return f"(({value})::DATE - DATE '1970-01-01')::DOUBLE"
    return (
        f"({value})::DOUBLE"
        if WIDE_CLASSES.get(column_type) == "NUMBER"
        else "NULL::DOUBLE"
    )


def epoch_day_to_date_sql(number: str) -> str:
    return f"(DATE '1970-01-01' + ({number})::INT)"


def split_fields_sql(record: str) -> str:
    """The list of the cell texts of a sound CSV record."""
    return rf"""
        list_transform(
            regexp_extract_all({record} || ',', '(?s)({FIELD_PATTERN}),', 1),
            lambda field: nullif(
                if(field LIKE '"%', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), ''
            )
        )"""


def table_columns(table: str, classes: dict[str, str] = WIDE_CLASSES) -> str:
    """A row per column of a table."""
    rows = ", ".join(
        f"({ordinal}, '{name}', '{classes.get(column_type, 'STRING')}')"
        for ordinal, (name, column_type) in enumerate(COLUMN_TYPES[table].items())
    )
    return (
        f"SELECT * FROM (VALUES {rows}) AS described(ordinal, column_name, data_type)"
    )


def unpivot_sql(
    table: str,
    columns: Iterable[str] | None = None,
    carried: str = "0 AS unused",
    source: str = "",
) -> str:
    """The cells of a table, or of a `source` with its columns, beside the `carried` columns."""
    types = COLUMN_TYPES[table]
    return " UNION ALL ".join(
        f"""SELECT {carried}, {list(types).index(name)} AS ordinal, '{name}' AS column_name,
                   '{WIDE_CLASSES.get(types[name], "STRING")}' AS data_type,
                   {label_sql(name, types[name])} AS label, {number_sql(name, types[name])} AS number
            FROM {source or table}"""
        for name in columns or types
    )


def profile_sql(columns: str, cells: str, keys: str) -> str:
    """The relation `columns` with the counts and the summary kind of each column's cells."""
    return f"""
        SELECT *, {GRAPH_TYPE} AS graph_type
        FROM (
            SELECT listed.*, coalesce(all_cells, 0) AS row_count,
                   coalesce(all_labels, 0) AS distinct_count
            FROM {columns} AS listed
            LEFT JOIN (
                SELECT {keys}, count(*) AS all_cells, {DISTINCT_LABEL_COUNT} AS all_labels
                FROM {cells} GROUP BY ALL
            ) USING ({keys})
        )"""


def assign_bins_sql(cells: str, keys: str) -> str:
    """The finite cells, each with the extremes and the axis of its key, and its `position`."""
    return f"""
        SELECT *, if(data_type = 'DATE', floor((hi - lo) / width), 10)::INT AS last_bin,
               floor((number - lo) / width)::INT AS position
        FROM (
            SELECT *, if(data_type = 'DATE', greatest(floor((hi - lo) / 24), 1), (hi - lo) / 10)
                      AS width
            FROM (
                SELECT *, if(data_type = 'DATE', min_value, floor(min_value / 10) * 10) AS lo,
                       if(data_type = 'DATE', max_value,
                          greatest(ceil(max_value / 10), floor(min_value / 10) + 1) * 10) AS hi
                FROM (
                    SELECT *, min(number) OVER whole AS min_value,
                           max(number) OVER whole AS max_value
                    FROM {cells} WHERE isfinite(number)
                    WINDOW whole AS (PARTITION BY {keys})
                )
            )
        )"""


def histogram_sql(cells: str, keys: str) -> str:
    """Per key and bin, empty ones too: `position`, `width`, `edge`, `label` and `cnt`."""
    return f"""
        SELECT {keys}, position, width, lo + position * width AS edge,
               if(data_type = 'DATE', {epoch_day_to_date_sql("lo + position * width")}::VARCHAR,
                  printf('%.1f', lo + position * width)) AS label,
               coalesce(found[position], 0)::BIGINT AS cnt
        FROM (
            SELECT *, unnest(range(last_bin + 1))::INT AS position
            FROM (
                SELECT {keys}, data_type, lo, width, last_bin, histogram(position) AS found
                FROM ({assign_bins_sql(cells, keys)}) GROUP BY ALL
            )
        )"""


def top_values(cells: str, keys: str) -> str:
    """Per key, the three most frequent labels that are not blank."""
    return f"""
        SELECT {keys},
               (row_number() OVER (PARTITION BY {keys} ORDER BY cnt DESC, label) - 1)::INT
                   AS position,
               label, cnt
        FROM (
            SELECT {keys}, label, count(*) AS cnt
            FROM {cells} WHERE replace(label, ' ', '') != '' GROUP BY ALL
        )
        QUALIFY position < 3"""


def top_bars(cells: str, keys: str, declared: str = "") -> str:
    """`top_values` and the remainder, with each key's `total`. `declared` keys need no cells."""
    return f"""
        WITH leaders AS ({top_values(cells, keys)})
        SELECT *, (sum(cnt) OVER (PARTITION BY {keys}))::BIGINT AS total
        FROM (
            SELECT *, false AS is_other FROM leaders
            UNION ALL
            SELECT {keys}, sum(shown)::INT, 'Other', sum(cnt)::BIGINT, true
            FROM (
                SELECT {keys}, 0 AS shown, 1 AS cnt FROM {cells}
                UNION ALL SELECT {keys}, 1, -cnt FROM leaders
                UNION ALL SELECT DISTINCT {keys}, 0, 0 FROM {declared or cells}
            )
            GROUP BY {keys}
        )"""


def chart_bars(profiles: str, cells: str, keys: str) -> str:
    """The bars that suit each column of the relation `profiles`."""
    return f"""
        WITH charted AS (
            SELECT {keys}, summary.data_type, label, number,
                   CASE WHEN graph_type = 'TOP4' THEN 'top'
                        WHEN graph_type = 'COLUMN' AND distinct_count >= 10 THEN 'bins'
                        WHEN graph_type != 'ALL_UNIQUE' THEN 'values' END AS chart
            FROM {cells} JOIN {profiles} AS summary USING ({keys})
        ),
        ranked AS (SELECT * FROM charted WHERE chart = 'top'),
        binned AS (SELECT * FROM charted WHERE chart = 'bins'),
        listed AS (SELECT * FROM charted WHERE chart = 'values')
        SELECT {keys}, position, label, cnt, is_other FROM ({top_bars("ranked", keys)})
        UNION ALL
        SELECT {keys}, position, label, cnt, false FROM ({histogram_sql("binned", keys)})
        UNION ALL
        SELECT {keys}, position::INT, label, cnt, false FROM ({value_counts("listed", keys)})"""


def value_counts(cells: str, keys: str) -> str:
    """Per key, every value in its order."""
    return f"""
        SELECT {keys},
               row_number() OVER (
                   PARTITION BY {keys}
                   ORDER BY text IS NOT NULL, number,
                            if(number IS NULL, NULL, try_cast(text AS HUGEINT)), text
               ) - 1 AS position,
               coalesce(text, '') AS label, cnt
        FROM (SELECT {keys}, label AS text, number, count(*) AS cnt FROM {cells} GROUP BY ALL)"""


def inferred_types(texts: str, keys: str) -> str:
    """Per key of a relation with the column `cell`: `inferred_type` and `non_null_count`."""
    whole = "regexp_full_match(cell, '[+-]?[0-9]+')"
    real = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Inf|-?Infinity"
    day = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    time = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
    is_real_day = "try_cast(cell[:10] AS DATE) IS NOT NULL AND cell NOT LIKE '0000%'"
    fits = {
        "int": f"{whole} AND try_cast(cell AS INT) IS NOT NULL",
        "bigint": f"{whole} AND try_cast(cell AS BIGINT) IS NOT NULL",
        "decimal": "regexp_full_match(cell, '[+-]?0*[0-9]{1,38}')",
        "double": f"regexp_full_match(cell, '{real}')",
        "date": f"regexp_full_match(cell, '{day}') AND {is_real_day}",
        "timestamp": f"regexp_full_match(cell, '{day}({time})?') AND {is_real_day}",
        "boolean": "lower(cell) IN ('true', 'false')",
    }
    cases = " ".join(
        f"WHEN bool_and({test}) THEN '{name}'" for name, test in fits.items()
    )
    return f"""
        SELECT {keys}, CASE {cases} ELSE 'string' END AS inferred_type, count(*) AS non_null_count
        FROM {texts} WHERE cell IS NOT NULL GROUP BY {keys}"""


def typed_columns(columns: str, texts: str, keys: str) -> str:
    """The relation `columns` with each one's `inferred_type`, `non_null_count` and `data_type`."""
    classes = " ".join(
        f"WHEN '{name}' THEN '{kind}'" for name, kind in WIDE_CLASSES.items()
    )
    return f"""
        SELECT listed.*, coalesce(found.inferred_type, 'string') AS inferred_type,
               coalesce(found.non_null_count, 0) AS non_null_count,
               CASE found.inferred_type {classes} ELSE 'STRING' END AS data_type
        FROM {columns} AS listed
        LEFT JOIN ({inferred_types(texts, keys)}) AS found USING ({keys})"""


def typed_cells(texts: str, columns: str, keys: str) -> str:
    """Cell texts under the types of their columns, with display `text`, `label` and `number`."""
    return f"""
        SELECT *, if(text = '-0.0' AND inferred_type = 'double', '0.0', text) AS label
        FROM (
            SELECT raw.*, inferred_type,
                   CASE WHEN inferred_type IN ('int', 'bigint', 'decimal')
                            THEN try_cast(cell AS HUGEINT)::VARCHAR
                        WHEN inferred_type = 'double' THEN {text_sql("as_double", "double")}
                        WHEN inferred_type = 'timestamp' THEN try_cast(cell AS TIMESTAMP)::VARCHAR
                        WHEN inferred_type = 'boolean' THEN lower(cell)
                        ELSE cell END AS text,
                   CASE data_type WHEN 'NUMBER' THEN as_double
                        WHEN 'DATE' THEN {number_sql("try_cast(cell[:10] AS DATE)", "date")}
                        END AS number
            FROM (SELECT *, try_cast(cell AS DOUBLE) AS as_double FROM {texts}) AS raw
            JOIN {columns} USING ({keys})
        )"""


def header_names(headers: str) -> str:
    """Per field of a relation of `job_id` and `fields`: its raw, clean and unique name."""
    return rf"""
        WITH RECURSIVE raw AS (
            SELECT job_id, (generate_subscripts(fields, 1) - 1)::INT AS ordinal,
                   unnest(fields) AS raw_name
            FROM {headers}
        ),
        replaced AS (
            SELECT *, rtrim(regexp_replace(
                       if(count(*) OVER (PARTITION BY job_id, lower(raw_name)) > 1,
                          raw_name || ordinal, raw_name),
                       '[^\p{{L}}\p{{Nd}}]+', '_', 'g'), '_') AS word
            FROM raw
        ),
        cleaned AS MATERIALIZED (
            SELECT job_id, ordinal, raw_name,
                   CASE WHEN coalesce(word, '') = '' THEN '_c' || ordinal
                        WHEN regexp_matches(word, '^\p{{Nd}}') THEN '_' || word
                        ELSE word END AS clean_name
            FROM replaced
        ),
        chosen(job_id, ordinal, names) AS (
            SELECT job_id, 0, [clean_name] FROM cleaned WHERE ordinal = 0
            UNION ALL
            SELECT chosen.job_id, cleaned.ordinal, list_append(names, list_filter(
                       [clean_name] || if(
                           list_contains(list_transform(names, lambda n: lower(n)),
                                         lower(clean_name)),
                           list_transform(range(2, len(names) + 3),
                                          lambda n: clean_name || '_' || n),
                           []),
                       lambda candidate: NOT list_contains(
                           list_transform(names, lambda n: lower(n)), lower(candidate)))[1])
            FROM chosen
            JOIN cleaned ON cleaned.job_id = chosen.job_id AND cleaned.ordinal = chosen.ordinal + 1
        )
        SELECT cleaned.*, names[-1] AS column_name
        FROM cleaned JOIN chosen USING (job_id, ordinal)"""
