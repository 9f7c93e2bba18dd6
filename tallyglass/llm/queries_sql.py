"""DuckDB SQL equivalents of `queries`, where expressible. These use all-pairs comparison."""

import string

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def _lower_ascii_sql(column: str) -> str:
    return (
        f"translate({column}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )


def _shingles_sql(table: str, key: str, width: int) -> str:
    """Build a query with one row per text and distinct shingle, plus the shingle set's `size`."""
    return f"""
        SELECT *, count(*) OVER (PARTITION BY {key}) AS size FROM (
            SELECT DISTINCT {key}, unnest([
                array_to_string(words[place:place + {width - 1}], ' ')
                FOR place IN range(1, greatest(len(words) - {width - 1}, 1) + 1)
            ]) AS shingle
            FROM (
                SELECT {key}, regexp_extract_all({_lower_ascii_sql("text")}, '[^{_WHITESPACE_CHARS}]+') AS words
                FROM {table}
            )
            WHERE len(words) > 0
        )"""


BENCHMARK_LEAKS = f"""
    SELECT doc_id, item_id, count(*) AS shared_shingles, items.size AS item_shingles,
           count(*) / items.size AS containment
    FROM ({_shingles_sql("documents", "doc_id", 5)}) AS docs
    JOIN ({_shingles_sql("benchmark", "item_id", 5)}) AS items USING (shingle)
    GROUP BY doc_id, item_id, items.size
    HAVING 5 * count(*) >= 4 * items.size"""

SIMILARITY_CLASSES = f"""
    WITH RECURSIVE shingles AS ({_shingles_sql("documents", "doc_id", 3)}),
    links AS (
        SELECT one.doc_id, other.doc_id AS partner, one.size
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS root FROM documents
        UNION
        SELECT partner, root FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, coalesce(max(size), 0) AS n_shingles, component_id,
           count(*) FILTER (partner != doc_id) AS n_links
    FROM (SELECT doc_id, min(root) AS component_id FROM reached GROUP BY doc_id)
    LEFT JOIN links USING (doc_id)
    GROUP BY doc_id, component_id"""

LINES_KEPT = f"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    ),
    keyed AS (
        SELECT *, regexp_replace({_lower_ascii_sql("line")}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g') AS key
        FROM lines
    ),
    common AS (
        SELECT key, max(doc_id) AS keeper FROM keyed
        WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper != doc_id) AS n_dropped,
           sha256(coalesce(
               string_agg(if(keeper != doc_id, NULL, line), chr(10) ORDER BY line_no), ''
           )) AS kept_sha256
    FROM keyed LEFT JOIN common USING (key)
    GROUP BY doc_id"""
