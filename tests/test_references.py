from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyglass import find_references
from tallyglass.queries.profiles import FOREIGN_KEY_TABLES, catalog_references
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import write_tables
from tests.sessions import table


def test_infers_foreign_keys_from_value_overlap(spark):
    long_text = "a text that is longer than its digest "
    people_df = table(
        spark, "id int, name string", [(1, long_text), (2, ""), (None, "1")]
    )
    rows = [
        (1, long_text),
        (1, long_text.strip()),
        (2, ""),
        (7, ""),
        (7, None),
        (None, None),
    ]
    visits_df = table(spark, "person bigint, signed string", rows)
    assert collect_rows(
        find_references({"people": people_df, "visits": visits_df}, 60), "column_name"
    ) == [
        ("visits", "person", "people", "id", 3, 2, 2, 2),
        ("visits", "signed", "people", "name", 3, 3, 2, 1),
    ]


@pytest.mark.parametrize("kind", ["given", "odd", "empty"])
def test_foreign_keys_match_brute_force_search(spark, data_dir, tmp_path, kind):
    input_dir = (
        data_dir
        if kind == "given"
        else write_tables(tmp_path, data_dir, kind == "empty")
    )
    value_counts = {}
    for table_name in FOREIGN_KEY_TABLES:
        arrow_table = pq.read_table(f"{input_dir}/{table_name}.parquet")
        for field in arrow_table.schema:
            if pa.types.is_integer(field.type) or pa.types.is_string(field.type):
                value_counts[table_name, field.name] = Counter(
                    arrow_table[field.name].to_pylist()
                )
    distinct_values = {
        column: counts.keys() - {None} for column, counts in value_counts.items()
    }
    candidate_keys = [
        column
        for column, counts in value_counts.items()
        if len(counts) == counts.total()
    ]
    expected = []
    for column, values in distinct_values.items():
        for key in candidate_keys:
            matched = values & distinct_values[key]
            if values and column[0] != key[0] and 10 * len(matched) >= 9 * len(values):
                orphan_count = sum(
                    value_counts[column][value] for value in values - matched
                )
                expected.append(
                    (
                        *column,
                        *key,
                        len(values),
                        len(distinct_values[key]),
                        len(matched),
                        orphan_count,
                    )
                )
    assert_same_rows(catalog_references(spark, input_dir).collect(), expected)
