"""Property-based tests of column chart invariants on generated tables."""

import math
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyglass import chart_columns
from tests.sessions import table

VALUE_STRATEGIES = {
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "double": st.floats(),
    "decimal(38, 6)": st.decimals(-(10**20), 10**20, places=6),
    "date": st.dates(date.min, date.max),
    "timestamp_ntz": st.datetimes(),
    "string": st.text(),
    "boolean": st.booleans(),
}
ROWS_STRATEGY = st.lists(
    st.tuples(*(strategy | st.none() for strategy in VALUE_STRATEGIES.values())),
    min_size=25,
)


def is_binned(value):
    return value is not None and (not isinstance(value, float) or math.isfinite(value))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=ROWS_STRATEGY)
def test_chart_counts_match_input_rows(spark, rows):
    rows = rows + rows[:3]
    schema = ", ".join(
        f"c{index} {data_type}" for index, data_type in enumerate(VALUE_STRATEGIES)
    )
    for chart in chart_columns(table(spark, schema, rows)).collect():
        values = [row[chart.ordinal] for row in rows]
        assert chart.row_count == len(rows)
        assert chart.distinct_count == len(
            {value if value == value else "NaN" for value in values}
        )
        is_histogram = chart.graph_type == "COLUMN" and chart.distinct_count >= 10
        expected_total = sum(map(is_binned, values)) if is_histogram else len(rows)
        assert sum(bar.cnt for bar in chart.bars) == expected_total
        assert [bar.is_other for bar in chart.bars].count(True) == (
            chart.graph_type == "TOP4"
        )
