"""Compare each exact query with its reference SQL on the provided, edge-case and empty tables.

The edge-case tables are read in a session with low thresholds, which also exercises the code paths
for hot keys, large lookups and large files. Query planning dominates the runtime, so several
queries run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyglass import NoCsvDataError
from tallyglass.queries import csv_files
from tests.comparing import assert_matches_sql
from tests.exact_queries import EXACT_QUERIES
from tests.odd_tables import write_tables
from tests.sessions import LOW_THRESHOLD_CONF, create_session

QUERIES_REQUIRING_HEADER = (
    csv_files.profile_csv,
    csv_files.profile_csv_report,
    csv_files.csv_to_parquet,
)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Submit a comparison for each selected test and yield the futures by (query, dataset)."""
    datasets = {
        "given": (data_dir, {}),
        "odd": (
            write_tables(tmp_path_factory.mktemp("odd"), data_dir),
            LOW_THRESHOLD_CONF,
        ),
        "empty": (
            write_tables(tmp_path_factory.mktemp("empty"), data_dir, empty=True),
            {},
        ),
    }

    def compare_with_sql(query, dataset_name):
        input_dir, conf = datasets[dataset_name]
        actual_df = query(create_session(spark, conf), input_dir)
        assert_matches_sql(actual_df, input_dir, EXACT_QUERIES[query])

    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "odd", "empty"])
@pytest.mark.parametrize("query", EXACT_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    future = comparisons[query, tables]
    if tables == "empty" and query in QUERIES_REQUIRING_HEADER:
        with pytest.raises(NoCsvDataError):
            future.result()
    else:
        future.result()
