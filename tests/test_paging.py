import random

import pytest

from tallyglass import preview_page
from tallyglass.operators.ordering import top_n_per_group, add_row_numbers
from tallyglass.plans.pages import fetch_page, store_pages, read_table_page
from tests.comparing import assert_same_rows, collect_rows
from tests.sessions import create_single_column_df, table


def create_shuffled_ids_df(spark, num_rows):
    return create_single_column_df(
        spark, "int", random.Random(7).sample(range(num_rows), num_rows)
    ).repartition(4)


def with_row_numbers(ids):
    return [(row_num, str(value)) for row_num, value in enumerate(ids, start=1)]


def test_pages_cover_a_table_without_overlap(spark):
    ids_df = create_shuffled_ids_df(spark, 250)
    pages = [collect_rows(preview_page(ids_df, ["x"], page)) for page in range(4)]
    assert pages == [
        with_row_numbers(range(250)[start : start + 100])
        for start in range(0, 400, 100)
    ]


def test_deep_pagination_locates_page_by_range(crowded):
    page_df = preview_page(
        create_shuffled_ids_df(crowded, 20_030), ["x"], page=400, size=50
    )
    assert collect_rows(page_df) == with_row_numbers(range(20_000, 20_030))


def test_deep_pagination_handles_null_and_duplicate_leading_sort_keys(spark):
    df = spark.range(2100).selectExpr("if(id < 2002, NULL, id DIV 3) AS coarse", "id")
    page_df = preview_page(df, ["coarse", "id"], page=400, size=5, columns=["id"])
    assert collect_rows(page_df) == with_row_numbers(range(2000, 2005))


@pytest.mark.parametrize(("page", "size"), [(-1, 10), (0, 0)])
def test_rejects_invalid_page_or_size(spark, page, size):
    with pytest.raises(ValueError):
        preview_page(create_shuffled_ids_df(spark, 1), ["x"], page, size)


def test_any_stored_page_can_be_fetched(spark, tmp_path):
    path = str(tmp_path / "pages")
    store_pages(create_shuffled_ids_df(spark, 25).toDF("page"), ["page"], path, size=10)
    assert collect_rows(fetch_page(spark, path, 2)) == with_row_numbers(range(20, 25))
    assert collect_rows(fetch_page(spark, path, 3)) == []


def test_parquet_pagination_preserves_stored_order(spark, tmp_path):
    path = str(tmp_path / "table")
    create_single_column_df(spark, "int", [5, 3, 9, 1, 7]).coalesce(1).write.parquet(
        path
    )
    assert collect_rows(
        read_table_page(spark, path, page=1, size=2)
    ) == with_row_numbers([9, 1])


def test_numbers_rows_within_groups_spanning_range_partitions(crowded):
    group_sizes = {"hot": 1500, "few": 2, "one": 1, None: 3}
    rows = [(key, -value) for key, size in group_sizes.items() for value in range(size)]
    df = table(crowded, "key string, value int", rows)
    expected = [(key, value, group_sizes[key] - 1 + value) for key, value in rows]
    output_columns = ["key", "value", "place"]
    numbered_df = add_row_numbers(df, ["value"], "place", ["key"]).select(
        output_columns
    )
    assert_same_rows(numbered_df.collect(), expected)
    for n in (2, 1200):
        top_n_df = top_n_per_group(df, ["key"], ["value"], n, "place").select(
            output_columns
        )
        assert_same_rows(top_n_df.collect(), [row for row in expected if row[2] < n])
