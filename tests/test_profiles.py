import itertools
import random
from datetime import date, timedelta

import pytest

import tallyglass as tg
from tests.comparing import assert_same_rows, collect_rows
from tests.sessions import create_single_column_df, table

NAN, INF = float("nan"), float("inf")
SCORES = [3.0, 7.0, 12.0, 12.0, 25.0, 38.0, 41.0, 55.0, 88.0, 95.0, 100.0]


def dates_from_offsets(*offsets):
    return [
        None if days is None else date(2023, 1, 1) + timedelta(days) for days in offsets
    ]


def collect_chart(df, rules=None):
    (row,) = tg.chart_columns(df, rules=rules or tg.ChartRules()).collect()
    bars = row.bars and [(bar.label, bar.cnt) for bar in row.bars]
    return row.graph_type, row.distinct_count, bars


def collect_bin_counts(histogram_df):
    return [row.cnt for row in histogram_df.orderBy("position").collect()]


@pytest.mark.parametrize(
    ("data_type", "values", "expected"),
    [
        ("string", [], ("ALL_UNIQUE", 0, None)),
        ("string", ["a"], ("ALL_UNIQUE", 1, None)),
        ("int", [1, 2, None], ("ALL_UNIQUE", 3, None)),
        ("string", [None] * 3, ("ALL_SAME", 1, [("", 3)])),
        ("double", [-0.0, 0.0], ("ALL_SAME", 1, [("0.0", 2)])),
        ("float", [NAN, NAN, 0.5], ("PIE", 2, [("0.5", 1), ("NaN", 2)])),
        ("string", [None, "", ""], ("PIE", 2, [("", 1), ("", 2)])),
        (
            "string",
            list("dcbadcba"),
            ("TOP4", 4, [("a", 2), ("b", 2), ("c", 2), ("Other", 2)]),
        ),
        ("string", [None, "", " ", "  ", "  "], ("TOP4", 4, [("Other", 5)])),
        (
            "string",
            ["Other"] * 4 + list("aaabbc"),
            ("TOP4", 4, [("Other", 4), ("a", 3), ("b", 2), ("Other", 1)]),
        ),
        (
            "map<string, int>",
            [[("a", 1)], [("a", 1)]],
            ("ALL_SAME", 1, [("{a -> 1}", 2)]),
        ),
    ],
)
def test_selects_chart_type_from_column_values(spark, data_type, values, expected):
    assert collect_chart(create_single_column_df(spark, data_type, values)) == expected


def test_chart_rules_are_configurable(spark):
    rules = tg.ChartRules(pie_max=1, bin_threshold=3, bins=2, round_to=1, top=1)
    numeric_df = create_single_column_df(spark, "double", [0.2, 0.2, 0.6, 1.0])
    assert collect_chart(numeric_df, rules) == (
        "COLUMN",
        3,
        [("0.0", 2), ("0.5", 1), ("1.0", 1)],
    )
    assert collect_chart(create_single_column_df(spark, "string", "aab"), rules) == (
        "TOP4",
        2,
        [("a", 2), ("Other", 1)],
    )
    with pytest.raises(ValueError):
        tg.ChartRules(bins=0)


def test_profiling_and_grouping_support_special_column_names(spark):
    names = ["count", "cnt", "label", "a.b", "it's `odd`", "value", "group"]
    df = table(
        spark, ", ".join(f"{name} int" for name in "abcdefg"), [range(7)] * 2
    ).toDF(*names)
    bars_df = tg.profile_distributions(df).select("column_name", "label", "cnt")
    assert_same_rows(
        bars_df.collect(), [(name, str(index), 2) for index, name in enumerate(names)]
    )
    grouped_df = tg.profile_columns(df, ["label"], by=["cnt", "a.b"])
    assert collect_rows(grouped_df) == [(1, 3, 2, "label", "NUMBER", "ALL_SAME", 2, 1)]
    assert collect_bin_counts(tg.numeric_histogram(df, ["a.b"]))[3] == 2
    assert len(collect_rows(tg.column_completeness(df))) == len(names)


def test_rejects_missing_duplicate_and_wrong_type_columns(spark):
    df = create_single_column_df(spark, "string", ["a"])
    with pytest.raises(ValueError, match="no columns named"):
        tg.profile_columns(df, ["y"])
    with pytest.raises(ValueError, match="same name"):
        tg.profile_columns(df.select("x", "x"))
    with pytest.raises(TypeError, match="NUMBER"):
        tg.numeric_histogram(df, ["x"])


def test_histogram_excludes_non_finite_values_and_keeps_empty_bins(spark):
    scores_df = create_single_column_df(
        spark, "double", [*SCORES, None, NAN, INF, -INF]
    )
    assert collect_bin_counts(tg.numeric_histogram(scores_df, ["x"])) == [
        2,
        2,
        1,
        1,
        1,
        1,
        0,
        0,
        1,
        1,
        1,
    ]


def test_constant_column_on_rounding_boundary_has_nonzero_axis_range(spark):
    constant_df = create_single_column_df(spark, "int", [10, 10])
    assert collect_rows(tg.numeric_range(constant_df, ["x"])) == [
        ("x", 2, 10.0, 10.0, 10.0, 20.0, 1.0)
    ]


@pytest.mark.parametrize(
    "values",
    [
        [1e300, 1e300],
        [-1.7e308, 0.0, 1.7e308],
        [1e17, 1e17],
        [1e19, 1e25],
        [-5e-324, 5.0],
    ],
)
def test_extreme_doubles_are_all_counted(spark, values):
    df = create_single_column_df(spark, "double", values)
    counts = collect_bin_counts(tg.numeric_histogram(df, ["x"]))
    assert (len(counts), sum(counts)) == (11, len(values))
    assert sum(
        collect_bin_counts(tg.histogram_zoom(df, ["x"]).filter("depth = 0"))
    ) == len(values)


@pytest.mark.parametrize(
    ("offsets", "filled_bins", "bins"),
    [
        ((0, 0, 0, 1, 2, 5, 10, 47, 48), {0: 4, 1: 1, 2: 1, 5: 1, 23: 1, 24: 1}, 25),
        ((0, 0, 11, None), {0: 2, 11: 1}, 12),
        ((0, 47), {0: 1, 47: 1}, 48),
        ((5, 5), {0: 2}, 1),
        ((None,), {}, 0),
    ],
)
def test_date_bins_start_at_min_date(spark, offsets, filled_bins, bins):
    histogram_df = tg.date_histogram(
        create_single_column_df(spark, "date", dates_from_offsets(*offsets)), ["x"]
    )
    assert collect_bin_counts(histogram_df) == [
        filled_bins.get(position, 0) for position in range(bins)
    ]


def test_value_counts_sorts_bigints_without_precision_loss(spark):
    values = [None, -(2**53) - 1, -(2**53), 3, 10, 10**16 - 1, 10**16]
    counts_df = tg.value_counts(
        create_single_column_df(spark, "bigint", reversed(values))
    )
    assert [row[2] for row in collect_rows(counts_df, "position")] == [
        "",
        *map(str, values[1:]),
    ]


def test_charts_do_not_depend_on_partitioning(spark, data_dir):
    grades_df = spark.read.parquet(f"{data_dir}/grades.parquet")
    repartitioned_df = grades_df.repartition(7, "student_id")
    assert_same_rows(
        tg.chart_columns(repartitioned_df).collect(),
        tg.chart_columns(grades_df).collect(),
    )


@pytest.mark.parametrize(
    "guess_all", [None, False, True], ids=["sketched", "none", "all"]
)
def test_near_key_search_is_exact_regardless_of_cardinality_estimates(
    spark, monkeypatch, guess_all
):
    if guess_all is not None:
        patch_target = "tallyglass.operators.keys._estimates"
        monkeypatch.setattr(
            patch_target,
            lambda _, column_sets: dict.fromkeys(column_sets, 200 if guess_all else 0),
        )
    rng = random.Random(6)
    rows = [
        [rng.choice([None, *range(size)]) for size in (2, 9, 30, 150)]
        for _ in range(200)
    ]
    subsets = [
        subset
        for size in range(1, 5)
        for subset in itertools.combinations(range(4), size)
    ]
    distinct_counts = {
        subset: len({tuple(row[index] for index in subset) for row in rows})
        for subset in subsets
    }
    near_keys = {
        subset: count for subset, count in distinct_counts.items() if count >= 190
    }
    expected = [
        (",".join("abcd"[index] for index in key), len(key), 200, count, count == 200)
        for key, count in near_keys.items()
        if not any(set(other) < set(key) for other in near_keys)
    ]
    actual_df = tg.near_key_search(
        table(spark, "a int, b int, c int, d int", rows), "abcd", 95
    )
    assert expected
    assert_same_rows(actual_df.collect(), expected)
