import random
import struct
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    TimestampNTZType,
)

from tallyglass import Dialect, dedupe_columns, normalize_columns, stringify_rows
from tallyglass.functions.basics import percent
from tallyglass.functions.cell_types import (
    cast_to_declared_type,
    fitting_types,
    narrowest_type,
)
from tallyglass.functions.csv_text import (
    is_well_formed,
    parse_malformed_record,
    split_fields,
    unquote_all,
)
from tallyglass.functions.names import clean_names, deduplicate_names
from tallyglass.functions.values import format_double
from tests import brute_force
from tests.comparing import collect_rows
from tests.sessions import create_single_column_df, table


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in create_single_column_df(spark, data_type, values)
        .select(expression)
        .collect()
    ]


def parse_cells_strict():
    record = col("x")
    return when(is_well_formed(record), unquote_all(split_fields(record)))


def test_parsing_random_records_matches_reference_parser(spark):
    rng = random.Random(1)
    records = [
        "".join(rng.choices('aa ,,""\\\n\r😀', k=rng.randint(0, 9)))
        for _ in range(20_000)
    ]
    actual = evaluate(spark, "string", records, parse_cells_strict())
    assert actual == [brute_force.parse_record(record) for record in records]


def test_very_long_records_do_not_overflow_the_stack(spark):
    cells = ['say "hi", \\ ' * 50_000, *["a,b"] * 20_000]
    record = brute_force.format_record(cells)
    assert evaluate(spark, "string", [record], parse_cells_strict()) == [cells]
    recovered = evaluate(
        spark, "string", [record + ',"cut'], parse_malformed_record(col("x"))
    )
    assert recovered == [[*cells, "cut"]]


def test_recovers_cells_from_malformed_records(spark):
    # The malformed records are synthetic test data.
    cases = {
        '1,"said ""so"" twice",2': ["1", 'said "so" twice', "2"],
        '1,"a ""b"", c",2': ["1", 'a "b", c', "2"],
        '1,"a "stray" quote",2': ["1", 'a "stray" quote', "2"],
        '1,"big" one,"x,y"': ["1", '"big" one', "x,y"],
        '1,"cut of': ["1", "cut of"],
        '1,"cut, of': ["1", "cut, of"],
        '1,"ends in\\"': ["1", "ends in\\"],
        '"ends in\\","next"': ["ends in\\", "next"],
        '"",,bare\nline': [None, None, "bare\nline"],
    }
    assert evaluate(spark, "string", cases, parse_malformed_record(col("x"))) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "arguments", [{"separator": ",,"}, {"separator": '"'}, {"escape": "'"}]
)
def test_rejects_invalid_dialects(arguments):
    with pytest.raises(ValueError):
        Dialect(**arguments)


def test_sanitizes_and_deduplicates_header_names(spark):
    cases = {
        "First Name,First-Name": ["First_Name", "First_Name_2"],
        "2023 sales,price ($)": ["_2023_sales", "price"],
        "a__b, id": ["a_b", "_id"],
        "이름,,z": ["이름", "_c1", "z"],
        "x,X": ["x0", "X1"],
        "a b,a-b,a_b_2": ["a_b", "a_b_2", "a_b_2_2"],
        "a b,A-b": ["a_b", "A_b_2"],
        "id,%%%": ["id", "_c1"],
    }
    names_expr = deduplicate_names(clean_names(parse_cells_strict()))
    assert evaluate(spark, "string", cases, names_expr) == list(cases.values())


def test_normalizing_random_headers_matches_reference_implementation(spark):
    rng = random.Random(2)
    tokens = [
        "a",
        "A",
        "_",
        " ",
        "2",
        "_2",
        "_c1",
        "é",
        "\u0301",
        "²",
        "３",
        "𠀀",
        "\n",
        "Σ",
    ]
    headers = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 3))) or None for _ in range(12)]
        for _ in range(1000)
    ]
    actual = evaluate(
        spark, "array<string>", headers, deduplicate_names(clean_names(col("x")))
    )
    assert actual == [brute_force.column_names(header) for header in headers]


def test_renames_columns_by_position(spark):
    raw_df = table(spark, "a int, b int, c int", [(1, 2, 3)]).toDF("a.b", "A`b", "")
    renamed_df = dedupe_columns(normalize_columns(raw_df))
    assert renamed_df.first().asDict() == {"a_b": 1, "A_b_2": 2, "_c2": 3}


def test_infers_narrowest_type_for_each_cell(spark):
    cells_by_type = {
        "int": ["007", "+7", "-2147483648", "0" * 60],
        "bigint": ["2147483648", "-9223372036854775808"],
        "decimal": ["9223372036854775808", "-" + "9" * 38],
        "double": ["9" * 39, ".5", "5.", "2.5e-4", "1E400", "NaN", "-Inf", "Infinity"],
        "date": ["2024-02-29", "0001-01-01"],
        "timestamp": ["2023-01-01T23:59:59.123456", "2023-01-01 00:00:00"],
        "boolean": ["true", "FALSE"],
        "string": [
            "2023-02-29",
            "2023-01-01 24:00:00",
            "10:00:00",
            "1\n",
            " 1",
            "1f",
            "٣",
            None,
        ],
    }
    values = [cell for cells in cells_by_type.values() for cell in cells]
    actual = evaluate(spark, "string", values, narrowest_type(fitting_types("x")))
    assert actual == [
        type_name for type_name, cells in cells_by_type.items() for _ in cells
    ]


@pytest.mark.parametrize(
    ("data_type", "fitting", "value", "misfits"),
    [
        (IntegerType(), "+07", 7, [" 7", "2.5", "2147483648", "n/a"]),
        (DoubleType(), "-Inf", float("-inf"), ["1d", "nan", "1,5"]),
        (DecimalType(4, 2), "1.5", Decimal("1.50"), ["100", "NaN"]),
        (BooleanType(), "TRUE", True, ["yes", "1"]),
        (
            DateType(),
            "2023-01-05",
            date(2023, 1, 5),
            ["2023-1-5", "2023-02-30", "2023"],
        ),
        (
            TimestampNTZType(),
            "2023-01-05 10:00:00",
            datetime(2023, 1, 5, 10),
            ["2023-01-05"],
        ),
    ],
)
def test_cast_to_declared_type_returns_null_for_invalid_values(
    spark, data_type, fitting, value, misfits
):
    actual = evaluate(
        spark, "string", [fitting, *misfits], cast_to_declared_type(col("x"), data_type)
    )
    assert actual == [value] + [None] * len(misfits)


def test_format_double_uses_shortest_representation(spark):
    rng = random.Random(3)
    values = [7.0, -0.0, 1e7, 1e-3, 5e-4, 2e23, 1e23, 2.82879384806159e17, 2.0**63]
    values += [
        sign * 2.0**exponent for exponent in range(-1022, 1024) for sign in (1, -1)
    ]
    values += [
        float(f"{rng.randrange(10**6)}e{rng.randint(-30, 30)}") for _ in range(10_000)
    ]
    values += [float(rng.randrange(10 ** rng.randint(14, 24))) for _ in range(10_000)]
    values += [rng.random() * 10 ** rng.randint(-5, 15) for _ in range(10_000)]
    actual = evaluate(spark, "double", values, format_double(col("x")))
    mismatches = [
        (text, brute_force.double_text(value))
        for text, value in zip(actual, values, strict=True)
        if text != brute_force.double_text(value)
    ]
    assert not mismatches, f"{len(mismatches)} {mismatches[:12]}"


def test_format_double_round_trips(spark):
    values = struct.unpack("20000d", random.Random(4).randbytes(160_000))
    actual = evaluate(spark, "double", values, format_double(col("x")))
    assert [repr(float(text)) for text in actual] == [repr(value) for value in values]


def test_stringify_rows_ignores_session_time_zone(crowded):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 120000)
    typed_df = table(
        crowded,
        "local timestamp_ntz, instant timestamp, fee decimal(5,2), tags array<string>, none int",
        [
            (
                timestamp,
                timestamp.replace(tzinfo=timezone.utc),
                Decimal("-12.50"),
                ["a", None],
                None,
            )
        ],
    )
    expected_text = "2024-03-10 02:30:00.12"
    assert collect_rows(stringify_rows(typed_df)) == [
        (expected_text, expected_text, "-12.50", "[a, null]", "")
    ]


def test_percent_rounds_half_up(spark):
    shares_df = table(
        spark, "part bigint, whole bigint", [(1, 16), (23, 80), (1, 3), (0, 0)]
    )
    actual_df = shares_df.select(percent(col("part"), col("whole")))
    assert collect_rows(actual_df) == [(6.3,), (28.8,), (33.3,), (None,)]
