"""Generate small edge-case tables with the schemas that the built-in queries expect.

All content, including the addresses and the malformed CSV text, is synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")

TABLES = """uploads upload_records column_labels grade_files export_lines grades signups
    survey_answers upload_files region nation customer supplier part orders lineitem
    events documents""".split()

_TEXTS = [
    "",
    " ",
    "  ",
    "\t",
    "\u00a0",
    "Other",
    "Other",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
]
_TEXTS += ["two\nlines", 'say "hi"', "\uff5e", "😀", "null", "x" * 3000]
_DOUBLES = [
    0.0,
    -0.0,
    NAN,
    INF,
    -INF,
    -3.0,
    100.0,
    9.999999999999998,
    10.0,
    5e-4,
    1.25e7,
    42.5,
]
# In New York, DST makes the first timestamp nonexistent and the second ambiguous.
_TIMESTAMPS = [datetime(2024, 3, 10, 2, 30), datetime(2024, 11, 3, 1, 30)]
_TIMESTAMPS += [
    datetime(2024, 1, 1, 23, 59, 59, 999999),
    datetime(2024, 4, 1),
    datetime(2024, 3, 9),
]
_DATES = [
    date(1900, 1, 1),
    date(2022, 12, 31),
    *(date(2023, 1, day) for day in range(1, 12)),
]

# Cell values grouped by inferred column type, including near misses.
_CELL_POOLS = [
    [
        "7",
        "007",
        "+7",
        "-0",
        "0",
        "2147483647",
        "-2147483648",
        *map(str, range(20, 200, 9)),
    ],
    ["1", "2147483648", "9007199254740993", "9007199254740992", "-9007199254740993"],
    ["-9223372036854775808", "9223372036854775808", "9" * 38, "0" * 50 + "1"],
    ["1", "9" * 39, "2e23", "282879384806159000"],
    [
        "2.50",
        "2.5",
        ".5",
        "5.",
        "-0.0",
        "0",
        "NaN",
        "Inf",
        "-Infinity",
        "2.5e-4",
        "1E7",
        "61",
    ],
    [f"2023-{month:02d}-28" for month in range(1, 13)] + ["2024-02-29"],
    [
        "2024-03-10",
        "2024-03-10 00:00:00",
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:00.500",
    ],
    ["true", "TRUE", "False", '"false"'],
    [
        "2023-02-30",
        "2023-1-5",
        "2023-01-01 24:00:00",
        " 1",
        "1 ",
        "1d",
        "nan",
        "yes",
        "１",
        ".",
    ],
    [
        "Other",
        " ",
        "  ",
        '"a,b"',
        '"say \\"hi\\""',
        '"l1\nl2"',
        "in\\out",
        '"c:\\\\x\\y"',
        '5" x',
    ],
    [*map(str, range(40)), "N/A"],
    ["", " ", "  ", "   ", '""'],
]
_HEADER_FIELDS = [
    "a b",
    "a-b",
    "a_b_2",
    "A_B",
    "x",
    "X",
    "",
    '""',
    "%%%",
    "2023 sales",
    " id",
]
_HEADER_FIELDS += ["이름", "𠀀", "m²", "e\u0301", "_c1", '"Total, net"', "cnt", "３rd"]
_MALFORMED_FIELDS = [
    '"cut of',
    '"big" one',
    '"said ""so"""',
    '"ends in\\"',
    "bare\nline",
    "cr\r",
]
_FILE_NAMES = ["export.csv"] * 6 + [
    "Export.csv",
    "../up.csv",
    "a=[*].csv",
    "b.csv",
    "",
    None,
]

_GRADE_HEADER = (
    "Result ID,Programme,Student #,School,2nd try?,Level,Score (%),Score,Exam Date,Graded At,"
    'Club / Team,count,Due date,"Remark, if any"'
)


def write_tables(output_dir: Path, reference_dir: str, empty: bool = False) -> str:
    """Write edge-case or empty Parquet tables using the table schemas in `reference_dir`."""
    for name in TABLES:
        schema = pq.read_schema(f"{reference_dir}/{name}.parquet").remove_metadata()
        rng = random.Random(name)
        generate_rows = _TABLE_GENERATORS.get(name)
        rows = (
            []
            if empty
            else (
                generate_rows(rng)
                if generate_rows
                else _generate_typed_rows(rng, schema, name)
            )
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _value_pool(data_type: pa.DataType) -> list:
    pools = [
        (pa.types.is_int32, [-7, 0, 1, 3, 9, 10, 11, 12, 20, 99999999, 2**31 - 1]),
        (
            pa.types.is_int64,
            [1, 1, 1, 1, 2, 9, 10, 2**53, 2**53 + 1, -(2**53), -(2**53) - 1],
        ),
        (pa.types.is_floating, _DOUBLES),
        (
            pa.types.is_decimal,
            [Decimal(cents).scaleb(-2) for cents in range(-1250, 9000, 625)],
        ),
        (pa.types.is_boolean, [True, False]),
        (pa.types.is_date, _DATES),
        (pa.types.is_timestamp, _TIMESTAMPS),
        (pa.types.is_list, [[], [None], ["null"], [""], ["a, b"], ["a", "b"]]),
        (
            pa.types.is_struct,
            [{"kind": None, "major": None}, {"kind": "phone", "major": 14}],
        ),
    ]
    return next((pool for matches, pool in pools if matches(data_type)), _TEXTS)


def _generate_typed_rows(
    rng: random.Random, schema: pa.Schema, table_name: str
) -> list[tuple]:
    """Generate rows of a unique key and values sampled from all or part of each type's pool.

    The signups, lineitem and events tables also get duplicates of the first row.
    """
    pools = []
    for field in list(schema)[1:]:
        pool = _value_pool(field.type) + ([] if field.name == "received_at" else [None])
        is_question = table_name == "survey_answers" and field.name.startswith("q")
        pools.append(
            rng.sample(pool, rng.randint(1, len(pool))) if is_question else pool
        )
    rows = [(3 * key - 30, *map(rng.choice, pools)) for key in range(230)]
    return (
        rows + rows[:1] * 40
        if table_name in ("signups", "lineitem", "events")
        else rows
    )


def _generate_uploads(rng: random.Random) -> list[tuple]:
    return [
        (job_id, rng.choice(_FILE_NAMES), rng.choice(_TIMESTAMPS))
        for job_id in range(-1, 44)
    ]


def _generate_upload_records(rng: random.Random) -> list[tuple]:
    rows, texts = [], []
    for job_id in range(46):
        if job_id and rng.random() < 0.3:
            texts = texts[:1] + rng.sample(texts[1:] * 2, len(texts) - 1)
        else:
            texts = _generate_upload_lines(rng, _CELL_POOLS if job_id == 0 else None)
        for record_no, text in enumerate(texts):
            num_copies = (
                1 if job_id == 0 and record_no < 130 else rng.choice([0, 2, *[1] * 25])
            )
            sent_at = datetime(2024, 3, 1) + timedelta(hours=rng.randrange(900))
            rows += [(job_id, record_no, sent_at, text)] * num_copies
    return rows


def _generate_upload_lines(
    rng: random.Random, pools: list[list[str]] | None
) -> list[str]:
    num_records = 200 if pools else rng.choice([0, 1, 2, 4, 12, 30])
    pools = pools or rng.choices(_CELL_POOLS, k=rng.randint(1, 6))
    header = rng.choice(["", "", "\ufeff"]) + ",".join(
        rng.choices(_HEADER_FIELDS, k=len(pools))
    )
    if num_records < 200 and rng.random() < 0.1:
        header += ',"Last'
    records = [_generate_csv_record(rng, pools) for _ in range(num_records)]
    malformed_suffixes = (
        f",{rng.choice(_MALFORMED_FIELDS)}" if rng.random() < 0.05 else ""
        for _ in records
    )
    return [
        header,
        *(
            record + suffix
            for record, suffix in zip(records, malformed_suffixes, strict=True)
        ),
    ]


def _generate_csv_record(rng: random.Random, pools: list[list[str]]) -> str:
    cells = [rng.choice([*pool, ""]) for pool in pools] + ["", '"extra, cell"']
    return ",".join(
        cells[: rng.randint(0, len(cells)) if rng.random() < 0.2 else len(pools)]
    )


def _generate_grade_files(rng: random.Random) -> list[tuple]:
    pools = [
        _CELL_POOLS[index] for index in (1, 11, 0, 9, 7, 10, 4, 2, 5, 6, 9, 3, 8, 9)
    ]
    texts = ["", "\ufeff", "\r\n\n", _GRADE_HEADER]
    for num_records in (1, 1, 2, 30, 120):
        lines = [
            "",
            _GRADE_HEADER,
            *(_generate_csv_record(rng, pools) for _ in range(num_records)),
        ][num_records % 2 :]
        text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
        texts.append(
            rng.choice(["", "\ufeff"]) + rng.choice([text, text.rstrip("\r\n")])
        )
    return [
        (index * 3 - 8, "results.csv", rng.choice(_TIMESTAMPS), text)
        for index, text in enumerate(texts)
    ]


def _generate_upload_files(rng: random.Random) -> list[tuple]:
    tokens = [
        "a",
        "B",
        "b",
        "7",
        ",",
        ";",
        ";",
        "\t",
        "|",
        '"',
        '""',
        "\\",
        "\n",
        "\r",
        "\r\n",
    ]
    texts = [
        "",
        "\ufeff",
        "\r\n\r",
        "only;a header",
        '""',
        "one\rcolumn\r",
        'a|b\n1|"never\n',
    ]
    texts += ["".join(rng.choices(tokens, k=size)) for size in (*range(1, 60, 3), 900)]
    for separator, line_end in zip(",;\t|", ["\n", "\r", "\r\n", "\n\n"], strict=True):
        texts.append(
            line_end.join(_generate_upload_lines(rng, None)).replace(",", separator)
        )
    folders = ["inbox", "inbox", "Inbox", "", None]
    return [
        (index * 2 - 5, rng.choice(folders), "a.csv", text)
        for index, text in enumerate(texts)
    ]


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    fields = [
        "",
        '""',
        "plain",
        "back\\",
        '"a,""b"""',
        'in"si,d"e',
        '"\n\n"',
        '"x" y',
        "cr\r",
    ]
    fields.append('"' + "\nT9,2024-01-01,looks like,a record,1" * 40 + '"')
    records = [",".join(rng.choices(fields, k=rng.randint(0, 7))) for _ in range(60)]
    text = "\n".join(
        ["", "Ticket,Opened on,Topic,Message,Rating", *records, 'T0,"never\nclosed']
    )
    return [(index**3 - 50, line) for index, line in enumerate(text.split("\n"))]


def _generate_column_labels(rng: random.Random) -> list[tuple]:
    roles = ["measure", "category"]
    return [(rng.randrange(50), rng.randrange(8), rng.choice(roles)) for _ in range(60)]


_TABLE_GENERATORS = {
    "uploads": _generate_uploads,
    "upload_records": _generate_upload_records,
    "grade_files": _generate_grade_files,
    "upload_files": _generate_upload_files,
    "export_lines": _generate_export_lines,
    "column_labels": _generate_column_labels,
}
