"""Tests for URL blocklist filtering. All URLs and blocklist entries are synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from tallyglass.llm.url_filters import (
    drop_blocked,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.sessions import table

ENTRIES_SCHEMA = (
    "pattern string, action string, listed_at timestamp, expires_at timestamp"
)
CAPTURES_SCHEMA = "n int, url string, fetched_at timestamp"
ACTIONS = ["remove", "allow", "block"]


def epoch_day(days):
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(days=days)


def find_matching_entry(entries, host, path, fetched_at):
    labels = host.split(".")
    segments = path.split("/")[1:]
    for label_offset in range(len(labels)):
        for depth in range(len(segments), -1, -1):
            pattern = "/".join([".".join(labels[label_offset:]), *segments[:depth]])
            history = [
                entry
                for entry in entries
                if entry[0] == pattern and entry[2] <= fetched_at
            ]
            history.sort(
                key=lambda entry: (
                    entry[2],
                    ACTIONS.index(entry[1]),
                    entry[3] or epoch_day(9999),
                )
            )
            if (
                history
                and history[-1][1] != "remove"
                and fetched_at < (history[-1][3] or epoch_day(9999))
            ):
                return history[-1][1] == "block", pattern
    return False, None


@pytest.mark.parametrize(("session", "period_days"), [("spark", 1000), ("crowded", 7)])
def test_captures_match_entries_valid_at_fetch_time(request, session, period_days):
    spark = request.getfixturevalue(session)
    rng = random.Random(period_days)
    hosts = ["a.test", "b.a.test", "c.b.a.test", "ba.test", "other.test"]
    paths = ["", "/x", "/x/y", "/xy", "/X"]
    entries = [
        (
            rng.choice(hosts[:4]) + rng.choice(["", *paths[:3]]),
            rng.choice(ACTIONS),
            epoch_day(rng.randrange(-40, 40, 4)),
            rng.choice([None, epoch_day(rng.randrange(-50, 70))]),
        )
        for _ in range(90)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), epoch_day(rng.randrange(-50, 90)))
        for _ in range(900)
    ]
    captures = [
        (n, f"https://{host}{path}", fetched_at)
        for n, (host, path, fetched_at) in enumerate(fetches)
    ]

    flagged_df = flag_blocked_captures(
        table(spark, CAPTURES_SCHEMA, captures),
        table(spark, ENTRIES_SCHEMA, entries * 2),
        period_days,
    )

    expected = [
        (n, *find_matching_entry(entries, *fetch)) for n, fetch in enumerate(fetches)
    ]
    assert_same_rows(
        flagged_df.select("n", "blocked", "matched_pattern").collect(), expected
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("HTTP://A.test./x/", "block", epoch_day(1), None),
        ("a.test/x", "remove", epoch_day(100), None),
        ("a.test/x", " Allow", epoch_day(200), epoch_day(210)),
        ("b.test", "allow", epoch_day(5), None),
        ("b.test", "block", epoch_day(5), None),
        *[
            (None, "block", epoch_day(1), None),
            ("c.test", "?", epoch_day(1), None),
            ("d.test", "block", None, None),
        ],
    ]
    intervals_df = build_validity_intervals(table(spark, ENTRIES_SCHEMA, entries))
    epoch_days_df = intervals_df.selectExpr(
        "pattern",
        "action",
        *(f"unix_date(date({name}))" for name in intervals_df.columns[2:]),
    )
    assert_same_rows(
        epoch_days_df.collect(),
        [
            ("a.test/x", "block", 1, 100),
            ("a.test/x", "allow", 200, 210),
            ("b.test", "block", 5, None),
        ],
    )


def test_drops_blocked_url_variants_and_keeps_unmatched_rows(spark):
    entries_df = table(
        spark, ENTRIES_SCHEMA, [("bad.test", "block", epoch_day(0), None)]
    ).drop("expires_at")
    blocked_urls = [
        "bad.test",
        " HTTPS://user@WWW.Bad.Test.:8080//a?q#f",
        "//" + "x." * 5000 + "bad.test" + "/y" * 5000,
    ]
    unmatched_urls = [
        None,
        "",
        "http://",
        "notbad.test",
        "bad.test@good.test",
        "good.test/?u=a@bad.test",
        "[::1]:80",
    ]
    unmatched_rows = [(0, url, epoch_day(1)) for url in unmatched_urls * 2] + [
        (0, "bad.test", None),
        (0, "bad.test", epoch_day(-1)),
    ]
    captures_df = table(
        spark,
        CAPTURES_SCHEMA,
        unmatched_rows + [(1, url, epoch_day(0)) for url in blocked_urls],
    )
    assert_same_rows(
        drop_blocked(
            captures_df.withColumnRenamed("n", "blocked"), entries_df
        ).collect(),
        captures_df.filter("n = 0").collect(),
    )


@pytest.mark.parametrize("captures", [[], [(1, "a.test", epoch_day(1))]])
def test_empty_blocklist_blocks_nothing(spark, captures):
    flagged_df = flag_blocked_captures(
        table(spark, CAPTURES_SCHEMA, captures), table(spark, ENTRIES_SCHEMA, [])
    )
    assert collect_rows(flagged_df.select("blocked")) == [(False,)] * len(captures)
