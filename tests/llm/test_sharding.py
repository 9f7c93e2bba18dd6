import functools
import itertools
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyglass.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows, collect_rows
from tests.sessions import table

SCHEMA = "doc_id long, size long, family string"


def least_capacity(sizes, num_shards):
    """Return the minimum possible size of the largest shard by trying every split point."""
    prefix_sums = [0, *itertools.accumulate(sizes)]

    @functools.cache
    def min_capacity(end, num_parts):
        if num_parts == 1:
            return prefix_sums[end]
        return min(
            max(
                min_capacity(split, num_parts - 1),
                prefix_sums[end] - prefix_sums[split],
            )
            for split in range(end + 1)
        )

    return min_capacity(len(sizes), num_shards)


@pytest.mark.parametrize("hot_share", [0, 1 / 3], ids=["even", "a third in one group"])
def test_minimizes_largest_shard_size(crowded, hot_share):
    rng = random.Random(5)
    families = (
        "hot" if rng.random() < hot_share and n > 99 else str(rng.randrange(900))
        for n in range(600)
    )
    rows = [
        (n, int(rng.paretovariate(2) * 99), family) for n, family in enumerate(families)
    ]

    result_df = assign_shards(table(crowded, SCHEMA, rows), 7, group="family", detail=8)

    assignments = sorted(result_df.collect(), key=lambda row: (row.shard, row.slot))
    assert_same_rows([row[:3] for row in assignments], rows)
    family_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, family in rows:
        family_sizes[family] += size
    for row in assignments:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert max(shard_sizes.values()) == least_capacity(list(family_sizes.values()), 7)
    assert list(slots_by_shard) == list(range(7))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    runs = itertools.groupby(assignments, lambda row: (row.family, row.shard))
    assert [family for (family, _), _ in runs] == list(family_sizes)


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [(None, 5, "x"), (1, None, "y"), (2, 5, None), (2, 5, None), (3, -9, "z")]
    result_df = assign_shards(
        table(spark, "doc_id long, size int, shard string", rows), 4
    )
    assert result_df.columns == ["doc_id", "size", "shard", "slot"]
    assert collect_rows(result_df, "shard", "slot") == [
        (None, 5, 0, 0),
        (1, None, 1, 0),
        (2, 5, 1, 1),
        (2, 5, 1, 2),
        (3, -9, 3, 0),
    ]


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(table(spark, SCHEMA, []), 3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(table(spark, SCHEMA, []), 0)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        spark.range(99, -1, -1).selectExpr("id % 2 AS shard", "id div 2 AS slot"),
        f"{tmp_path}/out",
    )
    files = sorted(tmp_path.glob("out/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == [*range(50)]
