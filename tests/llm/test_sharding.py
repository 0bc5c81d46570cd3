import bisect
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kilocast.llm.jobs import shard_report
from kilocast.llm.sharding import WAVES, HashRing, assign_shards, write_shards
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    create_df_with_conflicting_columns,
)


def assert_balanced_without_gaps(rows: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots_by_shard
    )


def test_shard_report_is_balanced_without_python_udfs(spark, corpus, texts):
    report_df = shard_report(spark, corpus)
    rows = report_df.collect()
    shards_by_text = defaultdict(set)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(expected)
    assert_balanced_without_gaps(rows, 8)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert sum(len(shards) - 1 for shards in shards_by_text.values()) < 8
    assert not re.search(
        "Python|Pandas|Arrow", report_df._jdf.queryExecution().executedPlan().toString()
    )


def test_count_based_assignment_matches_sequential_assignment(spark):
    keys_df = spark.range(503).select(
        "id", F.xxhash64("id").alias("at"), F.xxhash64(F.xxhash64("id")).alias("wave")
    )
    rows = assign_shards(
        keys_df, 5, key_column="id", id_column="id", virtual_nodes=3
    ).collect()
    ring = HashRing(5, 3)
    loads = Counter()
    capacities = [101, 101, 101, 100, 100]
    num_passes = 0

    def find_successor_node(row) -> int:
        return bisect.bisect_left(ring.points, row.at) % len(ring.points)

    pending_rows = sorted(
        rows, key=lambda row: (row.wave % WAVES, find_successor_node(row), row.at)
    )
    while pending_rows:
        available_shards, overflow_rows = {
            shard for shard in range(5) if loads[shard] < capacities[shard]
        }, []
        for row in pending_rows:
            shard = next(
                shard
                for shard in (ring.shards * 2)[find_successor_node(row) :]
                if shard in available_shards
            )
            if loads[shard] == capacities[shard]:
                overflow_rows.append(row)
            else:
                assert (row.shard, row.slot) == (shard, loads[shard])
                loads[shard] += 1
        pending_rows = overflow_rows
        num_passes = num_passes + 1
    assert num_passes > 1


def test_adding_a_shard_reassigns_few_rows(spark):
    keys_df = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    before, after = (
        dict(assign_shards(keys_df, num_shards).select("doc_id", "shard").collect())
        for num_shards in (8, 9)
    )
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 20_000 * 1.6 / 9


def test_hot_key_and_edge_case_rows_are_balanced_and_written_in_slot_order(
    spark, tmp_path
):
    rows = [
        *((n, "hot") for n in range(700)),
        *((n, str(n)) for n in range(300)),
        *[(None, None)] * 70,
        (1, ""),
    ]
    assigned_df = assign_shards(create_df_with_conflicting_columns(spark, rows), 4)
    assigned_rows = assigned_df.collect()
    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(rows)
    assert_balanced_without_gaps(assigned_rows, 4)
    assert_extra_columns_preserved(assigned_df, "shard", "slot")
    assert Counter(
        assign_shards(
            create_df_with_conflicting_columns(spark, rows[::-1]).repartition(3), 4
        ).collect()
    ) == Counter(assigned_rows)

    write_shards(assigned_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(267))


def test_fewer_rows_than_shards(spark):
    assert_balanced_without_gaps(
        assign_shards(
            create_df_with_conflicting_columns(spark, [(1, "a"), (2, "a"), (3, "b")]), 8
        ).collect(),
        8,
    )
