from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from rostermend.llm.sharding import assign_shards, ring_points, write_shards
from tests.llm import corpus
from tests.llm.corpus import documents, collect_records
from tests.support import get_physical_plan

N_ROWS = 20_003


def create_doc_ids_df(spark):
    return spark.range(0, N_ROWS, 1, 5).toDF("doc_id")


def assert_shards_balanced_and_contiguous(records, n_shards):
    slots_by_shard = defaultdict(list)
    for record in records:
        slots_by_shard[record["shard"]].append(record["slot"])
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(records)
    assert max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_adding_a_shard_keeps_balance_and_reassigns_few_rows(spark):
    before, after = (
        collect_records(assign_shards(create_doc_ids_df(spark), n)) for n in (16, 17)
    )
    assert_shards_balanced_and_contiguous(before, 16)
    assert_shards_balanced_and_contiguous(after, 17)
    assignments = [
        {(r["doc_id"], r["shard"]) for r in records} for records in (before, after)
    ]
    assert len(assignments[0]) == N_ROWS
    assert len(assignments[0] - assignments[1]) < 2 * N_ROWS / 17


def test_hash_ring_assignment_skips_only_full_shards(spark):
    assigned_df = assign_shards(create_doc_ids_df(spark), 8, virtual_nodes=4, slack=0.1)
    assert "Python" not in get_physical_plan(assigned_df)
    rows = assigned_df.select(
        shiftrightunsigned(xxhash64("doc_id"), 2), "shard"
    ).collect()
    loads, (points, owners) = Counter(shard for _, shard in rows), zip(
        *ring_points(8, 4)
    )
    assert max(loads.values()) <= 1.1 * N_ROWS / 8 + 1
    skipped_shards = set()
    for position, shard in rows:
        start = bisect_left(points, position)
        probe_order = owners[start:] + owners[:start]
        skipped_shards.update(probe_order[: probe_order.index(shard)])
    assert skipped_shards
    assert all(loads[shard] >= int(1.1 * N_ROWS / 8) for shard in skipped_shards)


def test_edge_case_rows_are_sharded_deterministically_and_written_in_order(
    spark, tmp_path
):
    rows = [
        *corpus.make_edge_case_rows(1),
        *((7, f"one hot key {n % 9}") for n in range(40)),
    ]
    docs_df = corpus.with_conflicting_columns(
        documents(spark, rows), "Shard", "slot", "arc"
    )
    assigned_df = assign_shards(docs_df, 4)
    actual = collect_records(assigned_df)
    corpus.assert_columns_preserved(actual)
    assert Counter((r["doc_id"], r["text"]) for r in actual) == Counter(rows)
    assert_shards_balanced_and_contiguous(actual, 4)

    def get_assignments(records):
        return {(r["shard"], r["slot"]): r["text"] for r in records}

    assert get_assignments(
        collect_records(assign_shards(docs_df.repartition(5), 4))
    ) == get_assignments(actual)
    write_shards(assigned_df.select("text", "shard", "slot"), str(tmp_path / "shards"))
    slots = pq.read_table(tmp_path / "shards" / "shard=2")["slot"].to_pylist()
    assert slots == list(range(sum(r["shard"] == 2 for r in actual)))


@pytest.mark.parametrize(
    "options", [{"n_shards": 0}, {"n_shards": 10**6}, {"n_shards": 2, "slack": -1}]
)
def test_rejects_invalid_hash_ring_options(spark, options):
    with pytest.raises(ValueError):
        assign_shards(create_doc_ids_df(spark), **options)
