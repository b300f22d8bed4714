"""Tests for shard balance, contiguous slot numbering, rebalancing and slot map versioning."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketbars.llm.sharding import (
    SlotMapStore,
    assign_shards,
    plan_slots,
    rebalance_slots,
    write_shards,
)
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_document_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)


def compute_bytes_per_shard(slot_map, slot_loads):
    bytes_per_shard = Counter()
    for shard, load in zip(slot_map.shard_of_slot, slot_loads):
        bytes_per_shard[shard] += load
    return bytes_per_shard


@pytest.fixture(scope="module")
def table(spark):
    """Return a skewed corpus in which a third of the rows have the same text."""
    return make_corpus_df(
        spark,
        [generate_text(seed % 900, 5 + seed % 900 % 40) for seed in range(1_000)]
        + [generate_text(0, 25)] * 500,
    )


def test_shards_are_balanced_and_only_hot_key_is_split(table):
    sharded_rows = assign_shards(table, plan_slots(table, 8)).collect()
    bytes_per_shard = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        bytes_per_shard[row.shard] += len(row.text) + 1
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
    assert (
        len(sharded_rows) == 1_500
        and sorted(bytes_per_shard) == list(range(8))
        and max(bytes_per_shard.values()) < 1.01 * min(bytes_per_shard.values())
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        generate_text(0, 25)
    ]
    repartitioned_df = table.repartition(5)
    assert sorted(
        assign_shards(repartitioned_df, plan_slots(repartitioned_df, 8)).collect()
    ) == sorted(sharded_rows)


@pytest.mark.parametrize(("shards", "most_moved"), [(8, 0), (9, 0.13), (6, 0.27)])
def test_rebalancing_keeps_data_movement_near_minimum(table, shards, most_moved):
    old_map = plan_slots(table, 8)
    new_map = rebalance_slots(old_map, table, shards)
    slot_loads = old_map.loads(table)
    bytes_per_shard = compute_bytes_per_shard(new_map, slot_loads)
    moved_bytes = sum(
        load
        for load, old_shard, new_shard in zip(
            slot_loads, old_map.shard_of_slot, new_map.shard_of_slot
        )
        if old_shard != new_shard
    )
    assert sorted(bytes_per_shard) == list(range(shards)) and max(
        bytes_per_shard.values()
    ) < 1.03 * min(bytes_per_shard.values())
    assert moved_bytes <= most_moved * sum(slot_loads)


def test_slot_map_store_loads_every_published_version(spark, table, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    first_map = plan_slots(table, 8)
    with pytest.raises(FileNotFoundError):
        store.load()
    second_map = rebalance_slots(first_map, table, 9)
    assert [store.publish(first_map), store.publish(second_map)] == [1, 2]
    assert [store.load(1), store.load()] == [first_map, second_map]


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    rows = make_document_rows([*EDGE_CASE_TEXTS, generate_text(1, 50_000)])
    edge_case_df = with_conflicting_columns(
        documents(spark, rows, rows, [(None,) * 5] * 2)
    ).withColumn("slot", F.lit("old"))
    sharded_df = assign_shards(edge_case_df, plan_slots(edge_case_df, 2))
    assert sharded_df.columns == [*edge_case_df.columns, "shard"]
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_shards = [
        pq.read_table(shard_dir).to_pydict()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sum(len(shard["slot"]) for shard in written_shards) == 20
    assert all(
        shard["slot"] == list(range(len(shard["slot"])))
        and set(shard["cell"]) == {"cell"}
        for shard in written_shards
    )


def test_empty_corpus_produces_uniform_slot_map(spark):
    slot_map = plan_slots(make_corpus_df(spark, []), 16)
    assert set(Counter(slot_map.shard_of_slot).values()) == {256}
    assert assign_shards(make_corpus_df(spark, []), slot_map).collect() == []
    with pytest.raises(ValueError, match="cannot make"):
        plan_slots(make_corpus_df(spark, []), 5, virtual_slots=4)
