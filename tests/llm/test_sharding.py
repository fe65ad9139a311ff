import zlib
from collections import defaultdict

import numpy as np

from dugout.llm.sharding import assign_shards, jump_hash, write_shards


def jump_one(key, shards):
    """The published loop for one key."""
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2.0**31 / ((key >> 33) + 1)))
    return b


def test_jump_hash_equals_the_loop_and_moves_keys_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 5000)
    before, after = jump_hash(keys, 24), jump_hash(keys, 25)
    assert [jump_one(int(k) % 2**64, 24) for k in keys] == before.tolist()
    assert set(after[before != after]) == {24}
    assert abs((before != after).mean() - 1 / 25) < 0.01
    assert np.bincount(before).min() > 150


def test_slots_are_gapless_and_odd_rows_have_a_place(odd_docs, no_docs):
    rows = assign_shards(odd_docs, 3).collect()
    assert len(rows) == odd_docs.count()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[5].size, by_id[5].text_crc32) == (8, 0)
    assert by_id[3].size == len("Été à Paris".encode()) + 8
    assert by_id[3].text_crc32 == zlib.crc32("Été à Paris".encode())
    assert assign_shards(no_docs, 3).count() == 0


def test_written_shards_hold_every_row(spark, odd_docs, scratch):
    write_shards(odd_docs.drop("shard"), f"{scratch}/shards", 3, tasks_per_shard=2)
    back = spark.read.parquet(f"{scratch}/shards")
    placed = {r.doc_id: r.shard for r in assign_shards(odd_docs, 3).collect()}
    assert back.count() == odd_docs.count()
    assert {r.doc_id: r.shard for r in back.collect()} == placed
