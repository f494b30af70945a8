"""Shards are even, complete and keep groups together."""

from collections import Counter, defaultdict

from sparkfit.llm.sharding import accepted_shares, assign_shards


def test_shards_are_even_and_keep_groups_together(spark):
    # A third of the rows share one group; the rest are in pairs, alone or without a group.
    rows = [(k, 1 if k % 3 == 0 else k // 6 if k % 3 == 1 else None if k < 9 else k) for k in range(1000)]
    placed = assign_shards(spark.createDataFrame(rows, "id long, group long"), 7).collect()
    assert sorted(r.id for r in placed) == list(range(1000))
    sizes, slots, homes = Counter(r.shard for r in placed), defaultdict(list), defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        homes[r.group].add(r.shard)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) - 1 for h in homes.values()) <= 6


def test_odd_tables(spark):
    few = spark.createDataFrame([(1, 5), (1, 5), (None, None)], "id long, group long")
    assert sorted(Counter(r.shard for r in assign_shards(few, 4).collect()).values()) == [1, 1, 1]
    assert assign_shards(few.limit(0), 4).count() == 0


def test_quotas_bound_what_a_shard_takes_in():
    moves, sizes = [[0, 50, 0], [0, 0, 0], [0, 50, 0]], [100, 100, 100]
    shares = accepted_shares(moves, sizes)
    assert sizes[1] + shares[1] * 100 <= 1.05 * 100 + 1e-9
