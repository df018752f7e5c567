"""Transfers are the cheapest ones, and shards come out even and complete."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from basketlens.llm.resharding import cheapest_transfers, even_shards_at, reshard, write_changed_shards


@pytest.mark.parametrize("seed", range(6))
def test_transfers_cost_no_more_than_any_other_assignment(seed):
    draw = random.Random(seed)
    units = [draw.randrange(3) for _ in range(7)]  # the old shard of each unit
    places = [draw.randrange(3) for _ in range(7)]  # a new shard with room for each
    price = {(i, j): draw.randrange(9) for i in range(3) for j in range(3)}
    flow = cheapest_transfers(Counter(units), Counter(places), lambda i, j: price[i, j])
    for side, want in ((0, units), (1, places)):
        got = Counter()
        for arc, amount in flow.items():
            got[arc[side]] += amount
        assert got == Counter(want)
    best = min(sum(price[pair] for pair in zip(units, order)) for order in permutations(places))
    assert sum(price[arc] * amount for arc, amount in flow.items()) == best


def test_the_fewest_bytes_move():
    flow = cheapest_transfers({0: 100, 1: 10, 2: 40}, {0: 50, 1: 50, 2: 50})
    assert flow == {(0, 0): 50, (0, 1): 40, (0, 2): 10, (1, 1): 10, (2, 2): 40}


def test_shards_are_even_and_slots_have_no_gaps(spark, sf001):
    rows = even_shards_at(spark, sf001).collect()
    documents = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n")).collect()}
    assert len(rows) == len(documents) and all(r["size"] == documents[r.doc_id].n + 8 for r in rows)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < max(r["size"] for r in rows)


def test_repeated_missing_and_no_rows(spark):
    rows = [(1, "a", 5, 9)] * 40 + [(None, None, None, 9)] * 40 + [(2, "b" * 300, 1, 9)]
    docs = spark.createDataFrame(rows, "id long, text string, home int, slot int")
    size = F.length(F.coalesce("text", F.lit(""))) + 8
    found = reshard(docs, F.col("home"), size, shards=3)
    assert found.columns == ["id", "text", "home", "old_shard", "shard", "slot"]
    assert Counter((r.id, r.text) for r in found.collect()) == Counter((r[0], r[1]) for r in rows)
    assert reshard(docs.limit(0), F.col("home"), size).count() == 0


def test_only_changed_shards_are_written(spark, tmp_path):
    docs = spark.createDataFrame([(i, 0 if i < 6 else 1 if i < 8 else 2) for i in range(12)], "id int, home int")
    found = reshard(docs, F.col("home"), F.lit(10), shards=3)
    assert write_changed_shards(found, str(tmp_path / "new")) == [0, 1]
    written = spark.read.parquet(str(tmp_path / "new")).collect()
    assert sorted(r.id for r in written) == list(range(8)) and Counter(r.shard for r in written) == {0: 4, 1: 4}
