"""The shingle join against all pairs, and connected components against a plain search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketlens.llm import shingle_join
from basketlens.llm.components import connected_components
from basketlens.llm.word_hashes import mix


def components_by_hand(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


def word_sets(texts, size):
    sets = {}
    for i, text in texts.items():
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for c in "\t\n\x0b\f\r":
            lowered = lowered.replace(c, " ")
        words = [w for w in lowered.split(" ") if w]
        n = min(size, len(words))
        sets[i] = {tuple(words[j:j + n]) for j in range(len(words) - n + 1)} if words else set()
    return sets


def pairs_by_hand(sets, percent):
    index = {}
    for i, tokens in sets.items():
        for token in tokens:
            index.setdefault(token, []).append(i)
    for i, tokens in sets.items():
        shared = {}
        for token in tokens:
            for j in index[token]:
                if j < i:
                    shared[j] = shared.get(j, 0) + 1
        for j, n in shared.items():
            if 100 * n >= percent * (len(tokens) + len(sets[j]) - n):
                yield i, j


def check(spark, texts, size, percent):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in shingle_join.join_similar(docs, size, percent).collect()}
    sets = word_sets(texts, size)
    expected = components_by_hand(texts, pairs_by_hand(sets, percent))
    assert {i: r["n_shingles"] for i, r in rows.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r["component_id"] for i, r in rows.items()} == expected


def varied_texts(seed, families=25, copies=12):
    """Random texts and altered copies of them, short ones included."""
    chance = random.Random(seed)
    texts, boiler = {}, " ".join(f"menu{i}" for i in range(12))
    for _ in range(families):
        words = [f"w{chance.randrange(400)}" for _ in range(chance.choice([1, 2, 4, 8, 15, 40, 120]))]
        for _ in range(chance.randrange(1, copies)):
            changed = [w if chance.random() > 0.02 else f"x{chance.randrange(10 ** 6)}" for w in words]
            texts[len(texts)] = " ".join(changed) + chance.choice(["", f"\n{boiler}", " END"])
    return texts | {len(texts): None, len(texts) + 1: "", len(texts) + 2: " \n", len(texts) + 3: "ONE Two",
                    len(texts) + 4: "one\ttwo"}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_small_tables_match_all_pairs(spark, size, percent, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCUMENTS", 4)
    check(spark, varied_texts(size), size, percent)


def test_empty_blocks_add_no_links(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 50)  # three blocks for two texts
    texts = [" ".join(f"w{family}x{i}" for i in range(60)) for family in range(12)]
    docs = spark.createDataFrame([(2 * i + more, text + " end" * more) for i, text in enumerate(texts)
                                  for more in (0, 1)], "doc_id long, text string")
    rows = shingle_join.join_similar(docs).collect()
    assert {(r["doc_id"], r["n_links"], r["component_id"]) for r in rows} == {(i, 1, i - i % 2) for i in range(24)}


@pytest.mark.parametrize("which, size, percent", [("sf0.01", 3, 90), ("odd", 5, 80)])
def test_corpus_matches_all_pairs(spark, data_root, which, size, percent):
    rows = spark.read.parquet(f"{data_root}/{which}/documents.parquet").collect()
    check(spark, {r["doc_id"]: r["text"] for r in rows}, size, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_always_share_a_signature(percent):
    chance = np.random.default_rng(percent)
    pool = np.unique(mix(np.arange(1, 60_000, dtype=np.uint64)))
    for _ in range(1500):
        size = int(chance.integers(1, 60))
        base = chance.choice(pool, size, replace=False)
        other = np.unique(np.concatenate([base[int(chance.integers(0, 1 + size // 8)):], chance.choice(
            pool, int(chance.integers(0, 1 + size // 8)))]))
        base = np.unique(base)
        shared = len(np.intersect1d(base, other))
        common = np.sort(chance.choice(base, int(chance.integers(0, size + 1)), replace=False))
        if 100 * shared >= percent * (len(base) + len(other) - shared):
            signed = [shingle_join.signatures(s, common, percent) for s in (base, other)]
            assert len(np.intersect1d(*signed))


@pytest.mark.parametrize("size", [40, 300, 1000])
def test_a_set_has_no_more_signatures_than_needed(size):
    tokens = np.sort(mix(np.arange(size, dtype=np.uint64)))
    sizes = shingle_join.SIZE_LEVELS
    levels = 1 + sum(size * 80 // 100 < level <= size for level in sizes)
    assert len(shingle_join.signatures(tokens, tokens[:0], 80)) <= levels * (size * 20 // 80 + 1)


def test_signatures_are_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "SIGNATURES_PER_TASK", 50)
    check(spark, varied_texts(3), 3, 80)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(3, 3), (50, 51), (51, 50)]
    chance = random.Random(1)
    chance.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "node long, other long")).collect()
    edges.remove((3, 3))
    expected = components_by_hand({i for e in edges for i in e}, edges)
    assert len(found) == len(expected) and {r["node"]: r["root"] for r in found} == expected


def test_one_of_each_stays_and_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(9, text), (4, text + " end"), (4, text + " end"), (None, text), (7, "other"), (8, None), (1, "")],
        "doc_id long, text string").selectExpr("*", "1 AS root", "2 AS links", "3 AS doc")
    kept = shingle_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 7, 8]
    assert shingle_join.join_similar(docs.limit(0)).count() == 0
    repeated = spark.createDataFrame([(1, text), (1, text), (1, "unlike"), (2, text + " end")], docs.schema[:2])
    assert sorted((r["doc_id"], r["n_links"], r["component_id"]) for r in shingle_join.join_similar(
        repeated).collect()) == [(1, 0, 1), (1, 1, 1), (1, 1, 1), (2, 1, 1)]
    # A near copy goes, but not the unlike text under its id.
    mixed = spark.createDataFrame([(1, text), (2, text + " end"), (2, "unlike")], docs.schema[:2])
    assert sorted(tuple(r) for r in shingle_join.keep_one_of_each(mixed).collect()) == [(1, text), (2, "unlike")]
