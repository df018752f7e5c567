"""Benchmark decontamination against exact search and a brute-force score."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketlens.llm import decontaminate
from basketlens.llm.word_hashes import PUNCTUATION_AND_SPACE, WordHasher, shingles

# Questions and answers here are made up for the test.
ITEMS = [(1, "Which river runs through the old town of Karlsbrunn", "The small Ebra river"),
         (2, "Name the metal that melts at the lowest known temperature", "Mercury"),
         (3, "Which river runs through the new town of Karlsbrunn", "The wide Alva river"), (4, "", "")]


def test_wand_returns_all_items_above_the_threshold():
    chance = random.Random(3)
    items = [(i, " ".join(chance.choices([f"w{int(chance.paretovariate(0.7))}" for _ in range(90)], k=20)), "")
             for i in range(120)]
    index = decontaminate.build_index(items)
    for _ in range(150):
        words = {w for item in chance.sample(index.items, 3) for w in item.words.tolist() if chance.random() < 0.8}
        scores = {n: sum(dict(index.postings[w]).get(n, 0.0) for w in words) for n in range(len(index.items))}
        expected = {n for n, score in scores.items() if score >= index.min_score - 1e-9}
        assert {n for n, _ in index.search(words)} == expected
        assert not expected or len(index.candidates(np.array(sorted(words), np.uint64)))


def leaks(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS score", "1 AS item_id")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, question string, answer string")
    return sorted(((r["doc_id"] or 0, r["item_id"]) for r in decontaminate.find_leaks(
        docs, benchmark, question_col="question", answer_col="answer").collect()))


def test_question_and_answer_must_both_occur(spark):
    q1, a1 = ITEMS[0][1:]
    filler = "some words that are of no use here " * 40
    assert leaks(spark, [
        (1, f"{filler} {q1.upper()}? {a1}! {filler}"), (2, q1), (3, f"{q1} - Alva"), (4, None), (5, ""),
        (None, "name the metal that melts at the lowest known temperature: mercury"), (1, f"{q1} {a1}")]) == [
            (0, 2), (1, 1), (1, 1)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_every_verbatim_item_is_found(spark, data_root, which):
    folder = f"{data_root}/{which}"
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r["text"]}
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    expected = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_leaks_at(spark, folder).collect()}
    assert found == expected
    kept = decontaminate.drop_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                                    spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert {r["doc_id"] for r in kept.collect()} == set(docs) - {d for d, _ in expected}


def test_parts_and_empty_tables(spark, data_root, monkeypatch):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    benchmark = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    whole = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    monkeypatch.setattr(decontaminate, "INDEX_CHARS", 4000)
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark).collect()} == whole
    assert decontaminate.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_parts_score_edited_items_alike(spark, monkeypatch):
    # Items and their edited copies are made up for the test.
    chance = random.Random(5)
    items = [(i, " ".join(f"w{int(chance.paretovariate(0.7)) % 300}" for _ in range(chance.randrange(8, 40))) + ". " +
              " ".join(f"a{chance.randrange(40)}" for _ in range(4))) for i in range(60)]
    edited = [(i, " ".join(w for w in text.split() if chance.random() > 0.12)) for i, text in items]
    docs = spark.createDataFrame(edited, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)

    def scores():
        return {(r["doc_id"], r["item_id"]): (round(r["score"], 9), r["question_overlap"], r["answer_overlap"])
                for r in decontaminate.find_leaks(docs, benchmark).collect()}

    whole = scores()
    monkeypatch.setattr(decontaminate, "INDEX_CHARS", 3000)
    assert len(whole) > 10 and scores() == whole


def test_word_hashes_follow_the_words(monkeypatch):
    text = "The cat,\tthe CAT é " * 50 + "x" * 3000
    hasher = WordHasher()
    whole = hasher(text)
    words = text.replace("\t", " ").split(" ")
    lowered = ["".join(c.lower() if c < "\x80" else c for c in w) for w in words if w]
    assert len(whole) == len(lowered)
    assert len(set(whole.tolist())) == len(set(lowered))
    monkeypatch.setattr("basketlens.llm.word_hashes.STRETCH", 100)
    assert (hasher(text) == whole).all()
    assert len(WordHasher(PUNCTUATION_AND_SPACE)("a-b c")) == 3
    assert len(shingles(whole[:2], 3)) == 1 and len(shingles(whole[:0], 3)) == 0
