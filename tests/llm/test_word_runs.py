"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import pytest

from basketlens.llm.word_runs import collapse_runs, run_digests


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def _texts() -> list[list[str]]:
    draw = random.Random(3)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 1000, list("abab" * 4), list("aabaab" * 5 + "aab")]
    for letters in (1, 2, 3, 30):
        for _ in range(60):
            words = [f"w{draw.randrange(letters)}" for _ in range(draw.randrange(60))]
            for _ in range(draw.randrange(3)):
                at, period = draw.randrange(len(words) + 1), draw.randrange(1, 12)
                motif = [f"w{draw.randrange(letters)}" for _ in range(period)]
                words[at:at] = (motif * 9)[:draw.randrange(9 * period)]
            texts.append(words)
    return texts


def test_runs_match_brute_force(spark):
    texts = _texts()
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = {r.doc_id: r for r in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, words in enumerate(texts):
        want = _runs(words)
        assert [tuple(r) for r in found[i].runs] == want, words
        assert found[i].collapsed == _collapsed(words, want)


def test_odd_rows_and_white_space(spark):
    rows = [(None, "a\xa0b \x0b a\xa0b\n" * 3), (1, None), (1, ""), (1, " \t\n"), (2, "x " * 200_000), (2, "x " * 200_000)]
    docs = spark.createDataFrame([(*row, 7, "c") for row in rows], "doc_id long, text string, runs int, id string")
    found = collapse_runs(docs).collect()
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=repr) == sorted(
        [(None, [(0, 6, 1)], "a\xa0b"), *[(1, [], "")] * 3, *[(2, [(0, 200_000, 1)], "x")] * 2], key=repr)
    assert collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text,best", [
    ("a b a b a b a b c c c c c c", (8, 6, 1, 6000)), ("a a a a a a b b b b b b", (0, 6, 1, 6000)),
    ("x a b c a b c a b c a b c a", (1, 13, 3, 4333)), ("no run here", (None,) * 4)])
def test_the_run_repeated_most_often_is_reported(spark, text, best):
    row = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.start, row["length"], row.period, row.exponent_milli) == best
