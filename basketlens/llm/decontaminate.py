"""Test items of a benchmark that occur in training texts.

The test items form a small inverted index with BM25 weights, and every
passage of every document is a query against it. Weights are divided by the
score that an item gets from its own text, so one threshold holds for all
items. Adding up the weights of the rarer words rules out nearly all passages.
The rest are searched with block-max WAND, which returns every item above the
threshold. A match counts only if the item's question and its
answer both occur in the passage.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import read_documents, staged, staged_ids
from .word_hashes import PUNCTUATION_AND_SPACE, WordHasher, shingles

K1, B = 1.2, 0.75
#: Share of an item's own BM25 score that a passage must reach.
MIN_SCORE = 0.6
#: Share of the three-word sequences of question and of answer that must occur.
MIN_OVERLAP = 0.6
GRAM = 3
BLOCK = 16
#: Characters of test items in one index; a larger benchmark is searched in parts.
INDEX_CHARS = 20_000_000


@dataclass(frozen=True)
class Item:
    item_id: int | None
    words: np.ndarray
    question: np.ndarray
    answer: np.ndarray


@dataclass(frozen=True)
class Benchmark:
    """What the weights depend on besides an item: values of the whole benchmark."""
    items: int
    mean: float
    longest: int
    #: In how many items each word occurs, at least for the words of one index.
    found: dict[int, int]


def split_item(text: str) -> tuple[str, str]:
    """A text without separate fields: the last sentence is its answer."""
    body = text.rstrip(" .!?\n")
    cut = max(body.rfind(mark) for mark in (". ", "? ", "! ", ".\n", "?\n", "!\n"))
    return (text[:cut + 1], text[cut + 1:]) if cut > 0 else (text, text)


class BlockMaxIndex:
    """Postings of normalised BM25 weights, in blocks that know their maximum."""

    def __init__(self, items: list[Item], min_score: float = MIN_SCORE, whole: Benchmark | None = None):
        self.items, self.min_score = items, min_score
        whole = whole or Benchmark(
            len(items), sum(len(item.words) for item in items) / max(len(items), 1),
            max((len(item.words) for item in items), default=0),
            Counter(word for item in items for word in set(item.words.tolist())))
        self.longest, found, mean = whole.longest, whole.found, whole.mean
        self.postings: dict[int, list[tuple[int, float]]] = {}
        for number, item in enumerate(items):
            weights = {}
            for word, count in Counter(item.words.tolist()).items():
                rarity = math.log(1 + (whole.items - found[word] + 0.5) / (found[word] + 0.5))
                weights[word] = rarity * count * (K1 + 1) / (
                    count + K1 * (1 - B + B * len(item.words) / mean))
            total = sum(weights.values())
            for word, weight in weights.items():
                self.postings.setdefault(word, []).append((number, weight / total))
        self.block_max = {word: [max(w for _, w in rows[i:i + BLOCK]) for i in range(0, len(rows), BLOCK)]
                          for word, rows in self.postings.items()}
        self._split_words()

    def _split_words(self) -> None:
        """Set common words apart, as long as they cannot carry an item alone.

        A passage that reaches the threshold for an item then holds rarer
        words with at least the missing weight for that item. Their postings
        lie in flat arrays, so that a whole text is looked up at once.
        """
        carried = np.zeros(len(self.items))
        common = set()
        for word in sorted(self.postings, key=lambda w: -len(self.postings[w])):
            numbers = [n for n, _ in self.postings[word]]
            added = carried[numbers] + [w for _, w in self.postings[word]]
            if added.max() > self.min_score / 3:
                break
            carried[numbers] = added
            common.add(word)
        self.missing = self.min_score - carried.max(initial=0)
        rare = sorted(set(self.postings) - common)
        self.rare = np.array(rare, np.uint64)
        self.sizes = np.array([len(self.postings[word]) for word in rare], np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.numbers = np.array([n for word in rare for n, _ in self.postings[word]], np.int64)
        self.weights = np.array([w for word in rare for _, w in self.postings[word]])

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the passages whose rarer words suffice for some item.

        Passage i holds the stretches i and i + 1 of as many words as the
        longest item has, so every item lies within a passage.
        """
        if not len(self.rare):
            return np.arange(max(-(-len(words) // self.longest), 1))
        place = np.minimum(np.searchsorted(self.rare, words), len(self.rare) - 1)
        at = np.flatnonzero(self.rare[place] == words)
        # A word counts once in each stretch.
        stretch, place = np.divmod(np.unique(at // self.longest * len(self.rare) + place[at]), len(self.rare))
        sizes = self.sizes[place]
        ends = np.cumsum(sizes)
        rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.offsets[place] - ends + sizes, sizes)
        keys = np.repeat(stretch, sizes) * len(self.items) + self.numbers[rows]
        keys = np.concatenate([keys, keys - len(self.items)])
        keys, inverse = np.unique(keys, return_inverse=True)
        sums = np.bincount(inverse, np.tile(self.weights[rows], 2), len(keys))
        return np.unique(np.maximum(keys[sums >= self.missing - 1e-9] // len(self.items), 0))

    def search(self, words: set[int]) -> list[tuple[int, float]]:
        """All items whose weights for ``words`` add up to the threshold."""
        lists = [[0, self.postings[w], self.block_max[w], max(self.block_max[w])]
                 for w in words if w in self.postings]
        found, least = [], self.min_score - 1e-9
        while lists:
            lists.sort(key=lambda row: row[1][row[0]][0])
            bound, pivot = 0.0, None
            for i, row in enumerate(lists):
                bound += row[3]
                if bound >= least:
                    pivot = i
                    break
            if pivot is None:
                break
            number = lists[pivot][1][lists[pivot][0]][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][1][lists[pivot + 1][0]][0] == number:
                pivot += 1
            reached = lists[:pivot + 1]
            for row in reached:  # skip to the pivot item
                while row[0] < len(row[1]) and row[1][row[0]][0] < number:
                    row[0] += 1
            at = [row for row in reached if row[0] < len(row[1]) and row[1][row[0]][0] == number]
            if sum(row[2][row[0] // BLOCK] for row in at) >= least:
                score = sum(row[1][row[0]][1] for row in at)
                if score >= least:
                    found.append((number, score))
            for row in at:
                row[0] += 1
            lists = [row for row in lists if row[0] < len(row[1])]
        return found

    def matches(self, words: np.ndarray) -> dict[int, tuple[float, float, float]]:
        """Items in a document: best score, and overlap of question and answer."""
        size = self.longest
        if not size or not len(words):
            return {}
        found: dict[int, tuple[float, float, float]] = {}
        for i in self.candidates(words).tolist():
            passage = words[i * size:(i + 2) * size]
            hits = self.search(set(passage.tolist()))
            grams = shingles(passage, GRAM) if hits else None
            for number, score in hits:
                item = self.items[number]
                overlap = [_overlap(part, passage, grams) for part in (item.question, item.answer)]
                found[number] = max(found.get(number, (0.0, 0.0, 0.0)), (score, *overlap),
                                    key=lambda row: (min(row[1:]), row[0]))
        return {n: row for n, row in found.items() if min(row[1:]) >= MIN_OVERLAP}


def _overlap(part: np.ndarray, passage: np.ndarray, grams: np.ndarray) -> float:
    """Share of a part's word sequences that a passage holds."""
    if not len(part):
        return 1.0
    own = shingles(part, GRAM)
    return float(np.isin(own, grams if len(part) >= GRAM else shingles(passage, len(part))).mean())


def _item(hasher: WordHasher, item_id: int | None, question: str, answer: str | None) -> Item:
    if answer is None:
        question, answer = split_item(question)
    parts = hasher(question), hasher(answer)
    return Item(item_id, parts[0] if question == answer else np.concatenate(parts), *parts)


def build_index(rows: list[tuple[int | None, str, str | None]], whole: Benchmark | None = None) -> BlockMaxIndex:
    """Index items given as id, question and answer; items without words are left out.

    ``whole`` describes the benchmark if these are only some of its items.
    """
    hasher = WordHasher(PUNCTUATION_AND_SPACE)
    items = [_item(hasher, *row) for row in rows]
    return BlockMaxIndex([item for item in items if len(item.words)], whole=whole)


def _describe_parts(items: DataFrame, parts: int) -> Iterator[Benchmark]:
    """The values of the whole benchmark, with the word counts that each part needs."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION_AND_SPACE)
        for batch in batches:
            words = [_item(hasher, None, row["question"], row["answer"]).words for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), pa.array([len(w) for w in words], pa.int64()),
                 pa.array([np.unique(w).view(np.int64) for w in words], pa.list_(pa.int64()))],
                names=["part", "n_words", "words"])

    described = staged(items.select("part", "question", "answer").mapInArrow(
        describe, "part int, n_words long, words array<long>").where("n_words > 0"), "benchmark-words")
    count, total, longest = described.agg(F.count(F.lit(1)), F.sum("n_words"), F.max("n_words")).first()
    found = staged(described.select("part", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("items"), F.collect_set("part").alias("parts")), "benchmark-word-counts")
    for part in range(parts):
        rows = found.where(F.array_contains("parts", part)).select("word", "items").toArrow()
        words = rows.column("word").to_numpy().view(np.uint64)
        yield Benchmark(count, (total or 0) / max(count, 1), longest or 0,
                        dict(zip(words.tolist(), rows.column("items").to_pylist(), strict=True)))


RESULT_TYPE = "item_id long, score double, question_overlap double, answer_overlap double"


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", question_col: str | None = None,
               answer_col: str | None = None) -> DataFrame:
    """Pairs of document and test item where the item occurs in the document.

    Returns the document's id, ``item_id``, ``score`` (share of the item's own
    BM25 score) and both overlaps. Items come as question and answer, or as a
    column ``text`` whose last sentence is taken as the answer. Missing texts
    count as empty, and empty ones match nothing; rows that repeat are
    compared each for itself.
    """
    spark = docs.sparkSession
    question, answer = ((F.col(question_col), F.col(answer_col)) if question_col and answer_col
                        else (F.col("text"), F.lit(None).cast("string")))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.coalesce(question, F.lit("")).alias("question"),
                             answer.alias("answer"))
    chars = items.agg(F.sum(F.length("question") + F.coalesce(F.length("answer"), F.lit(0)))).first()[0] or 0
    parts = 1 + int(chars) // INDEX_CHARS
    items = items.withColumn("part", F.pmod(F.xxhash64("question"), F.lit(parts)).cast("int"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    leaks = [_search_part(spark, texts, items.where(F.col("part") == part), whole)
             for part, whole in enumerate(_describe_parts(items, parts) if parts > 1 else [None])]
    found = leaks[0]
    for more in leaks[1:]:
        found = found.union(more)
    return found.withColumnRenamed("doc_id", id_col)


def _search_part(spark: SparkSession, docs: DataFrame, items: DataFrame, whole: Benchmark | None) -> DataFrame:
    """Search one index, whose size is bounded, in all documents."""
    rows = [(r["item_id"], r["question"], r["answer"]) for r in items.collect()]
    shared = spark.sparkContext.broadcast((rows, whole))
    schema = docs.select("doc_id").schema.simpleString()[len("struct<"):-1].replace(":", " ")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, hasher = build_index(*shared.value), WordHasher(PUNCTUATION_AND_SPACE)
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column("text")):
                for number, match in index.matches(hasher(text.as_py() or "")).items():
                    found.append((row, index.items[number].item_id, *match))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0], pa.int64())),
                 pa.array(columns[1], pa.int64()), *[pa.array(c, pa.float64()) for c in columns[2:]]],
                names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return docs.mapInArrow(search, f"{schema}, {RESULT_TYPE}")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no test item, with all their columns.

    All rows with the id of a leaking document go; rows without an id stay.
    """
    leaking = staged_ids(find_leaks(docs, benchmark, id_col, text_col).select(id_col).distinct(), "leaking-documents")
    return docs.join(leaking, id_col, "left_anti").select(*docs.columns)


def benchmark_leaks_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every test item found in a document of the corpus."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return find_leaks(read_documents(spark, folder), benchmark)
