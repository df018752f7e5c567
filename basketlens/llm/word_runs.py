"""Periodic runs: places where a text repeats the same words over and over.

A run is a stretch of words with a smallest period q that is repeated at least
four times and cannot be extended. Runs are found by internal pattern matching.
Every block of 2, 4, 8, ... words at a multiple of its length is looked up in
the neighbouring windows: all places of the block are one range of the text's
suffix array, and a wavelet matrix over that array gives the next and the
previous place in logarithmic time. Inside a run the places of a block form an
arithmetic progression, so the distance to the nearest one is the period. A run
of period q holds a whole block that is longer than q and at most 2q, with one
more period before or after it, so no run is missed.

Texts are independent of each other; a task works on a few at a time, and all
steps are vector operations over their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import slices_by_size

#: Repetitions that make a run, and the words it has at least.
MIN_REPEATS = 4
MIN_WORDS = 6
#: Bytes of text that a task searches at once; a longer text is taken alone.
BYTES_AT_ONCE = 2_000_000
WORD_GAP = r"[\x20\x09-\x0D]+"


def prefix_classes(text: np.ndarray, word: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Suffix array of all texts, with the classes of blocks of 1, 2, 4, ... words.

    ``text`` numbers the text of each position and ``word`` its word. In each
    array of classes, equal blocks of one text share a number: the place in the
    suffix array where the suffixes that start with the block begin. Blocks cut
    off by the end of their text are equal to none. The last array has no two
    equal numbers.
    """
    n = len(text)
    text_end = np.searchsorted(text, text, "right")
    key = text.astype(np.int64) * (int(word.max(initial=0)) + 1) + word
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], np.diff(key[order]) != 0])
    classes, width = [], 1
    while True:
        first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        numbered = np.empty(n, dtype=np.int64)
        numbered[order] = first
        classes.append(numbered)
        shared = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(shared):
            return classes, order
        at = order[shared]
        after = at + width
        following = np.where(after < text_end[at], numbered[np.minimum(after, n - 1)], -1)
        again = np.lexsort((following, numbered[at]))
        order[shared] = at[again]
        following = following[again]
        new[shared[1:]] |= following[1:] != following[:-1]
        width *= 2


class WaveletMatrix:
    """Numbers in an order that allows to count and pick them by size in any range."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            one = (values >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~one)])
            self.levels.append((1 << bit, zeros))
            values = np.concatenate([values[~one], values[one]])

    def count_below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many numbers in [low, high) are smaller than ``bound``."""
        count = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            up = (bound & bit) > 0
            low0, high0 = zeros[low], zeros[high]
            count += np.where(up, high0 - low0, 0)
            low = np.where(up, zeros[-1] + low - low0, low0)
            high = np.where(up, zeros[-1] + high - high0, high0)
        return count

    def pick(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The number in [low, high) that has ``place`` smaller ones there."""
        found = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            low0, high0 = zeros[low], zeros[high]
            up = place >= high0 - low0
            place = np.where(up, place - high0 + low0, place)
            found += np.where(up, bit, 0)
            low = np.where(up, zeros[-1] + low - low0, low0)
            high = np.where(up, zeros[-1] + high - high0, high0)
        return found


def _candidates(classes: list[np.ndarray], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a block stands again within a window of its length: the first place and the distance."""
    places = WaveletMatrix(order)
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for level in range(1, len(classes)):
        width = 1 << level
        block = np.arange(0, len(order), width)
        sizes = np.bincount(classes[level], minlength=len(order))
        low = classes[level][block]
        repeated = sizes[low] > 1
        block, low = block[repeated], low[repeated]
        high = low + sizes[low]
        earlier = places.count_below(low, high, block)
        for other, exists in ((earlier + 1, earlier + 1 < high - low), (earlier - 1, earlier > 0)):
            here = block[exists]
            found = places.pick(low[exists], high[exists], other[exists])
            distance = np.abs(found - here)
            near = (distance < width) & (2 * distance >= width)
            starts.append(np.minimum(found, here)[near])
            periods.append(distance[near])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(text: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, as columns ordered by start and period."""
    if not len(word):
        return np.empty((0, 3), dtype=np.int64)
    classes, order = prefix_classes(text, word)
    start, period = _candidates(classes, order)
    # Extend both ways while the words one period apart are equal, longest blocks first.
    left, right = start.copy(), start.copy()
    for level in reversed(range(len(classes))):
        width, same = 1 << level, classes[level]
        inside = right + period < len(word)
        right += width * (inside & (same[right] == same[np.where(inside, right + period, 0)]))
        inside = left >= width
        before = np.where(inside, left - width, 0)
        left -= width * (inside & (same[before] == same[before + period]))
    runs = np.unique(np.stack([left, right + period - left, period], axis=1), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of every text of an Arrow array."""
    pieces = pc.split_pattern_regex(pc.fill_null(texts, ""), pattern=WORD_GAP)
    words = pc.list_flatten(pieces)
    filled = pc.not_equal(words, "")
    text = pc.filter(pc.list_parent_indices(pieces), filled).to_numpy(zero_copy_only=False)
    words = pc.filter(words, filled)
    runs = find_runs(text, words.dictionary_encode().indices.to_numpy(zero_copy_only=False))

    text_starts = np.searchsorted(text, np.arange(len(texts) + 1))
    of_text = text[runs[:, 0]]
    listed = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - text_starts[of_text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
        ["start", "length", "period"])
    cuts = np.searchsorted(of_text, np.arange(len(texts) + 1)).astype(np.int32)

    repeats = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats[:-1]) == 0
    kept_starts = np.concatenate([[0], np.cumsum(kept)])[text_starts].astype(np.int32)
    left = pa.ListArray.from_arrays(pa.array(kept_starts), pc.filter(words, pa.array(kept)))
    return pa.ListArray.from_arrays(pa.array(cuts), listed), pc.binary_join(left, " ")


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of whole texts and take out their repetitions.

    Words are what stands between white space. Returns one row per input row:
    the id, ``runs`` (ordered by start and period, of ``start``, ``length`` and
    ``period`` in words) and ``collapsed``, the words joined by single spaces
    without those that a run repeats. Missing and empty texts have no runs.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices_by_size(batch.column("text"), BYTES_AT_ONCE):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([part.column("id"), *_search(part.column("text"))],
                                                 ["id", "runs", "collapsed"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(search, f"id {id_type}, runs array<struct<start:long,length:long,period:long>>, "
                                   "collapsed string").withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its runs counted and digested, the run repeated most often, and the collapsed text.

    ``exponent_milli`` is a thousand times length by period, rounded down. Of
    runs repeated equally often the first counts.
    """
    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    line = F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"),
        F.lit("\n")))
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.aggregate("runs", none, stronger).alias("best"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "best.start", "best.length", "best.period",
             F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
