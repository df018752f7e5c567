"""Byte-level byte-pair encoding and decoding with a given vocabulary.

A text is split into pieces by a pattern, and each piece is encoded alone.
Most pieces are in the vocabulary as they stand: a minimal perfect hash finds
them in one probe. The others start as linked single bytes, and a heap yields
the pair to merge next, so a piece of n bytes takes O(n log n) steps however
long it is.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import read_documents

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: Splits contractions, words, numbers, other characters and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Encoded words and merged pieces that a worker remembers; beyond these sizes
#: it starts afresh, which bounds its memory to about 250 MB.
REMEMBERED_WORDS = 250_000
REMEMBERED_PIECES = 600_000
#: Texts that are encoded or decoded before their results leave the worker.
TEXTS_AT_ONCE = 200
WORD_MASK = (1 << 64) - 1


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash over byte strings: every key has its own slot.

    Keys are dealt to buckets, and each bucket stores how its keys are moved
    to free slots: a seed, or for a bucket with a single key that slot itself,
    written as a negative number.
    """

    moves: list[int]
    keys: list[bytes]
    values: list[int]

    @classmethod
    def build(cls, table: dict[bytes, int]) -> PerfectHash:
        size = len(table)
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in range(size // 2 + 1)]
        for key in table:
            hashed = xxhash.xxh3_64_intdigest(key)
            buckets[hashed % len(buckets)].append((hashed, key))
        moves, slots = [0] * len(buckets), [b""] * size
        free = [True] * size
        for number in sorted(range(len(buckets)), key=lambda n: -len(buckets[n])):
            bucket = buckets[number]
            if len(bucket) < 2:
                break
            seed, places = 0, []
            while len(set(places)) < len(bucket) or not all(free[p] for p in places):
                seed += 1
                places = [_slot(hashed, seed, size) for hashed, _ in bucket]
            moves[number] = seed
            for place, (_, key) in zip(places, bucket, strict=True):
                free[place], slots[place] = False, key
        open_slots = (p for p in range(size) if free[p])
        for number, bucket in enumerate(buckets):
            if len(bucket) == 1:
                place = next(open_slots)
                moves[number], slots[place] = -place - 1, bucket[0][1]
        return cls(moves, slots, [table[key] for key in slots])

    def get(self, key: bytes) -> int | None:
        if not self.keys:
            return None
        hashed = xxhash.xxh3_64_intdigest(key)
        move = self.moves[hashed % len(self.moves)]
        place = -move - 1 if move < 0 else _slot(hashed, move, len(self.keys))
        return self.values[place] if self.keys[place] == key else None


def _slot(hashed: int, seed: int, size: int) -> int:
    mixed = ((hashed ^ (seed * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93) & WORD_MASK
    return (mixed >> 32) % size


class Vocabulary:
    """Byte strings with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash.build(ranks)
        self.pieces = [b""] * (max(ranks.values(), default=-1) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        self._words: dict[str, tuple[int, ...]] = {}
        self._merged: dict[str, tuple[int, ...]] = {}
        self._split = regex.compile(SPLIT_PATTERN).findall

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Merge the pair of lowest rank, the leftmost first, until none is left."""
        ranks, end = self.ranks, len(piece)
        following = list(range(1, end + 1))  # where the part that starts here ends
        previous = list(range(-1, end - 1))
        heap = []
        for i in range(end - 1):
            rank = ranks.get(piece[i:i + 2])
            if rank is not None:
                heap.append((rank, i, i + 2))
        heapq.heapify(heap)
        while heap:
            _, left, stop = heapq.heappop(heap)
            middle = following[left]
            # A part that was merged away, or has grown since, makes the pair stale.
            if middle <= left or middle >= end or following[middle] != stop:
                continue
            following[left], following[middle] = stop, -1
            if stop < end:
                previous[stop] = left
                rank = ranks.get(piece[left:following[stop]])
                if rank is not None:
                    heapq.heappush(heap, (rank, left, following[stop]))
            before = previous[left]
            if before >= 0:
                rank = ranks.get(piece[before:stop])
                if rank is not None:
                    heapq.heappush(heap, (rank, before, stop))
        ids, at = [], 0
        while at < end:
            ids.append(ranks[piece[at:following[at]]])
            at = following[at]
        return tuple(ids)

    def encode_pieces(self, text: str) -> tuple[int, ...]:
        """Split by the pattern; look whole pieces up, and merge the others."""
        ids: list[int] = []
        merged = self._merged
        for piece in self._split(text):
            known = merged.get(piece)
            if known is None:
                raw = piece.encode()
                whole = self.whole.get(raw)
                known = self.merge(raw) if whole is None else (whole,)
                if len(merged) >= REMEMBERED_PIECES:
                    merged.clear()
                merged[piece] = known
            ids += known
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text.

        No piece reaches across a single space between two words, so a word
        with the space before it always has the same ids, and is remembered.
        Texts where white space meets a space are split as a whole.
        """
        first, *words = text.split(" ")
        seen = self._words
        if len(seen) > REMEMBERED_WORDS:
            seen.clear()
        for word in set(words).difference(seen):
            if not word or word[0].isspace() or word[-1].isspace():
                return list(self.encode_pieces(text))
            seen[word] = self.encode_pieces(" " + word)
        if first and first[-1].isspace() and words:
            return list(self.encode_pieces(text))
        return list(chain(self.encode_pieces(first), chain.from_iterable(map(seen.__getitem__, words))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: base64 of a byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


_BUILT: dict[str, Vocabulary] = {}


def _vocabulary(shared: Broadcast) -> Vocabulary:
    """The shared vocabulary, built once in each Python worker and not per task."""
    digest, ranks = shared.value
    if digest not in _BUILT:
        _BUILT.clear()
        _BUILT[digest] = Vocabulary(ranks)
    return _BUILT[digest]


def share_vocabulary(spark: SparkSession, folder: str | None = None,
                     name: str = VOCABULARY_FILE) -> Broadcast:
    """Read a vocabulary on the driver and send it to the executors.

    A vocabulary has a fixed size, here about a megabyte. ``folder`` defaults
    to the environment variable TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    digest = xxhash.xxh3_128_hexdigest(repr(sorted(ranks.items())))
    return spark.sparkContext.broadcast((digest, ranks))


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of whole texts; a missing text has none."""
    @F.pandas_udf("array<int>")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _vocabulary(vocabulary)
        for texts in batches:
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                yield texts.iloc[start:start + TEXTS_AT_ONCE].map(encoder.encode)

    return token_ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """The bytes that token ids stand for; null ids give no bytes."""
    @F.pandas_udf("binary")
    def raw_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = _vocabulary(vocabulary)
        for rows in batches:
            yield rows.map(decoder.decode)

    return raw_bytes(F.coalesce(ids, F.array().cast("array<int>")))


def tokenise(docs: DataFrame, vocabulary: Broadcast, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens``, replacing columns of these names.

    Empty and missing texts have no tokens.
    """
    return docs.withColumn("token_ids", encode(F.col(text_col), vocabulary)).withColumn(
        "n_tokens", F.size("token_ids").cast("long"))


def round_trip(docs: DataFrame, vocabulary: Broadcast, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode the ids again, a few texts at a time.

    Returns the id, ``token_ids`` and ``decoded`` (bytes) of every row. Both
    steps share one Python worker per task, which keeps its memory low.
    """
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = [words.encode(text.as_py() or "") for text in part.column("text")]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                     pa.array(map(words.decode, ids), pa.binary())], names=["id", "token_ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(both, f"id {kind}, token_ids array<int>, decoded binary").withColumnRenamed("id", id_col)


def token_digests_at(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return counts and digests of ids and bytes."""
    tokens = round_trip(read_documents(spark, folder), share_vocabulary(spark))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
