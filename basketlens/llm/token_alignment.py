"""Two tokenizers side by side: which tokens of one cover which of the other.

Both split the same bytes, so their tokens are lined up by byte offsets. Where
a token of each ends, a group ends; tokens whose bytes overlap are linked. How
often two ids are linked over the whole corpus tells how well they correspond.

Corpora repeat texts, so the documents are shuffled by their full text and each
distinct text is tokenised and aligned once. Its links count as often as the
text occurs, and its measures are joined back to every document that has it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import slices_by_size
from .texts import read_documents, staged, staged_ids

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Bytes of text that a task tokenises at once; a longer text is taken alone.
BYTES_AT_ONCE = 1_000_000
#: Characters of words and their groups that a worker remembers, some 200 MB in all.
REMEMBERED_CHARS = 16_000_000

ALIGNED = """text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long,
             groups string, pairs array<long>, times array<long>"""


def byte_level_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Both tokenizers and the bytes of their tokens, made from the vocabulary files' contents."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        to_byte = byte_level_bytes()
        entries = {i: token for token, i in self.a.get_vocab().items()}
        bytes_a = [bytes(to_byte.get(c, 63) for c in entries.get(i, "")) for i in range(max(entries) + 1)]
        bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                   for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.bytes_a, self.bytes_b = bytes_a, bytes_b
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in known]) for known in (bytes_a, bytes_b))
        # An id as text with what follows it: a comma inside a group, else the end of its side.
        self.names_a, self.names_b = (
            np.array([f"{i}{mark}" for mark in (",", end) for i in range(len(known))], dtype=object)
            for known, end in ((bytes_a, "|"), (bytes_b, ";")))

    def _encode(self, units: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Token ids of both per unit; none if either loses or changes a byte."""
        of_a = self.a.encode_batch_fast([" " + unit for unit in units], add_special_tokens=False)
        found = []
        for unit, a, b in zip(units, of_a, self.b.encode(units, num_threads=1)):
            a, raw = a.ids, b" " + unit.encode()
            same = (b"".join(map(self.bytes_a.__getitem__, a)) == raw
                    and b"".join(map(self.bytes_b.__getitem__, b)) == raw)
            found.append((a, b) if same else None)
        return found

    def align(self, units: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Line up the tokens of several units in one row of bytes.

        Returns per unit whether it keeps its bytes and the numbers of tokens,
        groups and links; per unit its groups; and all linked pairs in turn.
        """
        encoded = self._encode(units)
        kept = np.flatnonzero([ids is not None for ids in encoded])
        numbers, groups = np.zeros((len(units), 5), dtype=np.int64), [""] * len(units)
        if not len(kept):
            return numbers, groups, np.empty(0, dtype=np.int64)
        sizes = np.array([[len(side) for side in encoded[i]] for i in kept])
        a, b = (np.fromiter(chain.from_iterable(encoded[i][side] for i in kept), np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        upto = np.cumsum(sizes, axis=0)
        unit_ends = ends_a[upto[:, 0] - 1]
        # Between two neighbouring ends lies the overlap of exactly one token of each.
        ends = np.union1d(ends_a, ends_b)
        linked = a[np.searchsorted(ends_a, ends)] * len(self.bytes_b) + b[np.searchsorted(ends_b, ends)]
        group_ends = np.intersect1d(ends_a, ends_b, assume_unique=True)

        group_a, group_b = np.searchsorted(group_ends, ends_a), np.searchsorted(group_ends, ends_b)
        before_b = np.concatenate([[0], np.searchsorted(ends_b, group_ends, "right")])
        after_a = np.searchsorted(ends_a, group_ends, "right")
        words = np.empty(len(a) + len(b), dtype=object)
        words[np.arange(len(a)) + before_b[group_a]] = self.names_a[
            a + len(self.bytes_a) * (group_ends[group_a] == ends_a)]
        words[np.arange(len(b)) + after_a[group_b]] = self.names_b[
            b + len(self.bytes_b) * (group_ends[group_b] == ends_b)]

        counts = [np.diff(np.searchsorted(found, unit_ends, "right"), prepend=0) for found in (group_ends, ends)]
        numbers[kept] = np.column_stack([np.ones(len(kept), np.int64), sizes, *counts])
        stop = 0
        for i, start, stop in zip(kept, [0, *upto.sum(axis=1)], upto.sum(axis=1)):
            groups[i] = "".join(words[start:stop])[:-1]
        return numbers, groups, linked


class AlignedWords:
    """Alignments of the words met so far, from which those of texts are put together.

    No token reaches across a single space between two words, so a word with
    the space before it has the same tokens everywhere. A text where a space
    meets other white space is taken as one long word.
    """

    def __init__(self, aligner: Aligner):
        self.aligner = aligner
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.chars = 0
        self.numbers, self.groups, self.links = np.zeros((0, 5), np.int64), [], np.empty(0, np.int64)
        self.apart = np.empty(0, dtype=bool)

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the words are kept, after aligning those not met before."""
        new = list(set(words).difference(self.place))
        if new and self.chars > REMEMBERED_CHARS:
            self._clear()
            new = list(set(words))
        if new:
            numbers, groups, links = self.aligner.align(new)
            self.place |= zip(new, range(len(self.groups), len(self.groups) + len(new)))
            self.chars += sum(map(len, new)) + sum(map(len, groups))
            self.numbers, self.links = np.concatenate([self.numbers, numbers]), np.concatenate([self.links, links])
            self.groups += groups
            self.apart = np.concatenate([self.apart, [
                bool(w) and not (w[0].isspace() or w[-1].isspace() or "▁" in w) for w in new]])
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Numbers and groups per text; and each linked pair of a text with its number of links."""
        split = [text.split(" ") for text in texts]
        places = self._places(list(chain.from_iterable(split)))
        starts = np.cumsum([0] + [len(words) for words in split])
        whole = np.flatnonzero(~np.logical_and.reduceat(self.apart[places], starts[:-1]))
        if len(whole):
            for i in whole:
                split[i] = [texts[i]]
            places = self._places(list(chain.from_iterable(split)))
            starts = np.cumsum([0] + [len(words) for words in split])
        numbers = np.add.reduceat(self.numbers[places], starts[:-1], axis=0)
        numbers[numbers[:, 0] < np.diff(starts)] = 0
        joined = list(map(self.groups.__getitem__, places))
        groups = [";".join(joined[start:stop]) for start, stop in zip(starts, starts[1:])]

        counts = self.numbers[places, 4]
        first_link = np.cumsum(self.numbers[:, 4]) - self.numbers[:, 4]
        at = np.repeat(first_link[places] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(starts)), counts)
        ids_b = len(self.aligner.bytes_b)
        ids = len(self.aligner.bytes_a) * ids_b
        pairs, times = np.unique(text * ids + self.links[at], return_counts=True)
        text, pairs = np.divmod(pairs, ids)
        return numbers, groups, text, (pairs // ids_b << 32) | pairs % ids_b, times


_READY: dict[int, AlignedWords] = {}


def _aligned_words(files: Broadcast) -> AlignedWords:
    """Built once in each Python worker, and kept for its next tasks."""
    key = hash(files.value)
    if key not in _READY:
        _READY.clear()
        _READY[key] = AlignedWords(Aligner(*files.value))
    return _READY[key]


def align_texts(docs: DataFrame, folder: str | None = None, text_col: str = "text") -> DataFrame:
    """Tokenise and align each distinct text of ``docs`` once.

    ``folder`` holds the two vocabulary files and defaults to TOKENIZER_DIR.
    The first tokenizer gets the text after a space, as the second adds one.

    Returns per distinct text its ``text_key`` (SHA-256), the number of
    ``copies``, the numbers of tokens, groups and links, the ``groups`` as text
    (``a1,a2|b1;a3|b2`` lists the ids of both), and the linked ``pairs`` (first
    id * 2**32 + second id) with the ``times`` they are linked. Missing and
    empty texts, and those that a tokenizer does not keep byte for byte, are
    left out.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, PIECE_FILE), "rb") as file:
        pieces = file.read()
    files = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _aligned_words(files)
        for batch in batches:
            for start, stop in slices_by_size(batch.column("text"), BYTES_AT_ONCE):
                part = batch.slice(start, stop - start)
                numbers, groups, text, pairs, times = words.align(part.column("text").to_pylist())
                cuts = pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_key"), part.column("copies"), *map(pa.array, numbers[:, 1:].T), pa.array(groups),
                     *[pa.ListArray.from_arrays(cuts, pa.array(found)) for found in (pairs, times)]],
                    names).filter(pa.array(numbers[:, 0] > 0))

    names = [field.split()[0] for field in ALIGNED.split(",")]
    texts = (docs.select(F.col(text_col).alias("text")).where("text <> ''")
             .groupBy("text").agg(F.count(F.lit(1)).alias("copies")))
    return texts.select("text", "copies", F.unhex(F.sha2("text", 256)).alias("text_key")).mapInArrow(align, ALIGNED)


def alignment_measures(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    Returns one row per input row: the id; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``n_best``, the links whose pair is the most frequent one of
    its second id in the corpus (ties included); ``count_sum``, the corpus
    counts of its links added up; and ``groups_sha256``. Texts that
    ``align_texts`` leaves out have zeros and an empty digest.
    """
    aligned = staged(align_texts(docs, folder, text_col).withColumn("groups", F.sha2("groups", 256))
                     .withColumn("text_id", F.monotonically_increasing_id()), "aligned-texts")
    linked = aligned.select("text_id", "copies", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "text_id", "copies", "link.pairs", "link.times").withColumnRenamed("pairs", "pair")
    counted = staged(linked.groupBy("pair").agg(F.sum(F.col("times") * F.col("copies")).alias("count")), "pair-counts")
    second_id = F.col("pair").bitwiseAND((1 << 32) - 1)
    best = F.col("count") == F.max("count").over(Window.partitionBy(second_id))
    judged = staged_ids(counted.withColumn("best", best.cast("int")), "judged-pairs")
    measures = linked.join(judged, "pair").groupBy("text_id").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    of_text = aligned.drop("pairs", "times", "copies").join(measures, "text_id").drop("text_id")

    rows = docs.select(F.col(id_col).alias("row_id"), F.unhex(F.sha2(text_col, 256)).alias("row_key"))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return rows.join(of_text, F.col("row_key") == F.col("text_key"), "left").select(
        F.col("row_id").alias(id_col), *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers],
        F.coalesce("groups", F.lit("")).alias("groups_sha256"))


def token_alignment_at(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a word-piece vocabulary correspond in every document."""
    return alignment_measures(read_documents(spark, folder))
