"""Exact similarity join of documents by the Jaccard index of their word shingles.

Documents are partitioned into families, within which all similar pairs lie.
To find them, each set of shingles is cut into as many parts as there can be
differences between two similar sets, and some more. Two similar sets then
agree in a part, so documents that share the hash of a part belong together,
and no link is lost. Shingles that are common in the corpus are left out of
the parts, or unrelated documents with the same boilerplate would meet.

Within a family, similar documents form small groups. A matrix of groups and
tokens holds the union of each group's shingles. It bounds how much a document
can share with any member, and only the groups that qualify are opened.
Large families are compared in blocks of bounded size, on many machines.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .texts import drop_rows, read_documents, staged, staged_ids
from .word_hashes import WordHasher, mix, shingles

#: Sizes at which the number of parts changes.
SIZE_LEVELS = sorted({int(np.ceil(1.5 ** i)) for i in range(90)})
#: A shingle is common if at least this many documents hold it. More would let
#: unrelated documents meet over a passage; fewer would include most copies.
COMMON_DOCUMENTS = 30
#: Most common shingles that are sent to the executors (8 bytes each). Which
#: shingles are left out of the parts changes the speed and never the result.
MAX_COMMON = 1_000_000
#: Shingles counted at once while common ones are searched.
COUNTED_AT_ONCE = 4_000_000
#: Signatures that leave a worker at once, and sets whose copies it recognises.
SIGNATURES_AT_ONCE = 200_000
#: Signatures that a task puts in order, some 50 MB, so that it needs no disk for it.
SIGNATURES_PER_TASK = 1_000_000
REMEMBERED_SETS = 1_000_000
#: Documents and shingles in a block of a large family.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 1_000_000
GROUP = 16
COLUMNS = 4096
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _tag(level: int, kind: int) -> np.uint64:
    return mix(np.array([level * 4 + kind + 1], np.uint64))[0]


def _part_hashes(tokens: np.ndarray, parts: int, tag: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each part that is not empty, and the numbers of these parts."""
    if not len(tokens):
        return tokens, tokens
    part = ((tokens >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    return mix(np.add.reduceat(mix(tokens), starts) + part[starts] * _ODD + tag), part[starts]


def signatures(tokens: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets share at least one if their Jaccard index is ``percent``.

    ``tokens`` and ``common`` are sorted. Similar sets differ in at most
    ``changes`` tokens, so they agree in more than ``spare`` parts. Those may
    all be empty only if both sets have many empty parts; such sets are cut
    once more with their common tokens, and if that leaves many empty parts
    too, these count as shared.

    Each part before the first shared one holds a difference. So that one is
    among the first parts of either set, one more than they can have
    differences, and the others are left out.
    """
    size = len(tokens)
    if not size:
        return tokens
    place = np.minimum(np.searchsorted(common, tokens), max(len(common) - 1, 0))
    rare = tokens[common[place] != tokens] if len(common) else tokens
    found = []
    smallest = -(-size * percent // 100)
    for level in range(bisect_right(SIZE_LEVELS, smallest), bisect_right(SIZE_LEVELS, size) + 1):
        largest = SIZE_LEVELS[level] - 1  # of the smaller of two sets that meet here
        changes = (100 - percent) * largest // percent
        enough = (100 - percent) * min(size, largest) // percent + 1
        spare = changes // 3 + 2
        parts = changes + 1 + spare
        for kind, part_of in enumerate((rare, tokens)):
            hashes, filled = _part_hashes(part_of, parts, _tag(level, kind))
            found.append(hashes[:enough])
            if parts - len(filled) <= spare:
                break
        else:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), filled)
            found.append(mix(empty[:enough] * _ODD + _tag(level, 2)))
    return np.concatenate(found)


def set_key(tokens: np.ndarray) -> int | None:
    """A hash of a whole set; none for an empty one."""
    if not len(tokens):
        return None
    return int(mix(mix(tokens).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles that many documents hold, sorted.

    All documents are counted. A shingle that occurs once among those counted
    together is left out there, so the counts may be somewhat low; they need
    not be exact, see MAX_COMMON.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()

        def frequent(sets: list[np.ndarray]) -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(tokens[often].view(np.int64)), pa.array(counts[often].astype(np.int64))],
                names=["shingle", "documents"])

        waiting, held = [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(shingles(hasher(text.as_py() or ""), size))
                held += len(waiting[-1])
                if held >= COUNTED_AT_ONCE:
                    yield frequent(waiting)
                    waiting, held = [], 0
        if waiting:
            yield frequent(waiting)

    rows = (docs.select("text").mapInArrow(count, "shingle long, documents long")
            .groupBy("shingle").agg(F.sum("documents").alias("documents"))
            .where(F.col("documents") >= COMMON_DOCUMENTS)
            .orderBy(F.desc("documents"), "shingle").limit(MAX_COMMON).select("shingle").toArrow())
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row: the id, the hash of its text, and the size and hash of its set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes, keys = [], []
            for text in batch.column("text"):
                tokens = shingles(hasher(text.as_py() or ""), size)
                sizes.append(len(tokens))
                keys.append(set_key(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                names=["doc", "text_key", "n_shingles", "set_key"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        describe, f"doc {kind}, text_key long, n_shingles long, set_key long")


def _set_signatures(docs: DataFrame, size: int, percent: int, common: Broadcast) -> DataFrame:
    """The signatures of every set, one per row.

    They take more room than the texts, so they are shuffled at once and not stored.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(), set()

        def rows(keys: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
            repeated = np.repeat(np.array(keys, np.int64), [len(hashes) for hashes in found])
            return pa.RecordBatch.from_arrays(
                [pa.array(repeated), pa.array(np.concatenate(found).view(np.int64))],
                names=["set_key", "signature"])

        keys, found, held = [], [], 0
        for batch in batches:
            for text in batch.column("text"):
                tokens = shingles(hasher(text.as_py() or ""), size)
                key = set_key(tokens)
                # Copies in the same partition would only repeat the signatures.
                if key is None or key in seen:
                    continue
                if len(seen) >= REMEMBERED_SETS:
                    seen.clear()
                seen.add(key)
                keys.append(key)
                found.append(signatures(tokens, common.value, percent))
                held += len(found[-1])
                if held >= SIGNATURES_AT_ONCE:
                    yield rows(keys, found)
                    keys, found, held = [], [], 0
        if found:
            yield rows(keys, found)

    return docs.select("text").mapInArrow(sign, "set_key long, signature long")


def _ties(signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Tie every set that shares a signature to the lowest set with it: ``node`` and ``other``.

    The signatures are dealt to as many tasks as their number needs.
    """
    size = F.col("n_shingles") * (100 - percent) / percent + 1
    expected = sets.agg(F.sum(1.5 * size)).first()[0] or 0  # a set has signatures for one size level or two
    same_part = "min(set_key) OVER (PARTITION BY signature ORDER BY set_key)"
    return (signed.repartition(1 + int(expected) // SIGNATURES_PER_TASK, "signature")
            .select(F.col("set_key").alias("node"), F.expr(same_part).alias("other"))
            .where("node <> other").distinct())


def link_sets(sets: list[np.ndarray], first: np.ndarray, within: bool,
              percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later or other-block sets whose Jaccard index is high enough.

    ``first`` marks the sets that are queries. They are compared with each other
    if ``within`` is set, otherwise with the sets that are not marked.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    numbers = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)
    keep = shared[column]
    owner, column = owner[keep], numbers[column[keep]]
    width = int(shared.sum())
    queries = np.flatnonzero(first)
    members = queries if within else np.flatnonzero(~first)
    # Sets with the same smallest shingle are mostly similar, so they are grouped.
    members = members[np.argsort([sets[i][0] for i in members], kind="stable")]
    groups = [members[i:i + GROUP] for i in range(0, len(members), GROUP)]

    def blocks() -> Iterator[np.ndarray]:
        for start in range(0, width, COLUMNS):
            part = (column >= start) & (column < start + COLUMNS)
            matrix = np.zeros((len(sets), min(COLUMNS, width - start)), np.float32)
            matrix[owner[part], column[part] - start] = 1
            yield matrix

    bound = np.zeros((len(queries), len(groups)), np.float32)
    for matrix in blocks():
        unions = np.stack([matrix[group].max(axis=0) for group in groups])
        bound += matrix[queries] @ unions.T
    opened = 100 * bound >= percent * sizes[queries][:, None]
    overlap = np.zeros((len(queries), len(members)), np.float32)
    for matrix in blocks():
        for number, group in enumerate(groups):
            rows = np.flatnonzero(opened[:, number])
            if len(rows):
                at = slice(number * GROUP, number * GROUP + len(group))
                overlap[rows, at] += matrix[queries[rows]] @ matrix[group].T
    union = sizes[queries][:, None] + sizes[members][None, :] - overlap
    linked = (100 * overlap >= percent * union) & (queries[:, None] != members[None, :])
    for row, query in enumerate(queries.tolist()):
        yield query, members[linked[row]]


def _link_family(keys: list[int], sets: list[np.ndarray], first: np.ndarray, within: bool,
                 percent: int) -> list[tuple]:
    """For each set its number of links and the lowest set it is connected to here."""
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = np.zeros(len(sets), np.int64)
    for query, others in link_sets(sets, first, within, percent):
        links[query] += len(others)
        if not within:
            links[others] += 1
        for other in others.tolist():
            root[find(other)] = find(query)
    return [(keys[i], keys[find(i)], int(links[i])) for i in range(len(sets)) if links[i]]


def _links(docs: DataFrame, sets: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the sets of each family: ``node``, ``other`` and ``links``."""
    members = staged(sets.join(families, sets["set_key"] == families["node"]).groupBy("set_key", "root").agg(
        F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles")), "family-members")
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS),
                        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sized = members.groupBy("root").agg(blocks.alias("blocks"), F.sum("n_shingles").alias("shingles"))
    total = sized.agg(F.sum("shingles")).first()[0] or 0
    bundles = 1 + int(total) // BLOCK_SHINGLES
    # Small families share a task; a large one has a task for each pair of blocks.
    placed = staged_ids(members.join(sized, "root").select(
        "doc", "set_key", "root", "blocks", F.pmod(F.xxhash64("set_key"), "blocks").cast("int").alias("block"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(bundles))).otherwise(F.col("root"))
        .alias("bundle")), "family-blocks")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        hasher, found = WordHasher(), []
        for _, family in rows.groupby("root"):
            sets = {}
            for key, text, block, low in family[["set_key", "text", "block", "low"]].itertuples(index=False):
                tokens = shingles(hasher(text or ""), size)
                if set_key(tokens) == key:  # another text may have the same id
                    sets[key] = tokens, block == low
            first = np.array([query for _, query in sets.values()], bool)
            within = bool(family["low"].iloc[0] == family["high"].iloc[0])
            # Either of two blocks may be empty.
            if len(sets) > 1 and first.any() and (within or not first.all()):
                found += _link_family(list(sets), [tokens for tokens, _ in sets.values()], first, within, percent)
        return pd.DataFrame(found, columns=["node", "other", "links"])

    texts = docs.join(placed, "doc").withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (texts.withColumn("low", F.least("block", "partner")).withColumn("high", F.greatest("block", "partner"))
            .select("bundle", "low", "high", "root", "block", "set_key", "text")
            .groupBy("bundle", "low", "high")
            .applyInPandas(compare, "node long, other long, links long"))


def join_similar(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard index of ``percent`` or more.

    A set holds the distinct sequences of ``size`` words (anything between
    white space, A-Z in lower case); a shorter text is one sequence, and a
    text without words has an empty set and no links. Returns one row per
    input row: the id, ``n_shingles``, ``n_links`` (other sets it is linked
    with; copies are one set), ``component_id``, the smallest id reachable by
    links, and ``text_key``, a hash of the text. Rows without an id are compared when another row has their set.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    common = spark.sparkContext.broadcast(common_shingles(docs, size))
    sets = staged(_shingle_sets(docs, size), "shingle-sets")

    families = connected_components(_ties(_set_signatures(docs, size, percent, common), sets, percent))
    links = staged(_links(docs, sets, families, size, percent), "links")
    roots = connected_components(links.select("node", "other"))
    counts = links.groupBy("node").agg(F.sum("links").alias("n_links"))

    rows = (sets.select("doc", "text_key", "n_shingles", "set_key")
            .join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
            .join(counts.withColumnRenamed("node", "set_key"), "set_key", "left")
            .withColumn("root", F.coalesce("root", "set_key")))
    lowest = rows.where("root IS NOT NULL").groupBy("root").agg(
        F.min("doc").alias("component_id"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    return rows.join(lowest, "root", "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "doc").alias("component_id"), "text_key")


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The documents without near duplicates of a smaller id, with all their columns.

    Another text under the id of a near duplicate stays. Of several rows with
    the same id and text, one stays.
    """
    joined = join_similar(docs, size, percent, id_col, text_col).withColumnRenamed(id_col, "same_id")
    smallest = F.col("same_id").eqNullSafe(F.col("component_id"))
    repeated = joined.where(smallest).groupBy("same_id", "text_key").count().where("count > 1").drop("count")
    return drop_rows(docs, joined.where(~smallest & F.col("same_id").isNotNull()).select("same_id", "text_key").distinct(),
                     repeated, {"same_id": docs[id_col], "text_key": F.xxhash64(text_col)})


def similar_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word sequences."""
    return join_similar(read_documents(spark, folder), size=3, percent=90)
