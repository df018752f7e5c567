"""Exact deduplication by progressive refinement.

Documents are told apart by what is cheapest first: the length of the text,
then a hash of its beginning, then a hash of the whole. A document that is
alone in its length, or in its length and beginning, leaves at once, so only
possible copies are grouped by the full hash. All of this works on a staged
table of lengths and hashes, a few dozen bytes per document; the texts are
read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import drop_rows, read_documents, staged, whole_text

#: Code points of a text's beginning that the second refinement hashes.
PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """Every run of white space becomes one space; the rest stays as it is."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Group documents whose texts are equal up to white space.

    Returns one row per input row: the id, ``keep_id`` (the smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised
    text). A missing text counts as empty. Rows that repeat the id of the kept
    row are kept too; a missing id is kept only if its whole group has none.
    """
    text = normalised(whole_text(text_col))
    keys = staged(
        docs.select(F.col(id_col), text.alias("normalised")).select(
            id_col, F.length("normalised").alias("n_chars"),
            F.xxhash64(F.substring("normalised", 1, prefix_chars)).alias("prefix_hash"),
            F.sha2("normalised", 256).alias("text_sha256")), "text-keys")

    candidates = keys
    for level in (["n_chars"], ["n_chars", "prefix_hash"]):
        shared = candidates.groupBy(*level).count().where("count > 1").drop("count")
        candidates = candidates.join(shared, level, "left_semi")
    groups = staged(candidates.groupBy("text_sha256")
                    .agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                    .where("group_size > 1"), "copy-groups")

    alone = F.col("group_size").isNull()
    return (keys.join(groups, "text_sha256", "left")
            .withColumn("keep_id", F.when(alone, F.col(id_col)).otherwise(F.col("keep_id")))
            .select(id_col, "keep_id",
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that are kept, with all their columns.

    Of several rows with the same id and text, one stays.
    """
    found = duplicate_groups(docs, id_col, text_col).withColumnRenamed(id_col, "same_id")
    names = ["same_id", "text_sha256"]
    repeated = found.where("kept AND group_size > 1").groupBy(*names).count().where("count > 1")
    return drop_rows(docs, found.where("NOT kept").select(*names).distinct(), repeated.select(*names),
                     {"same_id": docs[id_col], "text_sha256": F.sha2(normalised(whole_text(text_col)), 256)})


def exact_duplicates_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with the row that stays for its text."""
    return duplicate_groups(read_documents(spark, folder))


#: The same result in DuckDB.
EXACT_DUPLICATES_SQL = r"""
WITH keys AS (
  SELECT doc_id,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM keys
WINDOW same AS (PARTITION BY text_sha256)
"""
