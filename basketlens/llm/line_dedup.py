"""Removal of lines that many documents repeat, such as boilerplate.

Every line is reduced to a 64-bit hash of its normalised form. The hashes are
counted over all documents; a document's own repetitions count once. Only the
hashes are exploded and shuffled, about a twentieth of the text, and the
documents are then joined with the positions of the lines they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import bound
from .texts import WHITE_SPACE, ascii_lower, read_documents, staged, whole_text

MIN_DOCUMENTS = 10


def _line_hashes(text: Column) -> Column:
    """One hash per line; null for a line that is empty once stripped."""
    return F.transform(F.split(ascii_lower(text), "\n", -1), lambda line: F.when(
        F.btrim(line, F.lit(WHITE_SPACE)) != "", F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every line found in at least ``min_documents`` documents.

    Lines are compared without surrounding white space and without regard to
    the case of A-Z; lines that are empty by then always stay. Adds
    ``n_lines`` (before dropping), ``n_dropped`` and ``kept_text`` to the
    columns of ``docs`` (columns of these names are replaced). A missing text
    is one empty line. Each row counts as one document, so rows that repeat an
    id and text count repeatedly and all lose the same lines.
    """
    text = whole_text(text_col)
    lines = staged(docs.select(F.col(id_col).alias("line_doc"), F.xxhash64(text).alias("line_text"),
                               _line_hashes(text).alias("hashes")), "line-hashes")
    repeated = staged(
        lines.select(F.explode(F.array_compact(F.array_distinct("hashes"))).alias("hash"))
        .groupBy("hash").count().where(F.col("count") >= min_documents).select("hash"),
        "repeated-lines")
    dropped = staged(
        lines.select("line_doc", "line_text", F.posexplode("hashes").alias("position", "hash"))
        .join(repeated, "hash", "left_semi")
        .groupBy("line_doc", "line_text").agg(F.collect_set("position").alias("positions")),
        "dropped-lines")

    split, positions = F.split(text, "\n", -1), dropped["positions"]
    kept = bound(split, lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions), lambda i: lines[i]))
    joined = docs.join(dropped, docs[id_col].eqNullSafe(dropped["line_doc"])
                       & (F.xxhash64(text) == dropped["line_text"]), "left")
    added = {
        "n_lines": F.size(split).cast("long"),
        "n_dropped": F.coalesce(F.array_size(positions), F.lit(0)).cast("long"),
        "kept_text": F.when(positions.isNull(), text).otherwise(F.array_join(kept, "\n")),
    }
    return joined.select(*[docs[c] for c in docs.columns if c not in added],
                         *[value.alias(name) for name, value in added.items()])


def repeated_lines_dropped_at(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and a digest of the rest."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


#: The same result in DuckDB, for the default of ten documents.
REPEATED_LINES_DROPPED_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), repeated AS (
  SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
), marked AS (
  SELECT keyed.*, repeated.key IS NOT NULL AS dropped FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
         AS kept_sha256
FROM marked GROUP BY doc_id
"""
