"""Credentials in texts, told apart by how many owners share them.

A key that many owners carry is a copied example; one that stays with a single
owner looks live. Candidates are found per document, their values are hashed,
and the hashes are counted over the whole corpus by repository and owner.
Assignments, access keys and long hexadecimal strings are always reported with
what the counts say about them. Other random-looking strings are common in
texts, so they are reported only when they stay with few owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import count_kind, drop_overlapping, listing, of_kind, pattern_spans
from .texts import read_documents, staged, whole_text

ASSIGNMENT = (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"[0-9a-f]{32,}"
RANDOM_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}"
MIN_ASSIGNED_CHARS = 8
#: A secret found with more owners than this is a copied example.
MAX_OWNERS = 2


def _candidates(text: Column) -> Column:
    """Spans of every kind; ``value`` is the secret itself."""
    assigned = F.transform(
        pattern_spans(text, ASSIGNMENT, text.contains(":") | text.contains("=")),
        lambda s: s.withField("value", F.regexp_extract(s["value"], ASSIGNMENT, 1)))
    assigned = F.filter(assigned, lambda s: F.length(s["value"]) >= MIN_ASSIGNED_CHARS)
    base = F.concat(of_kind(assigned, "assign", 1),
                    of_kind(pattern_spans(text, ACCESS_KEY, text.contains("AKIA")), "access", 2),
                    of_kind(pattern_spans(text, HEX_STRING, F.lit(True)), "hex", 3))
    mixed = F.filter(
        pattern_spans(text, RANDOM_STRING, text.rlike("[0-9]")),
        lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]"))
    return F.concat(base, of_kind(mixed, "random", 4))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source",
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """Find credentials in whole texts and judge them by their owners.

    Returns one row per input row: the id and ``spans``, an array ordered by
    start and kind of ``start``, ``end`` (code points, end exclusive),
    ``kind`` (assign, access, hex or random), ``repositories`` and ``owners``
    (how many hold the same value) and ``live`` (at most ``max_owners`` do).
    Strings of kind random are listed only when live and outside other spans.
    A missing text counts as empty; rows without an owner share one unnamed
    owner. Rows that repeat an id and text get the same spans.
    """
    text = whole_text(text_col)
    found = staged(docs.select(
        F.col(id_col).alias("doc"), F.xxhash64(text).alias("text_key"),
        F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"),
        F.transform(_candidates(text), lambda s: F.struct(
            s["start"].alias("start"), s["kind_order"].alias("kind_order"), s["end"].alias("end"),
            s["kind"].alias("kind"), F.xxhash64(s["value"]).alias("secret"))).alias("spans"),
    ), "secret-candidates")

    each = found.select("doc", "text_key", "repository", "owner", F.explode("spans").alias("span"))
    ownership = (each.select(F.col("span.secret").alias("secret"), "owner", "repository")
                 .groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
                 .groupBy("secret", "owner").agg(F.count("one").alias("repositories"))
                 .groupBy("secret").agg(F.sum("repositories").alias("repositories"),
                                        F.count(F.lit(1)).alias("owners")))
    judged = (each.withColumn("secret", F.col("span.secret")).join(ownership, "secret")
              .groupBy("doc", "text_key").agg(F.array_sort(F.collect_set(F.struct(
                  "span.start", "span.kind_order", "span.end", "span.kind", "repositories", "owners",
                  (F.col("owners") <= max_owners).alias("live")))).alias("judged")))

    shown = drop_overlapping(F.filter("judged", lambda s: (s["kind"] != "random") | s["live"]),
                             lambda s: s["kind"] != "random")
    rows = found.select(F.col("doc").alias(id_col), F.col("text_key").alias("row_key"))
    return (rows.join(judged, rows[id_col].eqNullSafe(judged["doc"])
                      & (rows["row_key"] == judged["text_key"]), "left")
            .select(rows[id_col], F.coalesce(shown, F.array().cast(
                judged.schema["judged"].dataType)).alias("spans")))


def secrets_at(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, positions and how many look live."""
    found = scan_secrets(read_documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), kind).alias(f"n_{kind}")
                    for kind in ("assign", "access", "hex")],
        F.sha2(listing(base), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
