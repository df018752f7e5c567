"""Personal data in texts, and the words around it that give it away.

Addresses, card and phone numbers are found by pattern. A word in the same
document can reveal one of them just as well, when the two hardly ever occur
apart. How much a word reveals is estimated over the corpus: the pointwise
mutual information of word and entity, as a share of the information that
naming the entity carries. Words above a threshold are reported wherever they
stand in a document with the entity, and generalised with the rest when a text
is sanitised.

In copies of one text every rare word goes with every entity, which says
nothing about either. So documents with the same sketch, the smallest hash of
three neighbouring words, count as one together, and a word needs support from
documents that mostly differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .spans import bound, count_kind, drop_overlapping, larger, listing, of_kind, pattern_spans, running
from .texts import read_documents, staged, staged_ids, whole_text

# Each pattern starts only where a run of its characters starts or where the
# match before it ended, so that a very long run is tried once.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP_ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"[\p{L}\p{M}]{3,}+"

#: Share of an entity's information that a word must reveal to be reported.
DISCLOSURE = 0.9
#: Different documents in which word and entity must occur together, and their least
#: share in all documents that hold both.
MIN_TOGETHER = 3
MIN_DIFFERENT = 0.5


def _entities(text: Column) -> Column:
    """Spans of addresses, card and phone numbers, by kind and then start."""
    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    has_digit = text.rlike("[0-9]")
    ips = F.filter(pattern_spans(text, IP_ADDRESS, has_digit & text.contains(".")),
                   lambda s: s["value"].rlike(IP_PARTS))
    cards = F.filter(pattern_spans(text, CARD, has_digit), lambda s: (
        F.length(digits(s)) <= 19) & F.call_function("luhn_check", digits(s)))
    phones = F.filter(pattern_spans(text, PHONE, text.contains("+")),
                      lambda s: F.length(digits(s)).between(9, 15))
    return F.concat(of_kind(pattern_spans(text, EMAIL, text.contains("@")), "email", 1),
                    of_kind(ips, "ip", 2), of_kind(cards, "card", 3), of_kind(phones, "phone", 4))


def _word_positions(texts: DataFrame) -> DataFrame:
    """Every word of every ``text``, in lower case as ``term``, with ``start`` and ``end``.

    The other columns stay, and ``row`` tells rows of ``texts`` apart.
    """
    others = [name for name in texts.columns if name != "text"]
    pieces = F.arrays_zip(F.split("text", WORD, -1).alias("between"),
                          F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("word"))
    so_far = Window.partitionBy("row").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return (texts.withColumn("row", F.monotonically_increasing_id())
            .select("row", *others, F.posexplode(pieces).alias("pos", "piece"))
            .select("row", *others, "pos", "piece.between", "piece.word").where("word IS NOT NULL")
            .withColumn("end", F.sum(F.length("between") + F.length("word")).over(so_far).cast("int"))
            .select("row", *others, F.lower("word").alias("term"),
                    (F.col("end") - F.length("word")).alias("start"), "end"))


def _sketch(text: Column) -> Column:
    """The smallest hash of three neighbouring words; near copies mostly share it."""
    def smallest(words: Column) -> Column:
        return F.array_min(F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
                                       lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))

    return bound(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), smallest)


def _word_counts(docs: DataFrame, text: Column, weights: DataFrame) -> DataFrame:
    """In how many different documents each word occurs."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))
    return (docs.select(words.alias("words"), _sketch(text).alias("sketch")).join(weights, "sketch", "left")
            .select(F.explode("words").alias("term"), F.coalesce("weight", F.lit(1.0)).alias("weight"))
            .groupBy("term").agg(F.sum("weight").alias("with_term")))


def _revealing_words(docs: DataFrame, text: Column, found: DataFrame, disclosure: float,
                     min_together: float) -> DataFrame:
    """Positions of words that reveal an entity of their document: ``row_key``, ``start``, ``end``."""
    weights = staged_ids(found.groupBy("sketch").count().where("count > 1").select(
        "sketch", (1 / F.col("count")).alias("weight")), "shared-sketches")
    weighted = found.join(weights, "sketch", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    documents = weighted.agg(F.sum("weight")).first()[0] or 0.0
    mentions = weighted.select("row_key", "weight", F.explode(F.array_distinct("spans.entity")).alias("entity"))
    # Sums of fractions may miss a whole number by a little.
    least = min_together - 1e-6
    with_entity = staged(mentions.groupBy("entity").agg(F.sum("weight").alias("with_entity")).where(
        F.col("with_entity").between(least, documents - 1e-6)), "shared-entities")
    # A word reveals an entity only if it is in few enough documents, even if all of them hold the entity.
    reach = F.col("with_entity") * F.pow(documents / F.col("with_entity"), F.lit(1 - disclosure)) + 1e-6
    holders = staged(mentions.join(with_entity.withColumn("reach", reach), "entity")
                     .groupBy("row_key", "entity", "with_entity", "reach").agg(F.sum("weight").alias("weight")),
                     "entity-holders")
    widest = holders.agg(F.max("reach")).first()[0] or 0.0
    terms = staged_ids(_word_counts(docs, text, weights).where(F.col("with_term").between(least, widest)), "rare-words")

    rows = staged_ids(holders.select("row_key").distinct(), "documents-with-entities")
    texts = docs.select(F.xxhash64("id", text).alias("text_key"), text.alias("text"))
    words = staged(_word_positions(texts.join(rows, F.col("text_key") == F.col("row_key")).select("row_key", "text"))
                   .join(terms, "term").select("row_key", "term", "with_term", "start", "end"), "rare-word-places")
    pairs = (words.select("row_key", "term", "with_term").distinct().join(holders, "row_key")
             .where("with_term <= reach"))
    together = pairs.groupBy("entity", "term").agg(
        F.sum("weight").alias("together"), F.count(F.lit(1)).alias("rows"), F.first("with_term").alias("with_term"),
        F.first("with_entity").alias("with_entity"))
    shared = F.ln(documents * F.col("together") / (F.col("with_entity") * F.col("with_term")))
    revealing = together.where((F.col("together") >= least) & (F.col("together") >= MIN_DIFFERENT * F.col("rows"))
                               & (shared >= disclosure * F.ln(documents / F.col("with_entity")) - 1e-9))
    revealed = pairs.join(staged(revealing.select("entity", "term"), "revealing-words"), ["entity", "term"],
                          "left_semi").select("row_key", "term").distinct()
    return words.join(revealed, ["row_key", "term"]).select("row_key", "start", "end")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       disclosure: float = DISCLOSURE, min_together: float = MIN_TOGETHER) -> DataFrame:
    """Find personal data and revealing words in whole texts.

    Returns one row per input row: the id and ``spans``, an array ordered by
    kind (email, ip, card, phone, term) and start, of ``kind``, ``start`` and
    ``end`` (code points, end exclusive). Terms never overlap the other kinds.
    A missing text counts as empty. Copies and most near copies of a text count
    as one document; rows that repeat an id and text get the same spans. An
    entity that every document holds carries no information, so no word can
    reveal it.
    """
    text = whole_text("text")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = staged(docs.select("id", F.xxhash64("id", text).alias("row_key"), _sketch(text).alias("sketch"),
                               _entities(text).alias("spans")).withColumn("spans", F.transform("spans", lambda s: F.struct(
        s["kind_order"].alias("kind_order"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"), F.xxhash64(s["value"]).alias("entity")))), "personal-data")
    added = (_revealing_words(docs, text, found, disclosure, min_together).groupBy(F.col("row_key").alias("term_key"))
             .agg(F.collect_set(F.struct("start", "end", F.lit("term").alias("kind"))).alias("terms")))

    shown = F.transform("spans", lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end")]))
    ordered = F.array_sort(F.concat("terms", F.transform("spans", lambda s: F.struct(
        *[s[c].alias(c) for c in ("start", "end", "kind")]))))
    terms = F.transform(F.filter(drop_overlapping(ordered, lambda s: s["kind"] != "term"), lambda s: s["kind"] == "term"),
                        lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end")]))
    return found.join(added, found["row_key"] == added["term_key"], "left").select(
        F.col("id").alias(id_col), "row_key",
        F.when(F.col("terms").isNull(), shown).otherwise(F.concat(shown, terms)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """Put ``[KIND]`` in place of each span; of spans that overlap, the first names all."""
    def with_ends(ordered: Column) -> Column:
        return bound(running(F.transform(ordered, lambda s: s["end"]), larger), lambda ends: F.transform(
            ordered, lambda s, i: s.withField("after", F.when(i == 0, 0).otherwise(ends[i - 1]))))

    def cut(parts: Column) -> Column:
        def piece(s: Column) -> Column:
            return F.concat(F.array_join(F.slice(parts["chars"], s["after"] + 1, s["start"] - s["after"]), ""),
                            F.lit("["), F.upper(s["kind"]), F.lit("]"))

        apart = F.filter(parts["spans"], lambda s: s["start"] >= s["after"])
        rest = F.array_max(F.transform(parts["spans"], lambda s: s["end"]))
        return F.concat(F.array_join(F.transform(apart, piece), ""),
                        F.array_join(F.slice(parts["chars"], rest + 1, F.size(parts["chars"])), ""))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        *[s[c].alias(c) for c in ("start", "end", "kind")])))
    return F.when(F.size(spans) == 0, text).otherwise(bound(F.struct(
        F.split(text, "").alias("chars"), bound(ordered, with_ends).alias("spans")), cut))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``clean_text`` in which personal data is generalised."""
    found = find_personal_data(docs, id_col, text_col).drop(id_col).distinct()
    text = whole_text(text_col)
    return docs.join(found, F.xxhash64(docs[id_col], text) == found["row_key"]).select(
        *[docs[c] for c in docs.columns if c != "clean_text"], redact(text, found["spans"]).alias("clean_text"))


def personal_data_at(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and positions."""
    found = find_personal_data(read_documents(spark, folder).select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), kind).alias(f"n_{kind}")
                    for kind in ("email", "ip", "card", "phone")],
        F.sha2(listing(base), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"),
        count_kind(F.col("spans"), "term").alias("n_term"))
