"""Document quality by regularised quadratic discriminant analysis.

Each text is reduced to a few statistics, transformed so that their values
spread evenly. Good and bad documents are each described by the mean and
covariance of these statistics; shrinking a covariance towards the pooled one
keeps it stable where a class hardly varies. A document's score is the
probability of the good class, from the difference of both log densities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import read_documents, staged, whole_text

FEATURES = ("words", "symbols", "capitals", "vocabulary", "word_runs", "repeated_sentences",
            "word_length", "short_words", "digits", "stops", "words_per_line")
SYMBOLS = b"#$%&*|!~^=+<>@_{}[]\\/"
#: Weight of the pooled covariance in each class's own.
SHRINKAGE = 0.1
#: Variance added to every statistic, in its pooled variance.
RIDGE = 0.02
#: A text of this many words counts half as much as a very long one: in a short
#: text, chance alone moves the statistics away from their usual values.
HALF_EVIDENCE_WORDS = 6
#: Documents that score at least this much are good.
THRESHOLD = 0.7


def _share(part: float, whole: float) -> float:
    """Square root of a share, which spreads out the small ones."""
    return math.sqrt(part / whole) if whole else 0.0


def text_statistics(text: str) -> list[float]:
    """The values of FEATURES for a text; an empty text has zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, raw = len(words), text.encode()
    sentences = [s for s in text.split(".") if len(s) > 3]

    def count(chars: bytes) -> int:
        return len(raw) - len(raw.translate(None, chars))

    lengths = list(map(len, words))
    capitals, small = count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), count(b"abcdefghijklmnopqrstuvwxyz")
    return [
        math.log1p(n), _share(count(SYMBOLS), len(raw)), _share(capitals, capitals + small),
        math.log1p(len(set(words))) / math.log1p(n), _share(sum(map(eq, words, words[1:])), n),
        _share(len(sentences) - len(set(sentences)), len(sentences)),
        math.log(sum(lengths) / n), sum(size <= 3 for size in lengths) / n,
        _share(count(b"0123456789"), len(raw)), _share(count(b".,;:?"), n),
        math.log1p(n / (1 + text.count("\n"))),
    ]


def statistics_column(text: Column) -> Column:
    """``text_statistics`` of whole texts as an array of doubles."""
    @F.pandas_udf("array<double>")
    def statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(text_statistics)

    return statistics(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class GaussianClass:
    mean: np.ndarray
    #: Inverse of the Cholesky factor of the covariance.
    whiten: np.ndarray
    log_weight: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Up to a constant that all classes share."""
        distances = ((rows - self.mean) @ self.whiten.T) ** 2
        return self.log_weight + np.log(np.diag(self.whiten)).sum() - distances.sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    bad: GaussianClass
    good: GaussianClass

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray,
                     shrinkage: float = SHRINKAGE, ridge: float = RIDGE) -> QualityModel:
        """Fit from the counts, sums and sums of products of classes 0 and 1."""
        means = sums / counts[:, None]
        own = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.einsum("c,cij->ij", counts / counts.sum(), own)
        floor = ridge * np.diag(np.maximum(np.diag(pooled), 1e-6))
        factors = [np.linalg.cholesky((1 - shrinkage) * own[c] + shrinkage * pooled + floor) for c in (0, 1)]
        return cls(*[GaussianClass(means[c], np.linalg.inv(factors[c]), math.log(counts[c] / counts.sum()))
                     for c in (0, 1)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class, for rows of statistics.

        A short text is moved towards the mean of the good class before it is
        compared; an empty one is not, and so scores near 0.
        """
        words = np.expm1(rows[:, :1])
        evidence = np.where(words > 0, words / (words + HALF_EVIDENCE_WORDS), 1.0)
        rows = self.good.mean + evidence * (rows - self.good.mean)
        margin = self.good.log_density(rows) - self.bad.log_density(rows)
        return 1 / (1 + np.exp(-np.clip(margin, -700, 700)))


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on all rows of ``statistics`` (array of doubles) and ``quality`` (0 or 1).

    Spark adds up the moments of each class, so the driver receives two rows
    of fixed size. Rows without a label are left out. Raises ValueError when
    a class has no rows.
    """
    size = len(FEATURES)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    at = [F.col("statistics")[i] for i in range(size)]
    rows = {r["quality"]: r for r in labelled.where("quality IN (0, 1)").groupBy("quality").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(x) for x in at]).alias("sums"),
        F.array(*[F.sum(at[i] * at[j]) for i, j in pairs]).alias("products")).collect()}
    if len(rows) < 2:
        raise ValueError("labels of both classes are needed to learn quality")
    products = np.zeros((2, size, size))
    for c in (0, 1):
        for (i, j), value in zip(pairs, rows[c]["products"], strict=True):
            products[c, i, j] = products[c, j, i] = value
    return QualityModel.from_moments(np.array([float(rows[c]["n"]) for c in (0, 1)]),
                                     np.array([rows[c]["sums"] for c in (0, 1)]), products)


def score_column(statistics: Column, model: QualityModel) -> Column:
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(model.score(np.stack(rows.to_list())) if len(rows) else [], dtype=float)

    return score(statistics)


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Score whole texts, learning from labels of ids that are not held out.

    Returns one row per input row: the id, ``held_out`` and ``score`` (0 to 1,
    higher is better). Empty and missing texts are scored like others. If an
    id has several labels, each counts; a missing id is never learned from. No
    documents give no rows; documents without labels of both classes raise a
    ValueError.
    """
    if docs.isEmpty():
        return docs.select(id_col, held_out(F.col(id_col)).alias("held_out"), F.lit(None).cast("double").alias("score"))
    rows = staged(docs.select(F.col(id_col).alias("doc"), statistics_column(
        whole_text(text_col)).alias("statistics")), "text-statistics")
    model = _fit_on_ids(rows, labels)
    return rows.select(F.col("doc").alias(id_col), held_out(F.col("doc")).alias("held_out"),
                       score_column(F.col("statistics"), model).alias("score"))


def _fit_on_ids(rows: DataFrame, labels: DataFrame) -> QualityModel:
    known = labels.select(F.col("doc_id").alias("doc"), "quality").where(~held_out(F.col("doc_id")))
    return fit(rows.join(known, "doc"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns.

    The statistics are computed once to learn and once to filter, so that no
    text is shuffled. No documents leave none.
    """
    if docs.isEmpty():
        return docs
    statistics = statistics_column(whole_text(text_col))
    model = _fit_on_ids(docs.select(F.col(id_col).alias("doc"), statistics.alias("statistics")), labels)
    return docs.where(score_column(statistics, model) >= threshold)


def quality_at(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it counts as good."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = score_documents(read_documents(spark, folder), labels)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
