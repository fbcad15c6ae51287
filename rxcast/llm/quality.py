"""Quality classifier: regularised quadratic discriminant over document statistics.

Every text becomes a short vector of transformed statistics. The labelled vectors are
summed up per class on the executors (counts, sums and cross products), so fitting sees
every labelled row whatever their number. Class covariances are shrunk towards the pooled
covariance and towards a sphere; a text's score comes from the difference of the two
classes' log densities, whose Mahalanobis terms use Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxcast.llm.common import share_code, store

STATISTICS = ("chars", "word_length", "upper", "digits", "marks", "symbols", "line_breaks", "variety", "marked_words")

_BYTE_CLASSES = np.zeros((256, 5))
for _name, _members in enumerate((
    range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1),
    b".,;:!?'\"()-", b"#*$%&|<>@^~_=+/\\{}[]`", b"\n",
)):
    _BYTE_CLASSES[list(_members), _name] = 1


def text_statistics(text: str | None) -> np.ndarray:
    """The statistics of one text, in the order of ``STATISTICS``; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    upper, digits, marks, symbols, breaks = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _BYTE_CLASSES
    words = (text or "").split()
    n, size = len(words), len(data)
    # The added counts pull very short texts towards the middle, where they say little.
    share = lambda count, total: np.log((count + 1) / (total + 50))
    return np.array([
        np.log(size + 50), np.log((size + 120) / (n + 20)), share(upper, size), share(digits, size), share(marks, size),
        share(symbols, size), share(breaks, size), np.log((len(set(words)) + 20) / (n + 20)),
        np.log((sum(not w[-1].isalnum() for w in words) + 2) / (n + 20)),
    ])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(t) for t in texts])


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussian classes: means, inverse Cholesky factors and constants, for labels 0 and 1."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log density of label 1 minus that of label 0, priors included."""
        z = np.einsum("cij,ncj->nci", self.whiteners, x[:, None, :] - self.means)
        density = self.constants - 0.5 * (z * z).sum(axis=2)
        return density[:, 1] - density[:, 0]


def fit(vectors: DataFrame, to_pooled: float = 0.1, to_sphere: float = 0.01) -> QuadraticDiscriminant:
    """Fit on rows (statistics, label); rows with another label than 0 or 1 are left out.

    Only one row of sums per class reaches the driver. A class without rows takes the
    pooled distribution, so that every text then scores by the prior alone.
    """
    d = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(d)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]
    rows = vectors.where(F.col("label").isin(0, 1)).groupBy("label").agg(F.count("*").alias("n"), F.array(*sums).alias("s")).collect()
    n, first, second = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    upper = np.triu_indices(d)
    for row in rows:
        n[row.label], first[row.label] = row.n, row.s[:d]
        second[row.label][upper] = row.s[d:]
        second[row.label].T[upper] = row.s[d:]
    total = max(n.sum(), 1.0)
    mean = first.sum(axis=0) / total
    means = np.where(n[:, None] > 0, first / np.maximum(n, 1)[:, None], mean)
    scatter = second - n[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(axis=0) / total + 1e-6 * np.eye(d)
    whiteners, constants = [], []
    for label in (0, 1):
        own = scatter[label] / n[label] if n[label] > d else pooled
        cov = (1 - to_pooled) * own + to_pooled * pooled
        cov = (1 - to_sphere) * cov + to_sphere * np.diag(np.diag(pooled))
        factor = np.linalg.cholesky(cov)
        whiteners.append(np.linalg.inv(factor))
        constants.append(np.log((n[label] + 1) / (total + 2)) - np.log(np.diag(factor)).sum())
    return QuadraticDiscriminant(means, np.array(whiteners), np.array(constants))


def score(model: QuadraticDiscriminant, statistics: Column) -> Column:
    """A score from 0 to 1, 0.5 where both labels are equally likely.

    It grows with the log odds as x / (1 + |x|) does, which keeps clear cases apart where
    a logistic curve would round them all to 0 or 1.
    """
    @F.pandas_udf("double")
    def scored(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype="float64")
        odds = model.log_odds(np.stack(vectors.to_list()))
        return pd.Series(0.5 + 0.5 * odds / (1 + np.abs(odds)))

    return scored(statistics)


def classify(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) may cover some of the documents; ``usable``, a condition on
    doc_id, limits which of them the model learns from. A document labelled more than once
    learns from its lowest label; null labels and ids teach nothing. Null texts count as
    empty, repeated rows are scored one by one, and empty tables give an empty result.
    """
    share_code(docs.sparkSession)
    vectors = store(docs.select("doc_id", statistics_of("text").alias("statistics")), "quality")
    known = labels.where(F.col("quality").isNotNull() & (F.lit(True) if usable is None else usable))
    known = known.groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    model = fit(vectors.join(known, "doc_id"))
    scored = vectors.select("doc_id", score(model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
