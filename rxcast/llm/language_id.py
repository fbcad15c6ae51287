"""Language identification in two steps: the language family first, then the language.

Texts become counts of hashed character pairs and triples. One linear support vector
machine per family separates it from the others; within each family, one-versus-one
machines between its closely related languages vote, weighted by their margins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcast.llm.common import share_code

#: Language codes by family; a language not listed here is in the family "other".
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
WIDTH = 1 << 13
_LETTER = regex.compile(r"\p{L}")
_BREAKS = re.compile(r"[\W\d_]+")


def family_of(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), "other")


def features(text: str) -> np.ndarray:
    """Hashed counts of the text's character pairs and triples, as a vector of length 1.

    Anything but letters counts as one space, so symbols and numbers say nothing.
    """
    clean = f" {_BREAKS.sub(' ', text.lower()).strip()} "
    c = np.frombuffer(clean.encode("utf-32-le", "replace"), np.uint32)
    pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + c[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - WIDTH.bit_length() + 1)
    counts = np.bincount(np.concatenate([pairs, triples]) * np.uint32(0x9E3779B1) >> shift, minlength=WIDTH)
    vector = np.sqrt(counts).astype(np.float32)
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def train_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """A linear support vector machine by dual coordinate descent; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0)
    weight = np.where(positive, len(y) / max(positive.sum(), 1), len(y) / max((~positive).sum(), 1)) / 2
    norms, alpha, w = (x * x).sum(axis=1), np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            new = min(max(alpha[i] - (y[i] * (x[i] @ w) - 1) / norms[i], 0.0), cost * weight[i])
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return w


@dataclass(frozen=True)
class LanguageModel:
    """Families with a machine each, and the pairs of languages with a machine each."""

    families: dict[str, list[str]]
    family_machines: np.ndarray
    pair_machines: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` and 0 for a text without a letter."""
        if not text or not self.families or not _LETTER.search(text):
            return "und", 0.0
        x = np.append(features(text), 1.0)
        names = list(self.families)
        margins = self.family_machines @ x if len(names) > 1 else np.array([1.0])
        best = int(np.argmax(margins))
        votes = dict.fromkeys(self.families[names[best]], 0.0)
        for (a, b), w in self.pair_machines.items():
            if a in votes:
                sure = 1 / (1 + np.exp(-4 * float(w @ x)))
                votes[a] += sure
                votes[b] += 1 - sure
        lang = max(votes, key=lambda k: (votes[k], k))
        return lang, float(1 / (1 + np.exp(-4 * margins[best])) * (votes[lang] / (len(votes) - 1) if len(votes) > 1 else 1.0))


def sample(docs: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` rows (text, lang) of each language, the same ones on every run."""
    order = F.xxhash64("doc_id")
    keys = docs.where("lang is not null and text is not null").select("doc_id", "lang", order.alias("k"))
    first = Window.partitionBy("lang").orderBy("k", "doc_id")
    chosen = keys.withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language).select("doc_id", "lang")
    return docs.select("doc_id", "text").join(chosen, "doc_id")


def fit(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from at most ``per_language`` documents (doc_id, text, lang) of each language."""
    @F.pandas_udf("binary")
    def vectors(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.float16).tobytes() for t in texts])

    share_code(docs.sparkSession)
    letters = F.col("text").rlike(r"\p{L}")
    rows = sample(docs, per_language).where(letters).select("doc_id", "lang", vectors("text").alias("x")).collect()
    rows.sort(key=lambda r: (r.lang, r.doc_id))
    x = np.array([np.frombuffer(r.x, np.float16) for r in rows], np.float32).reshape(len(rows), WIDTH)
    lang = np.array([r.lang for r in rows], dtype=object)
    families: dict[str, list[str]] = {}
    for name in sorted(set(lang)):
        families.setdefault(family_of(name), []).append(name)
    family = np.array([family_of(v) for v in lang], dtype=object)
    machines = np.array([train_svm(x, family == f) for f in families]) if len(families) > 1 else np.zeros((0, WIDTH + 1))
    pairs = {}
    for members in families.values():
        for a, b in combinations(members, 2):
            rows_of = (lang == a) | (lang == b)
            pairs[a, b] = train_svm(x[rows_of], lang[rows_of] == a)
    return LanguageModel(families, machines, pairs)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text).

    A text that is null or has no letter is ``und`` with score 0; repeated rows are kept.
    """
    share_code(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", predicted("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")


def learn_and_identify(docs: DataFrame, usable: Column, per_language: int = 400) -> DataFrame:
    """Fit on the rows that meet ``usable``, then identify every row."""
    return identify(docs, fit(docs.where(usable), per_language))
