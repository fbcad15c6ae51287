"""Ranked lexical search: the documents that share the most telling terms with each item.

Terms are taken one at a time, rarest first, and add their weight to a running score per document
that holds them. A document without a score so far can still gain no more than the best that the
remaining terms can give. Once that is less than the k-th best score known, no new scores are begun:
the common terms, which most documents hold, only complete the scores of the few documents that can
still rank among the best. Results are exact.

Documents are read once into an index of the terms that items use, and every task searches its own
part of it with the weights of the whole. What a task has found so far is its k-th score to beat. Only
the k best documents per item and task are compared in the end. Items are searched in blocks of
bounded size, so what goes to every executor is bounded too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxcast.llm.common import share_code, store

#: Bytes of item texts that are searched together.
BLOCK_BYTES = 16 << 20
_DIGITS, _UPPER, _LOWER = range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B)
#: Letters and digits as they are, but A-Z in lower case; all other ASCII characters part terms.
_TERMS = bytes(b + 32 if b in _UPPER else b if b > 0x7F or b in _DIGITS or b in _LOWER else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in their order; null has none."""
    return text.translate(_TERMS).split() if text else []


@dataclass
class Search:
    """One item's search in one task. ``terms`` are (number, weight times occurrences), rarest first.

    ``rest[i]`` is the most that all terms from the i-th on can add to a score. ``best`` holds the k best
    documents so far as (negative score, doc_id), in order.
    """

    terms: list[tuple[int, int]]
    rest: list[int]
    k: int
    best: list[tuple[int, int]]

    def kth(self) -> int:
        """The score that a document must reach to be listed; 0 while the list is short."""
        return -self.best[-1][0] if len(self.best) == self.k else 0

    def add(self, part: Part) -> None:
        """Score the documents of ``part`` and keep the best."""
        kth, scores, alive = self.kth(), np.zeros(len(part.doc_ids), np.int64), None
        for (term, weight), rest in zip(self.terms, self.rest, strict=True):
            docs, gains = part.postings(term)
            if alive is None and rest < max(kth, int(scores.max())):
                if len(scores) > self.k:
                    kth = max(kth, int(np.partition(scores, -self.k)[-self.k]))
                if rest < kth:
                    alive = np.flatnonzero(scores)
            if alive is None:
                scores[docs] += weight * gains
                continue
            alive = alive[scores[alive] + rest >= kth]
            if len(docs) and len(alive):
                at = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
                held = docs[at] == alive
                scores[alive[held]] += weight * gains[at[held]]
        found = np.flatnonzero(scores >= max(kth, 1)) if alive is None else alive[scores[alive] >= max(kth, 1)]
        new = zip((-scores[found]).tolist(), part.doc_ids[found].tolist(), strict=True)
        self.best = sorted([*self.best, *new])[: self.k]


class Part:
    """A few thousand documents of the index, turned into a list of documents per term."""

    def __init__(self, batch: pa.RecordBatch, terms: int, documents: int, length: int):
        held, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
        self.doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        docs = np.repeat(np.arange(len(held)), np.diff(held.offsets.to_numpy()))
        # Longer documents gain less; all divisions round down.
        norm = np.array([75 + 25 * n * documents // length for n in batch.column("n").to_pylist()], np.int64)
        number = held.flatten().to_numpy()
        order = np.argsort(number, kind="stable")
        self.docs = docs[order]
        self.gains = (1_000_000_000 * counts // (1000 * counts + 12 * norm[docs]))[order]
        self.starts = np.searchsorted(number[order], np.arange(terms + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold a term, in order, and what each gains per unit of its weight."""
        at = slice(self.starts[term], self.starts[term + 1])
        return self.docs[at], self.gains[at]


def index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) of every row of ``docs``: its length and the numbered terms that it holds."""
    share_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        known, rows = shared.value, []
        for text in texts:
            words = terms_of(text)
            held = Counter(map(known.get, words))
            held.pop(None, None)
            rows.append((len(words), list(held), list(held.values())))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    found = docs.select(F.col("doc_id").cast("long"), counted(F.col("text").cast("binary")).alias("c"))
    return store(found.where("doc_id is not null").select("doc_id", "c.*"), "search-index")


def _search_block(docs: DataFrame, items: list[tuple[object, bytes]], id_type: str, k: int) -> DataFrame | None:
    held = [(name, Counter(terms_of(text))) for name, text in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in held))))}
    if not numbers:
        return None
    indexed = index(docs, numbers)
    documents, length = indexed.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    # How many documents hold a term, and how often at most: a row per term of the items.
    rows = indexed.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.count("*"), F.max("t.counts")).collect()
    known = {term: (df, most) for term, df, most in rows}

    def planned(terms: Counter) -> tuple[list, list]:
        chosen = []
        for number, times in sorted((numbers[term], times) for term, times in terms.items() if numbers[term] in known):
            df, most = known[number]
            if weight := times * math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))):
                norm = 75 + 25 * most * documents // length
                chosen.append((df, number, weight, weight * (1_000_000_000 * most // (1000 * most + 12 * norm))))
        chosen.sort()
        return [row[1:3] for row in chosen], list(accumulate(row[3] for row in reversed(chosen)))[::-1]

    plans = docs.sparkSession.sparkContext.broadcast([planned(terms) for _, terms in held])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(terms, rest, k, []) for terms, rest in plans.value]
        for batch in batches:
            if len(batch):
                part = Part(batch, len(numbers), documents, length)
                for search in searches:
                    search.add(part)
        best = [(item, doc_id, -score) for item, search in enumerate(searches) for score, doc_id in search.best]
        columns = zip(*best, strict=True) if best else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    best = indexed.where(F.col("n") > 0).mapInArrow(run, "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(held)], f"item long, item_id {id_type}")
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for every row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Equal scores rank by doc_id. Documents without a common term that tells anything are not
    listed, so an item may have fewer. Null and empty texts match nothing; rows that repeat an id are
    ranked one by one. Documents without an id are left out.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = -(-size // BLOCK_BYTES), docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for block in range(blocks):
        mine = items.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block))
        rows = mine.select("item_id", F.col("text").cast("binary")).collect()
        best = _search_block(docs, [(r[0], bytes(r[1])) for r in rows], id_type, k)
        found = found.union(best) if best is not None else found
    return found
