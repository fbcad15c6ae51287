"""Benchmark decontamination with a suffix automaton over all test items.

The items' words form one generalised suffix automaton, small enough to send to every
executor. Each document's words run through it; the automaton keeps the longest item
passage that ends at every word, so a passage of the window length or more is found in one
pass, wherever it starts in an item or a document.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcast.llm.common import share_code

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Items larger than this in all are refused: the automaton goes to every executor.
MAX_ITEM_BYTES = 64 << 20


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, with A-Z in lower case; null has none."""
    return WORD.findall(text.lower()) if text else []


@dataclass
class ItemAutomaton:
    """Suffix automaton of the items' word sequences.

    State 0 is the empty passage. ``length`` is a state's longest passage, ``link`` its
    longest suffix in another state. ``items`` holds, for passages that are a window, the
    items they occur in.
    """

    window: int
    ids: dict[bytes, int] = field(default_factory=dict)
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: dict[int, set[str]] = field(default_factory=dict)
    whole: dict[int, dict[int, set[str]]] = field(default_factory=dict)
    shortest: int = 1

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            known = self.next[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._new({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return state

    def _new(self, edges: dict[int, int], length: int, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter passages of ``known`` a state of their own."""
        copy = self._new(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    @classmethod
    def build(cls, items: list[tuple[str, bytes]], window: int) -> ItemAutomaton:
        made = cls(window)
        coded = [(name, [made.ids.setdefault(w, len(made.ids)) for w in words]) for name, text in items if (words := words_of(text))]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = made._extend(last, code)
        for name, codes in coded:
            for state, size, _ in made.runs(codes, min(window, len(codes))):
                if len(codes) >= window:
                    made.items.setdefault(state, set()).add(name)
                elif size == len(codes):
                    made.whole.setdefault(state, {}).setdefault(size, set()).add(name)
        made.shortest = min((min(window, len(codes)) for _, codes in coded), default=1)
        return made

    def runs(self, codes: list[int], least: int):
        """(state, its longest match here, position) wherever ``least`` words or more match.

        The state is the one that holds the passage of the last ``window`` words, or the
        whole match if that is shorter.
        """
        state, size = 0, 0
        for at, code in enumerate(codes):
            while state and code not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if code in self.next[state]:
                state, size = self.next[state][code], size + 1
            if size >= least:
                own = state
                while self.length[self.link[own]] >= min(size, self.window):
                    own = self.link[own]
                yield own, size, at

    def match(self, text: bytes | None) -> tuple[int, np.ndarray, set[str]]:
        """The number of words, a flag per word that lies in an item's window, and those items."""
        words = words_of(text)
        hit, found = np.zeros(len(words), bool), set()
        if len(words) < self.shortest or not self.ids:
            return len(words), hit, found
        codes = np.fromiter((self.ids.get(w, -1) for w in words), np.int64, len(words))
        # An item's passage has only words that items use: look only at runs of such words.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], codes >= 0, [0]])))
        for start, end in zip(edges[::2], edges[1::2], strict=True):
            if end - start < self.shortest:
                continue
            for state, size, at in self.runs(codes[start:end].tolist(), self.shortest):
                at += start
                if size >= self.window and state in self.items:
                    found |= self.items[state]
                    hit[at - self.window + 1 : at + 1] = True
                while state > 0 and self.whole:
                    for length, names in self.whole.get(state, {}).items():
                        if length <= size:
                            found |= names
                            hit[at - length + 1 : at + 1] = True
                    state = self.link[state]
        return len(words), hit, found


def build_automaton(items: DataFrame, window: int = 13) -> ItemAutomaton:
    """The automaton of ``items`` (item_id, text); texts without words are left out."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"the items hold {size} bytes; at most {MAX_ITEM_BYTES} can go to every executor: split them over several calls")
    rows = items.where("text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary")).collect()
    return ItemAutomaton.build([(r[0] or "", bytes(r[1])) for r in rows], window)


def hit_spans(text: bytes | None, hit: np.ndarray) -> list[list[int]]:
    """Start and end, in bytes, of every run of hit words."""
    if not hit.any():
        return []
    at = [m.span() for m in WORD.finditer(text.lower())]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).tolist()
    return [[at[start][0], at[end - 1][1]] for start, end in zip(edges[::2], edges[1::2], strict=True)]


def find_items(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Words of every document (doc_id, text) that lie in a passage of an item.

    A passage is ``window`` consecutive item words, or a whole shorter item. Returns doc_id,
    n_words, n_hit, n_items, items_sha256 (of the sorted item ids, comma-joined) and spans
    (start and end of every hit stretch, in UTF-8 bytes). Null texts have no words; repeated
    documents and items are handled row by row.
    """
    return docs.select("doc_id", _matcher(items, window).alias("m")).select("doc_id", "m.*")


def without_items(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with the item passages cut out of their text."""
    found = docs.select(F.struct(*docs.columns).alias("doc"), _matcher(items, window).alias("m")).select("doc", "m.*").where(~contaminated())
    text = F.col("doc.text")
    ends = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s[1]))
    starts = F.concat(F.transform("spans", lambda s: s[0]), F.array(F.octet_length(text)))
    between = F.zip_with(ends, starts, lambda a, b: F.substring(text.cast("binary"), a + 1, b - a).cast("string"))
    cut = F.when(F.col("n_hit") > 0, F.array_join(between, "")).otherwise(text)
    return found.select(*[cut.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def _matcher(items: DataFrame, window: int) -> Column:
    """What the automaton of ``items`` finds in the text column."""
    share_code(items.sparkSession)
    automaton = items.sparkSession.sparkContext.broadcast(build_automaton(items, window))

    @F.pandas_udf("n_words long, n_hit long, n_items long, items_sha256 string, spans array<array<int>>")
    def matched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n, hit, found = automaton.value.match(text)
            rows.append((n, int(hit.sum()), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), hit_spans(text, hit)))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "n_items", "items_sha256", "spans"])

    # Spark would run a deterministic function once more for a filter on its result.
    return matched.asNondeterministic()(F.col("text").cast("binary"))


def contaminated(one_in: int = 20):
    """Whether item passages hold at least one in ``one_in`` of a document's words."""
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))
