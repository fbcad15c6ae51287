"""Personal data by weak supervision.

Exact patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Looser
patterns propose further candidates, and several labelers (patterns, checksums, word and
prefix lists, context) vote on each candidate. Expectation-maximisation estimates how
reliable each labeler is from how their votes agree, without labelled data; a classifier
trained on the resulting probabilities decides which candidates are added.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcast.llm.common import share_code, store

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Looser forms: spelled-out or local addresses, and grouped numbers without a country code.
_LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]+ ?(?:@|[(\[]at[)\]]) ?[\w-]+(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]+)*")
_LOOSE_NUMBER = re.compile(r"(?<![\w.+])[(+]?[0-9][0-9 ()./-]{6,28}[0-9](?!\w)")
_CUES = re.compile(
    r"(?i)\b(?:e-?mail|mail|contact|write|call|phone|tel|mobile|fax|card|visa|credit|ip|host|address|"
    r"kontakt|telefon|karte|adresse|courriel|carte|appel|correo|tarjeta|llam\w+|direcci\w+)\b\W*(?:\w+\W+){0,2}$")
_TOP_DOMAINS = frozenset("com org net edu gov info biz io de fr es it uk eu us nl ch at be pl pt se".split())
_ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "30", "36", "38")
_LABELERS = 5


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str):
    """Leftmost matches of a local part, an at sign and a dotted domain, found from the sign."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def is_octet(digits: str) -> bool:
    """Whether a number of any length, leading zeros included, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every exact match, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(map(is_octet, m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def candidates(text: str, exact: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, kind number, end, pattern) of exact and looser matches.

    ``pattern`` packs the labelers' votes and the features of the final classifier.
    """
    found = list(exact)
    if "@" in text or "(at)" in text or "[at]" in text:
        found += [(m.start(), 0, m.end()) for m in _LOOSE_EMAIL.finditer(text)]
    for m in _LOOSE_NUMBER.finditer(text):
        n = len(_NOT_DIGIT.sub("", m[0]))
        kind = 1 if m[0].count(".") == 3 and n <= 12 else 2 if 13 <= n <= 19 else 3 if 7 <= n <= 15 else None
        if kind is not None:
            found.append((m.start(), kind, m.end()))
    out, known = [], set(exact)
    starts, furthest = [a for a, _, _ in exact], list(accumulate((b for _, _, b in exact), max))
    for start, kind, end in found:
        is_exact = (start, kind, end) in known
        if not is_exact and (before := bisect_left(starts, end)) and furthest[before - 1] > start:
            continue
        value, before = text[start:end], text[max(0, start - 40) : start]
        digits = _NOT_DIGIT.sub("", value)
        valid = (value.count("@") == 1, all(p and is_octet(p) for p in re.split(r"\D+", value)) if kind == 1 else False, luhn(digits) if digits else False, 10 <= len(digits) <= 15)[kind]
        listed = (value.rpartition(".")[2].lower() in _TOP_DOMAINS, not digits.startswith(("0", "127", "10")), digits.startswith(_ISSUERS), value.startswith(("+", "(", "00")))[kind]
        apart = not re.search(r"[0-9=/:_#*$%&|<>]\s?$", before) and not re.match(r"\s?[0-9=/_#*$%&|<>]", text[end : end + 2])
        votes = (is_exact, valid, listed, bool(_CUES.search(before)), apart)
        shape = (" " in value, any(c in value for c in "()[]"), len(value) > 16)
        bits = sum(v << i for i, v in enumerate((*votes, *shape)))
        out.append((start, kind, end, kind << 8 | bits))
    return out


@dataclass(frozen=True)
class Votes:
    """How often each pattern of votes and features occurs in the corpus."""

    patterns: np.ndarray
    counts: np.ndarray

    def columns(self) -> tuple[np.ndarray, np.ndarray]:
        bits = (self.patterns[:, None] >> np.arange(8)) & 1
        kind = np.eye(len(KINDS))[self.patterns >> 8]
        return bits[:, :_LABELERS].astype(float), np.hstack([np.ones((len(bits), 1)), kind, bits])


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each pattern is personal data, by expectation-maximisation.

    Starts from the share of votes in favour. Pseudo-counts keep every labeler better than
    chance, so that the two classes cannot change places.
    """
    p = votes.mean(axis=1).clip(0.05, 0.95)
    for _ in range(rounds):
        yes, no = counts * p, counts * (1 - p)
        hit = (yes @ votes + 8) / (yes.sum() + 10)
        false = (no @ votes + 2) / (no.sum() + 10)
        prior = (yes.sum() + 1) / (counts.sum() + 2)
        odds = np.log(prior / (1 - prior)) + votes @ np.log(hit / false) + (1 - votes) @ np.log((1 - hit) / (1 - false))
        p = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return p


def train(features: np.ndarray, target: np.ndarray, counts: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft targets, by Newton's method with a ridge; returns weights."""
    w = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(features @ w).clip(-30, 30)))
        gradient = features.T @ (counts * (target - p)) - w
        curve = (features * (counts * p * (1 - p))[:, None]).T @ features + np.eye(len(w))
        w += np.linalg.solve(curve, gradient).clip(-4, 4)
    return w


def find(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text).

    Returns doc_id, the number of exact matches per kind (n_email, n_ip, n_card, n_phone),
    ``base`` (exact matches) and ``spans`` (with the candidates that the trained classifier
    gives a probability of ``least`` or more), both as kind:start:end in order, comma-joined,
    in characters with the end left out. Null texts count as empty; repeated rows are kept.

    At most 1,024 patterns of votes exist, so the table that the driver learns from does not
    grow with the corpus.
    """
    share_code(docs.sparkSession)
    span = "array<struct<start:int,kind:int,end:int,pattern:int>>"

    @F.pandas_udf(f"exact {span}, candidates {span}")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        names, exact, loose = ("start", "kind", "end", "pattern"), [], []
        for text in texts:
            base = exact_spans(text or "")
            exact.append([dict(zip(names, (*s, -1))) for s in base])
            loose.append([dict(zip(names, c)) for c in candidates(text or "", base)])
        return pd.DataFrame({"exact": exact, "candidates": loose})

    found = store(docs.select("doc_id", scanned("text").alias("s")).select("doc_id", "s.*"), "personal-data")
    rows = found.select(F.explode("candidates.pattern").alias("p")).groupBy("p").count().orderBy("p").collect()
    accepted: list[int] = []
    if rows:
        seen = Votes(np.array([r.p for r in rows]), np.array([r["count"] for r in rows], float))
        votes, features = seen.columns()
        weights = train(features, reliabilities(votes, seen.counts), seen.counts)
        accepted = seen.patterns[features @ weights >= np.log(least / (1 - least))].tolist()
    chosen = F.filter("candidates", lambda c: c["pattern"].isin(accepted) & ((c["pattern"].bitwiseAND(1)) == 0)) if accepted else F.array().cast(span)
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    counted = [F.size(F.filter("exact", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counted, joined(F.col("exact")).alias("base"), joined(F.concat("exact", chosen)).alias("spans"))
