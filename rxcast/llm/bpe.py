"""Byte-pair encoding with forced boundaries, and decoding.

A merge can only join neighbours that stand side by side inside some vocabulary token. Two
neighbouring bytes that no token holds side by side therefore mark a certain cut: the
fragments on either side are encoded on their own and their ids are put together. Repeated
words are looked up instead of encoded again.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxcast.llm.common import share_code

#: Texts of these characters alone can be split with the standard library's faster engine.
_PLAIN = re.compile(r"[\x00-\x7f\xc0-\xd6\xd8-\xf6\xf8-ɀ]*")
_PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xc0-ɀ]+|[0-9]|[^\t-\r 0-9a-z\xc0-ɀ]+")
_FULL_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")
#: After this many words, a worker forgets those that it has not met since the last time (some 40 MB
#: at most). Workers outlive their tasks, so an executor holds these words several times.
REMEMBERED_WORDS = 80_000
#: Longer words hardly ever return.
LONGEST_REMEMBERED = 100
#: Up to this many characters, all pairs of a word are looked through for each merge.
SHORT_WORD = 50
#: Texts whose tokens are held at once before they are handed on.
TEXTS_AT_ONCE = 200


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shown = {b: chr(b) for b in kept}
    return shown | {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}


class WordEncoder:
    """Encodes and decodes with one vocabulary file whose tokens mark the ends of words.

    The file is in the tokenizers library's JSON format: a BPE model with an end-of-word
    suffix over lower-cased text, and special tokens that are recognised as they stand.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocabulary | self.specials).items()}
        self.inside = {pair for t in self.vocabulary for pair in pairwise(t.removesuffix(self.end))}
        self.characters = byte_characters()
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def fragments(self, word: str) -> list[str]:
        """Cut a word of byte characters between neighbours that no token holds together."""
        if self.inside.issuperset(pairwise(word)):
            return [word]
        cuts = [0, *(i for i, pair in enumerate(pairwise(word), 1) if pair not in self.inside), len(word)]
        return [word[a:b] for a, b in pairwise(cuts)]

    def merge(self, symbols: list[str]) -> list[str]:
        """Join the neighbours of the lowest rank, leftmost first, until none can be joined.

        In long words, pairs wait in a heap. One that is no longer there when its turn comes is
        passed over.
        """
        if len(symbols) <= SHORT_WORD:
            return self.merge_short(symbols)
        rank, end = self.ranks.get, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = [(r, i, pair) for i, pair in enumerate(pairwise(symbols)) if (r := rank(pair)) is not None]
        heapify(waiting)
        while waiting:
            _, i, pair = heappop(waiting)
            j = after[i]
            if j == end or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j], after[i] = symbols[i] + symbols[j], "", after[j]
            if after[i] < end:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < end and (r := rank(pair := (symbols[k], symbols[after[k]]))) is not None:
                    heappush(waiting, (r, k, pair))
        return [s for s in symbols if s]

    def merge_short(self, symbols: list[str]) -> list[str]:
        """The same for a short word, where looking through all pairs is faster than a heap."""
        rank, never = self.ranks.get, len(self.ranks)
        found = [rank(pair, never) for pair in pairwise(symbols)]
        while found and (best := min(found)) < never:
            i = found.index(best)
            symbols[i] += symbols.pop(i + 1)
            del found[i]
            if i:
                found[i - 1] = rank((symbols[i - 1], symbols[i]), never)
            if i < len(found):
                found[i] = rank((symbols[i], symbols[i + 1]), never)
        return symbols

    def encode_word(self, word: str) -> bytes:
        """The ids of one word, as little-endian unsigned 32-bit integers."""
        parts = self.fragments(word.encode().decode("latin-1").translate(self.characters))
        ids = []
        for at, part in enumerate(parts, 1):
            symbols = list(part)
            if at == len(parts):
                symbols[-1] += self.end
            ids += map(self.vocabulary.__getitem__, self.merge(symbols))
        return struct.pack(f"<{len(ids)}I", *ids)

    def words(self, text: str) -> list[str]:
        """Normalise a text (composed characters, lower case) and split it into words."""
        if _PLAIN.fullmatch(text):
            return _PLAIN_SPLIT.findall(text.lower())
        # One capital sigma becomes one small sigma, wherever it stands in a word.
        return _FULL_SPLIT.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as empty."""
        out = []
        for piece in self.special_split.split(text or "") if self.special_split else [text or ""]:
            if piece in self.specials:
                out.append(np.array([self.specials[piece]], "<u4").tobytes())
                continue
            words, known = self.words(piece), self.known
            new = set(words).difference(known)
            for word in new:
                known[word] = self.before.get(word) or self.encode_word(word)
            out += map(known.__getitem__, words)
            for word in new:
                if len(word) > LONGEST_REMEMBERED:
                    del known[word]
            if len(known) > REMEMBERED_WORDS:
                self.known, self.before = {}, dict(islice(known.items(), REMEMBERED_WORDS))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, with a space between them, as the vocabulary writes them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(spec: str) -> WordEncoder:
    return WordEncoder(json.loads(spec))


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every row of ``docs`` (doc_id, text).

    ``vocabulary`` is the content of a vocabulary file. Null texts have no tokens; repeated
    rows are encoded one by one.
    """
    share_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = [own.encode(t.as_py()) for t in part["text"]]
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype="<i4")
                lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))
                decoded = pa.array([own.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, decoded], ["doc_id", "ids", "decoded"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    found = docs.select("doc_id", "text").mapInArrow(encoded, schema)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


def digest_round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, per document."""
    share_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        own, rows = encoder(shared.value), []
        for text in texts:
            ids = own.encode(text)
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
