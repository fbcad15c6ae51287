"""Near-duplicate lines across documents, by a segment-partition edit join.

Two lines within ``EDITS`` edits share at least one of ``EDITS`` + 1 segments exactly, at
almost the same place. Every distinct line is indexed under its segments and probes, for
every length that it could match, the few places where such a segment can lie. Lines that
meet are compared with a bit-parallel edit distance. Lengths and edits count UTF-8 bytes.

Longer lines may also differ in whole words, in more of them the longer they are. The same
segments and distance then count words instead of bytes. Exact repeats of any length count.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxcast.llm.common import share_code, store
from rxcast.llm.graph import components

EDITS = 2
#: Shorter lines, such as headings and list items, resemble others by chance: only exact repeats count.
MIN_BYTES = 24
#: From so many words on a line may differ in one word, from 4 times as many in two, from 9 times in three.
MIN_WORDS = 10
#: A character of three bytes or more is a word: most scripts that use them put no spaces.
WORD = re.compile(rb"[\xe0-\xff][\x80-\xbf]*|[^\x00-\x20\xe0-\xff]+")
#: Up to so many line ids (8 bytes each) are sent to every executor; more are joined.
BROADCAST_LINES = 4_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1 << 21
#: Bytes of text whose segments meet in one bucket.
BUCKET_TEXT = 16 << 20
_OWN = np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextHashes:
    """Hashes of any stretches of a byte string, from one running sum over all of it."""

    def __init__(self, data: np.ndarray):
        power = lambda base: np.multiply.accumulate(np.append(np.uint64(1), np.full(len(data), base)))
        self.back = power(np.uint64(pow(int(_BASE), -1, 1 << 64)))
        self.sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * power(_BASE)[:-1], dtype=np.uint64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def _segment(length: np.ndarray, i: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of segment ``i`` of lines of these lengths; longer segments come last."""
    size, longer = length // parts, length % parts
    return i * size + np.maximum(0, i - (parts - longer)), size + (i >= parts - longer)


def segment_key(hashes: TextHashes, start: np.ndarray, indexed: np.ndarray, i: np.ndarray, parts: int, shift: np.ndarray) -> np.ndarray:
    """The key of segment ``i`` of lines of ``indexed`` length, read ``shift`` places further on."""
    at, size = _segment(indexed, i, parts)
    at = start + at + shift
    return _mix(hashes.of(at, at + size) ^ _mix((indexed * parts + i).astype(np.uint64)))


@lru_cache(maxsize=4096)
def places(edits: int, shorter: int) -> np.ndarray:
    """Segments, and shifts, wherever a line that is ``shorter`` by so much can share a segment."""
    return np.array([(i, shift) for i in range(edits + 1)
                     for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1)]).T


def _joined(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The bytes of all texts, start, length and hash of their lines, and the first of equal long lines."""
    joined = b"\n".join(texts)
    data = np.frombuffer(joined, np.uint8).astype(np.uint64)
    breaks = np.flatnonzero(data == 10)
    start, end = np.append(0, breaks + 1), np.append(breaks, len(data))
    long = end - start >= MIN_BYTES
    inked = np.append(0, np.cumsum(data > 32))
    long &= inked[end] > inked[start]
    start, end = start[long], end[long]
    line = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(start.tolist(), end.tolist(), strict=True)], np.uint64)
    return data, start, end - start, line, np.sort(np.unique(line, return_index=True)[1])


def word_edits(words: int) -> int:
    """In how many words a line of so many words may differ.

    The places to probe grow with the cube of the edits, so the root keeps them in
    proportion to the length of the line, or nearly.
    """
    return math.isqrt(words // MIN_WORDS)


def _words(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every match of WORD; lines that begin at ``start`` begin a word."""
    character = np.flatnonzero((data < 0x80) | (data >= 0xC0))
    blank, wide = data[character] <= 32, data[character] >= 0xE0
    begins = wide | np.append(True, (blank | wide)[:-1])[: len(character)]
    begins[np.searchsorted(character, start)] = True
    cut = np.flatnonzero(begins | blank)
    ends = np.append(character[cut[1:]], len(data))[: len(cut)]
    return character[cut][~blank[cut]], ends[~blank[cut]]


def segment_entries(texts: list[bytes]) -> np.ndarray:
    """(key, line) of the segments that all lines have or probe, in bytes and in words.

    The last bit of a key says whether the line has the segment itself. Only lines of MIN_BYTES or more have any, and of equal ones only the first.
    """
    data, start, length, line, first = _joined(texts)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool))]

    def add(hashes: TextHashes, start: np.ndarray, length: np.ndarray, lines: np.ndarray, edits: int, shorter: int) -> None:
        i, shift = places(edits, shorter)
        key = segment_key(hashes, start, length - shorter, i[:, None], edits + 1, shift[:, None])
        found.append((key.ravel(), np.tile(lines, len(i)), np.repeat((shift == 0) & (shorter == 0), len(lines))))

    if len(first):
        lines, hashes = line[first], TextHashes(data)
        for shorter in range(EDITS + 1):
            add(hashes, start[first], length[first], lines, EDITS, shorter)
        begin, end = _words(data, start)
        hashes = TextHashes(hashes.of(begin, end))
        at = np.searchsorted(begin, start[first])
        count = np.searchsorted(begin, start[first] + length[first]) - at
        allowed = np.array([word_edits(n) for n in range(count.max() + 1)])
        for edits in range(1, allowed[-1] + 1):
            for shorter in range(edits + 1):
                chosen = np.flatnonzero((count >= shorter) & (allowed[np.maximum(count - shorter, 0)] == edits))
                if len(chosen):
                    add(hashes, at[chosen], count[chosen], lines[chosen], edits, shorter)
    key, line, own = map(np.concatenate, zip(*found, strict=True))
    return np.stack([key & ~_OWN | own, line], axis=1)


def by_bucket(entries: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The entries packed into one binary value per bucket of keys."""
    bucket = (entries[:, 0] >> _OWN) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    entries, bucket = entries[order], bucket[order]
    start = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
    packed = [part.tobytes() for part in np.split(entries, start[1:])] if len(start) else []
    return pa.RecordBatch.from_arrays([pa.array(bucket[start].astype(np.int64)), pa.array(packed, pa.binary())], names=["bucket", "entries"])


class MetKeys:
    """Passes on the entries whose key several lines have or probe, as they come in.

    Of a key that only one line has had so far, one entry is remembered; so a key of very
    many lines takes no more room than any other.
    """

    def __init__(self):
        self.known, self.passed = np.zeros((0, 2), np.uint64), np.zeros(0, bool)

    def add(self, entries: np.ndarray) -> np.ndarray:
        entries = np.concatenate([self.known, entries])
        passed = np.append(self.passed, np.zeros(len(entries) - len(self.passed), bool))
        order = np.argsort(entries[:, 0] >> _OWN, kind="stable")
        entries, passed = entries[order], passed[order]
        key, line = entries[:, 0] >> _OWN, entries[:, 1]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        if not len(start):
            return entries
        met = (np.minimum.reduceat(line, start) != np.maximum.reduceat(line, start)) | np.logical_or.reduceat(passed, start)
        now = np.repeat(met, np.diff(np.append(start, len(key)))) & ~passed
        self.known = np.stack([np.bitwise_or.reduceat(entries[:, 0], start), line[start]], axis=1)
        self.passed = met
        return entries[now]


def segments(docs: DataFrame) -> DataFrame:
    """(key, line, own) of the segments in ``docs`` that more than one line has or probes.

    Nearly all segments are a single line's. They are shuffled in packed form, in buckets of keys
    whose number grows with the texts, and never become rows.
    """
    share_code(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(size // BUCKET_TEXT, docs.sparkSession.sparkContext.defaultParallelism)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size = [], 0
            for text in batch.column(0):
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size > _SLICE:
                    yield by_bucket(segment_entries(texts), buckets)
                    texts, size = [], 0
            yield by_bucket(segment_entries(texts), buckets)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, parts, size = MetKeys(), [], 0

        def passed() -> pa.RecordBatch:
            found = keys.add(np.frombuffer(b"".join(parts), np.uint64).reshape(-1, 2))
            columns = (found[:, 0] >> _OWN).astype(np.int64), found[:, 1].astype(np.int64), (found[:, 0] & _OWN).astype(bool)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "line", "own"])

        for batch in batches:
            for entries in batch.column(1):
                parts.append(entries.as_py())
                size += len(parts[-1])
                if size > _SLICE * 16:
                    yield passed()
                    parts, size = [], 0
        yield passed()

    packed = docs.select(F.col("text").cast("binary")).mapInArrow(pack, "bucket long, entries binary")
    return packed.repartition(buckets, "bucket").mapInArrow(meet, "key long, line long, own boolean")


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, number, line) of every line that is not blank; ``line`` is Spark's hash of its text."""
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("number", "text"))
    return lines.where(F.col("text").rlike(r"[^\x00-\x20]")).select("doc_id", "number", F.xxhash64("text").alias("line"))


def within(a: bytes | list[bytes], b: bytes | list[bytes], edits: int = EDITS) -> bool:
    """Whether two texts, or two lists of words, are within ``edits`` edits, by a bit-parallel band of diagonals.

    Bit ``d`` + ``edits`` of ``reached[e]`` says that e edits turn the bytes of ``a`` read so
    far into as many bytes of ``b`` and ``d`` more.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    same = len(os.path.commonprefix([a, b]))
    a, b = a[same:], b[same:]
    width = (1 << (2 * edits + 1)) - 1
    reached = [(1 << (edits + e + 1)) - (1 << edits) for e in range(edits + 1)]
    for i, byte in enumerate(a):
        equal = sum(1 << (j - i + edits) for j in range(max(0, i - edits), min(len(b), i + edits + 1)) if b[j] == byte)
        new = [reached[0] & equal]
        for e in range(1, edits + 1):
            new.append((reached[e] & equal | reached[e - 1] | reached[e - 1] >> 1 | new[e - 1] << 1) & width)
        reached = new
        if not reached[-1]:
            return False
    return bool(reached[-1] >> (len(b) - len(a) + edits) & 1)


def alike(a: bytes, b: bytes) -> bool:
    """Whether two lines are within EDITS edits, or differ in no more words than the shorter one may."""
    if within(a, b):
        return True
    a, b = WORD.findall(a), WORD.findall(b)
    edits = word_edits(min(len(a), len(b)))
    return edits > 0 and within(a, b, edits)


def shared_segments(docs: DataFrame) -> DataFrame:
    """(key, line, own) for every segment that one line has and another has or probes."""
    whole = Window.partitionBy("key")
    has = F.max("own").over(whole).alias("has")
    found = segments(docs).select("*", F.min("line").over(whole).alias("low"), F.max("line").over(whole).alias("high"), has)
    return store(found.where("low != high and has").select("key", "line", "own").distinct(), "line-segments")


def sketch(line: bytes) -> tuple[int, int, int]:
    """The parity of all pairs of neighbouring bytes, and of all words, in 64 bits each, and how many bits of the latter may differ.

    One edit changes four pairs at most, and one changed word two words: lines whose parities
    differ more are not alike.
    """
    data = np.frombuffer(line, np.uint8).astype(np.uint64)
    pairs = _mix(data[:-1] * np.uint64(257) + data[1:]) & np.uint64(63)
    words = WORD.findall(line)
    found = np.array([xxhash.xxh64_intdigest(w) & 63 for w in words], np.uint64)
    parity = lambda bits: int(np.bitwise_xor.reduce(np.uint64(1) << bits, initial=np.uint64(0)).astype(np.int64))
    return parity(pairs), parity(found), 2 * word_edits(len(words))


def texts_of(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """(line, text, pairs, words, bits) of every line in ``shared``, once; see :func:`sketch`."""
    @F.pandas_udf("pairs long, words long, bits int")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sketch(t) for t in texts], columns=["pairs", "words", "bits"])

    wanted = store(shared.select("line").distinct(), "line-ids")
    if wanted.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.explode(F.split("text", "\n")).alias("text")).where(F.octet_length("text") >= MIN_BYTES)
    texts = texts.select(F.xxhash64("text").alias("line"), F.col("text").cast("binary").alias("text")).join(wanted, "line")
    texts = texts.groupBy("line").agg(F.first("text").alias("text"))
    return store(texts.select("line", "text", sketched("text").alias("s")).select("line", "text", "s.*"), "line-texts")


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of lines that are alike."""
    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([alike(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

    texts = texts.select("line", "text")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return store(both.where(close("text_a", "text_b")).select("a", "b"), "line-links")


def classes(docs: DataFrame) -> DataFrame:
    """(line, class) of all lines that are alike another one, directly or through others.

    The lines that share a segment are first compared with one of them, the one that shares most
    segments overall: for many variants of one line, that is mostly the original. Only lines that are still
    in different classes after this are compared with each other.
    """
    shared = shared_segments(docs)
    texts = texts_of(docs, shared)
    weight = shared.groupBy("line").agg(F.count("*").alias("weight"))
    central = shared.join(weight, "line").groupBy("key").agg(F.max(F.struct("weight", "line")).alias("most")).select("key", "most.line")
    pair = (F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b"))
    met = shared.join(central.toDF("key", "other"), "key").where("line != other").select(*pair).distinct()
    links = confirmed(met, texts)

    placed = shared.join(components(links).toDF("line", "class"), "line", "left").select("key", "line", "own", F.coalesce("class", "line").alias("class"))
    placed = store(placed, "line-segments")
    mixed = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high").select("key")
    apart = store(placed.join(mixed, "key").join(texts.drop("text"), "line"), "line-segments")
    other = apart.where("own").select("key", *[F.col(c).alias(f"other_{c}") for c in ("line", "class", "pairs", "words", "bits")])
    differ = lambda c: F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}")))
    near = (differ("pairs") <= 4 * EDITS) | (differ("words") <= F.least("bits", "other_bits"))
    rest = apart.join(other.withColumnRenamed("other_line", "other"), "key").where((F.col("class") != F.col("other_class")) & near)
    rest = rest.select(*pair).distinct().join(met, ["a", "b"], "left_anti")
    return components(links.union(confirmed(rest, texts))).toDF("line", "class")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, removed) of every document with a line that is not blank.

    Equal lines, and longer lines that are alike, form a class. Blank lines do
    not count. The first line of a class stays, by document id and place; ``removed`` has the numbers of the others, from 0.
    Null texts have no lines; rows that repeat a document id count as one document.
    """
    docs = docs.where("doc_id is not null")
    classed = lines_of(docs).join(classes(docs), "line", "left").select("doc_id", "number", F.coalesce("class", "line").alias("class"))
    classed = store(classed, "lines")
    place = F.struct("doc_id", "number")
    first = classed.groupBy("class").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("class", "first")
    gone = F.when(place != F.col("first"), F.col("number"))
    return classed.join(first, "class", "left").groupBy("doc_id").agg(
        F.count_distinct("number").alias("n_lines"), F.array_sort(F.collect_set(gone)).alias("removed"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat or nearly repeat an earlier one.

    All other columns, rows and lines stay as they are. A document that loses all its lines
    but blank ones is left out; null and empty texts stay.
    """
    @F.pandas_udf("string")
    def without(texts: pd.Series, gone: pd.Series) -> pd.Series:
        kept = []
        for text, numbers in zip(texts, gone, strict=True):
            if numbers is None:
                kept.append(text)
                continue
            out = set(numbers)
            rest = [line for i, line in enumerate(text.split("\n")) if i not in out]
            kept.append("\n".join(rest) if any(ord(c) > 32 for line in rest for c in line) else None)
        return pd.Series(kept, dtype=object)

    removed = repeated_lines(docs).where(F.size("removed") > 0).select("doc_id", F.col("removed").alias("gone"))
    whole = docs.select(F.col("doc_id").cast("long"), F.struct(*docs.columns).alias("doc")).join(removed, "doc_id", "left")
    kept = whole.withColumn("text", without("doc.text", "gone")).where("gone is null or text is not null")
    return kept.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
