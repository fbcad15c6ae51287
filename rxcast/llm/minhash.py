"""MinHash near-duplicates with tensored banding.

A document's set holds its runs of five words. Two small collections of minhash groups are
kept per document; every pair of one group from each collection is the key of a table, so
2 x GROUPS groups of hashes serve GROUPS x GROUPS tables. Documents that share a table are
candidates, and every link is confirmed on the full sets.

Equal sets are one node. In a table's bucket, documents are first compared with one of them, the
one that shares most buckets overall. Work thus grows with a bucket's size, not with its square,
and a large group meets the same few partners in all tables. Comparisons within what is linked
already are skipped.

Where one bucket then still holds several groups, their documents are gathered around the
largest and compared exhaustively, in blocks, so no link of a candidate is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcast.llm.common import share_code, store
from rxcast.llm.graph import components
from rxcast.llm.line_dedup import TextHashes, _mix

WORDS = 5
#: Groups per collection and hashes per group: a pair at similarity 0.75 is missed by 1 in 2,000.
GROUPS, ROWS = 10, 2
#: Shingles that a block of documents holds on average, on either side of a comparison, and
#: what a document counts besides its own.
BLOCK, SHARE = {"x": 16_384, "y": 65_536}, 128
_SEEDS = _mix(np.arange(1, 2 * GROUPS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def normalised(text: bytes | None) -> bytes:
    """The words of a UTF-8 text with A-Z in lower case, one space apart."""
    return b" ".join((text or b"").lower().split())


def shingles(words: bytes) -> np.ndarray:
    """The set of runs of WORDS words as sorted hashes; fewer words are one run, none is none."""
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(words, np.uint8).astype(np.uint64)
    gaps = np.flatnonzero(data == 32)
    start, end = np.append(0, gaps + 1), np.append(gaps, len(data))
    last = min(WORDS, len(start)) - 1
    return np.unique(TextHashes(data).of(start[: len(start) - last], end[last:]))


def minhashes(items: np.ndarray) -> np.ndarray:
    """Keys of both collections: a hash per group of ROWS minhashes."""
    least = np.array([(items * seed ^ (items * seed) >> np.uint64(32)).min() for seed in _SEEDS], np.uint64)
    groups = least.reshape(-1, ROWS)
    return _mix(groups[:, 0] * np.uint64(3) + _mix(groups[:, 1] + np.arange(len(groups), dtype=np.uint64))).astype(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, content, first, second) of every row of ``docs`` (doc_id, text).

    ``content`` is equal for equal texts, apart from case and white space; ``first`` and
    ``second`` are the two collections of minhash groups, null without shingles.
    """
    share_code(docs.sparkSession)

    @F.pandas_udf("n_shingles long, content binary, first array<long>, second array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            items = shingles(words := normalised(text))
            keys = minhashes(items) if len(items) else None
            halves = (None, None) if keys is None else (keys[:GROUPS], keys[GROUPS:])
            rows.append((len(items), hashlib.blake2b(words, digest_size=16).digest(), *halves))
        return pd.DataFrame(rows, columns=["n_shingles", "content", "first", "second"])

    return docs.select(F.col("doc_id").cast("long"), sketched(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*")


def buckets(nodes: DataFrame) -> DataFrame:
    """(key, id, size) for every table's bucket that holds more than one node.

    A table can only be shared where its group of the first collection is, so nodes that
    share none of those never take part in the tables.
    """
    first = nodes.select("id", "second", F.explode("first").alias("key"))
    shared = first.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    tables = store(first.join(shared, "key").select("id", F.explode(F.transform("second", lambda k: F.xxhash64("key", k))).alias("key")), "tables")
    sizes = tables.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return store(tables.join(sizes, "key"), "buckets")


def partners(shared: DataFrame) -> DataFrame:
    """(a, b, tables): every node with the one that each of its buckets is compared with."""
    central = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    chosen = shared.join(central, "id").groupBy("key").agg(F.max(F.struct("weight", "id")).alias("most"))
    met = shared.join(chosen.select("key", F.col("most.id").alias("other")), "key").where("id != other")
    return met.groupBy(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).agg(F.count("*").alias("tables"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets (id, items) are similar enough."""
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def regrouped(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed`` (id, n, component) after its nodes were linked further by ``links`` (a, b)."""
    of = placed.select("id", "component")
    edges = links.join(of.toDF("a", "ca"), "a").join(of.toDF("b", "cb"), "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
    moved = components(edges).toDF("component", "to")
    return store(placed.join(moved, "component", "left").select("id", "n", F.coalesce("to", "component").alias("component")), "placed")


def gathered(shared: DataFrame, placed: DataFrame) -> DataFrame:
    """(key, id, n, component, rank, around): the nodes of buckets that hold several components.

    ``rank`` orders components by their number of nodes, then by id; ``around`` is the highest
    component in any bucket of the node's component. Many small components beside a large one
    are thus one crowd, not one each.
    """
    rank = store(placed.groupBy("component").agg(F.count("*").alias("members")), "ranks")
    ranked = placed.join(rank, "component").withColumn("rank", F.struct("members", "component")).drop("members")
    here = shared.select("key", "id").join(ranked, "id")
    tops = here.groupBy("key").agg(F.max("rank").alias("top"), F.min("rank").alias("least")).where("top != least").select("key", "top")
    here = store(here.join(tops, "key"), "mixed")
    around = store(here.groupBy("component").agg(F.max("top").alias("top")).select("component", F.col("top.component").alias("around")), "around")
    return here.drop("top").join(around, "component")


def contacts(mixed: DataFrame, percent: int) -> DataFrame:
    """(id, n, component, around): nodes and the crowds in which a bucket shows them a higher component.

    Crowds without a set of a fitting size in the bucket are left out.
    """
    there = mixed.groupBy("key", "around").agg(F.max("rank").alias("top"), F.min("n").alias("low"), F.max("n").alias("high"))
    met = mixed.drop("around").join(there, "key").where("rank < top")
    fits = (100 * F.col("n") >= percent * F.col("low")) & (100 * F.col("high") >= percent * F.col("n"))
    return met.where(fits).select("id", "n", "component", "around").distinct()


def similar_pairs(ids_x, items_x, sizes_x, ids_y, items_y, sizes_y, percent: int) -> list[tuple[int, int]]:
    """The similar pairs between two blocks of sets, each given by its ids, items and sizes."""
    order = np.argsort(items_x, kind="stable")
    owner, items = np.repeat(np.arange(len(ids_x)), sizes_x)[order], items_x[order]
    first = np.searchsorted(items, items_y, "left")
    times = np.searchsorted(items, items_y, "right") - first
    place = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
    cell = np.repeat(np.repeat(np.arange(len(ids_y)), sizes_y), times) * len(ids_x) + owner[place]
    common = np.bincount(cell, minlength=len(ids_x) * len(ids_y)).reshape(len(ids_y), len(ids_x))
    y, x = np.nonzero(100 * common >= percent * (np.add.outer(sizes_y, sizes_x) - common))
    return list(zip(ids_x[x].tolist(), ids_y[y].tolist()))


def blocks(members: DataFrame, sets: DataFrame, side: str) -> DataFrame:
    """(around, <side>, <side>_sets): ``members`` (id, n, component, around) in blocks.

    Every crowd has as many blocks as its sets fill, numbered from 0 in column ``side``.
    """
    count = store(members.groupBy("around").agg(F.ceil(F.sum(F.col("n") + SHARE) / BLOCK[side]).alias("blocks")), "blocks")
    dealt = members.join(count, "around").withColumn(side, F.pmod(F.xxhash64("id"), "blocks")).join(sets, "id")
    found = dealt.groupBy("around", side).agg(F.collect_list(F.struct("component", "n", "items")).alias("m"))
    content = F.struct(F.col("m.component").alias("ids"), F.flatten("m.items").alias("items"), F.col("m.n").alias("sizes"))
    return found.select("around", side, content.alias(f"{side}_sets"))


def links_across(shared: DataFrame, placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): the components that are linked by two nodes of one bucket, found exhaustively."""
    @F.pandas_udf("array<struct<a: long, b: long>>")
    def compared(xs: pd.DataFrame, ys: pd.DataFrame) -> pd.Series:
        rows = zip(xs.ids, xs["items"], xs.sizes, ys.ids, ys["items"], ys.sizes)
        return pd.Series([[{"a": a, "b": b} for a, b in set(similar_pairs(*row, percent)) if a != b] for row in rows], dtype=object)

    mixed = gathered(shared, placed)
    near = store(contacts(mixed, percent), "contacts")
    crowd = mixed.select("id", "n", "component", "around").distinct().join(near.select("around").distinct(), "around", "left_semi")
    left, right = blocks(near, sets, "x"), store(blocks(crowd, sets, "y"), "crowds")
    # Every block of nodes goes to each block of the crowd, so a large crowd is spread over tasks.
    left = left.join(right.select("around", "y"), "around")
    return left.join(right, ["around", "y"]).select(F.explode(compared("x_sets", "y_sets")).alias("p")).select("p.*").distinct()


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs`` (doc_id, text).

    Documents are linked if their sets' intersection is at least ``percent`` of the union;
    ``component_id`` is the smallest id that links lead to, and only that document is kept.
    Null and empty texts are linked with nothing. Rows without an id are their own, kept
    component; rows that repeat an id share its component.
    """
    sketched = store(sketch(docs), "sketches")
    known = sketched.where("doc_id is not null and n_shingles > 0")
    copies = store(known.groupBy("content").agg(F.min("doc_id").alias("id")), "copies")
    nodes = known.select(F.col("doc_id").alias("id"), "first", "second").join(copies.select("id"), "id", "left_semi").dropDuplicates(["id"])
    shared = buckets(nodes)
    pairs = store(partners(shared), "partners")

    members = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()

    @F.pandas_udf("array<long>")
    def items(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(normalised(t)).astype(np.int64) for t in texts], dtype=object)

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(members.hint("shuffle_hash"), "id")
    sets = store(texts.dropDuplicates(["id"]).select("id", items(F.col("text").cast("binary")).alias("items")), "sets")

    # Each node's likeliest partner first, then the others and whole groups where that left them apart.
    placed = sets.select("id", F.size("items").alias("n"), F.col("id").alias("component"))
    best = pairs.groupBy("a").agg(F.max(F.struct("tables", "b")).alias("p")).select("a", "p.b")
    placed = regrouped(placed, confirmed(best, sets, percent))
    of = placed.select("id", "component")
    apart = pairs.select("a", "b").join(of.toDF("a", "ca"), "a").join(of.toDF("b", "cb"), "b").where("ca != cb")
    placed = regrouped(placed, confirmed(apart.select("a", "b").join(best, ["a", "b"], "left_anti"), sets, percent))
    placed = regrouped(placed, links_across(shared, placed, sets, percent))

    groups = copies.join(placed, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    found = sketched.join(groups, "content", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    found = found.select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
