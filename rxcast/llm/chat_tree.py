"""Chat formatting as a prefix tree: turns that conversations share are written once.

Conversations are sorted by the digests of their turns. Those that begin alike then stand side by
side, and each adds only the turns that its neighbour lacks: the order of a depth-first walk
through their tree. Every written turn says where it stands in its stream, at which position of
its conversation it begins, and which earlier stretches of the stream it may attend to.

A stream is what one task sorts, so a tree of any size is spread over streams. Each stands for
itself, as a training sequence must: where a tree goes on in the next one, the shared turns are
written there again. Places and positions count characters of the formatted text.

Turns are put in order by ``turn`` (null first), then by digest. Null roles and texts count as empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import takewhile

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcast.llm.common import share_code, store

START, END = "<|im_start|>", "<|im_end|>\n"
#: The role whose texts a model learns to write.
LEARNED = "assistant"
_LAYOUT = {"conv_id": "long", "stream": "int", "place": "long", "turns": "int", "shared": "int", "shared_next": "int",
           "start": "long", "attends": "array<struct<start: long, end: long>>"}
_READ = {"conv_id": "long", "n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string",
         "formatted_chars": "long"}


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def escaped(text: Column) -> Column:
    """``text`` in which no control string can begin: a backslash parts every ``<`` from a ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def formatted(role: Column, text: Column) -> Column:
    """One turn between its marks. A role ends at its line, so line breaks in it are written out."""
    line = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(START), escaped(line), F.lit("\n"), escaped(text), F.lit(END))


def _unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "<\\" in text else text


def parsed(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = turn[len(START) : -len(END)].partition("\n")
    role = _unescaped(role)
    if "\\" in role:
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return role, _unescaped(text)


def _turns(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), formatted(role, text).alias("content"),
                                 (role == LEARNED).alias("learned"))
    return turns.withColumn("digest", F.unhex(F.md5("content")))


def _lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Place the sorted conversations of one stream. The last of a batch waits for its successor."""
    stream, place, total = TaskContext.get().partitionId(), 0, 0
    path, ends, spans, waiting = [], [], [], None
    for batch in batches:
        rows = []
        for conv_id, new, lengths in zip(batch.conv_id, batch.path, batch.lengths, strict=True):
            shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(path, new)))
            # Of the stretches that the conversation before could see, keep those of the shared turns.
            left, kept = ends[shared - 1] if shared else 0, []
            for start, end in spans:
                if left > 0:
                    kept.append((start, min(end, start + left)))
                    left -= end - start
            ends, own = ends[:shared], sum(lengths[shared:])
            for length in lengths[shared:]:
                ends.append((ends[-1] if ends else 0) + int(length))
            if waiting:
                rows.append((*waiting[:5], shared, *waiting[5:]))
            waiting = (conv_id, stream, place, len(new), shared, total, [{"start": a, "end": b} for a, b in kept])
            spans = kept
            if own:
                spans = [*kept[:-1], (kept[-1][0], total + own)] if kept and kept[-1][1] == total else [*kept, (total, total + own)]
            path, place, total = list(new), place + 1, total + own
        yield pd.DataFrame(rows, columns=list(_LAYOUT))
    if waiting:
        yield pd.DataFrame([(*waiting[:5], 0, *waiting[5:])], columns=list(_LAYOUT))


def write_tree(conversations: DataFrame) -> DataFrame:
    """The formatted turns of ``conversations`` (conv_id, turn, role, text), each shared one once a stream.

    Columns: ``stream`` and ``place`` of a conversation, the number ``depth`` of the turn in it,
    ``content`` (the formatted text), ``start`` (where it stands in the stream), ``position``
    (where it begins in its conversation), ``attends`` (the earlier stretches of the stream that
    hold the turns before those which the conversation adds), ``learned`` (whether its text counts
    for the loss), ``conv_id``, and ``last``. A conversation that adds nothing has one row, its last
    turn, without content. ``shared`` turns were written before it; the next one shares ``shared_next``.
    Rows are sorted by stream, place and depth within each partition. An empty table gives no rows.
    """
    share_code(conversations.sparkSession)
    turns = _turns(conversations)
    steps = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-(1 << 63))).alias("turn"), "digest", F.char_length("content").alias("n"))))
    paths = turns.groupBy("conv_id").agg(steps.alias("s")).select("conv_id", F.col("s.digest").alias("path"), F.col("s.n").alias("lengths"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    layout = store(ordered.mapInPandas(_lay_out, _schema(_LAYOUT)), "chat-layout")

    so_far = Window.partitionBy("conv_id").orderBy("turn", "digest").rowsBetween(Window.unboundedPreceding, 0)
    length = F.char_length("content")
    placed = turns.join(layout, "conv_id").withColumns({"depth": F.count("*").over(so_far).cast("int") - 1, "end": F.sum(length).over(so_far)})
    own = F.col("depth") >= F.col("shared")
    added = F.sum(F.when(own, length).otherwise(0)).over(so_far)
    rows = placed.withColumn("start", F.when(own, F.col("start") + added - length)).withColumn("last", F.col("depth") == F.col("turns") - 1)
    rows = rows.where(own | F.col("last")).select(
        "stream", "place", "depth", F.when(own, F.col("content")).alias("content"), "start", (F.col("end") - length).alias("position"),
        "attends", "learned", "conv_id", "last", "shared", "shared_next")
    # Conversations without a shared turn are complete where they are; only the others move.
    alone = (F.col("shared") == 0) & (F.col("shared_next") == 0)
    order = ["stream", "place", "depth"]
    return rows.where(alone).sortWithinPartitions(*order).union(rows.where(~alone).repartition("stream").sortWithinPartitions(*order))


class _Reader:
    """What reading a conversation from its first turn to some turn gives."""

    def __init__(self, before: _Reader | None = None):
        self.turns = before.turns.copy() if before else hashlib.sha256()
        self.loss = before.loss.copy() if before else hashlib.sha256()
        self.counts = before.counts if before else (0, 0, 0)

    def read(self, content: str, learned: bool) -> None:
        role, text = parsed(content)
        self.turns.update(f"{role}\n{text}\n".encode())
        if learned:
            self.loss.update(text.encode())
        n, chars, size = self.counts
        self.counts = (n + 1, chars + learned * len(text), size + len(content))


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    forks: list[_Reader] = []  # One state for every turn that the next conversation shares.
    now = _Reader()
    for batch in batches:
        rows = []
        columns = [batch[c] for c in ("conv_id", "depth", "content", "learned", "last", "shared", "shared_next")]
        for conv_id, depth, content, learned, last, shared, shared_next in zip(*columns, strict=True):
            if depth == shared or content is None:
                now = _Reader(forks[shared - 1] if shared else None)
            if content is not None:
                now.read(content, learned)
                if depth < shared_next:
                    forks.append(_Reader(now))
            if last:
                del forks[shared_next:]
                n, chars, size = now.counts
                rows.append((conv_id, n, now.turns.hexdigest(), chars, now.loss.hexdigest(), size))
        yield pd.DataFrame(rows, columns=list(_READ))


def read_tree(tree: DataFrame) -> DataFrame:
    """Digests and sizes of every conversation of a ``tree`` in its order, as read from the formatted text.

    Shared turns are read once: what was read up to a fork is kept until the walk has left it.
    """
    return tree.mapInPandas(_read, _schema(_READ))
