"""Repair of broken conversations by the cheapest edits, found in parallel chunks.

Roles must alternate between user and assistant, from a user to an assistant, after a system turn
or none. Which edits are cheapest depends on all turns before and after, so this is a shortest path
over the states of the dialogue (Viterbi). Costs are computed backwards: what the rest of a
conversation costs from each state.

A conversation is cut into chunks of turns, all worked on at once. Each starts from a guess of the
costs behind it. It only matters how these costs differ between states, and a few turns are enough
for the difference to forget where it started. Chunks whose guess was off by more than a constant
run again until none is left. The final pass then follows the cheapest edits forwards.

Texts are moved once, at the end. Until then a turn is one letter that says what ails it.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcast.llm.common import share_code, store

#: Turns per chunk. Any length gives the same result.
CHUNK = 256
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: States of a dialogue: nothing yet, after a system turn, a user's, an assistant's.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
#: What costs nothing at the end of a conversation, and what it takes to complete one.
AT_END = (0, 2 * INSERT, INSERT, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}
COUNTS = ["blank", "duplicate", "truncated", "illegal", "fresh"]


def _answer(state: int) -> int:
    """The state after the turn that a dialogue in ``state`` needs next, if that is not a system turn."""
    return ASSISTANT if state == USER else USER


def _edits(letter: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of what can be done with a turn; letters as in :func:`_letter`."""
    found = [("D", DELETE, state)]
    if letter != "x":
        more = TRUNCATED if letter.isupper() else 0
        keeps = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(letter.lower())
        if keeps == _answer(state) or (keeps == SYSTEM and state == BEGIN):
            found.append(("K", more, keeps))
        found.append(("R", REROLE + more, _answer(state)))
    return found


@lru_cache(maxsize=1 << 16)
def _before(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs from each state before a turn, less the smallest, given those after it."""
    plain = [min(cost + after[to] for _, cost, to in _edits(letter, state)) for state in range(4)]
    once = [min(plain[s], INSERT + plain[_answer(s)]) for s in range(4)]
    costs = [min(once[s], INSERT + once[_answer(s)]) for s in range(4)]
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1 << 16)
def costs_before(letters: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The same for a stretch of turns."""
    for letter in reversed(letters):
        after = _before(letter, after)
    return after


@lru_cache(maxsize=1 << 16)
def _step(letter: str, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest edits up to and with a turn, the first in ASCII order of several, and the next state."""
    found = []
    for inserted in range(3):
        for edit, cost, to in _edits(letter, state):
            found.append((inserted * INSERT + cost + after[to], "I" * inserted + edit, to))
        state = _answer(state)
    return min(found)[1:]


@lru_cache(maxsize=1 << 16)
def trace(letters: str, state: int, after: tuple[int, ...]) -> tuple[tuple[str, ...], int]:
    """The edits for every turn of a stretch on the cheapest way from ``state``, and the last state."""
    behind = [after]
    for letter in reversed(letters[1:]):
        behind.append(_before(letter, behind[-1]))
    edits = []
    for letter in letters:
        edit, state = _step(letter, state, behind.pop())
        edits.append(edit)
    return tuple(edits), state


def _letter(role: Column, faults: dict[str, Column]) -> Column:
    """s, u or a by the role's initial, o for others; upper case if truncated, x if it must go."""
    initial = F.substring(role, 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(faults["blank"] | faults["duplicate"], "x").when(faults["truncated"], F.upper(known)).otherwise(known)


def _turns(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
    return turns.withColumn("digest", F.unhex(F.md5(F.concat("role", F.lit("\x00"), "text"))))


def diagnose(conversations: DataFrame) -> DataFrame:
    """The place and the faults of every turn, without its text.

    Of ``blank``, ``duplicate`` and ``truncated``, only a turn's first fault is true: nothing but
    white space, role and text as in an earlier turn, or no mark that ends a sentence. ``illegal``
    says that the role must not follow the one before it, ``fresh`` that the turn number is new.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    turns = _turns(conversations).select("conv_id", "turn", "digest", F.substring("role", 1, 1).alias("role"), last.alias("final"))
    order = Window.partitionBy("conv_id").orderBy("turn", "digest")
    turns = turns.withColumns({
        "number": F.row_number().over(order) - 1, "step": F.concat(F.lag("role").over(order), "role"),
        "fresh": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))})
    blank = F.col("final") == ""
    duplicate = ~blank & (F.col("number") > F.min("number").over(Window.partitionBy("conv_id", "digest")))
    return turns.select(
        "conv_id", "turn", "digest", "number", "role", "fresh", blank.alias("blank"), duplicate.alias("duplicate"),
        (~blank & ~duplicate & ~F.col("final").isin(".", "!", "?")).alias("truncated"),
        F.coalesce(~F.col("step").isin("su", "ua", "au"), F.lit(False)).alias("illegal"))


def chunks(turns: DataFrame) -> DataFrame:
    """The diagnosed turns in chunks: one letter a turn, the first turn's place, counts, and guessed costs behind it."""
    letter = _letter(F.col("role"), {c: F.col(c) for c in ("blank", "duplicate", "truncated")})
    found = turns.groupBy("conv_id", F.floor(F.col("number") / CHUNK).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("number", letter.alias("letter")))).alias("in_order"),
        F.min(F.struct("number", "turn", "digest")).alias("first"), *[F.count_if(c).alias(c) for c in COUNTS],
        F.min("turn").alias("low"), F.max("turn").alias("high"))
    guess = F.array(*[F.lit(cost) for cost in AT_END])
    return found.select("conv_id", "chunk", F.array_join("in_order.letter", "").alias("letters"), "first.turn", "first.digest",
                        *COUNTS, "low", "high", guess.alias("after"))


def settle(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the true costs behind every chunk, up to a constant.

    A chunk hands the costs before it to the one on its left. Every pass reruns only the chunks that
    were handed something new. Conversations of one chunk are right from the start.
    """
    @F.pandas_udf("array<int>")
    def before(letters: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([list(costs_before(a, tuple(map(int, b)))) for a, b in zip(letters, after, strict=True)], dtype=object)

    long = pieces.where("chunk > 0").select("conv_id").distinct()
    work = store(pieces.join(long, "conv_id", "left_semi").select("conv_id", "chunk", "letters", "after", before("letters", "after").alias("before")), "chunks")
    moved = work
    while True:
        handed = moved.where("chunk > 0").select("conv_id", (F.col("chunk") - 1).alias("chunk"), F.col("before").alias("handed"))
        wrong = work.join(handed, ["conv_id", "chunk"]).where("after != handed").select("conv_id", "chunk", "letters", F.col("handed").alias("after"))
        moved = store(wrong.withColumn("before", before("letters", "after")), "chunks")
        if moved.isEmpty():
            break
        work = store(work.join(moved, ["conv_id", "chunk"], "left_anti").unionByName(moved), "chunks")
    found = work.select("conv_id", "chunk", F.col("after").alias("settled"))
    return pieces.join(found, ["conv_id", "chunk"], "left").withColumn("after", F.coalesce("settled", "after")).drop("settled")


_EDITED = {"conv_id": "long", "edit": "string", "cost": "int", "role": "string", "text": "string"}
_REPORT = {"conv_id": "long", "cost": "long", "audit": "string", "repaired_sha256": "string"}


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _final(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The chunks, and all texts and chunks in one table: a chunk comes no later than its first turn."""
    share_code(conversations.sparkSession)
    pieces = store(settle(store(chunks(diagnose(conversations)), "turn-chunks")), "turn-chunks")
    plans = pieces.select("conv_id", "turn", "digest", "letters", "after")
    both = plans.unionByName(_turns(conversations), allowMissingColumns=True)
    order = ("conv_id", "turn", "digest", F.col("letters").isNull())
    return pieces, both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "letters", "after", "role", "text")


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple]]:
    """The edits of sorted conversations in order, as rows of _EDITED, a batch at a time."""
    now, planned, at, waiting = None, BEGIN, BEGIN, deque()

    def completed() -> Iterator[tuple]:
        state = at
        while now is not None and AT_END[state]:
            state = _answer(state)
            yield now, "I", INSERT, ROLES[state], ""

    for batch in batches:
        rows = []
        for conv_id, letters, after, role, text in zip(*(batch[c] for c in batch.columns), strict=True):
            if conv_id != now:
                rows += completed()
                now, planned, at = conv_id, BEGIN, BEGIN
            if letters is not None:
                edits, planned = trace(letters, planned, tuple(map(int, after)))
                waiting += zip(letters, edits, strict=True)
                continue
            letter, edits = waiting.popleft()
            for edit in edits:
                if edit == "D":
                    rows.append((now, edit, DELETE, role, None))
                    continue
                at = SYSTEM if edit == "K" and letter in "sS" else _answer(at)
                cost = (edit != "K") * INSERT + (edit != "I" and letter.isupper()) * TRUNCATED
                rows.append((now, edit, cost, role if edit == "K" else ROLES[at], "" if edit == "I" else text))
        yield rows
    yield list(completed())


def repaired(conversations: DataFrame) -> DataFrame:
    """The turns of ``conversations`` (conv_id, turn, role, text) after the cheapest edits, in order within each partition.

    ``edit`` is K for a kept turn, R for one with a new role, I for an inserted, empty one and D for a
    deleted one, whose text is null. Turns are ordered by ``turn`` (null first), then by digest. Null
    roles and texts count as empty. A conversation without sound turns ends up empty.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (pd.DataFrame(rows, columns=list(_EDITED)) for rows in _edited(batches))

    return _final(conversations)[1].mapInPandas(run, _schema(_EDITED))


def _reported(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    now, cost, audit, digest, first = None, 0, [], hashlib.sha256(), True
    for edits in _edited(batches):
        rows = []
        for conv_id, edit, more, role, text in edits:
            if conv_id != now:
                if now is not None:
                    rows.append((now, cost, "".join(audit), digest.hexdigest()))
                now, cost, audit, digest, first = conv_id, 0, [], hashlib.sha256(), True
            cost += more
            audit.append(edit)
            if edit != "D":
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        yield pd.DataFrame(rows, columns=list(_REPORT))
    if now is not None:
        yield pd.DataFrame([(now, cost, "".join(audit), digest.hexdigest())], columns=list(_REPORT))


def report(conversations: DataFrame) -> DataFrame:
    """What was wrong with every conversation, and what its repair costs and gives.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal, cost, audit
    (the edits as letters, see :func:`repaired`) and repaired_sha256 (of ``role:text`` lines).
    """
    pieces, texts = _final(conversations)
    total = lambda c: F.sum(c).alias(c)
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("fresh"), F.lit(0)).alias("gaps")
    faults = pieces.groupBy("conv_id").agg(gaps, *[total(c) for c in COUNTS if c != "fresh"])
    return faults.join(texts.mapInPandas(_reported, _schema(_REPORT)), "conv_id")
