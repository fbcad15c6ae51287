"""Secret scans with corpus-wide ownership frequency, in DataFrame functions only.

Patterns find candidate credentials. A candidate that many owners share is a copied example;
one that few documents of one owner hold looks live. The base patterns' matches are always reported;
further key formats are added where they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcast.llm.common import store

#: Kind, pattern, and the pattern of the part whose length counts, with its least length.
BASE = (
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""", r"""^(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""", 12),
    ("access", r"AKIA[A-Z0-9]+", "", 18),
    ("hex", r"[0-9a-f]{16,}", "", 16),
)
#: Formats of keys with a prefix of their issuer, web tokens and private key blocks.
ISSUED = ("key", r"(?:gh[opsu]_|github_pat_|glpat-|sk_live_|rk_live_|xox[abprs]-|AIza|eyJ)[A-Za-z0-9_.-]{20,}|-----BEGIN [A-Z ]*PRIVATE KEY-----")
KINDS = (*(kind for kind, *_ in BASE), ISSUED[0])
_MARK = "\x01"
_BLOCK = 200
_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def cut_at_matches(text: Column, pattern: str) -> Column:
    """The text in pieces: what lies outside of matches and the matches, in turn.

    Matches are set between marks and the text is cut at the marks. A mark in the text
    itself first becomes another control character, which no pattern matches either.
    """
    return F.split(F.regexp_replace(F.translate(text, _MARK, "\x02"), pattern, f"{_MARK}$0{_MARK}"), _MARK)


def spans_of(pieces: str, kind: int) -> Column:
    """Every match among the ``pieces`` column as (start, kind, end, value), in characters."""
    none = F.array().cast(f"array<{_SPAN}>")

    def step(done: Column, i: Column) -> Column:
        value = F.get(pieces, i)
        start = done["at"] + F.length(F.get(pieces, i - 1))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(value)).alias("end"), value.alias("value"))
        return F.struct(span["end"].alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    def append(done: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["found"], moved).alias("found"))

    # Every step copies the list that it adds to, so matches are first gathered in short lists.
    begin, last = F.struct(F.lit(0).alias("at"), none.alias("found")), F.size(pieces) - 2
    firsts = F.sequence(F.lit(1), last, F.lit(2 * _BLOCK))
    blocks = F.transform(firsts, lambda i: F.aggregate(F.sequence(i, F.least(i + 2 * _BLOCK - 2, last), F.lit(2)), begin, step))
    return F.when(F.size(pieces) > 1, F.aggregate(blocks, begin, append, lambda done: done["found"])).otherwise(none)


def scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """(row, doc_id, owner, repository, base, issued): the matches in every row, each row with a number."""
    text = F.coalesce("text", F.lit(""))
    patterns = [*((kind, pattern) for kind, pattern, *_ in BASE), ISSUED]
    held = [F.col(c).cast("string").alias(name) for c, name in ((owner, "owner"), (repository, "repository"))]
    df = docs.select("doc_id", *held, *[cut_at_matches(text, p).alias(kind) for kind, p in patterns])

    def long_enough(before: str, least: int):
        return lambda s: F.length(F.regexp_replace(s["value"], before, "") if before else s["value"]) >= least

    found = [F.filter(spans_of(kind, n), long_enough(before, least)) for n, (kind, _, before, least) in enumerate(BASE)]
    return df.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "repository",
        F.sort_array(F.concat(*found)).alias("base"), spans_of(ISSUED[0], len(BASE)).alias("issued"))


def ownership(found: DataFrame) -> DataFrame:
    """Per candidate value: how many distinct owners and repositories hold it.

    Distinct holders are combined before they are counted, so a value in a third of all
    documents is spread over many tasks.
    """
    secrets = F.array_distinct(F.transform(F.concat("base", "issued"), lambda s: secret_hash(s["value"])))
    held = found.select("owner", "repository", F.explode(secrets).alias("secret"))
    return held.groupBy("secret").agg(*[F.count_distinct(F.coalesce(c, F.lit(""))).alias(name) for c, name in (("owner", "owners"), ("repository", "repositories"))])


def secret_hash(value: Column) -> Column:
    """A digest of the credential itself, without the name that it is assigned to."""
    return F.sha2(F.regexp_replace(value, BASE[0][2], ""), 256)


def find(docs: DataFrame, owner: str = "source", repository: str = "doc_id", copied_from: int = 3, widespread_from: int = 10) -> DataFrame:
    """Candidate credentials in every row of ``docs`` (doc_id, text and the owner column).

    Returns doc_id, the base matches per kind (n_assign, n_access, n_hex), ``base`` and
    ``spans`` (base matches, and keys of further formats that look live) as kind:start:end in
    order, comma-joined, and how many of a document's candidates are copied (``copied_from``
    owners or ``widespread_from`` repositories hold them, or more) or look live. Without a column
    for repositories, every document is one. A null owner counts as one owner, a null text as
    empty; repeated rows are kept and scanned one by one.
    """
    found = store(scan(docs, owner, repository), "secrets")
    every = found.select("row", F.explode(F.concat("base", "issued")).alias("s")).select("row", "s", secret_hash(F.col("s.value")).alias("secret"))
    judged = every.join(ownership(found), "secret").withColumn("copied", (F.col("owners") >= copied_from) | (F.col("repositories") >= widespread_from))
    per_row = judged.groupBy("row").agg(
        F.sum(F.col("copied").cast("long")).alias("n_copied"), F.sum((~F.col("copied")).cast("long")).alias("n_live"),
        F.collect_list(F.when(~F.col("copied") & (F.col("s.kind") == len(BASE)), F.col("s"))).alias("live"))
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    kinds = F.transform("base", lambda s: s["kind"])
    counted = [F.size(F.filter(kinds, lambda kind: kind == k)).cast("long").alias(f"n_{name}") for k, (name, *_) in enumerate(BASE)]
    live = F.coalesce("live", F.array().cast(f"array<{_SPAN}>"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return found.join(per_row, "row", "left").select(
        "doc_id", *counted, joined(F.col("base")).alias("base"), joined(F.sort_array(F.concat("base", live))).alias("spans"), zero("n_copied"), zero("n_live"))
