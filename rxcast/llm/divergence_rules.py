"""Quality rules by distribution divergence, in DataFrame functions only.

A document's counts of character classes and of common words are compared with those of
whole languages by Jensen-Shannon distance. Text that resembles no known language is
rejected, unless it is too short to judge. Simple counts (words, symbols, repeated lines
and passages) are reported beside the verdict.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcast.llm.common import store

SPACE = " \t\n\x0b\x0c\r"
#: Frequent short words that tell running text of a language from lists and noise.
COMMON_WORDS = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "auf", "nicht"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "with", "this", "by"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "un", "por"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "que", "est", "pour"),
}
#: Character classes; the rest (small letters, and scripts without capitals) is one more class.
CLASSES = {
    "upper": "".join(c for c in map(chr, range(0x41, 0x530)) if c.isupper()),
    "digit": "0123456789",
    "mark": ".,;:!?'\"()-",
    "symbol": "#*$%&|<>@^~_=+/\\{}[]",
}
#: What most texts mostly consist of; taken out first, it leaves little to classify.
SMALL = "[a-z\xdf-\xf6\xf8-\xff \t-\r]+"


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def sorted_windows(words: Column, place: Column) -> Column:
    """Every window of three words as one sorted number, so that equal windows are neighbours.

    The lowest ``place`` bits are the window's position, the others come from its hash.
    """
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    positions = F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0)))
    return F.sort_array(F.transform(positions, lambda i: F.call_function("shiftleft", window(i), place).bitwiseOR(i.cast("long"))))


def repeated_words(ordered: Column, place: Column) -> Column:
    """How many words lie in a window that the text holds at least twice."""
    one, low = F.lit(1).cast("long"), F.call_function("shiftleft", F.lit(1).cast("long"), place)
    equal = F.filter(
        F.sequence(F.lit(1), F.size(ordered) - 1),
        lambda k: F.get(ordered, k).bitwiseXOR(F.get(ordered, k - 1)).between(one, low))
    position = lambda k: F.get(ordered, k).bitwiseAND(low - 1).cast("int")
    starts = F.sort_array(F.flatten(F.transform(equal, lambda k: F.array(position(k), position(k - 1)))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(starts, start, lambda done, s: F.struct(
        (s + 3).alias("end"), (done["n"] + s + 3 - F.greatest(done["end"], s)).alias("n")), lambda done: done["n"])
    return F.when(F.size(ordered) > 1, covered).otherwise(0)


def measure(docs: DataFrame, common_words: dict[str, tuple[str, ...]] = COMMON_WORDS) -> DataFrame:
    """Counts and histograms of every row of ``docs`` (doc_id, text, lang)."""
    vocabulary = sorted({w for words in common_words.values() for w in words})
    text = F.coalesce("text", F.lit(""))
    df = docs.select("doc_id", "lang", text.alias("text"), F.btrim(text, F.lit(SPACE)).alias("inner"))
    df = df.select("doc_id", "lang", "text", F.when(F.col("inner") == "", F.array().cast("array<string>")).otherwise(F.split("inner", "[ \t-\r]+")).alias("words"))
    letters = "".join(map(chr, range(0x41, 0x41 + len(vocabulary))))
    known, place = F.lit(vocabulary), F.length(F.bin(F.size("words")))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    df = df.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        place.alias("place"), sorted_windows(F.col("words"), place).alias("ordered"), lines.alias("lines"),
        # One letter per common word: counting letters is far cheaper than counting words.
        F.array_join(F.transform(F.filter("words", lambda w: w.isin(vocabulary)), lambda w: F.substr(F.lit(letters), F.array_position(known, w).cast("int"), F.lit(1))), "").alias("common"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_replace("text", SMALL, "").alias("rest"))
    counted = [F.length("common") - F.length(F.replace("common", F.lit(letter))) for letter in letters]
    classes = [F.length("rest") - _without(F.col("rest"), members) for members in CLASSES.values()]
    df = df.select(
        "doc_id", "lang", "n_words", "word_chars", (F.length("rest") - _without(F.col("rest"), "#*$%&|<>")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("ordered"), F.col("place")).cast("long").alias("n_repeat_words"),
        F.array(*classes).alias("classes"), F.array(*counted).alias("common"))
    rest = F.col("word_chars") - reduce(add, (F.col("classes")[i] for i in range(len(CLASSES))))
    return df.withColumn("classes", F.concat("classes", F.array(F.greatest(rest, F.lit(0)).cast("int"))))


def _shares(counts: list[Column]) -> Column:
    total = reduce(add, counts)
    return F.array(*[c / F.greatest(total, F.lit(1)) for c in counts])


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, from 0 (equal) to 1 (nothing shared)."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), add) / 2, F.lit(0.0)))


def judge(
    docs: DataFrame, common_words: dict[str, tuple[str, ...]] = COMMON_WORDS, min_words: int = 100,
    min_chars: int = 200, max_class_distance: float = 0.27, max_word_distance: float = 0.225,
    max_short_distance: float = 0.28,
) -> DataFrame:
    """Counts, distances and a verdict for every row of ``docs`` (doc_id, text, lang).

    The references are the histograms of all documents of each language that
    ``common_words`` lists. A document's distances are those to the nearest language, so
    its own ``lang`` may be null or wrong. The distance of characters counts only from
    ``min_chars`` characters on. That of common words may reach ``max_short_distance`` below
    ``min_words`` words, where few of them are expected. Without a reference both pass.
    ``base_failed`` marks texts under 50 words, or with more than half of their words in
    repeated passages; they are never kept. Null texts count as empty.
    """
    measured = store(measure(docs, common_words), "divergence")
    vocabulary = sorted({w for words in common_words.values() for w in words})
    n_classes = len(CLASSES) + 1
    sums = [F.sum(F.col("classes")[i]) for i in range(n_classes)] + [F.sum(F.col("common")[i]) for i in range(len(vocabulary))]
    languages = (measured.where(F.col("lang").isin(list(common_words))).groupBy("lang")
                 .agg(F.sum("n_words").alias("n"), F.array(*sums).alias("s")).where("n > 0").orderBy("lang").collect())
    classes = _shares([F.col("classes")[i] for i in range(n_classes)])
    to_classes, to_words = [], []
    for row in languages:
        total = max(sum(row.s[:n_classes]), 1)
        to_classes.append(distance(F.col("class_shares"), F.array(*[F.lit(x / total) for x in row.s[:n_classes]])))
        at = [vocabulary.index(w) for w in common_words[row.lang]]
        own = [F.col("common")[i] for i in at]
        counts = [row.s[n_classes + i] for i in at]
        reference = [x / row.n for x in [*counts, row.n - sum(counts)]]
        to_words.append(distance(_shares([*own, F.col("n_words") - reduce(add, own)]), F.array(*map(F.lit, reference))))
    nearest = lambda found: F.array_min(F.array(*found)) if found else F.lit(0.0)
    df = measured.withColumn("class_shares", classes)
    df = df.withColumns({"class_distance": nearest(to_classes), "word_distance": nearest(to_words)})
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    unlike = ((F.col("word_chars") >= min_chars) & (F.col("class_distance") > max_class_distance)) | (
        F.col("word_distance") > F.when(F.col("n_words") >= min_words, max_word_distance).otherwise(max_short_distance))
    return df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~unlike).alias("kept"), "class_distance", "word_distance")
