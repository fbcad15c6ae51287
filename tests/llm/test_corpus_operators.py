"""Corpus operators against brute-force versions, exact round trips and held-out labels.

All personal data, credentials and damaged texts here are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rxcast.llm import bpe, decontaminate, divergence_rules, graph, line_dedup, minhash, pii, quality, queries, secret_scans, warc
from rxcast.llm.language_id import learn_and_identify

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, id int"
WORDS = "the of and to in red green blue stone river cloud maple on by for that is with a seven".split()
ODD = ["", " \n\t ", None, "a", "\n\n", "x" * 5000, "a b " * 4000, "\x01 \x00 \x1c", "日本語 текст ß İ Σ", "one two\none two\none two"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", 0, "extra", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row and a row without an id."""
    docs = documents(spark, ODD + [prose(random.Random(1), 200)])
    return docs.union(docs.where("id = 3")).union(spark.createDataFrame([(None, "no id here", None, None, None, None, None)], SCHEMA))


def operators(spark):
    labels = spark.createDataFrame([(3, 1), (4, 0), (3, 0), (None, 1), (5, None)], "doc_id long, quality int")
    items = spark.createDataFrame([("i", "one two"), (None, None), ("e", "")], "item_id string, text string")
    return {
        "quality": lambda d: quality.classify(d, labels),
        "rules": divergence_rules.judge,
        "personal": pii.find,
        "language": lambda d: learn_and_identify(d, F.lit(True)),
        "tokens": lambda d: bpe.digest_round_trip(d, queries.vocabulary()),
        "benchmark": lambda d: decontaminate.find_items(d, items),
        "secrets": secret_scans.find,
        "near": minhash.near_duplicates,
    }


def test_odd_rows_and_empty_tables(spark, odd):
    for name, operator in operators(spark).items():
        assert operator(odd).count() == odd.count(), name
        assert operator(odd.where("false")).count() == 0, name
    assert line_dedup.remove_repeated_lines(odd).columns == odd.columns
    assert line_dedup.remove_repeated_lines(odd.where("false")).count() == 0


def test_counts_of_the_rules(spark):
    rng = random.Random(2)
    texts = [t for t in ODD if t is not None] + ["\n".join(prose(rng, rng.randrange(1, 30)) for _ in range(6)) for _ in range(60)]
    for row in divergence_rules.judge(documents(spark, texts)).collect():
        text = texts[row.doc_id]
        words = re.findall("[^\x20\x09-\x0D]+", text)
        places = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i : i + 3]), []).append(i)
        covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_noise_is_rejected_by_its_distribution(spark):
    rng = random.Random(3)
    clean = [prose(rng, 300) for _ in range(40)]
    noise = [re.sub(r"(\w)\b", r"\1###", prose(rng, 300)) for _ in range(3)]
    kept = [r.kept for r in divergence_rules.judge(documents(spark, clean + noise)).orderBy("doc_id").collect()]
    assert not any(kept[40:])


def test_short_noise_is_rejected_by_its_words(spark):
    rng = random.Random(10)
    clean = [prose(rng, n) for n in (70, 120, 300) for _ in range(15)]
    noise = [" ".join(rng.choice(("stone", "river", "cloud", "maple", "seven")) + rng.choice("abcdefgh") + rng.choice("klmnop") for _ in range(n)) for n in (70, 120)]
    rows = divergence_rules.judge(documents(spark, clean + noise)).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in rows) and [r.kept for r in rows] == [True] * 45 + [False] * 2


def _spans(text, kinds):
    found = [(m.start(), k, m.end()) for k, (_, pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text) if good(m)]
    return ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in sorted(found))


def test_personal_data_spans(spark):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and pii.luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    rng = random.Random(4)
    parts = ["a.b@c.de", "@", "x@y", "u@v.w_q@r.s", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+1", "é", "word", ".", " "]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(12)) for _ in range(300)]
    for row in pii.find(documents(spark, texts)).collect():
        assert row.base == _spans(texts[row.doc_id], kinds)
        assert set(filter(None, row.base.split(","))) <= set(row.spans.split(","))


def test_secret_spans_and_owners(spark):
    kinds = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    rng = random.Random(5)
    parts = ["token=", "Secret: ", "api_key = '", "password=token=", "ABCDEFGHIJKL", "short", "AKIA", "QQQQQQQQQQQQQQ", "0123456789abcdef", "é", "\x01", " ", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(12)) for _ in range(300)]
    for row in secret_scans.find(documents(spark, texts)).collect():
        assert row.base == _spans(texts[row.doc_id], kinds)
    key = lambda c: "ghp_" + c * 36
    shared = documents(spark, [f"see {key('Q')}"] * 8 + [f"see {key('R')}"])
    found = {r.doc_id: (r.spans, r.n_copied, r.n_live) for r in secret_scans.find(shared).collect()}
    assert found[0] == ("", 1, 0) and found[8] == ("key:4:44", 0, 1)


def test_tokens_equal_the_librarys(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    library.no_truncation()
    library.no_padding()
    texts = [t or "" for t in ODD] + ["It's I'LL don't!!'s", "<|endoftext|>a<|startoftext|> b", "été ½ Ⅷ x²", "🙂👍🏽 zz__z", "\x1cα", "ΣΑΣ ΌΣΟΣ İı"]
    for row in bpe.digest_round_trip(documents(spark, texts), queries.vocabulary()).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert (row.n_tokens, row.decoded_sha256) == (len(ids), hashlib.sha256(decoded.encode()).hexdigest())


def test_item_passages():
    rng = random.Random(6)
    words = [w.encode() for w in "abcd"]
    for _ in range(200):
        items = [(str(i), b" ".join(rng.choices(words, k=rng.randrange(0, 9)))) for i in range(4)]
        text = rng.choices(words + [b"z"], k=60)
        hit, names = np.zeros(60, bool), set()
        for name, item in items:
            item = item.split()
            size = min(4, len(item))
            for i, j in itertools.product(range(len(item) - size + 1), range(60 - size + 1)) if size else ():
                if item[i : i + size] == text[j : j + size]:
                    hit[j : j + size] = True
                    names.add(name)
        n, got, found = decontaminate.ItemAutomaton.build(items, 4).match(b" ".join(text))
        assert n == 60 and found == names and (got == hit).all()


def test_passages_are_cut_out_of_kept_documents(spark, tmp_dir):
    passage = " ".join(f"Item{c}" for c in "abcdefghijklmno")
    spark.createDataFrame([("i", passage.lower())], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    before, after = "é ß, " * 200, " (日本) end." * 100
    docs = documents(spark, [f"{before}{passage}{after}{passage}", passage, "clean text", None])
    kept = corpus_pipeline.unseen_documents(spark, docs, tmp_dir)
    assert kept.columns == docs.columns
    assert [(r.doc_id, r.text) for r in kept.orderBy("doc_id").collect()] == [(0, before + after), (2, "clean text"), (3, None)]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _classes(lines, near):
    """The smallest line that each line is linked with, for lines that are near another."""
    least = {line: line for line in lines}
    pairs = [p for p in itertools.combinations(lines, 2) if near(*p)]
    for _ in lines:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return {line: least[line] for pair in pairs for line in pair}


def test_line_classes_are_complete(spark):
    rng = random.Random(7)

    def edited(text):
        text = list(text)
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(text))
            text[i : i + rng.randrange(2)] = rng.choice(["", "a", "é"])
        return "".join(text)

    lines = {edited(base) for base in [prose(rng, 9) for _ in range(25)] for _ in range(6)} | {"short"}
    docs = documents(spark, ["\n".join(rng.sample(sorted(lines), 4)) for _ in range(150)])
    got = {r.line: r[1] for r in line_dedup.classes(docs).collect()}
    seen = docs.select(F.explode(F.split("text", "\n")).alias("t")).where("octet_length(t) >= 24").distinct()
    known = {r.h: r.t.encode() for r in seen.select(F.xxhash64("t").alias("h"), "t").collect()}
    assert got == _classes(known, lambda a, b: _distance(known[a], known[b]) <= 2)


def test_long_lines_may_differ_in_words(spark):
    rng = random.Random(9)

    def reworded(words):
        words = list(words)
        for _ in range(rng.randrange(5)):
            i = rng.randrange(len(words))
            words[i : i + rng.randrange(2)] = rng.choice([[], ["replacement"], ["日本"]])
        return " ".join(words)

    lines = sorted({reworded(prose(rng, n).split()) for n in (9, 11, 38, 41, 92, 165) for _ in range(25)})
    docs = documents(spark, ["\n".join(lines[i : i + 3]) for i in range(0, len(lines), 3)])
    got = {r.line: r[1] for r in line_dedup.classes(docs).collect()}
    seen = docs.select(F.explode(F.split("text", "\n")).alias("t")).distinct()
    known = {r.h: r.t for r in seen.select(F.xxhash64("t").alias("h"), "t").collect()}
    words = {h: re.findall("[日本]|[^ 日本]+", t) for h, t in known.items()}
    allowed = lambda a, b: int((min(len(words[a]), len(words[b])) / 10) ** 0.5)
    near = lambda a, b: _distance(words[a], words[b]) <= allowed(a, b) or (
        abs(len(known[a]) - len(known[b])) <= 2 and _distance(known[a].encode(), known[b].encode()) <= 2)
    assert got == _classes(known, near)


def test_short_lines_repeat_exactly(spark):
    docs = documents(spark, ["All rights reserved.\n\nfirst", "second\n\nAll rights reserved.", "All rights reserved!\n", "\nfirst\n"])
    found = {r.doc_id: (r.n_lines, r.removed) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {0: (2, []), 1: (2, [2]), 2: (1, []), 3: (1, [1])}
    assert [r.doc_id for r in line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()] == [0, 1, 2]


def test_repeats_in_long_texts_and_clashing_names(spark):
    long = "\n".join(f"{i % 50} lines of a text that repeats itself" for i in range(40_000))
    docs = spark.createDataFrame([(1, long, 5, "x"), (2, "own words", 6, None)], "doc_id long, text string, removed int, gone string")
    kept = line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r.removed, r.gone) for r in kept] == [(5, "x"), (6, None)] and kept[1].text == "own words"
    assert kept[0].text == "0 lines of a text that repeats itself"


def test_first_line_of_a_class_stays(spark):
    same = "this very line is repeated in many documents"
    docs = documents(spark, [f"{same}\nfirst own line", f"own\n{same}.", same, None])
    assert [r.text for r in line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()] == [f"{same}\nfirst own line", "own", None]


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(101, 100), (101, 103), (7, 7)]
    found = {r.id: r.component for r in graph.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(1, 41), 1) | dict.fromkeys((100, 101, 103), 100)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(8)
    texts = ["", None, "one two", "One  TWO"]
    for _ in range(12):
        base = [str(rng.randrange(10**6)) for _ in range(80)]
        for _ in range(5):
            copy = list(base)
            for i in rng.sample(range(80), rng.randrange(6)):
                copy[i] = "other"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    rows = minhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == least and [r.n_shingles for r in rows] == [len(s) for s in sets]


def test_far_copies_join_a_large_group(spark):
    """Copies at the edge of a large group, which resemble few of its members, are found."""
    rng = random.Random(4)
    base, texts = [str(rng.randrange(10**6)) for _ in range(120)], []
    for n in range(300):
        copy = list(base)
        for i in rng.sample(range(120), rng.choice((1, 2, 3)) if n % 6 else 5):
            copy[i] = str(rng.randrange(10**6))
        texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least, before = list(range(len(texts))), None
    while least != before:
        before = list(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    rows = minhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == least


def test_blocks_find_every_similar_pair():
    rng = np.random.default_rng(2)
    pool = [np.unique(rng.integers(0, 40, rng.integers(1, 40))) for _ in range(60)]
    block = lambda ids: (np.array(ids), np.concatenate([pool[i] for i in ids]), np.array([len(pool[i]) for i in ids]))
    near = lambda a, b: 100 * len(np.intersect1d(pool[a], pool[b])) >= 50 * len(np.union1d(pool[a], pool[b]))
    found = minhash.similar_pairs(*block(range(25)), *block(range(25, 60)), 50)
    assert sorted(found) == [(a, b) for a in range(25) for b in range(25, 60) if near(a, b)] and found


def test_archives_round_trip(spark, tmp_dir):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", big), (None, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write(pages, f"{tmp_dir}/archives")
    got = {r.page_id: tuple(r)[1:] for r in warc.read(spark, f"{tmp_dir}/archives").collect()}
    digest = lambda html: (len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest())
    kinds = {1: ("revisit", 6), 2: ("revisit", 6)}
    assert got == {page: (*digest(html), *kinds.get(page, ("response", None))) for page, _, html in rows}


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = queries.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    named = queries.languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_pipeline_stages_keep_their_promises(spark, sf001):
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "byte-pair encoding"
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    assert 500 < out.count() == out.select("doc_id").distinct().count() < 1000


def test_very_long_words_and_numbers(spark):
    """Made-up texts of one megabyte or with very long numbers; each takes seconds at most."""
    rng = random.Random(4)
    encoder = bpe.encoder(queries.vocabulary())
    library = Tokenizer.from_str(queries.vocabulary())
    for text in ["".join(rng.choices("acgt", k=300_000)), "".join(rng.choices("etaoinsh", k=100_000)), "a" * 99_999, "é0" * 5000]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
    zeros = "0" * 6000
    assert pii.exact_spans(f"at {zeros}10.0.0.1 now")[0] == (3, 1, 3 + 6000 + 8)
    log = "\n".join(f"10.0.{i % 256}.7 +1 555 010 {i % 10000:04d} a{i}@example.org" for i in range(20_000))
    assert len(pii.candidates(log, pii.exact_spans(log))) >= 60_000


def test_only_letters_have_a_language(spark):
    docs = documents(spark, ["der hund und die katze", "the dog and the cat", "½ ² ①", "12 %", None])
    docs = docs.selectExpr("doc_id", "text", "if(doc_id = 0, 'de', if(doc_id = 1, 'en', null)) as lang")
    got = {r.doc_id: r.lang_pred for r in learn_and_identify(docs, F.lit(True)).collect()}
    assert got == {0: "de", 1: "en", 2: "und", 3: "und", 4: "und"}


def test_met_keys_passes_on_every_shared_key():
    draw = np.random.default_rng(5)
    entries = np.stack([draw.integers(0, 600, 900), draw.integers(0, 40, 900)], axis=1).astype(np.uint64)
    keys = line_dedup.MetKeys()
    found = np.concatenate([keys.add(part) for part in np.split(entries, [0, 1, 300, 310, 900])]).tolist()
    lines = lambda rows: {key: {line for k, line in rows if k >> 1 == key} for key in {k >> 1 for k, _ in rows}}
    assert lines(found) == {key: some for key, some in lines(entries.tolist()).items() if len(some) > 1}
    own = lambda rows: {(k >> 1, line) for k, line in rows if k & 1}
    shared = lines(found)
    assert own(found) == {(key, line) for key, line in own(entries.tolist()) if key in shared}


def test_a_key_copied_within_one_source_is_an_example(spark):
    # Both keys are made up for the test.
    example, live = "glpat-" + "ExampleKey0" * 2, "glpat-" + "OnlyHere999" * 2
    rows = [(i, f"use {example}", "wiki") for i in range(12)] + [(90, f"mine: {live} {live}", "wiki"), (91, None, None)]
    found = {r.doc_id: r for r in secret_scans.find(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert (found[3].n_copied, found[3].n_live, found[3].spans) == (1, 0, "")
    assert (found[90].n_copied, found[90].n_live, found[90].spans) == (0, 2, "key:6:34,key:35:63")


def test_thousands_of_hashes_in_one_text(spark):
    text = " ".join(f"{i:032x}" for i in range(20_000))
    row = secret_scans.find(spark.createDataFrame([(1, text, "log")], "doc_id long, text string, source string")).first()
    assert row.n_hex == 20_000 and row.base == ",".join(f"hex:{33 * i}:{33 * i + 32}" for i in range(20_000))


def test_encoder_remembers_a_bounded_number_of_words():
    """Made-up words; the frequent one is still known at the end, and ids stay those of the library."""
    encoder, library = bpe.encoder(queries.vocabulary()), Tokenizer.from_str(queries.vocabulary())
    letters = str.maketrans("0123456789", "etaoinshrd")
    for start in range(0, 250_000, 10_000):
        encoder.encode("frequent " + " ".join(str(i).translate(letters) for i in range(start, start + 10_000)))
    assert len(encoder.known) + len(encoder.before) <= 170_000
    assert "frequent" in encoder.known or "frequent" in encoder.before
    text = " ".join(str(i * 7919).translate(letters) for i in range(2000))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoded_documents_keep_their_rows(spark):
    texts = [None, "", "One river, two stones"] * 150
    rows = bpe.encode_and_decode(documents(spark, texts).coalesce(1), queries.vocabulary()).collect()
    library = Tokenizer.from_str(queries.vocabulary())
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids) == (len(want), want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    assert len(rows) == len(texts)
