"""Fingerprints, collocations and lexical search against brute force; all texts here are made up for the test."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import lexical, phrases, piecewise

DOCUMENTS = "doc_id long, text string, lang string, key string, size int"


def documents(spark, rows):
    return spark.createDataFrame([(d, text, lang, "x", 1) for d, text, lang in rows], DOCUMENTS)


def prose(seed: int, n: int, vocabulary: int = 60) -> str:
    draw = random.Random(seed)
    return "".join(f"W{int(draw.random() ** 2 * vocabulary)}{draw.choice([' ', ' ', ' ', chr(9), '. ', ', '])}" for _ in range(n))


def test_equal_texts_have_equal_fingerprints_and_edits_keep_most_signs():
    texts = [prose(k, n, 10**6) for k, n in enumerate((3, 40, 400, 4000))] + ["la " * 5000, "", None]
    alone = [piecewise.fingerprints(pa.array([t], pa.string()))[0] for t in texts]
    assert piecewise.fingerprints(pa.array(texts)) == alone and alone[-1] == alone[-2]
    assert all(len(f) < 500 for f in alone)


def test_likeness_of_edited_and_other_texts(spark):
    a, b = prose(1, 900, 10**6), prose(2, 900, 10**6)
    pairs = [(a, a), (a, a[:3000] + "edited" + a[3000:]), (a, a[: len(a) // 2] + b[: len(a) // 2]), (a, b), (a, ""), ("", None), (a, a[:200])]
    rows = spark.createDataFrame([(k, *p) for k, p in enumerate(pairs)], "k int, a string, b string")
    found = rows.select("k", piecewise.likeness(piecewise.fingerprint("a"), piecewise.fingerprint("b")).alias("near")).orderBy("k").collect()
    same, edited, half, other, empty, both_empty, short = (r.near for r in found)
    assert same == both_empty == 1.0 and edited > 0.9 and 0.3 < half < 0.7 and other < 0.1 and empty == short == 0.0


def collocations(rows, least: int, top: int) -> set:
    f, n, scores = Counter(), Counter(), {}
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for (lang, p), a in f.items():
        if len(p) > 1 and a >= least:
            scores[lang, p] = min((10**6 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
    covered = {(lang, q) for lang, p in scores if len(p) == 3 for q in (p[:2], p[1:]) if 2 * f[lang, p] >= f[lang, q]}
    found = set()
    for language in n:
        order = sorted((-s, -f[lang, p], " ".join(p).encode(), p, k) for (lang, p), (s, k) in scores.items() if lang == language and (lang, p) not in covered)
        for rank, (s, a, name, p, k) in enumerate(order[:top], 1):
            found.add((language, rank, name.decode(), -a, f[language, p[:k]], f[language, p[k:]], n[language], -s))
    return found


def test_collocations_match_brute_force(spark):
    rows = [(prose(k, 150), ["en", "de", None][k % 3]) for k in range(24)] + [("New York is New York, new york", "en")] * 6 + [("", "en"), (None, None), ("one", "fr")]
    table = documents(spark, [(k, text, lang) for k, (text, lang) in enumerate(rows)])
    got = {tuple(r) for r in phrases.collocations(table, top=40).collect()}
    assert got == collocations(rows, 10, 40) and any(r[2] == "new york" for r in got)
    assert phrases.collocations(table.limit(0)).count() == 0


def best_matches(rows, items, k: int) -> set:
    terms = lambda text: Counter(re.findall("[^\x00-/:-@[-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    held = [(d, terms(text)) for d, text in rows if terms(text)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = set()
    for item, text in items:
        scores = []
        for d, c in held:
            m = 75 + 25 * sum(c.values()) * n // total
            gains = (times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, times in terms(text).items() if t in c)
            scores.append((-sum(gains), d))
        found |= {(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)}
    return found


def test_search_matches_brute_force(spark):
    rows = [(d, prose(d, 5 + 3 * (d % 50), 400)) for d in range(300)] + [(d, prose(7, 90, 400)) for d in range(300, 340)] + [(400, ""), (401, None), (402, "-!-")]
    items = [(k, prose(1000 + k, 12, 400)) for k in range(9)] + [(20, prose(7, 90, 400)), (21, None), (22, "nowhere found")]
    table = documents(spark, [(d, text, "en") for d, text in rows] + [(None, rows[0][1], "en")])
    asked = spark.createDataFrame(items + items[:1] + [(None, "w1")], "item_id long, text string")
    got = {tuple(r) for r in lexical.search(table, asked, k=7).collect()}
    assert got == best_matches(rows, items, 7)
    assert lexical.search(table.limit(0), asked).count() == lexical.search(table, asked.where(F.lit(False))).count() == 0


def test_phrases_take_little_memory_however_long_the_batch_is():
    texts = pa.array(["one two three, four five six; " * 40] * 4000)
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), texts], ["lang", "text"])
    tracemalloc.start()
    try:
        words = sum(len(phrases.Phrases(*part).line()[1]) - 1 for part in phrases._batches([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 6 * 40 * 4000
    assert peak < 32 << 20
