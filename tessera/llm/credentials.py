"""Secret scan: fixed credential patterns, and values in credential context judged by what they would cost to guess.

The guess cost of a value is the cheapest way to write it as a chain of known words, dates, repeats, keyboard walks and
brute-force characters (dynamic programming over its positions).  A value that a sentence or a setting presents as a
password and that is expensive to guess is reported as kind ``guess``; placeholders such as "password1" are not.
"""

from __future__ import annotations

import re
from math import inf, log10

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")
_ANY_CASE = re.IGNORECASE | re.ASCII
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _ANY_CASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Wider contexts: more names for a credential, and values given in a sentence.
CONTEXT = re.compile(
    r"""\b(?:password|passwd|passphrase|passcode|pwd|secret|token|credentials?|api[_ -]?key|private[_ -]?key)["']?"""
    r"""(?:\s*(?::|=|->)\s*|\s+(?:is|was)\s+)["'`]?([^\s"'`,;<>]{6,})""",
    _ANY_CASE,
)
#: Texts without any of these hold nothing to find; the test runs over whole Arrow columns.
POSSIBLE = r"(?i:passw|passphrase|passcode|pwd|secret|token|credential|api[_ -]?key|private[_ -]?key)|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"

#: Words that guessing tools try first, most common first.
WORDS = (
    "password", "admin", "welcome", "letmein", "login", "master", "secret", "changeme", "default", "example", "monkey",
    "dragon", "sunshine", "princess", "football", "baseball", "superman", "batman", "iloveyou", "shadow", "trustno",
    "access", "hello", "freedom", "whatever", "ninja", "summer", "winter", "spring", "autumn", "test", "user", "guest",
    "root", "pass", "word", "temp", "demo", "your", "here", "token", "none", "null", "true", "false", "value", "string",
)
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


def guess_cost(value: str, words: tuple[str, ...] = WORDS) -> float:
    """Decimal logarithm of the guesses needed for ``value`` by its cheapest segmentation."""
    plain, n = value.lower(), len(value)
    rank = {w: k + 2 for k, w in enumerate(words)}
    longest = max(map(len, words), default=0)
    cost = [0.0] + [inf] * n
    for i in range(n):
        here = cost[i]
        cost[i + 1] = min(cost[i + 1], here + 1)
        for j in range(i + 3, min(n, i + longest) + 1):
            if plain[i:j] in rank:
                capitals = sum(c.isupper() for c in value[i:j])
                cost[j] = min(cost[j], here + log10(rank[plain[i:j]]) + 0.3 * min(capitals, 3))
        for found in (DATE.match(plain, i),):
            if found:
                cost[found.end()] = min(cost[found.end()], here + (2 if found.end() - i == 4 else 4.5))
        for unit in (1, 2, 3, 4):
            j = i + unit
            while plain[j : j + unit] == plain[i : i + unit] and j + unit <= n:
                j += unit
                cost[j] = min(cost[j], here + unit + log10((j - i) // unit))
        for row in ROWS:
            at = row.find(plain[i])
            for step in (1, -1) if at >= 0 else ():
                j = 1
                while i + j < n and 0 <= at + step * j < len(row) and plain[i + j] == row[at + step * j]:
                    j += 1
                    if j >= 3:
                        cost[i + j] = min(cost[i + j], here + 1.7 + log10(j))
    return cost[n]


def find_spans(text: str, least_cost: float = 8.0) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, guess cost) by start, then by the order of KINDS; positions count code points."""
    spans = [("assign", *m.span(), guess_cost(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span(), None) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span(), None) for m in HEX.finditer(text) if len(m[0]) >= 24]
    base = sorted((s, e) for _, s, e, _ in spans)
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        if not any(s < end and start < e for s, e in base):
            cost = guess_cost(m[1])
            if cost >= least_cost and any(c.isdigit() for c in m[1]):
                spans.append(("guess", start, end, cost))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(text: Column, least_cost: float = 8.0) -> Column:
    """Array of (kind, start, end, guesses) found in a text column; null and empty texts give an empty array."""
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("guesses", pa.float64())]))

    @F.arrow_udf("array<struct<kind string, start int, end int, guesses double>>")
    def scan(texts: pa.Array) -> pa.Array:
        likely = pc.match_substring_regex(texts, POSSIBLE).fill_null(False)
        found = iter([find_spans(t, least_cost) for t in texts.filter(likely).to_pylist()])
        names = ("kind", "start", "end", "guesses")
        return pa.array([[dict(zip(names, s)) for s in next(found)] if some else [] for some in likely.to_pylist()], shape)

    return scan(text)


def span_digest(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: counts of the fixed kinds, their digest, all spans as text, and the spans themselves."""
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(span_digest(base), 256).alias("base_sha256"),
        span_digest(F.col("found")).alias("spans"),
        count("guess").alias("n_guess"),
        "found",
    )
