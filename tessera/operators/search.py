"""Fuzzy trigram search over entity names and descriptions.

Trigrams of a text: lower-case it, split it into runs of letters and digits,
pad each run with two spaces before and one after, and take the set of
3-character substrings.  Similarity is shared over union trigram count, as a
32-bit float; a text qualifies at or above the threshold, and scores are the
similarity times a weight (2.0 for names, 1.5 for descriptions).

The bulk search is an exact set-similarity join: every record's trigrams are
ordered from rarest to most common, and two records can reach Jaccard
similarity t only if they share a trigram within both of their first
``n - ceil(t * n) + 1`` trigrams.  Joining on those prefixes gives every
candidate pair without emitting all pairs of a common trigram; candidates
are then verified on their full trigram sets.  Texts with equal trigrams are
joined once, and a query that has its answers among close texts is not
compared with remote ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.ranking import positional_rank, top_k
from tessera.session import cut_lineage

# The match test also applies a fixed similarity floor, so the effective threshold is max(floor, threshold).
SIMILARITY_FLOOR = 0.3
NAME_WEIGHT = 2.0
DESCRIPTION_WEIGHT = 1.5
#: Similarities at which the bulk search looks for close texts before it goes on to the threshold.
CLOSE = (0.75, 0.5)
WORD = "[\\p{L}\\p{N}]+"


def trigrams(text: Column) -> Column:
    """Distinct padded trigrams of ``text`` (empty for null or word-less text)."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0)
    grams = F.transform(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(1), F.length(w) + 1),
            lambda i: F.substring(F.concat(F.lit("  "), w, F.lit(" ")), i, 3),
        ),
    )
    return F.array_distinct(F.flatten(grams))


def similarity(a: Column, b: Column) -> Column:
    """Shared over union trigram count as a 32-bit float (0 when both are empty)."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(a, b)) / union).cast("float")


def label_texts(labels: DataFrame) -> DataFrame:
    """(id, weight, grams) for every non-null name and description."""
    names = labels.where(F.col("name").isNotNull()).select("id", F.lit(NAME_WEIGHT).alias("weight"), trigrams(F.col("name")).alias("grams"))
    descs = labels.where(F.col("description").isNotNull()).select("id", F.lit(DESCRIPTION_WEIGHT).alias("weight"), trigrams(F.col("description")).alias("grams"))
    return names.unionByName(descs)


def search_entities(labels: DataFrame, query: str, threshold: float = 0.3) -> DataFrame:
    """Entities with a name or description similar to ``query``: best score, ranked (score desc, id)."""
    threshold = max(threshold, SIMILARITY_FLOOR)
    q = trigrams(F.lit(query))
    texts = label_texts(labels)
    sim = similarity(F.col("grams"), q)
    hits = texts.where(sim >= F.lit(threshold).cast("float")).select("id", (sim.cast("double") * F.col("weight")).alias("score"))
    best = hits.groupBy("id").agg(F.max("score").alias("score"))
    return positional_rank(best, [F.desc("score"), F.asc("id")])


def _prefixed(records: DataFrame, key: str, order: DataFrame, threshold: float) -> DataFrame:
    """Explode each record's trigrams with their rarity order and keep its filtering prefix."""
    t = threshold - 1e-9
    ex = records.select(key, "grams", F.size("grams").alias("n"), F.explode("grams").alias("g"))
    ex = ex.join(order, "g")
    w = Window.partitionBy(key).orderBy("freq", "g")
    ex = ex.withColumn("pos", F.row_number().over(w))
    prefix = F.col("n") - F.ceil(F.lit(t) * F.col("n")) + 1
    return ex.where(F.col("pos") <= prefix).select(key, "n", "g")


def distinct_texts(labels: DataFrame, k: int) -> DataFrame:
    """(grams, weight, ids): each set of trigrams once for each weight, with the ``k`` smallest ids that bear it."""
    texts = label_texts(labels).where(F.size("grams") > 0).withColumn("grams", F.array_sort("grams")).distinct()
    first = top_k(texts, ["grams", "weight"], [F.asc("id")], k, ["id"])
    return first.groupBy("grams", "weight").agg(F.collect_list("id").alias("ids"))


def _similar(texts: DataFrame, qs: DataFrame, threshold: float) -> DataFrame:
    """(query, ids, score) of every query and text whose similarity reaches ``threshold``."""
    freq = texts.select(F.explode("grams").alias("g")).unionByName(qs.select(F.explode("grams").alias("g"))).groupBy("g").agg(
        F.count(F.lit(1)).alias("freq")
    )
    tp = _prefixed(texts.select("tid", "grams"), "tid", freq, threshold)
    qp = _prefixed(qs, "query", freq, threshold)
    cand = qp.withColumnRenamed("n", "qn").join(tp.withColumnRenamed("n", "tn"), "g").where(
        (F.col("tn") >= F.lit(threshold - 1e-9) * F.col("qn")) & (F.col("qn") >= F.lit(threshold - 1e-9) * F.col("tn"))
    ).select("query", "tid").distinct()
    scored = cand.join(qs.withColumnRenamed("grams", "qg"), "query").join(texts, "tid")
    sim = similarity(F.col("qg"), F.col("grams"))
    return scored.where(sim >= F.lit(threshold).cast("float")).select("query", "ids", (sim.cast("double") * F.col("weight")).alias("score"))


def search_entities_bulk(labels: DataFrame, queries: DataFrame, k: int = 5, threshold: float = 0.3) -> DataFrame:
    """Top ``k`` entities per query (score desc, id) for a table of queries (column ``query``).

    Texts with the same trigrams and weight score alike, so they are compared once, for the ``k`` smallest ids that bear
    them.  Close texts are looked for first.  A query that finds ``k`` entities scoring more than any text below that
    similarity could is answered; only the others go on to ``threshold``.
    """
    threshold = max(threshold, SIMILARITY_FLOOR)
    texts = cut_lineage(distinct_texts(labels, k).withColumn("tid", F.monotonically_increasing_id()))
    qs = cut_lineage(queries.select("query").distinct().select("query", trigrams(F.col("query")).alias("grams")).where(F.size("grams") > 0))

    answers = []
    for level in [t for t in CLOSE if t > threshold] + [threshold]:
        hits = _similar(texts, qs, level).select("query", F.explode("ids").alias("id"), "score")
        best = hits.groupBy("query", "id").agg(F.max("score").alias("score"))
        found = top_k(best, ["query"], [F.desc("score"), F.asc("id")], k, ["id"])
        if level > threshold:
            found = cut_lineage(found)
            answered = found.where((F.col("rank") == k) & (F.col("score") >= max(NAME_WEIGHT, DESCRIPTION_WEIGHT) * level)).select("query")
            found, qs = found.join(answered, "query", "left_semi"), qs.join(answered, "query", "left_anti")
        answers.append(found)
    return reduce(DataFrame.unionByName, answers).withColumn("rank", F.col("rank").cast("int"))


def name_words(labels: DataFrame) -> DataFrame:
    """Distinct lower-case words (runs of letters) of all names, as a ``query`` column."""
    return labels.where(F.col("name").isNotNull()).select(
        F.explode(F.regexp_extract_all(F.lower("name"), F.lit("\\p{L}+"), 0)).alias("query")
    ).distinct()
