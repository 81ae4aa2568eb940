"""Jobs over a folder of corpus tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    chat, classifier, credentials, decontaminate, lexical, mixing, near_documents, near_lines, phrases, repeated_passages, topk,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each participant, with training masks."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in each document."""
    return credentials.secret_report(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a fifth of the ids is held out of the fit, for measuring accuracy."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = classifier.fit(documents, _table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), classifier.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = topk.quantise(_table(spark, folder, "embeddings"))
    found = topk.search(vectors, F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document repeats, and where."""
    found = decontaminate.leaks(_table(spark, folder, "benchmark"), F.col("text"))
    leaks = _table(spark, folder, "documents").select("doc_id", found.alias("leaks"))
    return leaks.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), F.array_distinct("leaks.item_id").alias("item_ids"), "leaks")


#: Weights of the corpus tree (form, language, source): English counts most, short form more than long.
CORPUS_WEIGHTS = {"long": 1.0, "short": 2.0, "long/en": 3.0, "short/en": 3.0}


def mix_corpus(documents: DataFrame) -> DataFrame:
    """Half of the documents' tokens, mixed to the weights above."""
    levels = {"form": F.when(F.length("text") >= 5000, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(documents, levels, CORPUS_WEIGHTS)


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mix_corpus(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by at least 80 percent."""
    groups = near_documents.group_documents(_table(spark, folder, "documents"), size=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, exactly or nearly."""
    return near_lines.drop_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are cut out, as counts and a digest."""
    cut = repeated_passages.drop_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that hold together most, for each language."""
    return phrases.collocations(_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by their words."""
    return lexical.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
