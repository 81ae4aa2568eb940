"""Training-corpus pipeline: from raw documents to a deduplicated, clean and weighted mix.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import classifier, decontaminate, near_documents, near_lines
from tessera.llm.jobs import mix_corpus
from tessera.llm.linking import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; texts without words have nothing to judge and go."""
    model = classifier.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]") & (classifier.quality_score(model, F.col("text")) >= 0.3))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier document or line already has; those left without words go."""
    edited = near_lines.drop_repeated_lines(docs)
    left = edited.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose 5-word shingles overlap by 80 percent."""
    return near_documents.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return docs.where(F.size(decontaminate.leaks(spark.read.parquet(f"{folder}/benchmark.parquet"), F.col("text"))) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Half of what is left, by tokens, mixed to the target weights; ``epoch`` counts a document's passes."""
    return mix_corpus(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written once and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
