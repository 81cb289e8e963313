"""Corpus preparation in five steps, from raw documents to packed training sequences.

Every stage takes (spark, docs, tables) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citysift.llm import stages
from citysift.llm.storage import stored

STAGES = [
    ("language ID", stages.keep_known_languages),
    ("n-gram Jaccard join", stages.drop_near_copies),
    ("substring dedup", stages.drop_repeated_passages),
    ("benchmark decontamination", stages.drop_benchmark_passages),
    ("packing", stages.pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables), "corpus")
    return docs
