"""Stages of corpus preparation: each takes documents and returns those that stay, as they stay.

Every stage takes (spark, docs, tables) and decides by one of the operators of
this subpackage.  All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.llm import decontamination, language_id, ngram_join, packing, substring_dedup
from citysift.llm.storage import stored, use_text_batches

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Least mean probability of a document's language; labelled good documents, down to single words, have more than 0.5.
LEAST_SCORE = 0.45


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops null texts, texts without a letter, and texts in which no known language prevails.

    Where the labels do not tell languages apart, all texts with a letter stay.
    """
    use_text_batches(spark)
    model = language_id.train(docs.where(~language_id.held_out(0)))
    if not model.weights.any():
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = language_id.predict_language(docs, model)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SCORE)).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near copies, that with the least doc_id.

    Documents are told apart by doc_id and text, so a repeated or missing doc_id
    neither saves a copy nor takes another text with it.
    """
    use_text_batches(spark)
    linked = ngram_join.link_similar(docs).where("n_links > 0")
    texts = stored(linked.groupBy("class_hash", "doc_id", "text_hash").agg(F.count("*").alias("times")), "copies")
    first = texts.groupBy("class_hash").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    kept = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash"))
    marked = texts.join(first, "class_hash").select(F.col("doc_id").alias("_id"), "text_hash", "times", kept.alias("kept"))
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("text_hash"))
    others = hashed.join(marked.where("not kept or times > 1"), same, "left_anti")
    repeated = hashed.join(marked.where("kept and times > 1"), same, "left_semi").dropDuplicates(["doc_id", "_hash"])
    return others.unionByName(repeated).select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has; documents left without words go."""
    use_text_batches(spark)
    cut = substring_dedup.remove_repeats(docs, join_all=False)
    return _documents(cut.where("n_removed < n_words or n_words = 0"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts passages of benchmark items, and drops documents that mostly consist of them."""
    use_text_batches(spark)
    return _documents(decontamination.remove_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens, token ids included."""
    use_text_batches(spark)
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
