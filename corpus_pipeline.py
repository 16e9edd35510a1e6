"""From raw documents to packed training sequences: identify, deduplicate, mix and pack.

Every stage takes (spark, docs, folder) and works on all documents that the stage before
it kept; its result is written as Parquet and read again as the next stage's ``docs``. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import language_id, mixing, packing, passages, simhash
from sensorflow.llm.queries import table, tokenizer
from sensorflow.session import job_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in which no language has a third of the words.

    The languages are learned from the labels of ``docs`` themselves.
    """
    return language_id.accepted(docs, *language_id.learn(docs), share=1 / 3)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document, by doc_id, of each group of SimHash near-duplicates.

    A repeated row stays once, and of different texts with one doc_id the one whose hash is the
    smallest; rows without a doc_id are dropped.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, radius=3)
    text = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    one = docs.groupBy("doc_id").agg(F.min(text).alias("_text")).join(groups.where("doc_id = component_id"), "doc_id", "left_semi")
    one = one.withColumnRenamed("doc_id", "_doc")
    return docs.join(one, (F.col("doc_id") == F.col("_doc")) & (text == F.col("_text")), "left_semi").dropDuplicates(["doc_id"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of fifty words or more that an earlier document holds already."""
    return passages.without_copies(docs, passages.repeated(docs, min_words=50, similarity=0.8))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    A document that the mix uses up to once appears once, and one used beyond that, twice.
    """
    taken = mixing.mix(docs).select("doc_id", "taken", "size").groupBy("doc_id").agg(F.max(F.ceil(F.try_divide("taken", "size"))).alias("_copies"))
    used = docs.join(taken, "doc_id").where("_copies > 0")
    return used.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token pieces of all documents into sequences of 2048."""
    return packing.packed(docs, tokenizer("word_bpe_49k"), length=2048, end=0)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``.

    Each stage's result is written under the shared folder that ``spark.checkpoint.dir`` names.
    """
    docs, scratch = table(spark, folder, "documents"), job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(scratch, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
