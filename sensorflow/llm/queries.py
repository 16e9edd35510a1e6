"""Jobs over the tables in a folder: each takes (spark, folder) and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.inputs import table_path
from . import (
    code_search,
    language_id,
    language_model,
    lexical_search,
    mixing,
    online_packing,
    packing,
    passages,
    sharding,
    simhash,
    toxicity,
    vantage_trees,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return vantage_trees.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10, factor=1.0)


def nearest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by Hamming distance of their sign bits."""
    codes = code_search.sign_codes(table(spark, folder, "embeddings"))
    return code_search.nearest_codes(codes, codes.where("vec_id % 100 = 0"), k=10)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes of each document."""
    mixed = mixing.mix(table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a reproducible shuffle into 24 shards of equal row counts."""
    dealt = sharding.shard(table(spark, folder, "documents"), shards=24)
    return dealt.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that several documents share, exactly or nearly."""
    return passages.repeated(table(spark, folder, "documents"), min_words=50, similarity=0.8)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.learn(docs, labels.where(~in_fold(4, 2)))
    return toxicity.score(docs, *model).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document, learned from six sevenths of them."""
    docs = table(spark, folder, "documents").withColumn("learn", ~in_fold(7, 2))
    return language_model.score(docs).select(
        "doc_id", in_fold(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of each document, learned from two thirds of them."""
    docs = table(spark, folder, "documents")
    model = language_id.learn(docs.where(~in_fold(3, 1)))
    return language_id.identify(docs, *model).select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score")


def tokenizer(name: str) -> str:
    """Definition of a tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of 2048, with checksums of their ids."""
    return packing.packed(table(spark, folder, "documents"), tokenizer("word_bpe_49k"), length=2048, end=0)


def online_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, packed as they come into sequences of 1024, with checksums of their ids."""
    return online_packing.pack_online(table(spark, folder, "documents"), tokenizer("byte_bpe_50k"), length=1024, end=0)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)
