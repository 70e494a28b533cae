"""Pipeline stages: each takes (spark, docs, data_dir) and returns the documents that go on, with their columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, jaccard_join, language_id, mixing, quality_rules
from riskloom.llm.text import words
from riskloom.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs learned from the table ``labels``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    # Written with the documents: texts are measured once, and learning reads only the numbers.
    measured = materialize(quality_rules.with_measures(docs), "quality_measures")
    cutoffs = quality_rules.learn_cutoffs(measured, labels)
    return quality_rules.judge(measured, cutoffs).where("kept").select("row.*")


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is told without doubt; all that hold a letter if none names its language."""
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = language_id.identify(docs, model)
    return told.where("lang_pred <> 'und' and not ambiguous").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of the smallest number from each group of near duplicates, and all without a number.

    Different texts under one number are documents of their own; rows that repeat number and text are one.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("number"))
    again = rows.where("number is not null").groupBy("number").count().where("count > 1").select("number")
    again = materialize(again, "repeated_numbers")
    if not again.isEmpty():
        # Made from number and text, above all usual numbers: documents with a number of their own go first.
        made = F.xxhash64("row.doc_id", "row.text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
        several = rows.join(again, "number", "left_semi").select("row", made.alias("number")).dropDuplicates(["number"])
        rows = materialize(rows.join(again, "number", "left_anti").unionByName(several), "numbered_documents")
    groups = jaccard_join.near_duplicates(rows.select("number", "row.text"), id_col="number")
    copies = materialize(groups.where("id <> component_id").select(F.col("id").alias("number")).distinct(), "copies")
    return rows.join(copies, "number", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents as often as the source mix takes them: a part of a document counts from a half on."""
    # With the text in the key, documents without a number also stand in random order.
    mixed = mixing.mix_sources(docs, F.size(words(F.col("text"))), key_cols=["doc_id", "text"])
    taken = mixed.select("row", F.round(F.try_divide("taken", "size")).cast("int").alias("times")).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents with their texts as packed token ids."""
    codec = bpe.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode_texts(docs, codec)
