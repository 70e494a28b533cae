"""Ready-made jobs of the training-data operators over a folder of tables, ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    bpe, exact_dedup, hard_negatives, jaccard_join, language_id, lattice_lm, lexical_search, mixing, quality_rules, sharding,
    token_table, toxicity, vector_search,
)
from riskloom.llm.text import words
from riskloom.llm.vectors import whole
from riskloom.session import materialize, new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def risk_controlled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    measured = quality_rules.with_measures(_table(spark, data_dir, "documents"), keep=["doc_id", "lang"])
    measured = materialize(measured, "quality_measures")        # numbers only; read to learn and to judge
    cutoffs = quality_rules.learn_cutoffs(measured, _table(spark, data_dir, "labels"))
    return quality_rules.judge(measured, cutoffs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document along a Hilbert curve through source, language and length."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
    placed = sharding.hilbert_shards(docs, ["source", "lang", "size"], ["doc_id", "text_crc32"])
    return placed.select("row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve_index")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", F.size(words(F.col("text"))).alias("n"))
    mixed = mixing.mix_sources(docs, F.col("n"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "first_shard")


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    codec = bpe.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    both = bpe.encode_texts(docs, codec, decode=True)
    return both.select("doc_id", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_planes(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids as read back from the token table written of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    path = new_run_dir(spark, "token_table")
    token_table.write_tokens(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    read = token_table.read_tokens(spark, path)
    return read.select(F.col("key").alias("doc_id"), "start", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
                       F.crc32("token_ids").alias("ids_crc32"))


def _remainder(n: int) -> Column:
    """crc32 of the document number as text, modulo ``n``: decides what is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def output_code_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(_remainder(4) != 2))
    told = language_id.identify(docs, model, keep=["doc_id"])
    return told.withColumn("doc_id", F.col("row.doc_id")).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings without missing or infinite components, in whole 256ths."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return _table(spark, data_dir, "embeddings").where(whole(F.col("embedding"))).select("vec_id", "label", scaled.alias("vector"))


def threshold_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth vector."""
    vectors = _vectors(spark, data_dir)
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors)


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector. Every seventh label is moved on by one, as noise to mine against."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(_vectors(spark, data_dir).withColumn("label", label), F.col("vec_id") % 50 == 0)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row stays of every group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    found = lexical_search.search(_table(spark, data_dir, "benchmark"), _table(spark, data_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic passages of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(_remainder(4) != 2)
    model = toxicity.fit(docs, labels)
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"]).withColumn("doc_id", F.col("row.doc_id"))
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def lattice_likelihood(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 likelihood of every document, learned from nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = lattice_lm.fit(docs, vocabulary, _remainder(10) != 0)
    scored = lattice_lm.likelihood(docs, model, keep=["doc_id"]).withColumn("doc_id", F.col("row.doc_id"))
    return scored.select("doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's shingle set and its group of near duplicates."""
    found = jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
