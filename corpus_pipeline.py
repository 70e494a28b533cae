"""The training-corpus pipeline: quality rules, language, near duplicates, source mix, token ids.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes every stage's result
to the shared folder and gives it to the next one as its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import stages
from riskloom.session import materialize

STAGES = [
    ("quality_rules", stages.keep_good),
    ("language_id", stages.keep_identified),
    ("near_duplicates", stages.keep_one_of_each),
    ("source_mix", stages.mix),
    ("token_ids", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
