"""From raw documents to training tokens: drop toxic texts and copies, mix the sources, tokenise.

Each stage takes (spark, docs, folder of tables) and returns a table that is written and read again before the
next stage, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrack.llm import byte_pairs, exact_dedup, mixing, queries, simhash, toxicity
from airtrack.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = queries.toxicity_model(spark, tables_dir, docs)
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints chains of two or fewer differing bits connect."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mixture by source weight takes them; repeated rows are repetitions.

    Null sources are a source of their own, and null or empty texts have no words to take.
    """
    # The mixture names columns of its own, so the document's columns wait in one that it doesn't know.
    whole = docs.select("doc_id", "text", "source", F.struct("*").alias("_document"))
    mixed = mixing.mixture(whole).withColumn("_turn", F.explode(F.expr("array_repeat(0, repeats)")))
    return mixed.select("_document.*")


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again; a null text counts as empty."""
    both = docs.select("doc_id", "source", "text", byte_pairs.round_trip(F.col("text"), queries.tokenizer_file()).alias("both"))
    same = F.col("both.decoded") == F.coalesce("text", F.lit(""))
    return both.select("doc_id", "source", "both.ids", F.size("both.ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what lies between them is kept under the shared checkpoint folder."""
    folder = f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
