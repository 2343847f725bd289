"""The operators applied to the stored tables, each with the settings used in production.

Every function takes the session and the folder of tables, reads whole tables and returns one row per document,
page or match.  ``spark.checkpoint.dir`` must name a folder that all executors share.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrack.llm import (
    byte_pairs, exact_dedup, language_id, license_scan, license_templates, mixing, quality_rules, repeated_text,
    samples, simhash, toxicity, vector_search, warc,
)
from airtrack.sources.tables import read_table

# Bounds of the samples that the classifiers are fitted on.
PER_CLASS = 3000
LANGUAGE_PER_CLASS = 400
SAMPLE_BYTES = 1 << 16

ARCHIVE_DATE = "2024-01-01T00:00:00Z"


def tokenizer_file(folder: str | None = None) -> str:
    """The rank file of the tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Learn from the labelled documents that aren't held out."""
    labels = read_table(spark, tables_dir, "labels").where(samples.id_remainder("doc_id", 5) != 0)
    return toxicity.learn_toxicity(samples.labelled_sample(docs, labels, "toxic", PER_CLASS, SAMPLE_BYTES))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with a fifth of the ids held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity_model(spark, tables_dir, docs)
    return docs.select(
        "doc_id", _held_out(5, 0), toxicity.toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to dictionary-compressed web archives and list the records read back."""
    folder = f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder, ARCHIVE_DATE)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give the digests of both."""
    docs = read_table(spark, tables_dir, "documents")
    both = docs.select("doc_id", byte_pairs.round_trip(F.col("text"), tokenizer_file()).alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, with a quarter of the ids held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    known = docs.where(samples.id_remainder("doc_id", 4) != 2).select("doc_id", "lang")
    model = language_id.learn_languages(
        samples.labelled_sample(docs, known, "lang", LANGUAGE_PER_CLASS, SAMPLE_BYTES)
    )
    found = docs.select("doc_id", _held_out(4, 2), language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies of which, and the one of each group that stays."""
    found = exact_dedup.exact_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture by source weight takes."""
    found = mixing.mixture(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with a fifth of the ids held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(samples.id_remainder("doc_id", 5) != 0)
    model = quality_rules.learn_quality(samples.labelled_sample(docs, labels, "quality", PER_CLASS, SAMPLE_BYTES))
    counted = docs.select("doc_id", _held_out(5, 0), quality_rules.statistics(F.col("text")).alias("stats"))
    return counted.select("doc_id", "held_out", quality_rules.rule_score("stats", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur elsewhere."""
    found = repeated_text.without_repeats(read_table(spark, tables_dir, "documents"), min_bytes=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("_id") % 100 == 0, k=10)


def _held_out(modulus: int, remainder: int):
    return F.coalesce(samples.id_remainder("doc_id", modulus) == remainder, F.lit(False)).alias("held_out")


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License wording of every document: short mentions by name and whole notices by template.

    ``score`` is the share of the document's words that stand in license wording.
    """
    mentions = [(label, phrase) for phrase, label in license_templates.MENTIONS.items()]
    docs = read_table(spark, tables_dir, "documents")
    notices = license_scan.license_notices(F.col("text"), [*mentions, *license_templates.TEMPLATES])
    found = docs.select("doc_id", notices.alias("found")).select("doc_id", "found.*")
    named = found.withColumn("_base", F.filter("notices", lambda n: n.template < len(mentions)))
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(F.col(c).label)), ",")
    return named.select(
        "doc_id", "n_words",
        F.size("_base").cast("long").alias("n_base"),
        F.array_min(F.col("_base").first_word).alias("first_word"),
        F.array_max(F.col("_base").first_word).alias("last_word"),
        labels("_base").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.try_divide("covered_words", "n_words"), F.lit(0.0)).alias("score"),
    )
