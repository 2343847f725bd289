"""The labelled sample against a plain ranking of all rows."""

from pyspark.sql import functions as F

from airtrack.llm.samples import labelled_sample


def test_sample_holds_the_lowest_hashes_of_each_label(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("kind"))
    got = {(r["text"], r["label"]) for r in labelled_sample(docs, labels, "kind", 500, 1000).collect()}
    rows = labels.withColumn("hash", F.xxhash64("doc_id")).collect()
    want = set()
    for kind in (0, 1):
        ranked = sorted((r["hash"], r["doc_id"]) for r in rows if r["kind"] == kind)
        want |= {(str(doc_id), kind) for _, doc_id in ranked[:500]}
    assert got == want
