"""The stages from raw documents to tokens, over odd rows.  All texts are made up for the tests."""

import uuid

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, size string, row_key int, repeats int, score string, n_tokens int"
CLEAN = " ".join(f"word{i}" for i in range(60))


def _documents():
    texts = [
        None, "", " ", "a", CLEAN, CLEAN, CLEAN + " more", "é" * 50, "long " * 60_000, "12345 \x00\n",
        *[f"plain talk number {i} about {i * i} things" for i in range(30)],
        *[f"vile filth {i} and {i * 7} insults" for i in range(10)],
    ]
    rows = [(i, text, [None, "web", "books", ""][i % 4], "own", i, -i, "own", 0) for i, text in enumerate(texts)]
    return rows + [rows[4]]  # a whole row repeats


@pytest.fixture
def tables(spark, scratch):
    folder = f"{scratch}/pipeline-{uuid.uuid4().hex}"
    spark.createDataFrame(_documents(), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("vile" in (text or ""))) for i, text, *_ in _documents()[:-1]]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_keeps_the_columns_and_the_rows_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = {tuple(r) for r in docs.collect()}
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, tables)
        assert found.schema.simpleString() == docs.schema.simpleString()
        after[name] = [tuple(r) for r in found.collect()]
        assert set(after[name]) <= before
    texts = lambda name: [row[1] for row in after[name]]
    assert not any("vile" in (text or "") for text in texts("toxicity"))
    assert sum("plain" in (text or "") for text in texts("toxicity")) == 30
    assert texts("exact dedup").count(CLEAN) == 1 and len([t for t in texts("exact dedup") if not t]) == 1
    assert len(texts("near dedup")) < len(before)
    assert set(texts("mixing")) >= {"long " * 60_000}


def test_tokens_decode_to_the_text_again(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect()
    assert len(found) == len(_documents())
    assert all(r.round_trip and r.n_tokens == len(r.ids) for r in found)


def test_the_whole_pipeline_runs_and_an_empty_table_stays_empty(spark, tables, scratch):
    found = corpus_pipeline.run(spark, tables)
    assert found.columns == ["doc_id", "source", "ids", "n_tokens", "round_trip"] and found.count() > 30
    folder = f"{scratch}/pipeline-{uuid.uuid4().hex}"
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
