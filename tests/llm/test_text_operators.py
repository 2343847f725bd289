"""Operators on single texts: scores, languages, token ids, statistics.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from airtrack.llm import byte_pairs, language_id, quality_rules, samples, toxicity

ODD = [None, "", " ", "a", "é" * 3, "word " * 40_000, "same same", "same same", "\x00\n\t", "12345"]


def _table(spark, texts):
    # "score" clashes with the name of a result.
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def _labelled(seed, n=400):
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(300)]
    out = []
    for i in range(n):
        text = [draw.choice(words) for _ in range(draw.randrange(20, 60))]
        if i % 4 == 0:
            text[draw.randrange(len(text))] = "grumble"
        out.append((" ".join(text), int(i % 4 == 0)))
    return out


def test_toxicity_learns_marked_words_and_scores_odd_texts(spark):
    rows = _labelled(1)
    model = toxicity.fit_ftrl(pa.array([t for t, _ in rows]), np.array([y for _, y in rows]))
    held = _labelled(1, 500)[400:]
    found = toxicity.score_texts(pa.array([t for t, _ in held]), model) >= 0.5
    assert (found == np.array([y for _, y in held])).mean() > 0.95
    scored = _table(spark, ODD).withColumn("score", toxicity.toxicity_score(F.col("text"), model)).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert scored[0].score == scored[1].score and scored[6].score == scored[7].score


def test_toxicity_without_labels_gives_one_score():
    model = toxicity.fit_ftrl(pa.array([], pa.string()), np.zeros(0))
    assert len(set(toxicity.score_texts(pa.array(["a b", None, "c"]), model))) == 1


def test_languages_are_told_apart_and_texts_without_letters_are_unknown(spark):
    draw = random.Random(2)
    make = lambda syllables: " ".join("".join(draw.choice(syllables) for _ in range(3)) for _ in range(60))
    kinds = {"aa": ["tho", "ing", "wer"], "bb": ["ção", "lhe", "uma"]}
    rows = [(make(s), name) for name, s in kinds.items() for _ in range(60)]
    model = language_id.fit_network(pa.array([t for t, _ in rows]), [name for _, name in rows])
    texts = [make(kinds["aa"]), make(kinds["bb"]), *ODD, "123 !?"]
    got = [r.found for r in _table(spark, texts).select(language_id.language(F.col("text"), model).alias("found")).collect()]
    assert [got[0].lang, got[1].lang] == ["aa", "bb"]
    assert [g.lang for g in got[2:5]] == ["und"] * 3 and got[-1].lang == "und"
    assert all(0 <= g.score <= 1 for g in got)
    empty = language_id.fit_network(pa.array([], pa.string()), [])
    assert _table(spark, ["abc"]).select(language_id.language(F.col("text"), empty).lang).first()[0] == "und"


def test_rule_expression_equals_the_model(spark):
    draw = random.Random(3)
    texts = [" ".join(["dup"] * 50) if i % 3 else _labelled(i, 1)[0][0] for i in range(120)] + ODD
    labels = np.array([0 if i % 3 else 1 for i in range(120)] + [draw.randrange(2) for _ in ODD])
    x = quality_rules.text_statistics(pa.array(texts, pa.string()))
    assert np.isfinite(x).all()
    model = quality_rules.fit_rules(x, labels)
    assert model.rules
    total = model.bias + sum(r.weight * quality_rules._holds(x, r.terms) for r in model.rules)
    rows = _table(spark, texts).select("doc_id", quality_rules.statistics(F.col("text")).alias("s"))
    got = [r[1] for r in rows.select("doc_id", quality_rules.rule_score("s", model)).orderBy("doc_id").collect()]
    assert np.allclose(got, 1 / (1 + np.exp(-total)))
    assert not quality_rules.fit_rules(x, np.ones(len(x))).rules


def test_samples_are_bounded_and_balanced(spark):
    docs = _table(spark, ["text"] * 52)
    labels = spark.createDataFrame([(i, i % 2) for i in range(52)] + [(None, 1), (3, None)], "doc_id long, kind int")
    got = samples.labelled_sample(docs, labels, "kind", 10, 100).groupBy("label").count().collect()
    assert {(r.label, r["count"]) for r in got} == {(0, 10), (1, 10)}


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_token_ids_equal_the_library_and_decode_again(spark, tokenizer_file):
    with open(tokenizer_file, "rb") as file:
        ranks = byte_pairs.read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    tokens = list(ranks)
    texts = [*ODD, "it's  two\n\n spaces ", "aaaaaaaa" * 50, "日本語 и русский", "<|endoftext|>"]
    texts += [b"".join(draw.choice(tokens) for _ in range(12)).decode("utf-8", "ignore") for _ in range(300)]
    rows = _table(spark, texts).withColumn("ids", byte_pairs.encode(F.col("text"), tokenizer_file))
    for r in rows.withColumn("back", byte_pairs.decode(F.col("ids"), tokenizer_file, run=3)).collect():
        assert r.ids == library.encode_ordinary(r.text or ""), r.text
        assert r.back == (r.text or "")
