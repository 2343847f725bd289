"""License wording by marked-up templates.  All texts are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from airtrack.llm.license_scan import TemplateAutomaton, license_notices

MENTIONS = [("mit", "MIT License"), ("gpl", "General Public License")]
NOTICE = ("grant", "You may <<beginOptional>>freely<<endOptional>> use <<var;name=what;words=1-3>> at home")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _found(spark, texts, templates):
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, notices int")
    found = rows.select("doc_id", license_notices(F.col("text"), templates).alias("f")).collect()
    return [r.f for r in sorted(found)]


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    texts = [
        None, "", " ", "MIT", "The MIT License, mit-license; MIT licenses", "mit\nlicense MIT LICENSE", "é MIT License é",
        "general public general public license", "mitlicense", "MIT License", "MIT License", "license " * 50_000 + "mit license",
    ]
    for text, found in zip(texts, _found(spark, texts, MENTIONS)):
        words = WORD.findall((text or "").lower())
        plain = [
            (place, label) for place in range(len(words)) for label, phrase in MENTIONS
            if words[place : place + len(phrase.split())] == phrase.lower().split()
        ]
        assert found.n_words == len(words)
        assert [(n.first_word, n.label) for n in found.notices] == plain
        assert found.covered_words == sum(3 if label == "gpl" else 2 for _, label in plain)


@pytest.mark.parametrize("text, length", [
    ("You may use it at home", 6),
    ("you may FREELY use this thing at home.", 8),
    ("You may freely use all of it at home", 9),
    ("You may freely use nearly all of it at home", None),  # too many words to replace
    ("You may use at home", None),  # nothing stands for the replaceable words
    ("You might use it at home", None),  # another mandatory word
    ("You may freely freely use it at home", None),
    ("You may use it at", None),
])
def test_mandatory_words_must_match_and_regions_may_vary(spark, text, length):
    found = _found(spark, ["so: " + text], [NOTICE])[0]
    assert [(n.first_word, n.n_words) for n in found.notices] == ([(1, length)] if length else [])


def test_a_template_needs_a_fixed_beginning():
    for text in ("<<var;name=x;words=0-2>> is free", "<<beginOptional>>maybe<<endOptional>>"):
        with pytest.raises(ValueError):
            TemplateAutomaton([("bad", text)])


def test_an_empty_table_has_no_notices(spark):
    assert _found(spark, [], MENTIONS) == []
