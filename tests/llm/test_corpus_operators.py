"""Operators on whole corpora against brute-force versions.  All texts are made up for the tests."""

import hashlib
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtrack.llm import exact_dedup, mixing, repeated_text, simhash, vector_search, warc
from airtrack.llm.components import components

SCHEMA = "doc_id long, text string, source string, kept string, size string"  # the last two clash with results


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "old", "old") for i, t, s in rows], SCHEMA)


def _texts(seed, n=60):
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(2, 9))) for _ in range(500)]
    out = [" ".join(draw.choice(words) for _ in range(draw.randrange(1, 120))) for _ in range(n)]
    return out + out[:5] + [t + " end" for t in out[5:15]] + [None, "", "", " ", "x" * 300_000]


@pytest.mark.parametrize("polynomial", [exact_dedup.Polynomial(), exact_dedup.Polynomial(prime=3, bases=(1, 2))])
def test_exact_copies(spark, polynomial):
    """Also with so small a prime that different texts share fingerprints."""
    rows = [(i, t, "a") for i, t in enumerate(_texts(1))] + [(3, "again", "a"), (3, "again", "b"), (None, "again", "a")]
    docs = _docs(spark, rows)
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    got = exact_dedup.exact_copies(docs, polynomial=polynomial, chunk_bytes=64).collect()
    assert len(got) == len(rows)
    for r in got:
        same = next(v for t, v in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        assert (r.keep_id, r.group_size) == (max(x for x in same if x is not None), len(same))
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(groups)
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def test_near_copies_are_all_chains_of_close_fingerprints(spark):
    rows = [(i, t, "a") for i, t in enumerate(_texts(2, 150))]
    prints = {i: simhash.simhash((t or "").encode()) for i, t, _ in rows}
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = simhash.near_copies(_docs(spark, rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", find(i)) for i, p in prints.items()}
    left = simhash.drop_near_copies(_docs(spark, rows))
    assert sorted(r.doc_id for r in left.collect()) == sorted({find(i) for i in prints})
    assert simhash.near_copies(_docs(spark, rows).limit(0)).count() == 0


def test_close_links_connect_what_brute_force_connects():
    draw = np.random.default_rng(1)
    centre = draw.integers(0, 1 << 63, 5, np.uint64)
    prints = np.unique(np.concatenate([c ^ (np.uint64(1) << draw.integers(0, 12, 40).astype(np.uint64)) for c in centre]))
    to = simhash.close_links(prints, np.array([0, len(prints)]), 2)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    assert all((to[i] == to[j]) for i, j in zip(*np.nonzero(near)))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in components(links, "a", "b").collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_mixture_hits_the_water_levels(spark):
    draw = random.Random(5)
    rows = [(i, "w " * draw.randrange(1, 30), draw.choice(["big", "big", "big", "mid", "tiny" if i % 40 == 0 else "big", None]))
            for i in range(3000)] + [(9999, None, "mid"), (None, "w w", "big")]
    got = mixing.mixture(_docs(spark, rows)).collect()
    sizes = Counter()
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    weights = dict(zip(sorted(x for x in sizes if x) + [None], (1, 2, 3, 1)))
    left, free, target = sum(sizes.values()), dict(weights), {}
    while True:
        full = [s for s in free if left * free[s] / sum(free.values()) > 3 * sizes[s]]
        if not full:
            break
        for s in full:
            target[s] = 3 * sizes[s]
            left -= target[s]
            del free[s]
    target |= {s: left * w / sum(free.values()) for s, w in free.items()}
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source] and r.repeats <= 3
        taken[r.source] += r.size * r.repeats
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 30 for s in sizes)
    again = mixing.mixture(_docs(spark, rows[::-1]).repartition(5)).select("doc_id", "repeats").collect()
    assert Counter((r.doc_id, r.repeats) for r in again) == Counter((r.doc_id, r.repeats) for r in got)
    assert mixing.mixture(_docs(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("anchor_bytes", [repeated_text.ANCHOR_BYTES, 300, 0])
def test_repeated_passages_are_removed_byte_by_byte(spark, monkeypatch, anchor_bytes):
    """Also where some or all anchors have too many segments for one task."""
    monkeypatch.setattr(repeated_text, "ANCHOR_BYTES", anchor_bytes)
    draw = random.Random(6)
    passage = "".join(draw.choice("abcdefgh é") for _ in range(90))
    texts = _texts(7, 20)[:-1] + [f"one {passage} two", f"{passage[:60]} other {passage}", "ab" * 60, passage[:20]]
    least = 40
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[k : k + least] for b in raw for k in range(len(b) - least + 1))
    expected = []
    for i, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - least + 1):
            if seen[b[k : k + least]] > 1:
                gone[k : k + least] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected.append((i, len(b), int(gone.sum()), spans, bytes(np.frombuffer(b, np.uint8)[~gone])))
    docs = _docs(spark, [(i, t, "a") for i, t in enumerate(texts)])
    got = repeated_text.without_repeats(docs, least).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected
    assert repeated_text.without_repeats(docs.limit(0), least).count() == 0


def test_memory_stays_linear_for_a_passage_between_many_texts():
    draw = np.random.default_rng(9)
    passage = draw.integers(97, 123, 60, np.uint8)
    texts = [np.concatenate([draw.integers(97, 123, 20, np.uint8), passage, draw.integers(97, 123, 20, np.uint8)]) for _ in range(4000)]
    tracemalloc.start()
    marks = repeated_text.repeated_strings(texts, 40)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 * sum(map(len, texts))
    seen = Counter(t[k : k + 40].tobytes() for t in texts for k in range(61))
    assert all(m[k] == (seen[t[k : k + 40].tobytes()] > 1) for t, m in zip(texts, marks) for k in range(61))


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = {i: draw.normal(size=12).astype(np.float32).astype(float) for i in range(300)}
    vectors[7] = vectors[8] = vectors[20]  # ties
    odd = [(500, None), (501, []), (502, [0.0] * 12), (503, [None] + [1.0] * 11), (504, [float("nan")] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "vec_id long, embedding array<float>")
    got = vector_search.nearest(table, F.col("_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 20):
        near = sorted((float(np.sqrt(((v - vectors[q]) ** 2).sum())), i) for i, v in vectors.items() if i != q)[:10]
        expected += [(q, k + 1, i, pytest.approx(d, abs=1e-12)) for k, (d, i) in enumerate(near)]
    assert [tuple(r) for r in got] == expected
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_rows_that_share_an_id_are_all_searched(spark):
    rows = [(0, [1.0, 0.0]), (0, [9.0, 0.0]), (1, [2.0, 0.0]), (1, [8.5, 0.0]), (1, [8.5, 0.0]), (2, [5.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(table, F.col("_id") == 0, k=3).collect()
    # From 1.0 and from 9.0; the row that repeats id and vector counts once.
    assert sorted(tuple(r) for r in got) == sorted([
        (0, 1, 1, 1.0), (0, 2, 2, 4.0), (0, 3, 1, 7.5),
        (0, 1, 1, 0.5), (0, 2, 2, 4.0), (0, 3, 1, 7.0),
    ])


def test_archives_give_back_every_page(spark, scratch):
    big = "<p>" + "text " * 400
    rows = [(1, "http://a.example/ b", big), (2, None, big), (9, "http://c.example", big), (4, "u", "small"), (5, "u", "small"),
            (6, "u", None), (7, "u", ""), (None, "u", big), (8, "u", "é\r\n\r\n" * 9000)]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"{scratch}/archives", "2024-01-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        raw, r = (html or "").encode(), got[page]
        revisit = html == big and page != 9
        assert (r.record_type, r.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (r.payload is None) if revisit else (bytes(r.payload) == raw)
    warc.write_archives(pages.limit(0), f"{scratch}/none", "2024-01-01T00:00:00Z")


def test_a_passage_is_found_wherever_a_very_long_text_is_cut(spark):
    # Random letters, so nothing repeats but the passages put in; capitals on both sides end each match exactly.
    draw = random.Random(8)
    letters = lambda n: "".join(draw.choices("abcdefghijklmnop", k=n))
    passages = [letters(900) for _ in range(4)]
    places = [5, (1 << 20) - 450, (1 << 21) - 450, (1 << 21) + 300_000]
    long = ""
    for k, (place, passage) in enumerate(zip(places, passages)):
        long += letters(place - len(long) - 1) + "ABCD"[k] + passage + "EFGH"[k]
    short = ["x" + passage + "y" for passage in passages]
    docs = spark.createDataFrame([(0, long)] + list(enumerate(short, 1)), "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_text.without_repeats(docs, min_bytes=400).collect()}
    left = long
    for passage in passages:
        left = left.replace(passage, "")
    assert (got[0].n_bytes, got[0].n_removed, got[0].n_spans) == (len(long), 3600, 4)
    assert bytes(got[0].kept).decode() == left
    assert all((got[i].n_removed, bytes(got[i].kept)) == (900, b"xy") for i in range(1, 5))
