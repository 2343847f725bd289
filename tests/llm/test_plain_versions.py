"""Vectorised text functions against plain Python versions of the same rules.  All texts are made up for the tests."""

import math
import random
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard

from airtrack.llm import language_id, quality_rules, simhash, text_bytes, toxicity, warc

WORDS = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TEXTS = ["", " ", "one", "One two", "a b a b a b", "Ünï cödé, wörds | 12 12 12!\r\n\tEnd.", "x" * 5000 + " y", "\x1cfile\x00end \x0b v"]


def _texts(seed, n=40):
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeFGé") for _ in range(draw.randrange(1, 6))) for _ in range(60)]
    return TEXTS + [" ".join(draw.choice(words) for _ in range(draw.randrange(1, 80))) for _ in range(n)]


def _word_hash(word):
    total = sum(b * pow(text_bytes._BASE, i, 1 << 64) for i, b in enumerate(word.lower()))
    return _mixed(total)


def _mixed(value):
    value %= 1 << 64
    value = (value ^ value >> 32) * int(text_bytes._MIX) % (1 << 64)
    return value ^ value >> 29


def _features(text):
    hashes = [_word_hash(w) for w in WORDS.findall(text.encode())]
    pairs = [_mixed(a * int(toxicity._SECOND) + b) for a, b in zip(hashes, hashes[1:])]
    skips = [_mixed(a * int(toxicity._SKIPPED) + b) for a, b in zip(hashes, hashes[2:])]
    return sorted({h >> (64 - toxicity.BUCKET_BITS) for h in hashes + pairs + skips})


def test_toxicity_weights_and_scores_equal_a_plain_learner():
    texts = _texts(1, 60)
    labels = [int("a" in t[:3]) for t in texts]
    rate, smoothing, l1, epochs = 5.0, 1.0, 0.5, 3
    model = toxicity.fit_ftrl(pa.array(texts), np.array(labels), epochs, rate, smoothing, l1, seed=4)

    pull, square = Counter(), Counter()

    def weight(k):
        if abs(pull[k]) <= l1:
            return 0.0
        return -(pull[k] - math.copysign(l1, pull[k])) * rate / (smoothing + math.sqrt(square[k]))

    share = sum(labels) / len(labels)
    bias, bias_square, order = math.log(share / (1 - share)), 0.0, np.random.default_rng(4)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            own = {k: weight(k) for k in _features(texts[i])}
            error = 1 / (1 + math.exp(-bias - sum(own.values()))) - labels[i]
            for k, w in own.items():
                pull[k] += error - (math.sqrt(square[k] + error**2) - math.sqrt(square[k])) / rate * w
                square[k] += error**2
            bias_square += error**2
            bias -= 0.1 * error / (1 + math.sqrt(bias_square))
    expected = {k: weight(k) for k in pull if weight(k)}
    assert len(expected) > 20 and dict(zip(model.buckets.tolist(), model.weights)) == pytest.approx(expected, rel=1e-5)
    scores = [1 / (1 + math.exp(-bias - sum(expected.get(k, 0) for k in _features(t)))) for t in texts]
    assert toxicity.score_texts(pa.array(texts), model) == pytest.approx(scores, rel=1e-5)


def test_fingerprints_equal_a_count_of_every_bit():
    for text in _texts(2):
        low = re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode())
        words = re.findall(rb"[^\x20\x09-\x0D]+", low)
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
        expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
        assert simhash.simhash(text.encode()) == expected


def test_compiled_filters_equal_a_plain_convolution():
    draw = np.random.default_rng(3)
    filters = [draw.normal(size=(width, language_id.SYMBOLS, 4)).astype(np.float32) for width in language_id.WIDTHS]
    model = language_id.LanguageModel(["aa", "bb", "cc"], filters, draw.normal(size=12), draw.normal(size=(12, 3)), draw.normal(size=3))
    rows, owner = language_id.windows(*text_bytes.byte_view(pa.array(_texts(3))))
    found = language_id._Compiled(model).probabilities(rows)
    for row, got in zip(rows, found):
        pooled = []
        for width, own in zip(language_id.WIDTHS, filters):
            for f in range(4):
                pooled.append(max(sum(float(own[i, row[at + i], f]) for i in range(width)) for at in range(len(row) - width + 1)))
        hidden = [max(0.0, p + b) for p, b in zip(pooled, model.biases)]
        power = [math.exp(sum(h * model.output[k, c] for k, h in enumerate(hidden)) + model.output_bias[c]) for c in range(3)]
        assert got == pytest.approx([p / sum(power) for p in power], rel=1e-4, abs=1e-7)
    assert Counter(owner.tolist()) == {i: math.ceil(len(t.encode()) / 128) for i, t in enumerate(_texts(3)) if t}


def test_statistics_equal_plain_counts():
    texts = _texts(4)
    for text, got in zip(texts, quality_rules.text_statistics(pa.array(texts))):
        raw, words = text.encode(), [w.lower() for w in WORDS.findall(text.encode())]
        kinds = {
            "upper": rb"[A-Z]", "digit": rb"[0-9]", "space": rb"[ \t\r]", "line_end": rb"\n", "stop": rb"[.,;:'\"()\-?]",
            "bar": rb"\|", "beyond_ascii": rb"[\x80-\xff]", "mark": rb"[^A-Za-z0-9 \t\r\n.,;:'\"()\-?|\x80-\xff]",
        }
        expected = {name: len(re.findall(kind, raw)) / max(1, len(raw)) for name, kind in kinds.items()}
        count = max(1, len(words))
        expected |= {
            "log_bytes": math.log(1 + len(raw)),
            "word_bytes": sum(map(len, words)) / count,
            "new_words": len(set(words)) / count,
            "repeated_next": sum(a == b for a, b in zip(words, words[1:])) / count,
            "top_word": max(Counter(words).values(), default=0) / count,
        }
        assert dict(zip(quality_rules.STATISTICS, got)) == pytest.approx(expected)


def test_archives_begin_with_their_dictionary_and_hold_single_records(spark, scratch):
    rows = [(i, f"http://site.example/{i}", f"<html><p>page {i} {'common words ' * (i % 9)}</p></html>") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    warc.write_archives(pages, f"{scratch}/framed", "2024-01-01T00:00:00Z")
    files = spark.read.format("binaryFile").load(f"{scratch}/framed").collect()
    records, dictionaries = [], set()
    for archive in (bytes(f.content) for f in files if f.length):
        magic, size = struct.unpack_from("<II", archive)
        assert magic == warc.DICTIONARY_MAGIC and size > 0
        dictionaries.add(archive[8 : 8 + size])
        reader, left = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(archive[8 : 8 + size])), archive[8 + size :]
        while left:
            magic, size = struct.unpack_from("<II", left)
            if magic == 0x184D2A50:  # the empty frame between records
                left = left[8 + size :]
                continue
            frame = reader.decompressobj()
            records.append(frame.decompress(left))
            left = frame.unused_data
    assert len(dictionaries) == 1
    assert len(records) == len(rows) and all(r.count(b"WARC/1.1\r\n") == 1 for r in records)
    assert {re.search(rb"<html>.*</html>", r)[0].decode() for r in records} == {html for _, _, html in rows}
