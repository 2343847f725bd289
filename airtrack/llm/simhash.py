"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints are grouped by the bits that any close pair must share somewhere: with the 64 bits cut into six
blocks, two differing bits leave at least four blocks equal.  Inside a group every fingerprint has a row in a
table of Hamming distances to many reference fingerprints (pivots).  By the triangle inequality a pair whose
rows differ by more than the wanted distance in any column can't be close; only pairs that pass all columns are
compared themselves.  A group sends on one link for each fingerprint at most, however many pairs it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airtrack.llm.components import components
from airtrack.llm.rows import document_key, keep_rows

HASH_SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 24, np.uint64)
# Shingles counted at once: a very long text then needs little memory besides its words.
RUN = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in over half the hashes of its word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text shorter than a shingle counts as one; a
    text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(min(shingle_words, len(words))))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for begin in range(0, count, RUN):
        run = np.fromiter(islice(hashes, RUN), np.uint64, min(RUN, count - begin))
        ones += np.unpackbits(run.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of each text as a long; null counts as empty."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [simhash(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle_words) for x in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return hashed(text)


def block_masks(max_bits: int, blocks: int = 6) -> list[int]:
    """Masks of every choice of blocks that ``max_bits`` differing bits can leave untouched."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def close_links(prints: np.ndarray, starts: np.ndarray, max_bits: int, pivots: np.ndarray = PIVOTS) -> np.ndarray:
    """For each fingerprint the position of one in its group that it is linked to, over close pairs or chains of them.

    Groups lie end to end and begin at ``starts``.  A fingerprint without a link, and one of each linked set,
    gets its own position.
    """
    group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    table = np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int16)
    order = np.lexsort((table[:, 0], group))  # by distance to the first pivot, so near rows of the table stand together
    prints, table = prints[order], np.ascontiguousarray(table[order].T)
    parent = np.arange(len(prints))
    left = np.arange(len(prints))
    step = 0
    while len(left):
        step += 1
        left = left[left + step < len(prints)]
        left = left[(group[left + step] == group[left]) & (table[0, left + step] - table[0, left] <= max_bits)]
        a = left
        for column in table[1:]:
            a = a[np.abs(column[a + step] - column[a]) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        _unite(parent, a, a + step)
    out = np.empty(len(prints), np.int64)
    out[order] = order[_roots(parent, np.arange(len(prints)))]
    return out


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    found = parent[at]
    while (parent[found] != found).any():
        found = parent[found]
    parent[at] = found
    return found


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(parent, b, a)


def near_classes(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(``node``, ``root``) of distinct fingerprints in column ``_print`` linked by chains of close pairs.

    The smallest fingerprint of each class is its root and has no row; nor has one without a close partner.  A
    group shares at least 42 of the 64 bits, so its size is bounded by the values of the others.
    """
    keys = F.array(*[
        F.struct(F.lit(k).alias("blocks"), F.col("_print").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
        for k, mask in enumerate(block_masks(max_bits))
    ])
    groups = (
        prints.select("_print", F.explode(keys).alias("_key"))
        .groupBy("_key").agg(F.collect_list("_print").alias("_prints"))
        .where(F.size("_prints") > 1)
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            starts = lists.offsets.to_numpy().astype(np.int64)
            values = lists.flatten().to_numpy()
            to = close_links(values.view(np.uint64), starts - starts[0], max_bits)
            at = np.flatnonzero(to != np.arange(len(to)))
            yield pa.RecordBatch.from_arrays([pa.array(values[at]), pa.array(values[to[at]])], ["a", "b"])

    return components(groups.select("_prints").mapInArrow(linked, "a long, b long"), "a", "b")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits), ``component_id`` and ``row_key``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; a component holds what
    chains of links reach and is named by its smallest id (null if all its ids are).  Texts that are null,
    empty or without words have fingerprint zero and are linked like any other.  An empty table gives an empty
    result; other columns are not read.  Needs a shared checkpoint folder.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = (
        docs.select(F.col(id_col).alias("_id"), text.alias("_text"))
        .select("_id", fingerprint(F.col("_text"), shingle_words).alias("_print"), document_key("_id", "_text").alias("row_key"))
        .checkpoint()
    )
    prints = slim.groupBy("_print").agg(F.min("_id").alias("_least"))
    classes = near_classes(prints.select("_print"), max_bits)
    rooted = prints.join(classes, F.col("_print") == F.col("node"), "left").select(
        "_print", "_least", F.coalesce("root", "_print").alias("_root")
    )
    named = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    return slim.join(rooted.join(named, "_root").select("_print", "_root", "component_id"), "_print").select(
        F.col("_id").alias(id_col),
        F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"),
        "component_id",
        "row_key",
        F.lower(F.lpad(F.hex("_root"), 16, "0")).alias("class_fingerprint"),
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns and one document of each component: the one with the smallest id."""
    found = near_copies(docs, shingle_words, max_bits, id_col, text_col)
    first = F.min(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col), F.col("row_key")))
    kept = found.groupBy("class_fingerprint").agg(first.alias("first")).select("first.row_key")
    return keep_rows(docs, kept, id_col, text_col)
