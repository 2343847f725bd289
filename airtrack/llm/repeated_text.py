"""Removal of long passages that occur more than once in a corpus, wherever they start.

Every string of the wanted length is filed under an anchor, the part of it with the smallest hash, so equal strings
meet under equal anchors.  Neighbouring strings with one anchor make a segment.  Segments that occur unchanged
elsewhere are repeated throughout; where an anchor has several different segments, one copy of each goes into a
Burrows-Wheeler transform.  Boundaries between its sorted strings are found there in order of the common prefix,
by extending known intervals backward breadth first, and the search stops at the wanted length: strings that no
boundary parts by then are repeated.  An anchor with very many different segments, as of a passage quoted all over
the corpus, would make one task grow with the corpus; its strings are matched one by one by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrack.llm.rows import stored
from airtrack.llm.text_bytes import BLOCK_BYTES, blocks, byte_view, mixed, window_hashes

# Share of a string that its anchor covers: more makes fewer false meetings, less makes fewer segments.
ANCHOR_SHARE = 0.4
# Bytes of segments that are compared at a time; all segments of an anchor are compared together.
COMPARED_BYTES = 1 << 18
# Bytes of different segments that an anchor may have for that; beyond it, strings are matched by hash over all tasks.
ANCHOR_BYTES = 1 << 19
# Bytes by which intervals are extended at a time.
STEP = 8
_END = 0xFF  # ends a segment; never part of UTF-8
_LOW = np.uint64(0xFFFFFFFF)


def segments(data: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(row, begin, strings, anchor, content) of the segments of some texts.

    A segment covers ``strings`` strings of ``least`` bytes, the first at ``begin``; ``anchor`` and ``content`` are
    hashes, the latter also of where the anchor lies.
    """
    count = len(data) - least + 1
    if count < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    size = max(1, int(least * ANCHOR_SHARE))
    width = least - size + 1
    hashes = window_hashes(data, np.arange(len(data) - size + 1), size)
    # Smallest hash in each window, the leftmost of equal ones: running minima from both ends of blocks.
    ranked = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max)
    ranked[: len(hashes)] = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    table = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(table, 1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & _LOW).astype(np.int64)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:count]
    whole = np.arange(count) + least <= starts[1:][row]
    new = np.ones(count + 1, bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]) | (row[1:] != row[:-1])
    edges = np.flatnonzero(new)
    begin, end = edges[:-1], edges[1:]
    begin, end = begin[whole[begin]], end[whole[begin]]
    place = anchor[begin] - begin
    content = mixed(window_hashes(data, begin, end - begin + least - 1) + place.astype(np.uint64))
    return row[begin], begin - starts[row[begin]], end - begin, hashes[anchor[begin]].view(np.int64), content.view(np.int64)


def sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the text's rotations in order of their first ``depth`` bytes, by prefix doubling."""
    n = len(text)
    bits = max(1, int(n - 1).bit_length())
    known = min(4, depth)
    key = np.zeros(n, np.int64)
    for k in range(known):
        key = key << 8 | np.roll(text, -k)
    while True:
        if key.max(initial=0).item().bit_length() + bits <= 63:  # sort keys with their positions: faster than argsort
            both = np.sort(key << bits | np.arange(n))
            order = both & ((1 << bits) - 1)
            new = np.diff(both >> bits) != 0
        else:
            order = np.argsort(key, kind="stable")
            new = np.diff(key[order]) != 0
        if known >= depth:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(new)])
        step = min(known, depth - known)
        key = rank << bits | np.roll(rank, -step)
        known += step


def shared_prefix_classes(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted rotations of a text, and which of them share fewer than ``least`` bytes with the one before.

    Works on the transform: ``back`` leads from a rotation to the one that starts STEP bytes earlier.  Two neighbours
    with equal first STEP bytes part that much later than some pair between their successors does.  So boundaries
    of one range of lengths give those of the next: they cut an interval that was whole until then into parts, and
    every rotation in any part but the largest is extended backward by its preceding bytes.  So a rotation is met
    again only once its interval has halved, and a step never holds more than the text has bytes.
    """
    n = len(text)
    order = sorted_rotations(text, least)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    back, ahead = rank[order - STEP % n], rank[(order + STEP) % n]
    # The first bytes are compared directly: their intervals are long and few.
    known = least if least < 2 * STEP else 2 * STEP + least % STEP
    circle = np.resize(text, n + known)
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    for k in range(known):
        if k == known - STEP:
            whole = parted.copy()  # boundaries of shorter prefixes: the ends of intervals
        own = circle[order + k]
        parted[1:-1] |= own[1:] != own[:-1]
    for _ in range(known, least, STEP):
        fresh = np.flatnonzero(parted & ~whole)
        if not len(fresh):
            break
        ends = np.flatnonzero(whole)
        place = np.searchsorted(ends, fresh)
        first = np.flatnonzero(np.diff(place, prepend=0))  # of the new boundaries in each interval
        start = np.insert(fresh, first, ends[place[first] - 1])
        head = first + np.arange(len(first))
        stop = np.append(start[1:], n)
        stop[np.append(head[1:], len(start)) - 1] = ends[place[first]]
        size = stop - start
        size[np.maximum.reduceat(size * len(size) + np.arange(len(size)), head) % len(size)] = 0
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        start, stop = np.repeat(start, size), np.repeat(stop, size)
        own = back[start + within]
        whole = parted.copy()
        # A boundary lies where the successor of a neighbour, before or after, is outside the part.
        for side in (0, 1):
            other = ahead[(own - 1 + 2 * side) % n]
            parted[own[(other < start) | (other >= stop)] + side] = True
    return order, parted[:-1]


def repeated_strings(texts: list[np.ndarray], least: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``least`` bytes also start elsewhere in the texts."""
    joined = np.concatenate([part for text in texts for part in (text, np.array([_END], np.uint8))])
    order, parted = shared_prefix_classes(joined, least)
    shared = np.empty(len(joined), bool)
    shared[order] = ~(parted & np.append(parted[1:], True))
    at = np.cumsum([0] + [len(text) + 1 for text in texts])
    return [shared[begin : begin + max(0, len(text) - least + 1)] for begin, text in zip(at, texts)]


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _find_segments(docs: DataFrame, least: int) -> DataFrame:
    """The segments of all documents (``_row``, ``_text``)."""
    names = ["_row", "_begin", "_strings", "_anchor", "_content"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            done = 0
            for data, starts in blocks(*byte_view(batch.column(1))):
                # A very long text is taken in pieces that overlap by one byte less than a string.
                for offset in range(0, max(1, len(data) - least + 1), 4 * BLOCK_BYTES):
                    piece = data[offset : offset + 4 * BLOCK_BYTES + least - 1]
                    row, begin, *rest = segments(piece, np.minimum(starts, len(piece)), least)
                    columns = [keys[done + row], begin + offset, *rest]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)
                done += len(starts) - 1

    return docs.select("_row", "_text").mapInArrow(found, ", ".join(f"{name} long" for name in names))


def _cut_out(kinds: DataFrame, docs: DataFrame, least: int) -> DataFrame:
    """The bytes (``_part``) of one segment of each kind."""
    wanted = F.sort_array(F.collect_list(F.struct("_begin", "_strings", "_anchor", "_content")))
    return (
        docs.join(kinds.groupBy("_row").agg(wanted.alias("_wanted")), "_row").dropDuplicates(["_row"])
        .select(F.col("_text").cast("binary").alias("_raw"), F.explode("_wanted").alias("_one"))
        .select("_one._anchor", "_one._content",
                F.expr(f"substring(_raw, cast(_one._begin + 1 as int), cast(_one._strings as int) + {least - 1})").alias("_part"))
    )


def _compare(parts: DataFrame, least: int) -> DataFrame:
    """Runs of repeated strings (``_from``, ``_to``) in segments whose anchor has other segments too."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            anchors, contents = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data, starts = byte_view(batch.column(2))
            for k in range(len(batch)):
                if size > COMPARED_BYTES and held[-1][0] != anchors[k]:
                    yield from _compared(held, least)
                    held, size = [], 0
                held.append((anchors[k], contents[k], data[starts[k] : starts[k + 1]]))
                size += len(held[-1][2])
        yield from _compared(held, least)

    return parts.repartition("_anchor").sortWithinPartitions("_anchor").mapInArrow(
        compared, "_anchor long, _content long, _from long, _to long"
    )


def _match(parts: DataFrame, least: int) -> DataFrame:
    """The same runs as ``_compare`` finds, by a hash of each string: more rows, but no task holds a whole anchor."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, contents = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            done = 0
            for data, starts in blocks(*byte_view(batch.column(2))):
                count = np.diff(starts) - least + 1
                row = np.repeat(np.arange(len(count)), count)
                at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                strings = window_hashes(data, starts[row] + at, least).view(np.int64)
                columns = [anchors[done + row], contents[done + row], at, strings]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["_anchor", "_content", "_at", "_string"])
                done += len(count)

    strings = stored(parts.mapInArrow(hashed, "_anchor long, _content long, _at long, _string long"), "strings")
    met = strings.groupBy("_anchor", "_string").agg(F.count(F.lit(1)).alias("_times")).where("_times > 1")
    # A segment has fewer strings than a string has bytes, so these windows are small.
    place = F.row_number().over(Window.partitionBy("_anchor", "_content").orderBy("_at"))
    return (
        strings.join(met, ["_anchor", "_string"], "left_semi")
        .withColumn("_run", F.col("_at") - place).groupBy("_anchor", "_content", "_run")
        .agg(F.min("_at").alias("_from"), (F.max("_at") + 1).alias("_to")).drop("_run")
    )


def _compared(held: list[tuple], least: int) -> Iterator[pa.RecordBatch]:
    if held:
        rows = []
        for (anchor, content, _), marks in zip(held, repeated_strings([part for *_, part in held], least)):
            rows += [(anchor, content, begin, end) for begin, end in zip(*_runs(marks))]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(x, np.int64)) for x in zip(*rows)], ["_anchor", "_content", "_from", "_to"]
            )


def without_repeats(docs: DataFrame, min_bytes: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left.

    A byte goes if a string of ``min_bytes`` bytes covers it that also starts anywhere else, in another document,
    another row with the same id, or the same text; strings may overlap, and all are judged on the input.  Spans
    are runs of removed bytes.  Texts shorter than ``min_bytes`` stay whole; a null text is empty.  What is left of
    a text can end inside a character, so ``kept`` is binary.  Needs a shared checkpoint folder.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text")).withColumn("_row", F.xxhash64("_id", "_text"))
    long_rows = rows.where(F.octet_length("_text") >= min_bytes)
    found = stored(_find_segments(long_rows, min_bytes), "segments")

    # Most anchors occur once; nothing under them is repeated.
    met = found.groupBy("_anchor").agg(F.count(F.lit(1)).alias("_times")).where("_times > 1")
    found = stored(found.join(met, "_anchor", "left_semi"), "met-segments")
    kinds = stored(
        found.groupBy("_anchor", "_content")
        .agg(F.count(F.lit(1)).alias("_times"), F.min(F.struct("_row", "_begin", "_strings")).alias("_one"))
        .select("_anchor", "_content", "_times", "_one.*"),
        "segment-kinds",
    )
    size = F.sum(F.col("_strings") + (min_bytes - 1))
    several = stored(
        kinds.groupBy("_anchor").agg(F.count(F.lit(1)).alias("_kinds"), size.alias("_size")).where("_kinds > 1"), "anchors"
    )
    few, many = several.where(F.col("_size") <= ANCHOR_BYTES), several.where(F.col("_size") > ANCHOR_BYTES)
    partly = _compare(_cut_out(kinds.join(few, "_anchor", "left_semi"), long_rows, min_bytes), min_bytes)
    if not many.isEmpty():
        partly = partly.union(_match(_cut_out(kinds.join(many, "_anchor", "left_semi"), long_rows, min_bytes), min_bytes))
    wholly = kinds.where("_times > 1").select(
        "_anchor", "_content", F.lit(0).cast("long").alias("_from"), F.col("_strings").alias("_to")
    )
    spans = (
        found.join(wholly.union(partly), ["_anchor", "_content"])
        .groupBy("_row")
        .agg(F.collect_list(F.struct(
            (F.col("_begin") + F.col("_from")).alias("begin"), (F.col("_begin") + F.col("_to") + (min_bytes - 1)).alias("end")
        )).alias("_spans"))
    )
    return rows.join(spans, "_row", "left").withColumn("_cut", _cut(F.col("_text"), F.col("_spans"))).select(
        F.col("_id").alias(id_col),
        F.octet_length("_text").cast("long").alias("n_bytes"),
        (F.octet_length("_text") - F.octet_length("_cut.kept")).cast("long").alias("n_removed"),
        F.col("_cut.spans").alias("n_spans"),
        F.col("_cut.kept").alias("kept"),
    )


def _cut(text: Column, spans: Column) -> Column:
    """Struct of the bytes outside all spans, and of the number of separate runs that the spans cover."""

    @F.arrow_udf("struct<kept:binary,spans:long>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            data, starts = byte_view(texts)
            kept, counts = [], []
            for k, own in enumerate(lists):
                part = data[starts[k] : starts[k + 1]]
                runs = 0
                if own.is_valid and len(own.values):
                    depth = np.zeros(len(part) + 1, np.int64)
                    np.add.at(depth, own.values.field("begin").to_numpy(), 1)
                    np.add.at(depth, own.values.field("end").to_numpy(), -1)
                    gone = np.cumsum(depth[:-1]) > 0
                    runs = len(_runs(gone)[0])
                    part = part[~gone]
                kept.append(part.tobytes())
                counts.append(runs)
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(counts, pa.int64())], ["kept", "spans"])

    return cut(text, spans)
