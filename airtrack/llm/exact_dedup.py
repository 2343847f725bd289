"""Exact deduplication by composable polynomial fingerprints.

A text is hashed in chunks, and chunk hashes combine by shifting the hash so far by the next chunk's length, so
a document of any size needs memory for one chunk only.  Documents that share a fingerprint and a length are
then compared chunk by chunk: each position of a group keeps only its smallest and its largest chunk, which are
equal exactly when all copies agree, so a group of any size shrinks before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrack.llm.rows import document_key, keep_rows
from airtrack.llm.text_bytes import byte_view

CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class Polynomial:
    """Two polynomials in the text's bytes, modulo ``prime`` (below 2^31, so that products fit 64 bits)."""

    prime: int = (1 << 31) - 1
    bases: tuple[int, int] = (1_103_515_245, 742_938_285)

    def tables(self, size: int) -> list[np.ndarray]:
        """For each base, its powers from ``size - 1`` down to 0."""
        out = []
        for base in self.bases:
            powers = np.ones(size, np.uint64)
            done = 1
            while done < size:
                more = min(done, size - done)
                powers[done : done + more] = powers[:more] * np.uint64(pow(base, done, self.prime)) % np.uint64(self.prime)
                done += more
            out.append(powers[::-1])
        return out

    def combine(self, left: int, right: int, right_length: int, base: int) -> int:
        """Hash of two neighbouring pieces from their hashes and the length of the second."""
        return (left * pow(base, right_length, self.prime) + right) % self.prime


def fingerprints(texts: pa.Array, polynomial: Polynomial = Polynomial(), chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """A fingerprint of up to 62 bits for each text; null counts as empty."""
    tables = polynomial.tables(chunk_bytes)
    data, starts = byte_view(texts)
    out = np.zeros(len(starts) - 1, np.int64)
    for row in range(len(out)):
        hashes = [0, 0]
        for begin in range(starts[row], starts[row + 1], chunk_bytes):
            chunk = data[begin : min(begin + chunk_bytes, starts[row + 1])].astype(np.uint64)
            for k, powers in enumerate(tables):
                own = int(np.dot(chunk, powers[chunk_bytes - len(chunk) :])) % polynomial.prime
                hashes[k] = polynomial.combine(hashes[k], own, len(chunk), polynomial.bases[k])
        out[row] = hashes[0] << 31 | hashes[1]
    return out


def fingerprint(text: Column, polynomial: Polynomial = Polynomial(), chunk_bytes: int = CHUNK_BYTES) -> Column:
    """The fingerprint of each text as a long."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(fingerprints(texts, polynomial, chunk_bytes))

    return hashed(text)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 polynomial: Polynomial = Polynomial(), chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document: id, ``text_sha256``, ``keep_id``, ``group_size``, ``kept`` and ``row_key``.

    Texts are equal when their bytes are; a null text counts as empty.  Of equal texts the row with the largest
    id stays; a null id counts as smaller than any other.  Where rows repeat both id and text, exactly one of
    them is marked as kept.  An empty table gives an empty result.  Other columns of ``docs`` are not read.

    Needs a shared checkpoint folder: what each text is reduced to is written there once and used three times.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"))
    slim = rows.select(
        "_id",
        document_key("_id", "_text").alias("_row"),
        fingerprint(F.col("_text"), polynomial, chunk_bytes).alias("_print"),
        F.octet_length("_text").alias("_bytes"),
        F.sha2("_text", 256).alias("_sha"),
    ).checkpoint()

    # Fingerprints that several rows share, and of those the ones whose texts differ somewhere.
    shared = slim.groupBy("_print", "_bytes").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1 AND _bytes > 0")
    members = slim.join(shared.drop("_rows"), ["_print", "_bytes"]).select("_row", "_print", "_bytes").distinct()
    chunks = (
        rows.select(document_key("_id", "_text").alias("_row"), "_text")
        .join(members, "_row")
        .withColumn("_raw", F.col("_text").cast("binary"))
        .select("_print", "_bytes", "_raw",
                F.explode(F.expr(f"sequence(0, (_bytes - 1) div {chunk_bytes})")).alias("_chunk"))
        .select("_print", "_bytes", "_chunk",
                F.expr(f"substring(_raw, cast(_chunk * {chunk_bytes} + 1 as int), {chunk_bytes})").alias("_part"))
    )
    differing = (
        chunks.groupBy("_print", "_bytes", "_chunk")
        .agg(F.min("_part").alias("_least"), F.max("_part").alias("_most"))
        .where("_least <> _most")
        .select("_print", "_bytes", F.lit(True).alias("_differs"))
        .distinct()
    )

    # Texts that differ in spite of equal fingerprints are told apart by their SHA-256.
    own = F.when(F.col("_differs"), F.col("_sha"))
    classes = slim.join(differing, ["_print", "_bytes"], "left").withColumn("_own", F.coalesce(own, F.lit("")))
    key = ["_print", "_bytes", "_own"]
    repeated = classes.groupBy(*key, "_id").agg(
        F.count(F.lit(1)).alias("_times"), F.first("_sha").alias("_sha"), F.first("_row").alias("_row")
    )
    groups = repeated.groupBy(*key).agg(F.max("_id").alias("keep_id"), F.sum("_times").alias("group_size"))
    return (
        repeated.join(groups, key)
        .select("_id", "_row", "_sha", "keep_id", "group_size", F.explode(F.expr("sequence(1, _times)")).alias("_turn"))
        .select(
            F.col("_id").alias(id_col),
            F.col("_sha").alias("text_sha256"),
            "keep_id",
            "group_size",
            (F.col("_id").eqNullSafe(F.col("keep_id")) & (F.col("_turn") == 1)).alias("kept"),
            F.col("_row").alias("row_key"),
        )
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, less every row whose text is a copy of a kept one.

    Which rows stay is told by ``exact_copies``; of rows that repeat both id and text, one stays.
    """
    return keep_rows(docs, exact_copies(docs, id_col, text_col).where("kept").select("row_key"), id_col, text_col)
