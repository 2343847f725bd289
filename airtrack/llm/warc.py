"""Web archives whose records share a compression dictionary.

An archive is a ``.warc.zst`` file: a skippable frame holds a Zstandard dictionary made from archived records,
and every record after it is a frame of its own, so single records can be read without the rest.  Frames are
written by Spark's text writer, which puts a separator after each row; an empty skippable frame serves as one,
so what comes out is a plain sequence of frames.  Writer and reader thus work on any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
# An empty skippable frame, 0x184D2A50 and a length of 0: all ASCII, so it can be a line separator.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool,
           date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers, which tell the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_urn(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        fields.insert(4, "WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if revisit:
        fields += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_urn(refers_to)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str) -> int | None:
    number = urn.strip("<>").removeprefix("urn:page:")
    return int(number) if number else None


def make_dictionary(samples: list[bytes], size: int = 1 << 16) -> bytes:
    """A dictionary of at most ``size`` bytes; of samples too few or too alike to train on, their own bytes."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def archived(pages: DataFrame, min_shared_bytes: int = 1000) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) with their ``digest`` and, where they revisit another, its id.

    Of equal payloads of at least ``min_shared_bytes`` the page with the largest id is the response; the others
    revisit it.  Pages that share the largest id are all responses, as are all of a payload without any id.  A
    null html is an empty payload.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    own = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("_same"))
    responses = (
        own.where(F.octet_length("html") >= min_shared_bytes)
        .groupBy("_same").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_pages"))
        .where("_pages > 1 AND refers_to IS NOT NULL").drop("_pages")
    )
    revisit = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    return own.join(responses, "_same", "left").select(
        "page_id", "url", "html", F.sha1("html").alias("digest"), F.when(revisit, F.col("refers_to")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str, date: str, min_shared_bytes: int = 1000, samples: int = 400,
                   sample_bytes: int = 1 << 16) -> None:
    """Write each page as a record into archives in ``folder``, one for each partition.

    The dictionary is made from at most ``samples`` pages of at most ``sample_bytes``, chosen by a hash of the
    id; it serves all archives and stands in each of them.
    """
    own = archived(pages, min_shared_bytes)
    chosen = (
        pages.where(F.octet_length("html").between(1, sample_bytes)).select("page_id")
        .orderBy(F.xxhash64("page_id"), "page_id").limit(samples)
    )
    texts = pages.join(F.broadcast(chosen), "page_id").select("page_id", "url", "html").limit(2 * samples).collect()
    raw = make_dictionary([
        record(r.page_id, r.url, x, hashlib.sha1(x).hexdigest(), None, False, date)
        for r in sorted(texts, key=lambda r: (r.page_id, r.html or "")) if (x := (r.html or "").encode())
    ])

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(dict_data=_dictionary(raw))
        head = [struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw]
        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in range(5)))
            found = [
                writer.compress(record(page, url, html.encode(), digest, other, other is not None, date))
                for page, url, html, digest, other in rows
            ]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(head + found, pa.binary())], ["frame"])
                head = []

    own.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.option(
        "lineSep", SEPARATOR
    ).text(folder)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an archive; the dictionary is taken from its leading frame."""
    raw = b""
    if len(archive) >= 8 and struct.unpack_from("<I", archive)[0] == DICTIONARY_MAGIC:
        raw = archive[8 : 8 + struct.unpack_from("<I", archive, 4)[0]]
    stream = zstandard.ZstdDecompressor(dict_data=_dictionary(raw)).stream_reader(archive, read_across_frames=True)
    reader = io.BufferedReader(stream, 1 << 17)
    while reader.readline():  # the version
        headers = {}
        while line := reader.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = reader.read(int(headers["Content-Length"]))
        reader.read(4)
        yield headers, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record in the archives of ``folder``.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` (SHA-1) tell of the full payload
    in either case, for responses as read, for revisits as their headers say.
    """
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for headers, block in read_records(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["WARC-Type"] == "revisit"
                    rows.append((
                        _page(headers["WARC-Record-ID"]),
                        headers.get("WARC-Target-URI"),
                        headers["WARC-Type"],
                        _page(headers["WARC-Refers-To"]) if revisit else None,
                        int(http.rpartition(b": ")[2]) if revisit else len(payload),
                        headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
                        None if revisit else payload,
                    ))
                    held += len(block)
                    if held > 1 << 24:
                        yield _batch(rows, kinds, names)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, kinds, names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parsed, schema)


def _batch(rows, kinds, names) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
