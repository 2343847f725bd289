"""Loading delivered CSV files of any size by several tasks each.

A quoted value may hold line breaks, so a block of a file doesn't show by itself where a record begins.  But a line
begins a record exactly if an even number of quotes stands before it in the file.  A first pass counts, for each block
that Spark reads, its quotes and the records that begin in it, both for an even and for an odd number of quotes before
it.  Running sums over these few rows give every block its place, and a second pass parses all blocks side by side.
A record that runs over a block's end is put together from its pieces afterwards.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrack.sources.deliveries import DELIVERED_COLUMNS

COUNTS = "source_file string, block long, quotes long, if_even long, if_odd long, header string"
ROWS = ", ".join(f"`{c}` string" for c in DELIVERED_COLUMNS) + ", source_file string, line_no long, landed_at timestamp_ntz"


def _lines(spark: SparkSession, landing: str) -> DataFrame:
    """The files' physical lines in order, with the block that each one comes from."""
    # File names are URL-encoded here, where a plus is a plus.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    raw = F.col("value").cast("binary")
    return spark.read.option("lineSep", "\n").text(landing).select(
        name.alias("source_file"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block"), raw.alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
        F.col("value").isin("", "\r").alias("is_empty"),
    )


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Neighbouring rows of one block."""
    files, blocks = batch.column("source_file").to_pylist(), batch.column("block").to_numpy()
    begin = 0
    for k in range(1, len(files) + 1):
        if k == len(files) or blocks[k] != blocks[begin] or files[k] != files[begin]:
            yield (files[begin], int(blocks[begin])), batch.slice(begin, k - begin)
            begin = k


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("source_file", pa.string()), ("block", pa.int64()), ("quotes", pa.int64()),
                        ("if_even", pa.int64()), ("if_odd", pa.int64()), ("header", pa.string())])
    place, quotes, begun, header = None, 0, [0, 0], b""

    def counts():
        text = header.decode("utf-8-sig", "replace") if place[1] == 0 else None
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, (*place, quotes, *begun, text)))], schema)

    for batch in batches:
        for now, run in _runs(batch):
            if now != place:
                if place is not None:
                    yield counts()
                place, quotes, begun, header = now, 0, [0, 0], b""
            own = run.column("quotes").to_numpy().astype(np.int64)
            before = quotes + np.cumsum(own) - own
            filled = ~run.column("is_empty").to_numpy(zero_copy_only=False)
            if place[1] == 0 and begun[0] <= 1:
                # The first record, up to the line where its quotes are even again.
                for line, odd, some in zip(run.column("line"), before % 2, filled):
                    if odd or (some and not header):
                        header += (line.as_py() or b"") + b"\n"
                    elif header:
                        break
            begun = [begun[k] + int((filled & (before % 2 == k)).sum()) for k in (0, 1)]
            quotes += int(own.sum())
    if place is not None:
        yield counts()


def _parsed(texts: list[bytes], places: list[int | None]) -> list[list]:
    """Delivered columns of whole records; '' is NULL, and bytes that aren't UTF-8 become replacement characters."""
    text = b"".join(texts).decode("utf-8", "replace")
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    return [
        [(record[at] or None) if at is not None and at < len(record) else None for record in records] for at in places
    ]


def _header_places(header: str) -> list[int | None]:
    names = next(csv.reader(io.StringIO(header, newline="")), [])
    return [names.index(c) if c in names else None for c in DELIVERED_COLUMNS]


def _loaded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of whole records, and pieces of those that run over a block's border."""
    csv.field_size_limit(2**31 - 1)
    schema = pa.schema([*[(c, pa.string()) for c in DELIVERED_COLUMNS], ("source_file", pa.string()), ("line_no", pa.int64()),
                        ("landed_at", pa.timestamp("us")), ("block", pa.int64()), ("piece", pa.binary()), ("header", pa.string())])
    place = landed = header = None
    odd, record, waiting = False, 0, []

    def piece():
        row = dict(source_file=place[0], line_no=record, landed_at=landed, block=place[1], piece=b"".join(waiting), header=header)
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        for now, run in _runs(batch):
            if now != place:
                if waiting:
                    yield piece()
                place, landed, header = now, run.column("landed_at")[0].as_py(), run.column("header")[0].as_py()
                places = _header_places(header)
                odd = bool(run.column("odd")[0].as_py())
                # ``record`` numbers the record being read; a block that begins inside one goes on with it.
                record, waiting, torn = run.column("records")[0].as_py(), [], odd
            # A record that an earlier batch left open is the first to be whole.
            whole, first = [], record if waiting else record + 1
            for line, quotes, empty in zip(run.column("line"), run.column("quotes").to_numpy(), run.column("is_empty").to_pylist()):
                if not odd:
                    if empty:
                        continue
                    record += 1
                waiting.append((line.as_py() or b"") + b"\n")
                odd ^= bool(quotes % 2)
                if not odd:
                    if torn:
                        yield piece()
                        torn, first = False, record + 1
                    elif record > 1:
                        whole += waiting
                    else:
                        first = 2  # the header
                    waiting = []
            if whole:
                columns = _parsed(whole, places)
                size = len(columns[0])
                yield pa.RecordBatch.from_arrays([
                    *[pa.array(c, pa.string()) for c in columns], pa.repeat(pa.scalar(place[0]), size),
                    pa.array(range(first, first + size), pa.int64()), pa.repeat(pa.scalar(landed, pa.timestamp("us")), size),
                    pa.nulls(size, pa.int64()), pa.nulls(size, pa.binary()), pa.nulls(size, pa.string()),
                ], schema=schema)
    if waiting:
        yield piece()


def _mended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for row in batch.to_pylist():
            columns = _parsed([b"".join(row["pieces"])], _header_places(row["header"]))
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c, pa.string()) for c in columns], pa.array([row["source_file"]]), pa.array([row["line_no"]]),
                 pa.array([row["landed_at"]], pa.timestamp("us"))], [*DELIVERED_COLUMNS, "source_file", "line_no", "landed_at"],
            )


def load_deliveries(spark: SparkSession, landing: str, table: str | None = None) -> DataFrame:
    """Write delivered CSV files in a folder (or glob) as a table of ``airing_log`` rows, and read it back.

    Each file's own header says which column is which; a column it lacks is NULL and others are ignored.  Text is kept
    exactly, only '' reads as NULL, and bytes that aren't UTF-8 become replacement characters.  ``line_no`` counts
    records, so a value with line breaks doesn't shift it; the first after the header is 2.  Records of empty values
    count, empty lines between records don't.  ``landed_at`` is the file's modification time.

    Values that hold quotes must be quoted, with inner quotes doubled, and lines must end in ``\\n`` or ``\\r\\n``.
    ``table`` must not exist yet; by default it is a new folder beside the session's checkpoints.  If Spark cuts the
    files into other blocks on the second pass, which takes a change of cluster in between, the load fails.
    """
    table = table or f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/deliveries-{uuid.uuid4().hex}"
    lines = _lines(spark, landing)
    counts = lines.withColumn("line", F.when(F.col("block") == 0, F.col("line"))).mapInArrow(_counted, COUNTS)
    counts.write.parquet(f"{table}/blocks")

    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("source_file")
    odd = F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2
    known = spark.read.parquet(f"{table}/blocks").withColumns({"odd": odd, "header": F.max("header").over(whole)})
    begun = F.when(F.col("odd") == 0, F.col("if_even")).otherwise(F.col("if_odd"))
    known = known.withColumn("_begun", begun).select(
        F.col("source_file").alias("_file"), F.col("block").alias("_block"), "odd", "header",
        F.coalesce(F.sum("_begun").over(earlier), F.lit(0)).alias("records"),
    )
    # One row per block of 128 MB or so.  A broadcast join also leaves the lines in their order.
    placed = lines.join(F.broadcast(known), (F.col("source_file") == F.col("_file")) & (F.col("block") == F.col("_block")), "left")
    sure = F.when(F.col("records").isNull(), F.raise_error(F.lit("the files were cut into other blocks; load them again")))
    placed.withColumn("records", F.coalesce("records", sure.cast("long"))).drop("_file", "_block").mapInArrow(
        _loaded, f"{ROWS}, block long, piece binary, header string"
    ).write.parquet(f"{table}/parsed")

    parsed = spark.read.parquet(f"{table}/parsed")
    pieces = parsed.where("piece IS NOT NULL").groupBy("source_file", "line_no", "landed_at", "header").agg(
        F.array_sort(F.collect_list(F.struct("block", "piece"))).piece.alias("pieces")  # the pieces of one record
    )
    pieces.mapInArrow(_mended, ROWS).write.parquet(f"{table}/mended")
    columns = [F.col(f"`{c}`") for c in (*DELIVERED_COLUMNS, "source_file", "line_no", "landed_at")]
    return parsed.where("piece IS NULL").select(*columns).unionByName(spark.read.parquet(f"{table}/mended"))
