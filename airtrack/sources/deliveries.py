"""Delivered airing files and attribution files.

``airing_log`` holds every line of every delivered airing file as text, with
``source_file``/``line_no``/``landed_at`` lineage.  A delivery is a full
snapshot: the file whose name carries the latest date supersedes all others,
whatever order the files landed in.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrack.functions.names import file_date, file_tag
from airtrack.functions.numbers import parse_number_text
from airtrack.functions.text import as_missing

# The 56 columns of a delivered airing file, in delivered order.
DELIVERED_COLUMNS = (
    "omd_id", "network", "property", "program_starttime", "program_endtime",
    "program_aired", "buy_type", "dp", "spotlength", "spot_date", "spot_starttime",
    "c_b_s", "isci", "daypart", "week_of", "month", "quarter", "uniform_network",
    "airing_type", "isci_adjusted", "creative_title", "spot", "buy_type_category",
    "celebrity", "wdytya_premiere", "adu", "paid_unit", "broadcast_year",
    "broadcast_dow", "adj_impressions", "product", "message", "media_schedule",
    "repeat", "calendar_spotdate", "calendar_month", "calendar_dow", "imps_000",
    "position", "pod_position", "funded_by", "grps", "spot_rate",
    "creative_campaign", "grps_live_sd", "imps_000_live_sd", "grps_actual_c3",
    "imps_000_actual_c3", "feed", "live_telecast", "genre_program", "network_tier",
    "genre_network", "creative_title_uniform", "grps_best_available",
    "imps_000_best_available",
)

# Lineage columns added to each delivered line.
LINEAGE_COLUMNS = ("source_file", "line_no", "landed_at")

# Columns of files that Spark reads whole.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# Lines of a delivered CSV file that are handed on at a time.
LINES_PER_BATCH = 4096

# Lift columns of the attribution file, and its outlier columns as delivered / as stored.
LIFT_COLUMNS = ("lift_total", "lift_acom", "lift_dna")
OUTLIER_COLUMNS = (("Outlier", "outlier"), ("Outlier_Category", "outlier_category"))


def newest_delivery_files(airing_log: DataFrame) -> list[str]:
    """Names of the file(s) whose name holds the latest date.

    Only the distinct file names are scanned (one column, aggregated on the
    executors); the result is bounded by the number of files delivered on
    that one date, so it is safe to bring to the driver.
    """
    files = airing_log.select("source_file").distinct().withColumn("_d", file_date("source_file"))
    latest = files.agg(F.max("_d").alias("_m"))
    newest = files.join(latest, F.col("_d") == F.col("_m")).select("source_file")
    return sorted(r[0] for r in newest.collect())


def newest_delivery(airing_log: DataFrame) -> DataFrame:
    """Rows of the newest delivery.

    The file names are resolved first so that the filter reaches the Parquet
    scan as an ``In`` predicate on ``source_file`` (row-group and partition
    pruning when the log is stored by file).
    """
    names = newest_delivery_files(airing_log)
    return airing_log.where(F.col("source_file").isin(names))


def delivery_catalog(airing_log: DataFrame, attribution: DataFrame) -> DataFrame:
    """One row per delivered file of either kind, with its date, row count and arrival.

    ``is_latest`` marks the file(s) with the greatest name date within each
    kind.  The window runs over the per-file summary, which has one row per
    file, not over the delivered lines.
    """
    airings = airing_log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("landed_at")
    ).withColumn("source_table", F.lit("airing_log"))
    lifts = attribution.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.lit(None).cast("timestamp_ntz").alias("landed_at")
    ).withColumn("source_table", F.lit("attribution"))
    files = airings.unionByName(lifts).withColumns({
        "file_date": file_date("source_file"),
        "tag": file_tag("source_file"),
    })
    latest = F.max("file_date").over(Window.partitionBy("source_table"))
    return files.select(
        "source_table", "source_file", "file_date", "tag", "rows", "landed_at",
        F.coalesce(F.col("file_date") == latest, F.lit(False)).alias("is_latest"),
    )


def attribution_scan(attribution: DataFrame) -> DataFrame:
    """Key, lift and outlier columns of an attribution file, typed.

    Only these six columns are read, so the Parquet scan prunes the rest.
    """
    return attribution.select(
        as_missing("omd_id").alias("omd_id"),
        *[parse_number_text(c).alias(c) for c in LIFT_COLUMNS],
        *[as_missing(src).alias(dst) for src, dst in OUTLIER_COLUMNS],
    )


def read_delivery_csv(spark: SparkSession, path: str, columns=DELIVERED_COLUMNS, by_position: bool = False) -> DataFrame:
    """Read delivered airing CSV text exactly: header row, every value as text.

    Columns are matched to ``columns`` by their header names, so a delivery
    that orders its columns differently still lands in the right place; a
    column the file lacks reads as NULL and extra columns are ignored.  With
    ``by_position`` the header is skipped and columns are taken in order, as a
    positional bulk load does.

    Quoted values may hold commas, doubled quotes and line breaks, so the
    reader runs in multi-line mode with ``"`` as both quote and escape.
    Leading and trailing spaces are kept.  ``''`` and NULL both read as NULL.
    A multi-line CSV file is not splittable, so each file is one task;
    deliveries are many moderate files rather than one huge one.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
    )
    if by_position:
        df = reader.schema(", ".join(f"`{c}` string" for c in columns)).option("enforceSchema", True).csv(path)
        present = set(columns)
    else:
        df = reader.option("inferSchema", False).csv(path)
        present = set(df.columns)
    return df.select([
        (F.when(F.col(f"`{c}`") == "", F.lit(None).cast("string")).otherwise(F.col(f"`{c}`"))
         if c in present else F.lit(None).cast("string")).alias(c)
        for c in columns
    ])


def delivery_lines(files: DataFrame) -> DataFrame:
    """``airing_log`` rows of delivered CSV files that were read whole (``FILE_SCHEMA``), with each file's ``path``.

    Each file's own header says which column is which; a column it lacks is NULL and others are ignored.  Text is
    kept exactly, only '' reads as NULL, and bytes that aren't UTF-8 become replacement characters.  ``line_no``
    counts records, so a value with line breaks doesn't shift it; the first after the header is 2.  ``landed_at``
    is the file's modification time.  Works on streams too.  A file is one task and can have up to 2 GB.
    """
    names = [*DELIVERED_COLUMNS, *LINEAGE_COLUMNS, "path"]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for path, landed, content in zip(*batch.columns):
                text = io.TextIOWrapper(io.BytesIO(content.as_py()), "utf-8-sig", errors="replace", newline="")
                records = filter(None, csv.reader(text))
                header = next(records, [])
                places = [header.index(c) if c in header else None for c in DELIVERED_COLUMNS]
                line_no = 2
                while lines := list(islice(records, LINES_PER_BATCH)):
                    columns = [
                        pa.array([(line[at] or None) if at is not None and at < len(line) else None for line in lines], pa.string())
                        for at in places
                    ]
                    name = path.as_py().rsplit("/", 1)[-1]
                    columns += [pa.repeat(pa.scalar(name), len(lines)), pa.array(range(line_no, line_no + len(lines)), pa.int64()),
                                pa.repeat(landed, len(lines)), pa.repeat(path, len(lines))]
                    yield pa.RecordBatch.from_arrays(columns, names)
                    line_no += len(lines)

    schema = ", ".join(f"`{c}` string" for c in DELIVERED_COLUMNS)
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz"), "content").mapInArrow(
        parsed, f"{schema}, source_file string, line_no long, landed_at timestamp_ntz, path string"
    )


def write_csv(df: DataFrame, path: str, date_format: str = "MM/dd/yyyy") -> None:
    """Write a header CSV that reads back value for value.

    Spaces are kept, quotes are doubled, and dates use the given pattern.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", date_format)
        .csv(path)
    )


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """Files in a landing folder (or glob) with size, arrival time and the date in each name.

    Only file metadata is read: the ``content`` column of the binary-file
    source is never selected, so Spark lists the files without opening them.
    ``is_latest`` marks the file(s) whose name holds the latest date.
    """
    files = (
        spark.read.format("binaryFile").load(landing)
        .select("path", "length", "modificationTime")
        .withColumn("file_date", file_date(F.element_at(F.split("path", "/"), -1)))
    )
    # One row per file, so a window over the whole listing is small.
    latest = F.max("file_date").over(Window.partitionBy())
    return files.select(
        "path", "length", "modificationTime", "file_date",
        F.coalesce(F.col("file_date") == latest, F.lit(False)).alias("is_latest"),
    )
