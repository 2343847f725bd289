"""The publishing jobs: check a delivery, gate it, stage it, rebuild the master, publish.

Every run writes into a fresh folder of its own under the publish root, so a
failed or rejected run never touches what an earlier run published, and
nothing is ever overwritten or deleted.  Staging and the sorted master are
written once and read back, which also cuts the lineage of the later
steps.  Only one-row verdicts and counts come back to the Spark driver.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from airtrack.functions.dates import parse_date_text
from airtrack.functions.names import file_tag
from airtrack.functions.numbers import parse_number_text
from airtrack.functions.text import as_missing
from airtrack.operators.numbering import number_by_ordinal
from airtrack.operators.quality import CURRENT_RULES, EARLIER_RULES, rule_counts
from airtrack.plans.checks import daily_totals_of, gate_of, reconcile_of
from airtrack.plans.master import export_of, numbered_master
from airtrack.plans.outcomes import monthly_grid_changes_of, monthly_grid_from
from airtrack.plans.reports import weekly_grid_changes_of, weekly_grid_of
from airtrack.plans.staging import NUMBER_COLUMNS, build_staging
from airtrack.sources.deliveries import DELIVERED_COLUMNS, newest_delivery_files, read_delivery_csv, write_csv
from airtrack.sources.tables import read_table

log = logging.getLogger(__name__)

# Session setting naming the shared folder that runs publish into.
PUBLISH_DIR_CONF = "airtrack.publish.dir"

# Decimal places of numbers in CSV hand-off files.
CSV_DECIMALS = 6


def publish_root(spark: SparkSession) -> str:
    """The shared folder runs publish into: ``airtrack.publish.dir``, else under the checkpoint folder."""
    configured = spark.conf.get(PUBLISH_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint is None:
        raise RuntimeError(f"set {PUBLISH_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    return checkpoint.rstrip("/") + "/published"


def new_run_dir(spark: SparkSession, kind: str) -> str:
    return f"{publish_root(spark)}/{kind}-{uuid.uuid4().hex}"


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def csv_ready(df: DataFrame, decimals: int = CSV_DECIMALS) -> DataFrame:
    """Render decimals with fixed places for a CSV hand-off (exact decimal rescaling); NULL stays empty."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DecimalType):
            t = f.dataType
            fixed = DecimalType(min(38, t.precision - t.scale + decimals), decimals)
            cols.append(F.col(f.name).cast(fixed).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


MANIFEST = "_manifest"


def write_manifest(spark: SparkSession, folder_dir: str, counts: dict[str, int]) -> None:
    """Mark a publication complete: one row per written table with its row count.

    A reader takes only folders that carry a manifest, so a run that failed
    half-way leaves no table that looks published.
    """
    spark.createDataFrame(sorted(counts.items()), "name string, rows long").coalesce(1).write.mode(
        "errorifexists").parquet(f"{folder_dir}/{MANIFEST}")


def publish_reports(master: DataFrame, spark: SparkSession, tables_dir: str, folder_dir: str) -> dict[str, int]:
    """Write the master export, weekly grid and monthly grid under one folder; return their row counts.

    ``master`` is a numbered master.  The grids read its written export instead
    of making its rows again.
    """
    master_out = _write_parquet(export_of(master), f"{folder_dir}/master")
    weekly_out = _write_parquet(weekly_grid_changes_of(weekly_grid_of(master_out)), f"{folder_dir}/weekly")
    monthly_out = _write_parquet(monthly_grid_changes_of(monthly_grid_from(spark, tables_dir, master_out)), f"{folder_dir}/monthly")
    counts = {"master": master_out.count(), "weekly": weekly_out.count(), "monthly": monthly_out.count()}
    write_manifest(spark, folder_dir, counts)
    return counts


def _newest_file(airing: DataFrame) -> tuple[str, list[str]]:
    files = newest_delivery_files(airing)
    if not files:
        raise ValueError("no delivered file name holds a YYYY-MM-DD date")
    return files[0], files


def _delivery_folder(spark: SparkSession, source_file: str) -> str:
    return spark.range(1).select(file_tag(F.lit(source_file))).first()[0]


def report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write master export, weekly and monthly grids under the newest delivery's date folder."""
    airing = read_table(spark, tables_dir, "airing_log")
    run = new_run_dir(spark, "bundle")
    folder = _delivery_folder(spark, _newest_file(airing)[0])
    master = numbered_master(airing, read_table(spark, tables_dir, "attribution"), read_table(spark, tables_dir, "legacy_log"))
    counts = publish_reports(master, spark, tables_dir, f"{run}/{folder}")
    return spark.createDataFrame(
        [(name, folder, counts[name]) for name in ("master", "weekly", "monthly")],
        "name string, folder string, rows long",
    )


def _surplus(df: DataFrame) -> int:
    keyed = df.select(as_missing("omd_id").alias("k"))
    per_key = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long")).first()[0]


def _errors(df: DataFrame, rules) -> int:
    return rule_counts(df, rules).agg(F.coalesce(F.sum("errors"), F.lit(0)).cast("long")).first()[0]


def _report_recent_days(newest: DataFrame, source_file: str, days: int = 10) -> None:
    """Log the daily totals of the latest ``days`` airing days, the run's sanity check."""
    top = daily_totals_of(newest).orderBy(F.col("calendar_spotdate").desc()).limit(days).collect()
    for r in sorted(top, key=lambda r: r["calendar_spotdate"]):
        log.info("%s %s: %s spots, %s impressions, %s spend", source_file, r["calendar_spotdate"],
                 r["number_spots"], r["total_imps_000"], r["total_spot_rate"])


def attributed_delivery_run(spark: SparkSession, tables_dir: str, **gate_limits) -> DataFrame:
    """The current job end to end; one row describing the run.

    Checks both files for repeated keys, runs the 24 format rules, takes the
    last ten days' totals, and gates the newest delivery.  Only a passing
    delivery is written as an attributed CSV, staged, merged into a rebuilt
    master and published; otherwise the counts of those steps are NULL.
    """
    airing = read_table(spark, tables_dir, "airing_log")
    attribution = read_table(spark, tables_dir, "attribution")
    source_file, files = _newest_file(airing)
    newest = airing.where(F.col("source_file").isin(files))

    repeated = _surplus(newest)
    attribution_repeated = _surplus(attribution)
    format_errors = _errors(newest, CURRENT_RULES)
    _report_recent_days(newest, source_file)
    verdict = gate_of(newest, **gate_limits).where(F.col("source_file") == source_file).first()
    passed = bool(verdict["passed"])

    staged = master_n = weekly_n = monthly_n = None
    if passed:
        run = new_run_dir(spark, "attributed")
        staged_df = _write_parquet(build_staging(airing, attribution), f"{run}/staging")
        write_csv(csv_ready(staged_df), f"{run}/attributed_delivery")
        master = numbered_master(airing, attribution, read_table(spark, tables_dir, "legacy_log"))
        counts = publish_reports(master, spark, tables_dir, f"{run}/{_delivery_folder(spark, source_file)}")
        staged, master_n = staged_df.count(), counts["master"]
        weekly_n, monthly_n = counts["weekly"], counts["monthly"]

    row = (source_file, repeated, attribution_repeated, format_errors, verdict["latest_spot_date"], passed,
           staged, master_n, weekly_n, monthly_n)
    return spark.createDataFrame([row], (
        "source_file string, repeated_keys long, attribution_repeated_keys long, format_errors long, "
        "latest_spot_date date, passed boolean, staged_rows long, master_rows long, weekly_rows long, "
        "monthly_rows long"
    ))


def rekeyed_rows(newest: DataFrame) -> DataFrame:
    """The delivery with its text ids replaced by file-order numbers, numbers at fixed places."""
    numbered = number_by_ordinal(newest, "line_no", "_seq", tie_cols=["source_file"])
    cols = [F.col("_seq").alias("omd_id")]
    for c in DELIVERED_COLUMNS[1:]:
        cols.append(parse_number_text(c).alias(c) if c in NUMBER_COLUMNS else F.col(c))
    return numbered.select(*cols).orderBy("omd_id")


def rekeyed_delivery_run(spark: SparkSession, tables_dir: str, **gate_limits) -> DataFrame:
    """The earlier job end to end; one row describing the run.

    Checks repeated keys and the earlier 11 rules, gates the newest delivery,
    re-keys it in file order and writes it as CSV, reads the written file
    back to confirm its latest airing date, and exports the master.
    """
    airing = read_table(spark, tables_dir, "airing_log")
    source_file, files = _newest_file(airing)
    newest = airing.where(F.col("source_file").isin(files))

    repeated = _surplus(newest)
    format_errors = _errors(newest, EARLIER_RULES)
    _report_recent_days(newest, source_file)
    verdict = gate_of(newest, **gate_limits).where(F.col("source_file") == source_file).first()
    passed = bool(verdict["passed"])

    rekeyed_n = exported_n = None
    if passed:
        run = new_run_dir(spark, "rekeyed")
        write_csv(csv_ready(rekeyed_rows(newest)), f"{run}/rekeyed_delivery")
        loaded = read_delivery_csv(spark, f"{run}/rekeyed_delivery")
        check = reconcile_of(newest, loaded.select(parse_date_text("spot_date").cast(DateType()).alias("spot_date")))
        if not check.first()["matches"]:
            raise RuntimeError("the re-keyed file does not hold the delivery's latest airing")
        rekeyed_n = loaded.count()
        master = numbered_master(airing, read_table(spark, tables_dir, "attribution"), read_table(spark, tables_dir, "legacy_log"))
        exported_n = _write_parquet(export_of(master), f"{run}/master_export").count()
        write_manifest(spark, run, {"rekeyed": rekeyed_n, "master_export": exported_n})

    return spark.createDataFrame(
        [(source_file, repeated, format_errors, verdict["latest_spot_date"], passed, rekeyed_n, exported_n)],
        "source_file string, repeated_keys long, format_errors long, latest_spot_date date, passed boolean, "
        "rekeyed_rows long, exported_rows long",
    )


# Tables a complete report publication holds.
PUBLISHED_TABLES = ("master", "weekly", "monthly")


def latest_publication(spark: SparkSession, kind: str = "attributed") -> str | None:
    """The newest complete report folder of a kind of run (``attributed`` or ``bundle``), or None.

    Only folders whose manifest was written count; the manifests are listed
    through the binary-file source without reading any content.
    """
    pattern = f"{publish_root(spark)}/{kind}-*/*/{MANIFEST}/*.parquet"
    try:
        manifests = spark.read.format("binaryFile").load(pattern).select("path", "modificationTime")
        newest = manifests.orderBy(F.col("modificationTime").desc(), F.col("path").desc()).limit(1).collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if not newest:
        return None
    return newest[0]["path"].rsplit(f"/{MANIFEST}/", 1)[0]


def open_publication(spark: SparkSession, folder: str, view_prefix: str = "published_") -> dict[str, DataFrame]:
    """Point temporary views ``<prefix>master``, ``<prefix>weekly`` and ``<prefix>monthly`` at a publication."""
    tables = {}
    for name in PUBLISHED_TABLES:
        df = spark.read.parquet(f"{folder}/{name}")
        df.createOrReplaceTempView(view_prefix + name)
        tables[name] = df
    return tables
