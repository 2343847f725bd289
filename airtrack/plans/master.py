"""The master airing table: legacy history and the current delivery in one model.

Both sources are conformed to the same 64 business columns (renames, typed
NULL pads, an agency tag), unioned by name, and finished in one projection:
legacy rows take their plain impressions as best-available impressions, and
carets and replacement characters leave the creative titles.  The
chronological ``row_number`` is added only where a query needs it, because
numbering is the one step that must materialise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from airtrack.functions.segments import is_drtv, is_ntv
from airtrack.functions.text import INVALID_CHAR_MARK, REPLACEMENT_CHAR, remove_chars, strip_title_chars
from airtrack.operators.heavy_keys import heavy_keys, is_one_of, left_join
from airtrack.operators.numbering import number_in_order
from airtrack.plans.staging import ATTRIBUTION_COLUMNS, build_staging, keyed_lifts, typed_rows
from airtrack.sources.deliveries import attribution_scan
from airtrack.sources.tables import read_table

# Agency tags: the previous agency's history and the current agency's deliveries.
LEGACY_AGENCY = "Ocean"
CURRENT_AGENCY = "OMD"

MONEY = "decimal(15,5)"

# The 64 business columns of the master, in table order, with their types.
# A number after "string" is the declared maximum length of the text.
MASTER_COLUMNS = (
    ("agency_dsc", "string", 100), ("omd_id", "string", 250), ("network", "string", 250),
    ("property", "string", 250), ("program_starttime", "string", 50),
    ("program_endtime", "string", 50), ("program_aired", "string", 200),
    ("buy_type", "string", 50), ("dp", "string", 15), ("spotlength", "string", 15),
    ("spot_date", "date", None), ("spot_starttime", "string", 50), ("c_b_s", "string", 50),
    ("isci", "string", 50), ("daypart", "string", 50), ("broadcast_week", "date", None),
    ("broadcast_month", "date", None), ("quarter", "string", 15),
    ("uniform_network", "string", 250), ("airing_type", "string", 50),
    ("isci_adjusted", "string", 50), ("creative_title", "string", 200), ("spot", "string", 5),
    ("buy_type_category", "string", 150), ("celebrity", "string", 200),
    ("wdytya_premiere", "string", 100), ("adu", "string", 10), ("paid_unit", "string", 10),
    ("broadcast_year", "string", 10), ("broadcast_dow", "string", 50),
    ("adj_impressions", MONEY, None), ("product", "string", 50), ("message", "string", 50),
    ("media_schedule", "string", 50), ("repeat", "string", 50),
    ("calendar_spotdate", "date", None), ("calendar_month", "date", None),
    ("calendar_dow", "string", 100), ("imps_000", MONEY, None), ("position", MONEY, None),
    ("pod_position", MONEY, None), ("funded_by", "string", 50), ("grps", MONEY, None),
    ("net_rate", MONEY, None), ("full_rate", MONEY, None), ("rate", MONEY, None),
    ("creative_campaign", "string", None), ("grps_live_sd", MONEY, None),
    ("imps_000_live_sd", MONEY, None), ("grps_actual_c3", MONEY, None),
    ("imps_000_actual_c3", MONEY, None), ("feed", "string", 50),
    ("live_telecast", "string", 150), ("genre_program", "string", 250),
    ("network_tier", "string", 150), ("genre_network", "string", 250),
    ("creative_title_uniform", "string", 250), ("grps_best_available", MONEY, None),
    ("imps_000_best_available", MONEY, None), ("lift_total", MONEY, None),
    ("lift_acom", MONEY, None), ("lift_dna", MONEY, None), ("outlier", "string", 50),
    ("outlier_category", "string", 200),
)
MASTER_NAMES = tuple(name for name, _, _ in MASTER_COLUMNS)

# Legacy source column for each master column whose name differs; None pads with NULL.
LEGACY_SOURCES = {
    "omd_id": "id",
    "program_starttime": "property_starttime",
    "program_endtime": "property_endtime",
    "program_aired": None,
    "quarter": "broadcast_quarter",
    "paid_unit": None,
    "broadcast_dow": "dow",
    "repeat": "broadcast_rerun",
    "pod_position": None,
    "net_rate": "net_spend",
    "rate": "spend",
    "grps_live_sd": None,
    "imps_000_live_sd": None,
    "grps_actual_c3": None,
    "imps_000_actual_c3": None,
    "feed": None,
    "live_telecast": None,
    "genre_program": None,
    "genre_network": None,
    "creative_title_uniform": None,
    "grps_best_available": None,
    "imps_000_best_available": None,
    "lift_total": None,
    "lift_acom": None,
    "lift_dna": None,
    "outlier": None,
    "outlier_category": None,
}

# Staging source column for each master column whose name differs; None pads with NULL.
CURRENT_SOURCES = {
    "broadcast_week": "week_of",
    "broadcast_month": "month",
    "net_rate": "spot_rate",
    "rate": None,
    "full_rate": None,
}

# Export order of the published master (omd_id, broadcast_year, feed,
# live_telecast and network_tier are not exported).
EXPORT_COLUMNS = (
    "row_number", "agency_dsc", "network", "uniform_network", "genre_network", "c_b_s",
    "property", "program_starttime", "program_endtime", "program_aired", "genre_program",
    "creative_campaign", "creative_title", "creative_title_uniform", "buy_type",
    "buy_type_category", "funded_by", "product", "message", "spot_date",
    "calendar_spotdate", "calendar_month", "calendar_dow", "spot_starttime", "spotlength",
    "broadcast_week", "quarter", "broadcast_month", "broadcast_dow", "dp", "daypart",
    "position", "pod_position", "isci", "isci_adjusted", "airing_type", "spot", "celebrity",
    "wdytya_premiere", "adu", "paid_unit", "media_schedule", "repeat", "net_rate", "rate",
    "full_rate", "imps_000_best_available", "imps_000", "imps_000_live_sd",
    "imps_000_actual_c3", "adj_impressions", "grps_best_available", "grps", "grps_live_sd",
    "grps_actual_c3", "lift_total", "lift_acom", "lift_dna", "outlier", "outlier_category",
)


def _conformed(source: Column | None, dtype: str, max_len: int | None, truncate: bool) -> Column:
    if source is None:
        return F.lit(None).cast(dtype)
    if dtype == "string":
        text = source.cast("string")
        return F.substring(text, 1, max_len) if (truncate and max_len) else text
    return source.cast(DecimalType(15, 5)) if dtype == MONEY else source.cast(dtype)


def conform(df: DataFrame, agency: str, renames: dict, truncate_text: bool) -> DataFrame:
    """Map a source to the 64 master columns in one projection.

    ``renames`` gives the source column of each master column whose name
    differs, or None for a typed NULL.  With ``truncate_text`` text is cut to
    the declared length, as a cast to a bounded text type does.
    """
    cols = []
    for name, dtype, max_len in MASTER_COLUMNS:
        if name == "agency_dsc":
            cols.append(F.lit(agency).alias(name))
            continue
        src_name = renames.get(name, name)
        src = None if src_name is None else F.col(src_name)
        cols.append(_conformed(src, dtype, max_len, truncate_text).alias(name))
    return df.select(*cols)


def conform_legacy_rows(legacy_log: DataFrame) -> DataFrame:
    return conform(legacy_log, LEGACY_AGENCY, LEGACY_SOURCES, truncate_text=True)


def conform_current_rows(staging: DataFrame) -> DataFrame:
    return conform(staging, CURRENT_AGENCY, CURRENT_SOURCES, truncate_text=False)


def finish_master(unioned: DataFrame) -> DataFrame:
    """Backfill legacy best-available impressions and clean the titles, in one projection.

    Legacy rows take ``imps_000`` even when it is NULL; current rows keep
    their own value, NULL staying NULL (this is not a coalesce).
    """
    legacy = F.col("agency_dsc") == F.lit(LEGACY_AGENCY)
    strip = INVALID_CHAR_MARK + REPLACEMENT_CHAR
    title = lambda c: F.when(legacy, remove_chars(c, strip)).otherwise(strip_title_chars(c))
    return unioned.withColumns({
        "imps_000_best_available": F.when(legacy, F.col("imps_000")).otherwise(F.col("imps_000_best_available")),
        "creative_title": title("creative_title"),
        "creative_title_uniform": title("creative_title_uniform"),
    })


def master_from(staging: DataFrame, legacy_log: DataFrame) -> DataFrame:
    """The 64-column master rows (no row number) from staging and legacy history."""
    unioned = conform_legacy_rows(legacy_log).unionByName(conform_current_rows(staging))
    return finish_master(unioned)


def master_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master's rows without the chronological number, for aggregating reports."""
    staging = build_staging(read_table(spark, tables_dir, "airing_log"), read_table(spark, tables_dir, "attribution"))
    return master_from(staging, read_table(spark, tables_dir, "legacy_log"))


def chronological_order() -> list[Column]:
    """Airing date first (NULL dates last), then agency, id and every other column."""
    rest = [n for n in MASTER_NAMES if n not in ("spot_date", "agency_dsc", "omd_id")]
    return [F.col(c).asc_nulls_last() for c in ("spot_date", "agency_dsc", "omd_id", *rest)]


# Master rows of one airing that are made at a time.
RUN_ROWS = 1 << 14


def numbered_master(airing_log: DataFrame, attribution: DataFrame, legacy_log: DataFrame) -> DataFrame:
    """The master of the newest delivery with ``row_number`` 1..N in chronological order, and in that order.

    An airing whose id has very many lifts, such as a missing id, is sorted once and takes as many numbers as it will have
    rows.  Lifts come last in the order, so these rows follow each other and are made after the sort.
    """
    rows, lifts = typed_rows(airing_log), keyed_lifts(attribution_scan(attribution))
    # The master shows two ids alike if they differ only in undecodable characters; such ones are sorted with their lifts.
    found = heavy_keys(rows, lifts, "_key")
    heavy = [k for k in found if k is None or not {INVALID_CHAR_MARK, REPLACEMENT_CHAR} & set(k)]
    if not heavy:
        single = master_from(left_join(rows, lifts, "_key", found), legacy_log)
        numbered = number_in_order(single, chronological_order(), "row_number")
        return _in_order(numbered, numbered.count()).select(*MASTER_NAMES, "row_number")
    many = is_one_of("_key", heavy)
    others = [k for k in found if k not in heavy]
    single = master_from(left_join(rows.where(~many), lifts.where(~many), "_key", others), legacy_log)
    their_lifts = lifts.where(many)
    sorted_once = single.withColumns({"_copies": F.lit(None).cast("long"), "_rows": F.lit(1).cast("long")}).unionByName(
        _before_lifts(rows.where(many), their_lifts))
    numbered = number_in_order(sorted_once, chronological_order(), "_first", weight="_rows")
    return _with_lifts(numbered, their_lifts)


def _before_lifts(rows: DataFrame, lifts: DataFrame) -> DataFrame:
    """Master rows still without their lifts: equal ones once, with their number and that of the rows they will make."""
    pads = {c: F.lit(None).cast("string") for c in ATTRIBUTION_COLUMNS}
    equal = finish_master(conform_current_rows(rows.withColumns(pads))).groupBy(*MASTER_NAMES).agg(
        F.count(F.lit(1)).alias("_copies"))
    per_key = F.broadcast(lifts.groupBy("_key").agg(F.count(F.lit(1)).alias("_lifts")))
    return equal.join(per_key, F.col("omd_id").eqNullSafe(F.col("_key"))).select(
        *MASTER_NAMES, "_copies", (F.col("_copies") * F.col("_lifts")).alias("_rows"))


def _in_order(numbered: DataFrame, total: int) -> DataFrame:
    """Rows sorted by ``row_number``, in partitions that hold equal shares of the numbers up to ``total``."""
    parts = int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.floor((F.col("row_number") - 1) * parts / F.lit(max(1, total))).cast("int")
    return numbered.repartitionById(parts, share).sortWithinPartitions("row_number")


def _with_lifts(numbered: DataFrame, lifts: DataFrame) -> DataFrame:
    """Make the rows that ``numbered`` stands for, in order, each with its lift."""
    total = numbered.agg(F.sum("_rows")).first()[0]
    runs = numbered.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_rows") - 1, F.lit(RUN_ROWS).cast("long"))))
    runs = _in_order(runs.withColumn("row_number", F.col("_first") + F.col("_from")), total)
    last = F.least(F.col("_from") + RUN_ROWS, "_rows") - 1
    made = runs.withColumn("_at", F.explode(F.sequence("_from", last))).withColumn("_turn", F.floor(F.col("_at") / F.col("_copies")))
    order = Window.partitionBy("_key").orderBy(*[F.col(c).asc_nulls_last() for c in ATTRIBUTION_COLUMNS])
    ranked = lifts.select("_key", F.struct(*ATTRIBUTION_COLUMNS).alias("_lift"), (F.row_number().over(order) - 1).cast("long").alias("_rank"))
    same = F.col("omd_id").eqNullSafe(F.col("_key")) & (F.col("_turn") == F.col("_rank"))
    value = lambda c: F.when(F.col("_turn").isNull(), F.col(c)).otherwise(F.col(f"_lift.{c}")).alias(c)
    return made.join(F.broadcast(ranked), same, "left").select(
        *[value(c) if c in ATTRIBUTION_COLUMNS else c for c in MASTER_NAMES], (F.col("_first") + F.col("_at")).alias("row_number"))


def build_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full master: 64 business columns and ``row_number``."""
    return numbered_master(*(read_table(spark, tables_dir, name) for name in ("airing_log", "attribution", "legacy_log")))


def conform_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-agency staging rows in the master model."""
    staging = build_staging(read_table(spark, tables_dir, "airing_log"), read_table(spark, tables_dir, "attribution"))
    return conform_current_rows(staging)


def conform_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy-agency history in the master model."""
    return conform_legacy_rows(read_table(spark, tables_dir, "legacy_log"))


def best_available_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-available impressions per master row after the legacy backfill."""
    return master_rows(spark, tables_dir).select("agency_dsc", "omd_id", "imps_000", "imps_000_best_available")


def chronological_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each master row's chronological number with its date and identity."""
    return build_master(spark, tables_dir).select("row_number", "agency_dsc", "omd_id", "spot_date")


def master_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master in report column order, sorted by its chronological number."""
    return export_of(build_master(spark, tables_dir))


def export_of(master: DataFrame) -> DataFrame:
    """``master``, which is sorted as ``numbered_master`` makes it, in report column order."""
    return master.select(*EXPORT_COLUMNS)


def buy_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NTV, DRTV or NONE for every master row."""
    m = build_master(spark, tables_dir)
    ntv = F.coalesce(is_ntv("buy_type_category", "c_b_s"), F.lit(False))
    drtv = F.coalesce(is_drtv("buy_type_category", "c_b_s"), F.lit(False))
    segment = F.when(ntv, "NTV").when(drtv, "DRTV").otherwise("NONE")
    return m.select("row_number", "agency_dsc", "omd_id", segment.alias("segment"))
