"""Stored tables.  Each table is a Parquet dataset named ``<name>.parquet`` in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# The stored tables of the airing-log model.
TABLES = (
    "airing_log", "attribution", "legacy_log", "visit_log", "registrations", "subscriptions", "net_sales",
    "promotions", "products", "reportable_skus", "program_groups", "countries",
)


def register_tables(spark: SparkSession, tables_dir: str, names=TABLES) -> list[str]:
    """Register each stored table as a temporary view of its own name, for ad-hoc ``spark.sql``."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return list(names)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table lazily; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
