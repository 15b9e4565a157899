"""Parquet readers for the input tables.

Each reader returns a lazy DataFrame; Catalyst prunes columns and pushes
filters into the Parquet scan, so readers never select more than callers use.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

PRODUCTION_RETURNS = "production_returns"
RETURN_FILES = "return_files"
FIELD_REGISTER = "field_register"
PRICE_SCENARIOS = "price_scenarios"
COMMODITY_PRICES = "commodity_prices"
SEA_TEMPERATURES = "sea_temperatures"

# Column order of a raw production return.
RAW_RETURN_COLUMNS = (
    "objectid",
    "reporting_unit_name",
    "production_month",
    "oil_production",
    "gas_production",
    "reporting_unit_type",
    "submitted_at",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The table, or None where the folder has none of that name."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition an input read by fewer tasks than the session's cores.

    A table stored as one Parquet row group is scanned by one task, and the
    cleaning expressions after the scan would run there too. Hashing on a
    row id (rather than round-robin, which sorts first) spreads the rows.
    Large inputs made of many files or row groups already have enough
    partitions and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw monthly production returns, one row per return received."""
    return spread(read_table(spark, data_dir, PRODUCTION_RETURNS).select(*RAW_RETURN_COLUMNS), "objectid")
