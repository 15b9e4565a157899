"""Reading production returns from CSV exports.

Every column is read as text, header names are normalised, and columns are
bound by name: a CSV with reordered or extra columns still yields the same
typed table, and volumes that are not decimal numbers become null. (Binding a
declared schema to a CSV binds by position, which would silently swap
columns that were delivered in another order.)
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.sources.return_files import REQUIRED_COLUMNS
from prodassure.sources.tables import RAW_RETURN_COLUMNS

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def normalise_header_name(name: str) -> str:
    """'_' between a lower-case and an upper-case letter, lower-cased, outer white space removed."""
    return re.sub(r"([a-z])([A-Z])", r"\1_\2", name).lower().strip()


def normalise_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; colliding names are an error."""
    names = [normalise_header_name(c) for c in df.columns]
    seen = {}
    for raw, norm in zip(df.columns, names):
        if norm in seen:
            raise ValueError(f"columns {seen[norm]!r} and {raw!r} both normalise to {norm!r}")
        seen[norm] = raw
    return df.toDF(*names)


def _decimal(c):
    t = F.trim(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def read_returns_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw returns from CSV files with a header line, in the raw-return column order.

    Each file's columns are bound by its own header, so files may order them
    differently. Columns missing from a file (objectid, unit type, submission
    time) are null.
    """
    lines = spark.read.text(path).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("place"))
    headers = (
        lines.where("file_block_start = 0").groupBy("file_path")
        .agg(F.min_by("value", "place").alias("header"))
        .groupBy("header").agg(F.collect_list("file_path").alias("files")).orderBy("header").collect()
    )
    if not headers:
        raise ValueError(f"no CSV returns at {path}")
    return reduce(DataFrame.unionByName, [_read_alike(spark, row["files"]) for row in headers])


def _read_alike(spark: SparkSession, files: list[str]) -> DataFrame:
    """Raw returns of files that share one header line."""
    df = normalise_headers(spark.read.option("header", True).option("inferSchema", False).csv(files))
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"CSV returns lack required columns {missing}")
    cols = {
        "objectid": F.col("objectid").try_cast("long") if "objectid" in df.columns else F.lit(None).cast("long"),
        "reporting_unit_name": F.col("reporting_unit_name"),
        "production_month": F.col("production_month"),
        "oil_production": _decimal(F.col("oil_production")),
        "gas_production": _decimal(F.col("gas_production")),
        "reporting_unit_type": F.col("reporting_unit_type") if "reporting_unit_type" in df.columns
        else F.lit(None).cast("string"),
        "submitted_at": F.col("submitted_at").try_cast("timestamp") if "submitted_at" in df.columns
        else F.lit(None).cast("timestamp"),
    }
    return df.select(*[cols[c].alias(c) for c in RAW_RETURN_COLUMNS])
