"""Ingestion of delivered CSV return files held as text in a table.

Each row of ``return_files`` holds one whole CSV file. Files are split into
lines inside the row, the header travels with every line of its file (no
join), fields are split on commas outside double quotes, and columns are
bound by their normalised header name, never by position. A file is usable
when its header has the four required columns and no name twice; a data line
is usable when it has as many fields as the header. Unusable files and lines
are returned by their own functions, so a job can write them aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodassure.functions.columns import strip_outer_ws

# Columns a file must have, and the optional one that is bound when present.
REQUIRED_COLUMNS = ("reporting_unit_name", "production_month", "oil_production", "gas_production")
OPTIONAL_COLUMNS = ("reporting_unit_type",)

RAW_FILE_RETURN_COLUMNS = (
    "file_id",
    "line_no",
    "reporting_unit_name",
    "production_month",
    "oil_production",
    "gas_production",
    "reporting_unit_type",
)

# Stands for a comma between fields while the commas within quotes are kept.
_BETWEEN = "\x1f"
# A decimal number, optionally signed, optionally with an exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _fields(line: Column) -> Column:
    """Fields of a line, split at the commas that an even number of double quotes follows."""
    parts = F.split(line, '"', -1)
    last = F.size(parts) - 1
    marked = F.transform(parts, lambda part, i: F.when((last - i) % 2 == 0, F.translate(part, ",", _BETWEEN)).otherwise(part))
    return F.split(F.array_join(marked, '"'), _BETWEEN, -1)


def _unquote_all(arr: Column) -> Column:
    """Field values: a double-quoted field loses its outer quotes, and doubled quotes become one."""
    return F.transform(
        arr,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.regexp_replace(f, r'^"|"$', ""), '""', '"'),
        ).otherwise(f),
    )


def normalise_header(name: Column) -> Column:
    """'_' between a lower-case and an upper-case letter, lower-cased, outer white space removed."""
    snake = F.lower(F.regexp_replace(name, "([a-z])([A-Z])", "$1_$2"))
    return strip_outer_ws(snake)


def _lines(content: Column) -> Column:
    """Physical lines of a file, without a leading byte-order mark or carriage returns at line ends."""
    text = F.regexp_replace(content, "^\ufeff", "")
    return F.transform(F.split(text, "\n", -1), lambda x: F.regexp_replace(x, "\r$", ""))


def _header(content: Column) -> Column:
    """Normalised header names, from the file's first line only."""
    first = F.regexp_replace(F.substring_index(content, "\n", 1), "^\ufeff|\r$", "")
    return F.transform(_unquote_all(_fields(first)), normalise_header)


def _with_lines(files: DataFrame) -> DataFrame:
    """Files with their header and line array, each computed once per file."""
    return files.select(
        "file_id", "file_name", _header(F.col("content")).alias("header"), _lines(F.col("content")).alias("lines")
    )


def file_lines(files: DataFrame) -> DataFrame:
    """One row per physical line: file, 1-based line number, text, and the file's header."""
    return _with_lines(files).select(
        "file_id", "file_name", "header", F.posexplode("lines").alias("pos", "line")
    ).select("file_id", "file_name", "header", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def _is_blank(line: Column) -> Column:
    return F.regexp_replace(line, r"[\s\p{Z}]", "") == F.lit("")


def _header_checks(header: Column) -> dict:
    missing = F.filter(
        F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), lambda c: ~F.array_contains(header, c)
    )
    collision = F.size(F.array_distinct(header)) < F.size(header)
    extra = F.filter(header, lambda c: ~c.isin(*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS))
    return {"missing": missing, "collision": collision, "extra": extra}


def data_lines(files: DataFrame) -> DataFrame:
    """Non-blank lines after the header, with their fields and the header checks."""
    lines = file_lines(files)
    data = lines.where((F.col("line_no") > 1) & ~_is_blank(F.col("line")))
    checks = _header_checks(F.col("header"))
    return data.select(
        "file_id",
        "file_name",
        "line_no",
        "header",
        _unquote_all(_fields(F.col("line"))).alias("fields"),
        (F.size(checks["missing"]) == 0).alias("_has_required"),
        checks["collision"].alias("_collision"),
    ).withColumn("_usable_file", F.col("_has_required") & ~F.col("_collision")).withColumn(
        "_width_ok", F.size("fields") == F.size("header")
    )


def _volume(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def ingest_return_files(files: DataFrame) -> DataFrame:
    """Raw returns of every usable line of every usable file, columns bound by name."""
    lines = data_lines(files).where(F.col("_usable_file") & F.col("_width_ok"))
    row = F.map_from_arrays(F.col("header"), F.col("fields"))
    return lines.select(
        "file_id",
        "line_no",
        row["reporting_unit_name"].alias("reporting_unit_name"),
        row["production_month"].alias("production_month"),
        _volume(row["oil_production"]).alias("oil_production"),
        _volume(row["gas_production"]).alias("gas_production"),
        row["reporting_unit_type"].alias("reporting_unit_type"),
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Files that cannot be ingested, with the reason."""
    header = _header(F.col("content"))
    checks = _header_checks(header)
    reason = F.concat_ws(
        "; ",
        F.when(F.size(checks["missing"]) > 0, F.concat(F.lit("missing columns: "), F.concat_ws(",", checks["missing"]))),
        F.when(checks["collision"], F.lit("colliding column names")),
    )
    return files.select("file_id", "file_name", reason.alias("reason")).where(F.col("reason") != "")


def bad_lines(files: DataFrame) -> DataFrame:
    """Data lines of usable files whose field count differs from the header's."""
    lines = data_lines(files).where(F.col("_usable_file") & ~F.col("_width_ok"))
    return lines.select(
        "file_id",
        "file_name",
        "line_no",
        F.size("fields").cast("long").alias("fields"),
        F.size("header").cast("long").alias("expected_fields"),
    )


def schema_audit(files: DataFrame) -> DataFrame:
    """Per file: normalised columns, missing and extra columns, line counts, usability.

    Computed inside each file's row with array functions: no explode, no shuffle.
    """
    staged = _with_lines(files).select(
        "file_id",
        "file_name",
        "header",
        F.filter(F.slice(F.col("lines"), 2, 1 << 30), lambda x: ~_is_blank(x)).alias("data"),
    )
    bad = F.filter(F.col("data"), lambda x: F.size(_fields(x)) != F.size(F.col("header")))
    checks = _header_checks(F.col("header"))
    return staged.select(
        "file_id",
        "file_name",
        F.col("header").alias("header_columns"),
        checks["missing"].alias("missing_required"),
        checks["extra"].alias("extra_columns"),
        checks["collision"].alias("has_collision"),
        F.size("data").cast("long").alias("data_lines"),
        F.size(bad).cast("long").alias("bad_lines"),
        ((F.size(checks["missing"]) == 0) & ~checks["collision"]).alias("usable"),
    )


def header_names(files: DataFrame) -> DataFrame:
    """(file_id, position, raw_name, normalised_name) for every header field, position from 1."""
    first = F.regexp_replace(F.substring_index(F.col("content"), "\n", 1), "^\ufeff|\r$", "")
    raw = _unquote_all(_fields(first))
    return files.select("file_id", F.posexplode(raw).alias("pos", "raw_name")).select(
        "file_id",
        (F.col("pos") + 1).cast("long").alias("position"),
        "raw_name",
        normalise_header(F.col("raw_name")).alias("normalised_name"),
    )
