"""Which governance flags a fault in the data may explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.functions.columns import month_text
from prodassure.functions.formatting import round_exact
from prodassure.operators.cleaning import clean_returns
from prodassure.operators.governance import run_severity
from prodassure.operators.sizing import broadcast_if_small
from prodassure.params import DEFAULT_PRICE_GBP, DEFAULT_THRESHOLD_PCT, AssuranceParams
from prodassure.plans.pipeline import assurance_tables, run_folder
from prodassure.sources.tables import read_returns
from prodassure.sources.workspace import write_and_read


def flag_explanations(
    spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP, threshold: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Every flag traced back to its return, with the faults that may explain it.

    A return can lack a reading, which counts as no output; it can have been
    delivered more than once; or a later submission can have superseded it for
    the same month. That submission clears the flag if none of its own rows is
    flagged. ``unexplained`` flags have no missing reading, no repeated
    delivery and no clearing revision.
    """
    raw, folder = read_returns(spark, data_dir), run_folder(spark, "flag-explanations")
    params = AssuranceParams(price_per_boe=price, threshold_pct=threshold)
    tables = assurance_tables(raw, folder, params, carry=("objectid", "oil_raw_null", "gas_raw_null"))
    flagged = tables.audited.where("is_breach")

    repeated = write_and_read(raw.groupBy("objectid").count().where("count > 1").select("objectid", F.lit(True).alias("repeated")), f"{folder}/repeated")
    current = clean_returns(raw).where("report_month is not null").groupBy("unit_key", "report_month").agg(
        F.max_by("objectid", F.struct("submitted_at", "objectid")).alias("current_id"))
    current = write_and_read(current, f"{folder}/current")
    still = flagged.select(F.col("objectid").alias("current_id"), F.lit(True).alias("still_flagged")).distinct()
    traced = flagged.join(broadcast_if_small(repeated), "objectid", "left").join(
        broadcast_if_small(current), ["unit_key", "report_month"], "left").join(broadcast_if_small(still), "current_id", "left")

    missing = F.col("oil_raw_null") | F.col("gas_raw_null")
    delivered = F.coalesce("repeated", F.lit(False))
    superseded = F.coalesce(F.col("current_id") != F.col("objectid"), F.lit(False))
    cleared = superseded & F.col("still_flagged").isNull()
    return traced.select(
        "unit_key", F.col("breach_seq").alias("flag_id"), month_text(F.col("report_month")).alias("report_month"),
        round_exact(F.col("variance_pct"), 2).alias("variance_pct"), run_severity(F.col("run_length"), F.col("variance_pct")).alias("severity"),
        missing.alias("missing_reading"), delivered.alias("repeated_delivery"), superseded.alias("superseded"),
        cleared.alias("cleared_by_revision"), (~missing & ~delivered & ~cleared).alias("unexplained"))
