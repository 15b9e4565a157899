"""Dashboard pages of all units, published as tables, so that opening a page computes nothing."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.operators.governance import status_of_month
from prodassure.operators.summary import price_sensitivity, scenario_prices
from prodassure.params import DEFAULT_PRICE_GBP, DEFAULT_THRESHOLD_PCT, AssuranceParams
from prodassure.plans.jobs import flag_texts, headline_cards
from prodassure.plans.pipeline import AssuranceTables, indexed_returns, nls_model, run_folder
from prodassure.sources.tables import read_returns
from prodassure.streaming.tables import VersionedTable

PAGES = ("cards", "chart", "flags", "sweep")


def content_mark(df: DataFrame) -> DataFrame:
    """One row that tells whether a table holds the same rows as before, in whatever order."""
    columns = [F.col(f"`{name}`") for name in df.columns]
    total = lambda *salt: F.sum(F.xxhash64(*map(F.lit, salt), *columns).cast("decimal(38,0)")).cast("string")
    return df.agg(F.count("*").alias("rows"), total().alias("hashes"), total("again").alias("more_hashes"))


class StoredFits:
    """Indexed returns and decline curves under ``path``, fitted anew only when the returns have changed."""

    def __init__(self, path: str):
        self.table = VersionedTable(path)

    def of(self, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
        spark, mark = raw.sparkSession, content_mark(raw)
        version = self.table.committed_version(spark)
        if version is None or self.table.read(spark, "mark").first() != mark.first():
            attempt = self.table.begin(0 if version is None else version + 1)
            indexed = self.table.write_part(indexed_returns(raw, f"{attempt}/work"), attempt, "indexed")
            self.table.write_part(nls_model(indexed, f"{attempt}/work"), attempt, "model")
            self.table.write_part(mark, attempt, "mark")
            self.table.commit(spark, attempt)
        return self.table.read(spark, "indexed"), self.table.read(spark, "model")


def require_fits(model: DataFrame) -> None:
    """Raise an error that names units without a fit, if there are any."""
    without = model.where("qi is null").select("unit_key")
    named = [row["unit_key"] for row in without.orderBy("unit_key").limit(5).collect()]
    if named:
        raise ValueError(f"{without.count()} units have no decline fit, among them {named}; nothing was published")


def publish_dashboard(
    spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP, threshold: float = DEFAULT_THRESHOLD_PCT,
    strict: bool = False, path: Optional[str] = None,
) -> DataFrame:
    """Publish headline cards, chart series, flag log and price sweep of every unit; returns what each page holds.

    ``path`` keeps fits and pages from one run to the next; by default each
    run starts a new folder. A new price or threshold reuses the stored fits.
    The four tables become current together, once all are written: a run that
    fails, or that ``strict`` ends because a unit has no fit, leaves the
    pages as they were. Read them with ``published(spark, path)``.
    """
    root = path or run_folder(spark, "dashboard")
    indexed, model = StoredFits(f"{root}/fits").of(read_returns(spark, data_dir))
    if strict:
        require_fits(model)
    pages = VersionedTable(f"{root}/pages")
    version = pages.committed_version(spark)
    attempt = pages.begin(0 if version is None else version + 1)
    run = AssuranceTables(indexed, model, f"{attempt}/work", AssuranceParams(price_per_boe=price, threshold_pct=threshold))
    made = {
        "cards": headline_cards(run),
        "chart": run.fiscal.withColumn("status", status_of_month(threshold)),
        "flags": flag_texts(run.flags),
        "sweep": price_sensitivity(run.recon, model, scenario_prices(spark, None, None)),
    }
    written = {name: pages.write_part(made[name], attempt, name) for name in PAGES}
    pages.commit(spark, attempt)

    counts = model.select("unit_key", "fit_status")
    for name in ("chart", "flags", "sweep"):
        total = [F.sum("revenue_exposure_gbp").alias("total_gbp")] if name == "chart" else []
        counts = counts.join(written[name].groupBy("unit_key").agg(F.count("*").alias(name), *total), "unit_key", "left")
    rows = lambda name, out: F.coalesce(name, F.lit(0)).alias(out)
    return counts.select(
        "unit_key", "fit_status", rows("chart", "chart_rows"), rows("flags", "flag_rows"), rows("sweep", "sweep_rows"), "total_gbp")


def published(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The current pages under ``path``: cards, chart, flags and sweep."""
    pages = VersionedTable(f"{path}/pages")
    return {name: pages.read(spark, name) for name in PAGES}
