"""Stages of the assurance pipeline, composed lazily and written where reused.

clean -> time index -> fit -> reconcile -> price -> audit -> summarise.

The cleaned, time-indexed returns and the model table are written to the
run folder: several later stages read them, and a written table both fixes
the time positions and bounds what a lost executor has to recompute.
"""

from __future__ import annotations

from functools import cached_property
from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.operators.cleaning import clean_returns
from prodassure.operators.decline import fit_exponential, fit_loglinear, fit_points, point_counts, unit_list
from prodassure.operators.governance import flags_from_runs, governance_log
from prodassure.operators.reconcile import audited_fiscal, exposure, reconcile
from prodassure.operators.summary import fiscal_summary
from prodassure.operators.timeaxis import calendar_time_index, time_index
from prodassure.params import AssuranceParams
from prodassure.sources.workspace import new_run_folder, write_and_read


# What the stages after the time index read of a cleaned return, beside its unit.
INDEXED_COLUMNS = ("objectid", "report_month", "total_boe", "is_shut_in")


def indexed_returns(
    raw: DataFrame, folder: str, params: AssuranceParams = AssuranceParams(), carry: tuple = (), cleaned: bool = False
) -> DataFrame:
    """Cleaned returns with their time position ``t_month``; the sorted rows are written.

    Keeps INDEXED_COLUMNS and the columns named in ``carry``. With ``cleaned``
    the rows of ``raw`` have been cleaned already.
    """
    return time_index(raw if cleaned else clean_returns(raw, params), path=f"{folder}/indexed", keep=tuple(dict.fromkeys((*INDEXED_COLUMNS, *carry))))


def nls_model(
    indexed: DataFrame, folder: Optional[str] = None, min_points: int = 3, time: str = "t_month"
) -> DataFrame:
    """Exponential least-squares model per unit (one row per unit, covariance included)."""
    model = fit_exponential(
        fit_points(indexed, time), counts=point_counts(indexed), min_points=min_points,
        folder=f"{folder}/decline-fit" if folder else None,
    )
    return write_and_read(model, f"{folder}/model") if folder else model


def loglinear_model(indexed: DataFrame, min_points: int = 3) -> DataFrame:
    return fit_loglinear(fit_points(indexed), unit_list(indexed), min_points=min_points)


class AssuranceTables:
    """The tables of one assurance run, each built (and written where reused) on first use.

    ``indexed`` (cleaned returns with time positions) and ``model`` are written
    tables, of this run or an earlier one; the reconciliation is a lazy join on them;
    the monthly fiscal table and the flag log are written the first time a
    caller asks for them, so a report that needs only the reconciliation
    does not pay for the audit.
    """

    def __init__(self, indexed: DataFrame, model: DataFrame, folder: str, params: AssuranceParams,
                 as_of: Optional[Column] = None, carry: tuple = ()):
        self.folder = folder
        self.params = params
        self.stamp = as_of if as_of is not None else F.current_timestamp()
        self.indexed = indexed
        self.model = model
        self.recon = reconcile(indexed, model, carry, params.time_axis)

    @cached_property
    def audited(self) -> DataFrame:
        """Monthly fiscal table with breach flags and runs (written)."""
        table = audited_fiscal(self.recon, self.params.price_per_boe, self.params.threshold_pct)
        return write_and_read(table, f"{self.folder}/fiscal")

    @property
    def fiscal(self) -> DataFrame:
        """Monthly fiscal table."""
        return self.audited.drop("is_breach", "run_length", "breach_seq")

    @property
    def runs(self) -> DataFrame:
        """Producing months with ``is_breach``, ``run_length`` and ``breach_seq``."""
        return self.audited.where(~F.col("is_shut_in"))

    @cached_property
    def flags(self) -> DataFrame:
        """Governance flag log (written).

        Read from the monthly fiscal table where this run has written it; a
        run asked for its flags alone does not write that table.
        """
        threshold = self.params.threshold_pct
        if "audited" in self.__dict__:
            log = flags_from_runs(self.audited, threshold, as_of=self.stamp)
        else:
            priced = self.recon.withColumn("revenue_exposure_gbp", exposure(F.lit(float(self.params.price_per_boe))))
            log = governance_log(priced, threshold, as_of=self.stamp)
        return write_and_read(log, f"{self.folder}/flags")

    @cached_property
    def summary(self) -> DataFrame:
        return fiscal_summary(self.fiscal, self.flags, self.params.price_per_boe, as_of_date=F.to_date(self.stamp))


def assurance_tables(
    raw: DataFrame,
    folder: str,
    params: AssuranceParams = AssuranceParams(),
    as_of: Optional[Column] = None,
    carry: tuple = (),
    cleaned: bool = False,
) -> AssuranceTables:
    """The pipeline for every unit; model, fiscal table, flag log and summary as they are used.

    With ``cleaned`` the rows of ``raw`` have been cleaned already.
    """
    indexed = indexed_returns(raw, folder, params, carry, cleaned)
    if params.time_axis == "t_calendar":
        indexed = calendar_time_index(indexed)
    model = nls_model(indexed, folder, params.min_fit_points, params.time_axis)
    return AssuranceTables(indexed, model, folder, params, as_of, carry)


def assurance_summary(tables: AssuranceTables) -> DataFrame:
    """Per-unit run summary: model status and parameters beside the fiscal summary."""
    m = tables.model.select("unit_key", "fit_status", "qi", "di")
    return m.join(tables.summary, "unit_key").select(
        "unit_key", "fit_status", "qi", "di",
        "total_revenue_at_risk_gbp", "total_variance_boe", "months_analysed", "months_shut_in",
        "producing_months", "months_undated", "avg_monthly_variance_pct", "governance_flags",
        "price_per_barrel_gbp", "analysis_date",
    )


def run_folder(spark: SparkSession, job: str) -> str:
    return new_run_folder(spark, job)
