"""Published dashboard pages on hand-worked returns, made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from test_reruns import month_text, returns, saved

from prodassure.plans import dashboard, jobs


def pages_as_rows(spark, path) -> dict[str, list]:
    return {name: sorted(map(str, df.collect())) for name, df in dashboard.published(spark, path).items()}


def test_pages_follow_the_reports_and_reuse_fits(spark, scratch, monkeypatch):
    rows = [("Field", month_text(i), 100 * math.exp(-0.03 * i) * (0.5 if i % 9 == 8 else 1)) for i in range(40)]
    thin = [("Thin", month_text(0), 5.0)]
    data, path = saved(returns(spark, rows + thin), f"{scratch}/data"), f"{scratch}/pages"
    found = {row["unit_key"]: row for row in dashboard.publish_dashboard(spark, data, path=path).collect()}
    assert tuple(found["THIN"])[1:] == ("insufficient_data", 1, 0, 0, None)
    assert tuple(found["FIELD"])[1:5] == ("ok", 40, 4, 5)
    pages = dashboard.published(spark, path)
    same = lambda page, report: sorted(map(str, page.collect())) == sorted(map(str, report.collect()))
    assert same(pages["cards"], jobs.kpi_report(spark, data)) and same(pages["flags"], jobs.governance_report(spark, data))
    assert same(pages["chart"].drop("status"), jobs.fiscal_impact(spark, data))
    assert same(pages["chart"].select("unit_key", "t_month", "report_month", "status"), jobs.month_status(spark, data))
    # The sweep at the run's price, the last running total and the result agree.
    last = pages["chart"].where("unit_key = 'FIELD'").agg(F.max_by("cumulative_exposure_gbp", "t_month")).first()[0]
    swept = pages["sweep"].where("unit_key = 'FIELD' and price_per_barrel_gbp = 72.5").first()["total_revenue_at_risk_gbp"]
    assert last == pytest.approx(found["FIELD"]["total_gbp"]) and swept == pytest.approx(last, abs=0.006)

    # From here on a fit would fail, so another price must do without one.
    with monkeypatch.context() as patched:
        patched.setattr(dashboard, "nls_model", None)
        first = pages_as_rows(spark, path)
        again = {row["unit_key"]: row for row in dashboard.publish_dashboard(spark, data, price=145.0, path=path).collect()}
        assert again["FIELD"]["total_gbp"] == pytest.approx(2 * last)
        dashboard.publish_dashboard(spark, data, path=path)
        assert pages_as_rows(spark, path) == first
        with pytest.raises(ValueError, match="THIN"):
            dashboard.publish_dashboard(spark, data, price=1.0, strict=True, path=path)
        assert pages_as_rows(spark, path) == first

    changed = saved(returns(spark, rows), f"{scratch}/changed")
    assert [row["unit_key"] for row in dashboard.publish_dashboard(spark, changed, strict=True, path=path).collect()] == ["FIELD"]
