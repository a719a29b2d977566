import pytest

from lakeshore.plans import trip_reports, trip_reports_sql
from tests.oracle import check_against_sql

CASES = [
    (trip_reports.borough_revenue_job, trip_reports_sql.BOROUGH_REVENUE_SQL),
    (trip_reports.zone_hourly_demand_job, trip_reports_sql.ZONE_HOURLY_DEMAND_SQL),
    (trip_reports.country_revenue_job, trip_reports_sql.COUNTRY_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    check_against_sql(job(spark, data_dir), sql, data_dir, rel=1e-9)


def test_borough_report_is_ordered(spark, sf001):
    totals = [r.totals for r in trip_reports.borough_revenue_job(spark, sf001).collect()]
    assert totals == sorted(totals, reverse=True)
