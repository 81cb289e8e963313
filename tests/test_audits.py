"""Audit reports on made-up deliveries: lags, corrections between deliveries, renamed regions."""

from __future__ import annotations

import datetime as dt

from citysift.plans import audits
from tests.conftest import UTC, line_rows, write_line_table

HEADER = "Country,City,AccentCity,Region,Population,Latitude,Longitude"


def test_reports_on_a_redelivered_file(spark, tmp_path):
    # Made-up deliveries: one file delivered twice, the second correcting one population.
    folder = str(tmp_path / "tables")
    first = dt.datetime(2025, 3, 3, 9, 0, tzinfo=UTC)
    again = dt.datetime(2025, 3, 20, 9, 0, tzinfo=UTC)
    name = "incoming/2025-03-01/worldcities_a1.csv"
    rows = line_rows({name: (first, [HEADER, "aa,oak,Oak,01,100,1.0,2.0", "aa,elm,Elm,01,5,3.0,4.0"])})
    rows += line_rows({name: (again, [HEADER, "aa,oak,Oak,01,120,1.0,2.0", "aa,elm,Elm,01,5,3.0,4.0"])}, first_id=10)
    rows += line_rows({"other/no-date.csv": (first, [HEADER])}, first_id=20)
    rows += line_rows({"incoming/2025-02-30/odd.csv": (first, [HEADER])}, first_id=25)
    write_line_table(spark, folder, "city_file_lines", rows)
    regions = line_rows(
        {"lookup/main.csv": (first, ["AA,01,North", "AA,02,South"]), "lookup/addendum.csv": (again, ["aa,01,Northern", "AA,02,South"])},
        first_id=30,
    )
    write_line_table(spark, folder, "region_file_lines", regions)

    lags = {(r["file_name"], r["arrived_at"].day): (r["path_date"], r["lag_days"], r["n_lines"]) for r in audits.delivery_lag_report(spark, folder).collect()}
    assert lags[(name, 3)] == (dt.date(2025, 3, 1), 2, 3)
    assert lags[(name, 20)] == (dt.date(2025, 3, 1), 19, 3)
    assert lags[("other/no-date.csv", 3)] == lags[("incoming/2025-02-30/odd.csv", 3)] == (None, None, 1)

    fixes = [tuple(r) for r in audits.redelivery_corrections(spark, folder).select("city", "previous_population", "latest_population").collect()]
    assert fixes == [("oak", 100, 120)]

    renamed = [tuple(r) for r in audits.region_name_changes(spark, folder).collect()]
    assert renamed == [("aa", "01", "North", "Northern", 2, 2)]
