"""Jobs on a few made-up lines, against rows worked out by hand, with and without broadcast lookups."""

from __future__ import annotations

import datetime as dt

import pytest

from citysift.functions import composite_key
from citysift.operators.sizing import DEFAULT_MAX_BROADCAST_ROWS, MAX_ROWS_CONF
from citysift.plans import audits, cities, histograms, incremental, ranking, regions
from tests.conftest import UTC, line_rows, write_line_table

HEADER = "Country,City,AccentCity,Region,Population,Latitude,Longitude"
FILE = "incoming/2025-03-01/a.csv"
FIRST, AGAIN = dt.datetime(2025, 3, 2, 9, tzinfo=UTC), dt.datetime(2025, 3, 20, 9, tzinfo=UTC)
ZERO_BIN = -2147483648


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """A made-up file delivered twice (lines 1-5 and 6-9), and a region lookup (lines 20-24)."""
    folder = str(tmp_path_factory.mktemp("tables"))
    first = [HEADER, "AA,oak,Oak,01,100,1.0,2.0", "aa,oak,OAK,01,40,1.0,2.0", "aa,elm,Elm,7,0,3.0,4.0", "bb,ash,Ash,01,-5,5.0,6.0"]
    again = [HEADER, "aa,oak,Oaks,01,1000,1.0,2.0", "bb,fir,Fir,09,x,7.0,8.0", "bb,yew"]
    rows = line_rows({FILE: (FIRST, first)}) + line_rows({FILE: (AGAIN, again)}, first_id=6)
    write_line_table(spark, folder, "city_file_lines", rows)
    lookup = ["AA,01,North", "aa,01,Northern", "aa,07,South", "bb,02,West", "bb,03"]
    write_line_table(spark, folder, "region_file_lines", line_rows({"lookup/main.csv": (FIRST, lookup)}, first_id=20))
    return folder


def rows_of(frame, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in frame.select(*columns or frame.columns).collect()), key=repr)


EXPECTED = [
    (
        histograms.assign_population_bins, (),
        [(2, 100, 20, 100), (3, 40, 16, 39), (4, 0, ZERO_BIN, 0), (5, -5, 0, 1), (7, 1000, 30, 1000)],
    ),
    (histograms.latest_file_deliveries, ("line_id", "byte_offset"), [(6, 0), (7, 61), (8, 89), (9, 113)]),
    (histograms.clean_city_population_latest, (), [("oak", "1.0", "2.0", 1000)]),
    (histograms.population_histogram_latest, (), [(30, 1000, 1, 1000, 1000, 1000.0)]),
    (histograms.deduped_population_histogram, (), [(ZERO_BIN, 0, 2, 0, 0, 0.0), (30, 1000, 1, 1000, 1000, 1000.0)]),
    (
        histograms.population_summary_by_country, (),
        [("aa", 4, 0, 1000, 1140, 285.0), ("bb", 1, -5, -5, -5, -5.0)],
    ),
    (
        cities.scan_city_lines, ("line_id", "n_tokens", "country", "region", "population"),
        [(2, 7, "AA", "01", 100), (3, 7, "aa", "01", 40), (4, 7, "aa", "7", 0), (5, 7, "bb", "01", -5),
         (7, 7, "aa", "01", 1000), (8, 7, "bb", "09", None), (9, 2, "bb", None, None)],
    ),
    (
        cities.city_profile_per_file, ("has_header", "n_lines", "n_given", "n_valid", "sum_values"),
        [(True, 3, 2, 1, 1000), (True, 4, 4, 4, 135)],
    ),
    (
        cities.last_accent_name_per_city, ("city", "accent_city"),
        [("ash", "Ash"), ("elm", "Elm"), ("fir", "Fir"), ("oak", "Oaks")],
    ),
    (ranking.first_k_city_lines, ("position", "line_id"), [(i, i) for i in range(1, 10)]),
    (
        regions.scan_region_lines, (),
        [(20, "AA", "01", "North"), (21, "aa", "01", "Northern"), (22, "aa", "07", "South"), (23, "bb", "02", "West")],
    ),
    (
        regions.region_names_latest, (),
        [("aa", "01", "Northern", 2), ("aa", "07", "South", 1), ("bb", "02", "West", 1)],
    ),
    (
        regions.quarantine_bad_region_lines, (),
        [(20, "ok", "aa", "01", 2, False), (21, "ok", "aa", "01", 2, True), (22, "ok", "aa", "07", 1, True),
         (23, "ok", "bb", "02", 1, True), (24, "short", None, None, 0, False)],
    ),
    (
        audits.late_delivery_impact, (),
        [(ZERO_BIN, 0, 1, 0, 0), (0, 1, 1, 0, 0), (16, 39, 1, 0, 0), (20, 100, 1, 0, 0), (30, 1000, 1, 1, 0)],
    ),
    (incremental.clean_city_population_as_of, ("city", "population"), [("ash", 0), ("elm", 0), ("oak", 100)]),
]

JOINED = [
    (regions.cities_with_region, (), [(2, "Northern", "oak"), (3, "Northern", "oak"), (7, "Northern", "oak")]),
    (regions.cities_with_prior_region, (), [(4, "South", "elm"), (5, "South", "ash"), (8, "West", "fir")]),
    (regions.region_city_pairs_one_per_key, (), [("aa", "01", "Northern", "Oaks")]),
    (regions.region_population_summary, (), [("aa", "01", "Northern", 3, 40, 1000, 1140, 380.0)]),
    (
        regions.city_gazetteer, ("city", "country", "accent_city", "region", "region_name", "population"),
        [("ash", "bb", "Ash", "01", None, 0), ("elm", "aa", "Elm", "7", None, 0), ("oak", "aa", "Oaks", "01", "Northern", 1000)],
    ),
    (audits.missing_region_codes, (), [("aa", "7", 1, "07"), ("bb", "01", 1, None), ("bb", "09", 1, None)]),
]


@pytest.mark.parametrize("job,columns,expected", EXPECTED, ids=[c[0].__name__ for c in EXPECTED])
def test_job_gives_the_expected_rows(spark, tables, job, columns, expected):
    assert rows_of(job(spark, tables), *columns) == sorted(expected, key=repr)


@pytest.mark.parametrize("bound", [0, DEFAULT_MAX_BROADCAST_ROWS])
@pytest.mark.parametrize("job,columns,expected", JOINED, ids=[c[0].__name__ for c in JOINED])
def test_join_gives_the_expected_rows_at_any_lookup_size(spark, tables, job, columns, expected, bound):
    spark.conf.set(MAX_ROWS_CONF, str(bound))
    try:
        assert rows_of(job(spark, tables), *columns) == sorted(expected, key=repr)
    finally:
        spark.conf.unset(MAX_ROWS_CONF)


def test_short_region_lines_are_counted(spark, tables):
    assert regions.count_short_region_lines(spark, tables) == 1


def test_composite_key(spark):
    frame = spark.createDataFrame([("AA", "0b")], "country string, region string")
    assert frame.select(composite_key("country", "region")).first()[0] == "aa,0b"


def test_rank_size_line_of_two_cities(spark, tmp_path):
    lines = [HEADER, "aa,oak,Oak,01,100,1,2", "aa,oak,Oak,01,7,1,2", "aa,elm,Elm,01,10,3,4", "bb,ash,Ash,01,5,1,1", "bb,fir,Fir,01,5,1,1"]
    write_line_table(spark, str(tmp_path), "city_file_lines", line_rows({FILE: (FIRST, lines)}))
    got = {r.country: tuple(r)[1:] for r in ranking.rank_size_fit_by_country(spark, str(tmp_path)).collect()}
    assert got["aa"] == pytest.approx((2, -0.30103, 0.60206, 1.0), abs=1e-5)
    assert got["bb"] == (2, None, None, None)


def test_clean_history_keeps_its_snapshots(spark, tables, tmp_path):
    lines, store = spark.read.parquet(f"{tables}/city_file_lines.parquet"), str(tmp_path / "history")
    early = lines.where("line_id < 6")
    assert incremental.store_clean_history(early, store)
    before = rows_of(incremental.read_clean_history(spark, store, AGAIN))
    assert incremental.store_clean_history(lines, store) and incremental.store_clean_history(lines, store) is None
    assert rows_of(incremental.read_clean_history(spark, store, FIRST)) == before
    assert rows_of(incremental.read_clean_history(spark, store, AGAIN), "city", "population") == [("ash", 0), ("elm", 0), ("oak", 1000)]
    assert rows_of(incremental.read_clean_history(spark, store, dt.datetime(2025, 1, 1, tzinfo=UTC))) == []


def test_clean_history_of_no_deliveries_is_empty(spark, tmp_path):
    write_line_table(spark, str(tmp_path), "city_file_lines", [])
    assert rows_of(incremental.clean_city_population_as_of(spark, str(tmp_path))) == []
