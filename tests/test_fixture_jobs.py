"""The jobs on a small hand-built table whose rows cover each edge case.

The city and region lines are made up for the test.  They cover a duplicate
key (alder), a population tie (birch), key case (cedar), missing and
unparsable values (dune, elm), zero and negative values in an unmatched
region (fir, gorse), a repeated bin label (hazel, ivy), a sign and an extra
field (ivy), overflow (juniper), a leading space (kelp), an empty last field
(larch) and a quoted region name with a comma.
"""

from __future__ import annotations

import datetime as dt

import pytest

from citysift.plans import cities, histograms, points, ranking, regions
from tests.conftest import UTC, line_rows, write_line_table

CITY_LINES = [
    "Country,City,AccentCity,Region,Population,Latitude,Longitude",
    "aa,alder,Aldér,01,1000,1.0,2.0",
    "aa,alder,Aldér Bis,01,1200,1.0,2.0",
    "aa,birch,Birch,02,1200,3.0,4.0",
    "AA,cedar,Cedar,02,50,5.0,6.0",
    "bb,dune,Dune,01,,7.0,8.0",
    "bb,elm,Elm,01,n/a,9.0,1.0",
    "bb,fir,Fir,09,0,2.0,3.0",
    "bb,gorse,Gorse,09,-5,4.0,5.0",
    "cc,hazel,Hazel,01,1,6.0,7.0",
    "cc,ivy,Ivy,01,+2,8.0,9.0,extra",
    "cc,juniper,Juniper,01,2147483648,1.0,1.0",
    "cc,kelp,Kelp,01, 12,2.0,2.0",
    "cc,larch,Larch,01,70,3.0,",
]

REGION_LINES = [
    "AA,01,North",
    "AA,02,South",
    'BB,01,"East, Upper"',
    "CC,01,West",
    "DD,01,Empty",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture-tables"))
    arrived = dt.datetime(2025, 3, 2, 8, 0, tzinfo=UTC)
    write_line_table(spark, folder, "city_file_lines", line_rows({"incoming/cities.csv": (arrived, CITY_LINES)}))
    write_line_table(
        spark, folder, "region_file_lines", line_rows({"incoming/regions.csv": (arrived, REGION_LINES)}, first_id=100)
    )
    points_df = spark.createDataFrame(
        [(0, 0, 0.0, 0.0), (0, 1, 0.5, 0.5), (1, 0, 1.0, 0.0), (1, 1, 0.9, 0.9), (1, 2, None, 0.1)],
        "split_id long, point_id long, x double, y double",
    )
    points_df.coalesce(1).write.parquet(f"{folder}/point_samples.parquet")
    return folder


def test_profile_counters(spark, tables):
    row = cities.city_population_profile(spark, tables).first()
    assert (row["n_lines"], row["n_given"], row["sum_values"]) == (13, 11, 3448)


def test_clean_dedup_floors_at_zero(spark, tables):
    got = {(r["city"], r["population"]) for r in cities.clean_city_population(spark, tables).collect()}
    assert got == {("alder", 1200), ("birch", 1200), ("cedar", 50), ("fir", 0), ("gorse", 0), ("hazel", 1), ("ivy", 2)}


def test_true_max_keeps_negatives(spark, tables):
    got = {(r["city"], r["population"], r["n_rows"]) for r in cities.dedup_city_true_max(spark, tables).collect()}
    assert ("gorse", -5, 1) in got and ("alder", 1200, 2) in got


def test_histogram(spark, tables):
    got = [tuple(r) for r in histograms.population_log_histogram(spark, tables).collect()]
    assert got == [
        (-2147483648, 0, 1, 0, 0, 0.0),
        (0, 1, 2, -5, 1, -2.0),
        (3, 1, 1, 2, 2, 2.0),
        (16, 39, 1, 50, 50, 50.0),
        (30, 1000, 3, 1000, 1200, pytest.approx(1133.3333333333333)),
    ]


def test_quarantine_statuses(spark, tables):
    got: dict[str, int] = {}
    for r in cities.quarantine_bad_city_lines(spark, tables).collect():
        got[r["status"]] = got.get(r["status"], 0) + 1
    assert got == {"valid": 8, "missing": 1, "unparsable": 3, "short": 1}


def test_top_three(spark, tables):
    t1 = [r["accent_city"] for r in ranking.top_cities(spark, tables, 3).orderBy("rank").collect()]
    assert t1 == ["Birch", "Aldér Bis", "Aldér"]
    t2 = [r["accent_city"] for r in ranking.top_cities_distinct(spark, tables, 3).orderBy("rank").collect()]
    assert t2 == ["Birch", "Aldér", "Cedar"]
    assert ranking.top_cities(spark, tables, 0).count() == 0
    assert ranking.top_cities(spark, tables, -3).count() == 0
    with pytest.raises(ValueError):
        ranking.top_cities(spark, tables, "3")


def _names(df, value):
    out: dict[str, list[str]] = {}
    for r in df.collect():
        out.setdefault(r["region_name"], []).append(r[value])
    return {k: sorted(v) for k, v in out.items()}


def test_three_joins(spark, tables):
    one = _names(regions.region_city_pairs_one_per_key(spark, tables), "accent_city")
    assert one == {"North": ["Aldér Bis"], "South": ["Cedar"], '"East': ["Elm"], "West": ["Larch"]}
    many = _names(regions.cities_with_region(spark, tables), "city")
    assert many == {
        "North": ["alder", "alder"],
        "South": ["birch", "cedar"],
        '"East': ["dune", "elm"],
        "West": ["hazel", "ivy", "juniper", "kelp"],
    }
    prior = _names(regions.cities_with_prior_region(spark, tables), "city")
    assert prior == {
        "North": ["birch", "cedar"],
        "South": ["dune", "elm"],
        '"East': ["fir", "gorse", "hazel", "ivy", "juniper", "kelp"],
    }


def test_region_summary(spark, tables):
    got = {r["region_name"]: (r["count"], r["min"], r["max"], r["sum"]) for r in regions.region_population_summary(spark, tables).collect()}
    assert got == {"North": (2, 1000, 1200, 2200), "South": (2, 50, 1200, 1250), "West": (2, 1, 2, 3)}


def test_points(spark, tables):
    row = points.estimate_pi_from_points(spark, tables).first()
    assert (row["n_in"], row["n_out"], row["estimate"]) == (2, 2, 2.0)
    per_split = {r["split_id"]: (r["n_in"], r["n_out"]) for r in points.points_in_circle_per_split(spark, tables).collect()}
    assert per_split == {0: (2, 0), 1: (0, 2)}
    grouped = {r["point_id"]: (r["n_points"], r["text"]) for r in points.group_points_by_index(spark, tables).collect()}
    assert grouped == {0: (2, "(0.0,0.0)\n(1.0,0.0)"), 1: (2, "(0.5,0.5)\n(0.9,0.9)")}
