"""Incremental tables and the ingest: any cutoff, repeated runs and interrupted runs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from citysift.plans import cities, histograms, incremental
from citysift.sinks import complete_versions
from citysift.sources import LINE_SCHEMA, city_lines
from tests.conftest import UTC, line_rows, normalise


@pytest.mark.parametrize("cutoff", [dt.datetime(2025, 1, 1, tzinfo=UTC), None, dt.datetime(2025, 12, 31, tzinfo=UTC)])
def test_clean_merge_equals_full_job_for_any_cutoff(spark, sf001, tmp_path, cutoff):
    store = str(tmp_path / "clean")
    got = incremental.incremental_clean_population_merge(spark, sf001, cutoff=cutoff, store=store)
    assert normalise(got.collect()) == normalise(cities.clean_city_population(spark, sf001).collect())


def test_clean_upsert_repeated_and_restarted(spark, sf001, tmp_path):
    store = str(tmp_path / "clean")
    lines = city_lines(spark, sf001)
    cutoff = incremental.default_cutoff(lines)
    incremental.build_clean_table(lines, store, cutoff)
    first = normalise(incremental.read_clean_table(spark, store).collect())
    # An interrupted run two leaves an incomplete change set, which readers skip.
    os.makedirs(f"{store}/changes/v={1:012d}-deadbeef")
    assert normalise(incremental.read_clean_table(spark, store).collect()) == first
    assert incremental.upsert_clean_table(lines, store, cutoff) is not None
    once = normalise(incremental.read_clean_table(spark, store).collect())
    assert incremental.upsert_clean_table(lines, store, cutoff) is None
    assert normalise(incremental.read_clean_table(spark, store).collect()) == once
    assert once == normalise(cities.clean_city_population(spark, sf001).collect())
    assert incremental.compact_clean_table(spark, store) is not None
    assert incremental.compact_clean_table(spark, store) is None
    assert normalise(incremental.read_clean_table(spark, store).collect()) == once


def test_clean_upsert_reads_only_later_rows(spark, sf001):
    lines = city_lines(spark, sf001)
    later = lines.filter(incremental._after(dt.datetime(2025, 5, 1, tzinfo=UTC)))
    plan = later._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "arrived_at" in plan.split("PushedFilters")[1][:200]


def test_histogram_merge_counts_each_delivery_once(spark, sf001, tmp_path):
    store = str(tmp_path / "hist")
    lines = city_lines(spark, sf001)
    cutoff = incremental.default_cutoff(lines)
    incremental.build_histogram_store(lines, store, cutoff)
    incremental.fold_into_histogram_store(lines, store, cutoff)
    incremental.fold_into_histogram_store(lines, store, cutoff)
    # Even a rerun over all arrival times skips deliveries already merged.
    incremental.fold_into_histogram_store(lines, store, dt.datetime(2000, 1, 1, tzinfo=UTC))
    got = incremental.read_histogram_store(spark, store)
    expected = histograms.population_log_histogram(spark, sf001)
    assert normalise(got.collect()) == normalise(expected.collect())
    assert len(complete_versions(spark, store)) == 2  # runs without new deliveries store nothing
    with pytest.raises(ValueError):
        incremental.fold_into_histogram_store(lines, store, cutoff, steps=100)


def test_ingest_loads_each_delivery_once(spark, sf001, tmp_path):
    root = str(tmp_path / "ingested")
    lines = city_lines(spark, sf001)
    cutoff = incremental.default_cutoff(lines)
    assert incremental.ingest_deliveries(lines.filter(F.col("arrived_at") <= F.lit(cutoff)), root) is not None
    # A run that wrote rows but stopped before its commit leaves nothing visible.
    partial = incremental.city_records(lines.filter(F.col("arrived_at") > F.lit(cutoff)))
    partial.select(*incremental.INGESTED_COLUMNS).withColumn("arrival_date", F.to_date("arrived_at")).write.partitionBy(
        "arrival_date"
    ).parquet(f"{root}/rows/load=crashed")
    assert incremental.ingest_deliveries(lines, root) is not None
    assert incremental.ingest_deliveries(lines, root) is None
    table = incremental.read_ingested(spark, root)
    expected = cities.scan_city_lines(spark, sf001)
    assert table.count() == expected.count()
    assert table.select("line_id").distinct().count() == expected.count()
    assert glob.glob(f"{root}/rows/load=*/arrival_date=*")
    got = normalise(table.select("line_id", "population", "country").collect())
    assert got == normalise(expected.select("line_id", "population", "country").collect())


def test_ingest_entry_returns_typed_table(spark, sf0001, tmp_path):
    root = str(tmp_path / "ingested")
    first = incremental.ingest_new_city_deliveries(spark, sf0001, root=root)
    second = incremental.ingest_new_city_deliveries(spark, sf0001, root=root)
    assert first.count() == second.count() == cities.scan_city_lines(spark, sf0001).count()
    assert dict(first.dtypes)["population"] == "int"


HEADER = "Country,City,AccentCity,Region,Population,Latitude,Longitude"


def _deliver(spark, folder, day, lines):
    """Lands one made-up file that arrived on a day of May 2025, or at an unknown time."""
    arrived = dt.datetime(2025, 5, day, tzinfo=UTC) if day else None
    rows = line_rows({f"incoming/{day}.csv": (arrived, [HEADER, *lines])}, first_id=100 * (day or 0))
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/city_file_lines.parquet")


@pytest.mark.parametrize("second_cutoff", [5, 2, 20])
@pytest.mark.parametrize("compacted", [False, True])
def test_stores_take_later_deliveries_whatever_the_cutoff(spark, tmp_path, second_cutoff, compacted):
    folder, clean, bins = str(tmp_path / "tables"), str(tmp_path / "clean"), str(tmp_path / "bins")
    cutoff, second = (dt.datetime(2025, 5, d, tzinfo=UTC) for d in (5, second_cutoff))
    _deliver(spark, folder, 3, ["aa,oak,Oak,01,10,1.0,2.0"])
    _deliver(spark, folder, 8, ["aa,elm,Elm,01,20,3.0,4.0"])
    incremental.incremental_clean_population_merge(spark, folder, cutoff, clean)
    incremental.incremental_histogram_merge(spark, folder, cutoff, store=bins)
    if compacted:
        incremental.compact_clean_table(spark, clean)
    _deliver(spark, folder, 1, ["aa,fir,Fir,01,30,5.0,6.0"])  # lands late
    _deliver(spark, folder, 9, ["aa,oak,Oak,01,40,1.0,2.0", "aa,ash,Ash,01,50,7.0,8.0"])
    _deliver(spark, folder, None, ["aa,yew,Yew,01,60,9.0,9.0"])
    table = incremental.incremental_clean_population_merge(spark, folder, second, clean)
    assert sorted((r["city"], r["population"]) for r in table.collect()) == [
        ("ash", 50), ("elm", 20), ("fir", 30), ("oak", 40), ("yew", 60)
    ]
    for _ in range(2):
        histogram = incremental.incremental_histogram_merge(spark, folder, second, store=bins)
        assert sum(r["count"] for r in histogram.collect()) == 6


def test_first_load_of_header_lines_only(spark, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "ingested")
    _deliver(spark, folder, 3, [])
    assert incremental.ingest_new_city_deliveries(spark, folder, root).collect() == []
    _deliver(spark, folder, 4, ["aa,oak,Oak,01,10,1.0,2.0"])
    _deliver(spark, folder, None, ["aa,yew,Yew,01,60,9.0,9.0"])
    assert {r["city"] for r in incremental.ingest_new_city_deliveries(spark, folder, root).collect()} == {"oak", "yew"}


def test_ingest_scans_only_the_arrival_range_of_new_deliveries(spark, tmp_path):
    folder = str(tmp_path / "tables")
    _deliver(spark, folder, 3, ["aa,oak,Oak,01,10,1.0,2.0"])
    done = incremental.deliveries(city_lines(spark, folder))
    done.write.parquet(str(tmp_path / "done"))
    _deliver(spark, folder, 4, ["aa,elm,Elm,01,10,1.0,2.0"])
    rows = incremental.take_new_deliveries(
        city_lines(spark, folder), spark.read.parquet(str(tmp_path / "done")), str(tmp_path / "listed")
    )
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(arrived_at,2025-05-04" in plan
    assert rows.count() == 2
