"""Physical plans: pushdown, pruning, no Python evaluation, and scale-safe shapes."""

from __future__ import annotations

import pytest

from citysift.plans import cities, histograms, points, ranking, regions, summaries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


JOBS = [
    histograms.population_log_histogram,
    histograms.histogram_by_country,
    cities.clean_city_population,
    cities.city_profile_per_file,
    regions.cities_with_region,
    regions.cities_with_prior_region,
    ranking.top_cities,
    ranking.top_cities_per_country,
    summaries.merge_population_summaries,
    points.group_points_by_index,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_header_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(cities.clean_city_population(spark, sf0001))
    assert "PushedFilters: [IsNotNull(byte_offset), Not(EqualTo(byte_offset,0))]" in plan
    assert "ReadSchema: struct<byte_offset:bigint,value:string>" in plan


def test_histogram_reads_one_column_and_aggregates_partially(spark, sf0001):
    plan = _plan(histograms.population_log_histogram(spark, sf0001))
    assert "ReadSchema: struct<value:string>" in plan
    assert "partial_count" in plan


def test_steps_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(summaries.merge_population_summaries(spark, sf0001))
    assert "EqualTo(steps,10)" in plan


def test_lookup_join_is_broadcast(spark, sf0001):
    plan = _final_plan(regions.cities_with_region(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_plans_as_take_ordered(spark, sf0001):
    plan = _plan(ranking.top_cities(spark, sf0001, 5))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("k", [5, 5000])
def test_per_country_top_k_limits_before_the_shuffle(spark, sf0001, k):
    plan = _plan(ranking.top_cities_per_country(spark, sf0001, k))
    assert "WindowGroupLimit" in plan
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_shuffle


def test_full_ranking_never_windows_city_rows(spark, sf0001):
    plan = _final_plan(ranking.rank_cities_within_country(spark, sf0001))
    probe, build = plan.split("BroadcastExchange", 1)
    assert "Window" not in probe
    assert "Window" in build and "HashAggregate" in build.split("Window", 1)[1]


def test_parse_splits_each_line_once(spark, sf0001):
    plan = _plan(cities.clean_city_population(spark, sf0001))
    assert plan.count("split(") == 1
    assert "Generate explode" in plan
