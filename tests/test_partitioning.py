"""Results do not depend on the number of shuffle partitions or on adaptive execution."""

from __future__ import annotations

import pytest

from citysift.plans import audits, cities, files, histograms, points, ranking, regions, summaries
from tests.conftest import normalise

JOBS = [
    histograms.population_log_histogram,
    histograms.histogram_by_country,
    histograms.clean_city_population_latest,
    cities.clean_city_population,
    cities.last_accent_name_per_city,
    cities.city_profile_per_file,
    regions.cities_with_prior_region,
    regions.region_city_pairs_one_per_key,
    regions.quarantine_bad_region_lines,
    ranking.top_cities,
    ranking.top_cities_distinct,
    ranking.top_cities_per_country,
    ranking.rank_cities_within_country,
    ranking.first_k_city_lines,
    summaries.merge_population_summaries,
    points.group_points_by_index,
    points.generate_point_file,
    files.merge_text_files,
    audits.region_name_changes,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_any_partitioning(spark, sf0001, job):
    results = []
    for partitions, adaptive in (("1", "false"), ("13", "true"), ("37", "false")):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            results.append(normalise(job(spark, sf0001).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1] == results[2]
