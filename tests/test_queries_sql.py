"""Each job against its SQL restatement, run in DuckDB over the same landed tables.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from citysift.plans import audits, cities, files, histograms, incremental, points, ranking, regions, summaries
from citysift.streaming import jobs as streams
from tests.conftest import duck_rows, normalise

CASES = [
    (histograms.population_log_histogram, histograms.POPULATION_LOG_HISTOGRAM_SQL),
    (histograms.deduped_population_histogram, histograms.DEDUPED_POPULATION_HISTOGRAM_SQL),
    (histograms.histogram_by_country, histograms.HISTOGRAM_BY_COUNTRY_SQL),
    (histograms.assign_population_bins, histograms.ASSIGN_POPULATION_BINS_SQL),
    (histograms.population_summary_by_country, histograms.POPULATION_SUMMARY_BY_COUNTRY_SQL),
    (histograms.latest_file_deliveries, histograms.LATEST_FILE_DELIVERIES_SQL),
    (histograms.clean_city_population_latest, histograms.CLEAN_CITY_POPULATION_LATEST_SQL),
    (histograms.population_histogram_latest, histograms.POPULATION_HISTOGRAM_LATEST_SQL),
    (cities.scan_city_lines, cities.SCAN_CITY_LINES_SQL),
    (cities.quarantine_bad_city_lines, cities.QUARANTINE_BAD_CITY_LINES_SQL),
    (cities.city_population_profile, cities.CITY_POPULATION_PROFILE_SQL),
    (cities.city_profile_per_file, cities.CITY_PROFILE_PER_FILE_SQL),
    (cities.clean_city_population, cities.CLEAN_CITY_POPULATION_SQL),
    (cities.dedup_city_true_max, cities.DEDUP_CITY_TRUE_MAX_SQL),
    (cities.last_accent_name_per_city, cities.LAST_ACCENT_NAME_PER_CITY_SQL),
    (regions.scan_region_lines, regions.SCAN_REGION_LINES_SQL),
    (regions.region_names_latest, regions.REGION_NAMES_LATEST_SQL),
    (regions.quarantine_bad_region_lines, regions.QUARANTINE_BAD_REGION_LINES_SQL),
    (regions.region_city_pairs_one_per_key, regions.REGION_CITY_PAIRS_ONE_PER_KEY_SQL),
    (regions.cities_with_region, regions.CITIES_WITH_REGION_SQL),
    (regions.cities_with_prior_region, regions.CITIES_WITH_PRIOR_REGION_SQL),
    (regions.tagged_city_region_union, regions.TAGGED_CITY_REGION_UNION_SQL),
    (regions.region_population_summary, regions.REGION_POPULATION_SUMMARY_SQL),
    (ranking.top_cities, ranking.TOP_CITIES_SQL),
    (ranking.top_cities_distinct, ranking.TOP_CITIES_DISTINCT_SQL),
    (ranking.top_cities_per_country, ranking.TOP_CITIES_PER_COUNTRY_SQL),
    (ranking.rank_cities_within_country, ranking.RANK_CITIES_WITHIN_COUNTRY_SQL),
    (ranking.first_k_city_lines, ranking.FIRST_K_CITY_LINES_SQL),
    (summaries.merge_population_summaries, summaries.MERGE_POPULATION_SUMMARIES_SQL),
    (summaries.population_histogram_from_summaries, summaries.POPULATION_HISTOGRAM_FROM_SUMMARIES_SQL),
    (points.estimate_pi_from_points, points.ESTIMATE_PI_FROM_POINTS_SQL),
    (points.points_in_circle_per_split, points.POINTS_IN_CIRCLE_PER_SPLIT_SQL),
    (files.compact_city_files, files.COPIED_CITY_LINES_SQL),
    (files.copy_dataset_to_storage, files.COPIED_CITY_LINES_SQL),
    (files.merge_text_files, files.MERGE_TEXT_FILES_SQL),
    (incremental.incremental_clean_population_merge, cities.CLEAN_CITY_POPULATION_SQL),
    (incremental.incremental_histogram_merge, histograms.POPULATION_LOG_HISTOGRAM_SQL),
    (incremental.ingest_new_city_deliveries, incremental.INGESTED_CITY_LINES_SQL),
    (streams.stream_population_histogram, histograms.POPULATION_LOG_HISTOGRAM_SQL),
    (streams.stream_clean_population, cities.CLEAN_CITY_POPULATION_SQL),
    (streams.stream_city_profile_counters, cities.CITY_POPULATION_PROFILE_SQL),
    (streams.stream_cities_with_region, regions.CITIES_WITH_REGION_SQL),
    (streams.stream_estimate_pi, points.ESTIMATE_PI_FROM_POINTS_SQL),
    (audits.delivery_lag_report, audits.DELIVERY_LAG_REPORT_SQL),
    (audits.redelivery_corrections, audits.REDELIVERY_CORRECTIONS_SQL),
    (audits.region_name_changes, audits.REGION_NAME_CHANGES_SQL),
    (streams.stream_histogram_by_country, histograms.HISTOGRAM_BY_COUNTRY_SQL),
    (audits.late_delivery_impact, audits.LATE_DELIVERY_IMPACT_SQL),
    (audits.missing_region_codes, audits.MISSING_REGION_CODES_SQL),
    (ranking.rank_size_fit_by_country, ranking.RANK_SIZE_FIT_BY_COUNTRY_SQL),
    (regions.city_gazetteer, regions.CITY_GAZETTEER_SQL),
    (incremental.clean_city_population_as_of, incremental.CLEAN_CITY_POPULATION_AS_OF_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql_restatement(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    df = job(spark, tables)
    cols, expected = duck_rows(tables, sql)
    assert df.columns == cols
    assert normalise(df.collect()) == normalise(expected)
