"""Laws the jobs must satisfy whatever the data and the partitioning."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from citysift.functions import log_bin
from citysift.operators import dedup_max, merge_summaries, rank_within_groups, summary_stats
from citysift.plans import cities, files, histograms, points, ranking, summaries
from citysift.sources import city_lines, generate_points, generate_words, population_summaries, valid_cities
from citysift.sources.generators import DEFAULT_SYLLABLES
from tests.conftest import normalise


def test_histogram_counts_sum_to_valid_rows(spark, sf001):
    hist = histograms.population_log_histogram(spark, sf001)
    total = hist.agg(F.sum("count")).first()[0]
    assert total == valid_cities(city_lines(spark, sf001), header=False).count()


def test_country_histogram_adds_up(spark, sf001):
    by_country = histograms.histogram_by_country(spark, sf001).groupBy("bin").agg(F.sum("count").alias("n"))
    lines = city_lines(spark, sf001)
    headerless_first = valid_cities(lines, header=False).filter(F.col("byte_offset") == 0)
    overall = histograms.population_log_histogram(spark, sf001)
    expected = {r["bin"]: r["count"] for r in overall.collect()}
    for r in headerless_first.select(log_bin("population", 10).alias("bin")).collect():
        expected[r["bin"]] -= 1
    got = {r["bin"]: r["n"] for r in by_country.collect()}
    assert got == {b: n for b, n in expected.items() if n}


def test_summary_merge_of_any_split_equals_whole(spark, sf001):
    stored = population_summaries(spark, sf001).filter("steps = 10")
    whole = merge_summaries(stored, ["country", "bin"])
    halves = [stored.filter(F.col("batch_id") % 2 == i) for i in (0, 1)]
    parts = [merge_summaries(h, ["country", "bin"]).drop("mean") for h in halves]
    merged = merge_summaries(parts[0].unionByName(parts[1]), ["country", "bin"])
    assert normalise(whole.collect()) == normalise(merged.collect())


def test_summaries_ignore_exact_repeats(spark, sf001):
    merged = summaries.merge_population_summaries(spark, sf001)
    stored = population_summaries(spark, sf001).filter("steps = 10")
    doubled = merge_summaries(stored.dropDuplicates(), ["country", "bin"])
    assert normalise(merged.select("country", "bin", "count", "sum").collect()) == normalise(
        doubled.select("country", "bin", "count", "sum").collect()
    )


def test_dedup_is_idempotent(spark, sf001):
    once = cities.dedup_city_true_max(spark, sf001).select("city", "latitude", "longitude", "population")
    again = dedup_max(once, ["city", "latitude", "longitude"], "population", floor=None)
    assert normalise(once.collect()) == normalise(again.collect())


def test_ranking_independent_of_partitioning(spark, sf001):
    base = valid_cities(city_lines(spark, sf001)).select("line_id", F.col("country_key").alias("country"), "population")
    order = [F.col("population").desc(), F.col("line_id").desc()]
    results = []
    for n in (1, 3, 16):
        ranked = rank_within_groups(base, ["country"], order, partitions=n)
        results.append(normalise(ranked.select("line_id", "rank").collect()))
    assert results[0] == results[1] == results[2]
    ranks = {}
    for r in rank_within_groups(base, ["country"], order, partitions=5).collect():
        ranks.setdefault(r["country"], []).append(r["rank"])
    for values in ranks.values():
        assert sorted(values) == list(range(1, len(values) + 1))


def test_rank_handles_one_group_spanning_all_partitions(spark):
    # One key holds every row: the ranking must still be gapless and exact.
    df = spark.range(0, 5000).select(F.lit("hot").alias("g"), (F.col("id") % 97).alias("v"), F.col("id"))
    ranked = rank_within_groups(df, ["g"], [F.col("v").desc(), F.col("id")], partitions=8)
    got = sorted((r["v"], r["id"], r["rank"]) for r in ranked.collect())
    expected_order = sorted(((r["v"], r["id"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    expected = sorted((v, i, pos + 1) for pos, (v, i) in enumerate(expected_order))
    assert got == expected


def test_top_k_per_country_agrees_with_full_ranking(spark, sf001):
    top = ranking.top_cities_per_country(spark, sf001, 3).select("line_id", F.col("rank").cast("long"))
    full = ranking.rank_cities_within_country(spark, sf001).filter("rank <= 3").select("line_id", "rank")
    assert normalise(top.collect()) == normalise(full.collect())


def test_pi_counts_cover_present_points(spark, sf001):
    row = points.estimate_pi_from_points(spark, sf001).first()
    present = spark.read.parquet(f"{sf001}/point_samples.parquet").dropna(subset=["x", "y"]).count()
    assert row["n_in"] + row["n_out"] == present
    per_split = points.points_in_circle_per_split(spark, sf001).agg(F.sum("n_in"), F.sum("n_out")).first()
    assert (per_split[0], per_split[1]) == (row["n_in"], row["n_out"])


def test_generated_points_reproducible_and_uniform(spark, sf001):
    a = generate_points(spark, 7, 3000, seed=11)
    b = generate_points(spark, 7, 3000, seed=11).repartition(13)
    assert normalise(a.collect()) == normalise(b.collect())
    stats = a.agg(F.count("*"), F.min("x"), F.max("y"), F.avg("x"), F.avg("y"), F.countDistinct("split_id", "point_id")).first()
    assert stats[0] == 21000 and stats[5] == 21000
    assert stats[1] >= 0.0 and stats[2] < 1.0
    assert abs(stats[3] - 0.5) < 0.01 and abs(stats[4] - 0.5) < 0.01
    assert generate_points(spark, 7, 3000, seed=12).agg(F.sum("x")).first()[0] != a.agg(F.sum("x")).first()[0]


def test_generated_pi_estimate_within_tolerance(spark, sf001):
    row = points.estimate_pi(spark, sf001, splits=10, per_split=20000, seed=3).first()
    n = 200000
    assert row["n_in"] + row["n_out"] == n
    assert abs(row["estimate"] - math.pi) <= 5 * 1.642 / math.sqrt(n)


def test_generated_point_file_shape(spark, sf001):
    grouped = points.generate_point_file(spark, sf001, splits=3, per_split=50, seed=5)
    rows = grouped.collect()
    assert len(rows) == 50
    for r in rows:
        pts = r["text"].split("\n")
        assert len(pts) == 3
        for p in pts:
            x, y = (float(v) for v in p.strip("()").split(","))
            assert 0.0 <= x < 1.0 and 0.0 <= y < 1.0


def test_generated_words_split_into_syllables(spark, sf001):
    words = files.generate_syllable_words(spark, sf001, n=3000, syllables_per_word=3, seed=9)
    rows = words.collect()
    assert sorted(r["word_id"] for r in rows) == list(range(3000))
    pattern = re.compile("(?:" + "|".join(sorted(set(DEFAULT_SYLLABLES), key=len, reverse=True)) + "){3}")
    assert all(pattern.fullmatch(r["word"]) for r in rows)
    again = generate_words(spark, 3000, 3, 9).repartition(5)
    assert normalise(again.collect()) == normalise(rows)
    assert files.generate_syllable_words(spark, sf001, n=0).count() == 0


def test_weighted_syllables(spark):
    words = generate_words(spark, 40000, 1, 1, ("la", "la", "ca"))
    share = words.filter("word = 'la'").count() / 40000
    assert abs(share - 2 / 3) < 0.02


def test_summary_stats_global_and_grouped(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", -2)], "k string, v int")
    assert summary_stats(df, [], "v").first().asDict() == {"count": 3, "min": -2, "max": 3, "sum": 2, "mean": 2 / 3}
    got = {r["k"]: (r["count"], r["sum"]) for r in summary_stats(df, ["k"], "v").collect()}
    assert got == {"a": (2, 4), "b": (1, -2)}


def test_point_groups_match_brute_force(spark, data_root):
    import os

    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        stored = spark.read.parquet(f"{tables}/point_samples.parquet").collect()
        expected: dict[int, list] = {}
        for r in sorted(stored, key=lambda r: (r["point_id"], r["split_id"])):
            if r["x"] is not None and r["y"] is not None:
                expected.setdefault(r["point_id"], []).append((r["x"], r["y"]))
        got = {}
        for r in points.group_points_by_index(spark, tables).collect():
            pairs = [tuple(float(v) for v in p.strip("()").split(",")) for p in r["text"].split("\n")]
            assert r["n_points"] == len(pairs)
            got[r["point_id"]] = pairs
        assert got == expected
