"""Writers and file jobs: round trips, refusal of existing targets, single files, compaction."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from citysift.plans import cities, files, histograms, points, ranking, regions
from citysift.sinks import write_keyed_text, write_single_text_file
from citysift.sources import LINE_SCHEMA, city_lines, city_records
from tests.conftest import UTC, line_rows, normalise, write_line_table


def _text_lines(folder_or_file: str) -> list[str]:
    paths = [folder_or_file] if os.path.isfile(folder_or_file) else sorted(glob.glob(f"{folder_or_file}/part-*"))
    out = []
    for p in paths:
        with open(p, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_keyed_text_refuses_existing_target(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    target = str(tmp_path / "out")
    write_keyed_text(df, "k", "v", target)
    assert sorted(_text_lines(target)) == ["\t2", "a\t1"]
    with pytest.raises(Exception):
        write_keyed_text(df, "k", "v", target)


def test_single_text_file_keeps_order(spark, tmp_path):
    df = spark.range(0, 1000, 1, 7).select(F.col("id"), (F.col("id") * 7 % 1000).alias("key"))
    target = str(tmp_path / "one.txt")
    write_single_text_file(df, F.col("id").cast("string"), target, order=[F.col("key")])
    assert os.path.isfile(target)
    lines = _text_lines(target)
    keys = [int(v) * 7 % 1000 for v in lines]
    assert keys == sorted(keys) and len(lines) == 1000
    assert not glob.glob(f"{target}.staging-*")
    with pytest.raises(FileExistsError):
        write_single_text_file(df, "id", target)


def test_histogram_file_format(spark, sf0001, tmp_path):
    target = str(tmp_path / "hist")
    hist = histograms.population_log_histogram(spark, sf0001)
    histograms.write_population_histogram(hist, target)
    assert os.path.isdir(target)
    lines = _text_lines(target)
    rows = hist.collect()
    assert len(lines) == len(rows)
    for line, r in zip(lines, rows):
        label, stats = line.split("\t")
        count, lo, hi, mean = stats.split(",")
        assert (int(label), int(count), int(lo), int(hi)) == (r["lower_bound"], r["count"], r["min"], r["max"])
        assert float(mean) == pytest.approx(r["mean"])


def test_clean_job_writes_and_reports_counters(spark, sf0001, tmp_path):
    target = str(tmp_path / "clean")
    counters = cities.run_clean_city_population(spark, sf0001, target)
    assert counters == cities.city_population_profile(spark, sf0001).first().asDict()
    lines = _text_lines(target)
    assert len(lines) == cities.clean_city_population(spark, sf0001).count()
    with pytest.raises(FileExistsError):
        cities.run_clean_city_population(spark, sf0001, target)


def test_quarantine_outputs_partition_the_lines(spark, sf0001, tmp_path):
    classified = cities.classify_city_lines(city_records(city_lines(spark, sf0001)))
    paths = cities.write_quarantine(classified, str(tmp_path / "checked"))
    good = spark.read.parquet(paths["clean"])
    bad = spark.read.parquet(paths["quarantine"])
    assert good.filter("status <> 'valid'").count() == 0
    assert bad.filter("status = 'valid'").count() == 0
    ids = [r[0] for r in good.select("line_id").unionByName(bad.select("line_id")).collect()]
    assert sorted(ids) == sorted(r[0] for r in classified.select("line_id").collect())
    with pytest.raises(FileExistsError):
        cities.write_quarantine(classified, str(tmp_path / "checked"))


def test_region_quarantine_outputs(spark, sf0001, tmp_path):
    checked = regions.quarantine_bad_region_lines(spark, sf0001)
    paths = regions.write_region_quarantine(checked, str(tmp_path / "regions"))
    lookup = spark.read.parquet(paths["lookup"])
    short = spark.read.parquet(paths["quarantine"])
    assert lookup.filter("status <> 'ok'").count() == 0
    assert short.filter("status <> 'short'").count() == 0
    assert lookup.count() + short.count() == checked.count()


def test_compaction_writes_n_files(spark, sf0001, tmp_path):
    target = str(tmp_path / "compact")
    out = files.compact_city_files(spark, sf0001, n=5, target=target)
    assert len(glob.glob(f"{target}/part-*.parquet")) == 5
    assert normalise(out.collect()) == normalise(city_lines(spark, sf0001).collect())
    assert os.path.exists(f"{sf0001}/city_file_lines.parquet")
    with pytest.raises(ValueError):
        files.compact_city_files(spark, sf0001, n=0)


def test_compaction_sizes_files_by_their_rows(spark, tmp_path, monkeypatch):
    # 6000 equal lines take a few bytes each as Parquet, and some 100 in memory.
    rows = line_rows({"incoming/2025-04-01/a.csv": (dt.datetime(2025, 4, 1, tzinfo=UTC), ["aa,b,B,01,5,1.0,2.0"] * 6000)})
    write_line_table(spark, str(tmp_path), "city_file_lines", rows)
    monkeypatch.setattr(files, "FILE_BYTES", 60_000)
    target = str(tmp_path / "compact")
    assert files.compact_city_files(spark, str(tmp_path), target=target).count() == 6000
    assert len(glob.glob(f"{target}/part-*.parquet")) == 11  # 6000 * (19 + 25 + 64) bytes


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv", "orc"])
def test_copy_round_trip(spark, sf0001, tmp_path, fmt):
    target = str(tmp_path / fmt)
    copy = files.copy_dataset_to_storage(spark, sf0001, target=target, fmt=fmt)
    assert normalise(copy.collect()) == normalise(city_lines(spark, sf0001).collect())
    with pytest.raises(Exception):
        files.copy_dataset_to_storage(spark, sf0001, target=target, fmt=fmt)


def test_merge_text_files_in_list_order(spark, tmp_path):
    # Two made-up word files; the first has no final line break in its source form.
    folder = str(tmp_path / "tables")
    arrived = dt.datetime(2025, 4, 1, tzinfo=UTC)
    rows = line_rows({"words/a.txt": (arrived, ["a", "b"]), "words/b.txt": (arrived, ["b", "c", ""])})
    write_line_table(spark, folder, "word_lines", rows)
    merged = files.merge_text_files(spark, folder, ["words/b.txt", "words/a.txt", "words/b.txt"])
    got = sorted((r["source_index"], r["byte_offset"], r["value"]) for r in merged.collect())
    assert [v for _, _, v in got] == ["b", "c", "", "a", "b", "b", "c", ""]
    target = str(tmp_path / "merged.txt")
    files.write_merged_text(merged, target)
    with open(target, encoding="utf-8", newline="") as fh:
        assert fh.read() == "b\nc\n\na\nb\nb\nc\n\n"
    default = files.merge_text_files(spark, folder)
    assert sorted((r["source_index"], r["value"]) for r in default.collect()) == [
        (0, "a"), (0, "b"), (1, ""), (1, "b"), (1, "c")
    ]
    with pytest.raises(ValueError):
        files.merge_text_files(spark, folder, [])


def test_point_file_written_once(spark, sf0001, tmp_path):
    target = str(tmp_path / "points.txt")
    grouped = points.generate_point_file(spark, sf0001, splits=4, per_split=25, seed=1)
    points.write_point_file(grouped, target)
    with open(target, encoding="utf-8", newline="") as fh:
        text = fh.read()
    assert "\n\n" not in text and text.endswith("\n")
    assert len(text.rstrip("\n").split("\n")) == 100
    with pytest.raises(ValueError):
        points.generate_point_file(spark, sf0001, splits=0, per_split=3)


def test_words_and_ranked_names_writers(spark, sf0001, tmp_path):
    words = files.generate_syllable_words(spark, sf0001, n=50)
    files.write_words(words, str(tmp_path / "words"))
    assert len(_text_lines(str(tmp_path / "words"))) == 50
    top = ranking.top_cities(spark, sf0001, 5)
    ranking.write_ranked_names(top, str(tmp_path / "top"))
    assert sorted(int(line.split("\t")[0]) for line in _text_lines(str(tmp_path / "top"))) == [1, 2, 3, 4, 5]
    pairs = regions.region_city_pairs_one_per_key(spark, sf0001)
    regions.write_region_city_pairs(pairs, str(tmp_path / "pairs"))
    assert all(", " in line for line in _text_lines(str(tmp_path / "pairs")))


def test_line_schema_is_explicit(spark, sf0001):
    assert city_lines(spark, sf0001).schema == LINE_SCHEMA


def test_tagged_union_partitioned_by_key(spark, sf0001, tmp_path):
    union = regions.tagged_city_region_union(spark, sf0001)
    target = str(tmp_path / "union-by-key")
    regions.write_tagged_union(union, target)
    folders = glob.glob(f"{target}/country=*/region=*")
    assert folders
    for folder in folders[:50]:
        for path in glob.glob(f"{folder}/part-*.parquet"):
            flags = [r["is_city"] for r in spark.read.parquet(path).collect()]
            assert flags == sorted(flags, reverse=True)
    back = spark.read.parquet(target)
    assert back.count() == union.count()


def test_latest_clean_table_replaced_atomically(spark, sf0001, tmp_path):
    from citysift.sinks import read_current

    root = str(tmp_path / "clean-latest")
    assert read_current(spark, root) is None
    histograms.publish_clean_city_population_latest(spark, sf0001, root)
    first = normalise(read_current(spark, root).collect())
    os.makedirs(f"{root}/v=000000000002-unfinished")
    assert normalise(read_current(spark, root).collect()) == first
    histograms.publish_clean_city_population_latest(spark, sf0001, root)
    assert normalise(read_current(spark, root).collect()) == first
    assert first == normalise(histograms.clean_city_population_latest(spark, sf0001).collect())


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv", "orc"])
def test_copies_keep_odd_lines(spark, tmp_path, fmt):
    # Made-up lines that text formats could take for nulls, quotes or line ends.
    folder = str(tmp_path / "tables")
    values = ["", "\\N", "null", 'a "b",c', "end\r", " padded ", "back\\", None]
    arrived = dt.datetime(2025, 4, 1, tzinfo=UTC)
    write_line_table(spark, folder, "city_file_lines", [(i, "a.csv", i, v, arrived) for i, v in enumerate(values)])
    copy = files.copy_dataset_to_storage(spark, folder, target=str(tmp_path / fmt), fmt=fmt)
    assert [r["value"] for r in copy.orderBy("line_id").collect()] == values
